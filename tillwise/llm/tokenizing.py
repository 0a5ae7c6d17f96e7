"""Shared tokenization utilities: tokenizer loading and word-level caching of token ids.

Token ids are packed as little-endian unsigned 32-bit integers, in one binary value per text.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwise.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    slices_by_size,
    translate_bytes,
)
from tillwise.sources.folders import Folder

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

CACHED_WORDS = 1_000_000
NEW_BYTES_PER_CALL = 256 * 2**10

WHITE_SPACE = 1
LETTER = 2
PUNCTUATION = 4
MAY_NOT_BE_TEXT = 8
BYTE_CLASSES = {
    WHITE_SPACE: string.whitespace.encode(),
    LETTER: string.ascii_letters.encode(),
    PUNCTUATION: b'.,;:!?")#$%&*',
    # Leading UTF-8 bytes of all Unicode whitespace characters and of common added tokens.
    MAY_NOT_BE_TEXT: string.whitespace.encode() + b"\xc2\xe1\xe2\xe3<[",
}
CLASS_OF_BYTE = bytes(
    sum(flag for flag, members in BYTE_CLASSES.items() if byte in members)
    for byte in range(256)
)

# Covers every type of word boundary that texts are split on.
PROBE_TEXT = 'It\'s one.\nTwo,  3 4\tété!\r\n\n  five (six) a.b c:d -\n- "e" f#g end?\n'


def default_tokenizer_file() -> str:
    """Return the URI of the default tokenizer in the local directory set by the ``TOKENIZER_DIR`` env variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds it."
        )
    return f"file://{os.path.abspath(tokenizer_dir)}/{DEFAULT_TOKENIZER}"


def read_tokenizer(spark: SparkSession, path: str | None) -> str:
    """Read a ``tokenizers`` JSON definition from any file system that Spark supports."""
    parent_dir, _, filename = str(path or default_tokenizer_file()).rpartition("/")
    folder = Folder(spark, parent_dir or ".")
    if not (folder / filename).exists():
        raise FileNotFoundError(
            f"The tokenizer file {folder / filename} does not exist."
        )
    return folder.read_marker(filename)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    It is single-threaded by default, since Spark already runs a task on every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_ids(ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
    return unflatten_bytes(
        ids.astype(ID_TYPE).view(np.uint8),
        lengths_to_offsets(token_counts) * ID_TYPE.itemsize,
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("Packed token ids must be a multiple of four bytes long.")
    return pa.ListArray.from_arrays(
        pa.array(offsets // ID_TYPE.itemsize, pa.int32()), data.view("<i4")
    )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between texts, before the last whitespace in a run, and at letter-punctuation pairs."""
    classes = translate_bytes(data, CLASS_OF_BYTE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (classes[:-1] & WHITE_SPACE != 0) & (
        classes[1:] & MAY_NOT_BE_TEXT == 0
    )
    # Ignore the lookahead at the last byte of each text, since the next byte belongs to another text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (classes[:-1] == LETTER) & (classes[1:] == PUNCTUATION)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check that encoding word by word gives the same token ids and word boundaries as encoding the whole text."""
    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = f"{PROBE_TEXT}\n{added_tokens} {PROBE_TEXT}"
    data, offsets = flatten_bytes(pa.array([probe]))
    words = (
        unflatten_bytes(data, _word_bounds(data, offsets)).cast(pa.string()).to_pylist()
    )

    def encode_with_word_starts(texts: list[str]) -> list[tuple[int, bool]]:
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        return [
            pair
            for enc in encodings
            for pair in zip(enc.ids, np.diff(enc.word_ids, prepend=-1) != 0)
        ]

    return encode_with_word_starts([probe]) == encode_with_word_starts(words)


class CachingEncoder:
    """Encode texts as packed token ids, calling ``encode`` only for uncached words.

    Falls back to encoding whole texts if the tokenizer uses context across word boundaries. The cache is bounded:
    when it is full, the newer half is evicted, since the older half contains the frequent words.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._word_by_word = _supports_word_caching(tokenizer)
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._word_by_word:
            return self._encode_new(texts)
        data, offsets = flatten_bytes(texts)
        bounds = _word_bounds(data, offsets)
        words = unflatten_bytes(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return unflatten_bytes(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def _encode_new(self, texts: pa.Array) -> pa.Array:
        batches = slices_by_size(pc.binary_length(texts).to_numpy(), NEW_BYTES_PER_CALL)
        chunks = [
            self._encode(
                [text.decode(errors="replace") for text in texts[batch].to_pylist()]
            )
            for batch in batches
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if (
            len(self._words) > CACHED_WORDS
            or self._ids.nbytes + self._words.nbytes > 64 * CACHED_WORDS
        ):
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_new(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)
