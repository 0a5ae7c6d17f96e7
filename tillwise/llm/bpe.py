"""Byte-pair encoding (BPE) and decoding with vectorized merge rounds.

The symbols of many words are stored in one flat array. Each round looks up the ranks of adjacent pairs by binary
search over the sorted pair keys, then merges the lowest-ranked pair of every word at once. In very long words it
also merges any pair that is too far from a lower-ranked pair to be affected by it. The ``tokenizers`` library only
supplies the file's normalizer and pre-tokenizer, so that both implementations use identical Unicode tables.
"""

import json
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillwise.llm.batches import (
    blockwise_udf,
    lengths_to_offsets,
    cache_per_worker,
    parent_indices,
    run_bounds,
)
from tillwise.llm.corpus import text_or_empty
from tillwise.llm.tokenizing import (
    CachingEncoder,
    unpack_ids,
    load_tokenizer,
    pack_ids,
    read_tokenizer,
)
from tillwise.session import apply_plan_settings

NO_MERGE = np.iinfo(np.int32).max
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalization.
SAFE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# (type, pattern) of the normalizer and pre-tokenizer steps that process each letter of a word independently.
PER_CHARACTER_STEPS = (
    ("NFC", None),
    ("Lowercase", None),
    ("ByteLevel", None),
    ("Replace", {"Regex": r"\s+"}),
    ("Split", {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}),
)


class MergeTable:
    """BPE merge rules, built from ``(left id, right id, merged id)`` rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        ranks = np.arange(len(left))
        # Deduplicate pairs, keeping the last entry.
        keys, reversed_indices = np.unique(
            (left << 32 | right)[::-1], return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = np.append(len(left) - 1 - reversed_indices, NO_MERGE).astype(
            np.int32
        )
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        # If no merge can enable a lower-ranked one, all occurrences of a word's lowest-ranked pair can merge at once.
        self._is_monotone = bool(
            (np.maximum(creation_ranks[left], creation_ranks[right]) < ranks).all()
        )
        lengths: dict[int, int] = {}
        for left_id, right_id, merged_id in zip(
            left.tolist(), right.tolist(), self._merged.tolist()
        ):
            lengths[merged_id] = max(
                lengths.get(merged_id, 1),
                lengths.get(left_id, 1) + lengths.get(right_id, 1),
            )
        # Exclusive upper bound on token length, in symbols.
        self._reach = max(lengths.values(), default=1) + 1

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        indices = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[indices] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (positions < next_pos)
        )
        return np.where(can_merge, self._ranks[indices], NO_MERGE)

    def _due_places(
        self, ranks: np.ndarray, min_ranks: np.ndarray, max_word_length: int
    ) -> np.ndarray:
        """Return the positions of pairs with the lowest rank in their word or within the maximum token length.

        A more distant lower-ranked pair could only interfere by growing into a token longer than any in the vocabulary.
        """
        if not self._is_monotone or max_word_length <= 3 * self._reach:
            return np.flatnonzero((ranks == min_ranks) & (ranks != NO_MERGE))
        minima = np.pad(
            np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach)),
            1,
            mode="edge",
        )
        local_min = np.repeat(
            np.minimum.reduce([minima[:-2], minima[1:-1], minima[2:]]), self._reach
        )[: len(ranks)]
        positions = np.flatnonzero(
            ((ranks == min_ranks) | (ranks == local_min)) & (ranks != NO_MERGE)
        )
        # A run such as ``aaaaa`` merges left to right, so defer it until its leftmost pair is eligible.
        bounds = run_bounds(positions - np.arange(len(positions)))
        run_starts = positions[bounds[:-1]]
        return positions[
            np.repeat(ranks[run_starts - 1] != ranks[run_starts], np.diff(bounds))
        ]

    def _without_overlaps(
        self, positions: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Drop overlapping pairs: in a run such as ``aaaaa``, keep every other pair starting from the left."""
        if not self._is_monotone:
            return positions[run_bounds(word_ids[positions])[:-1]]
        bounds = run_bounds(positions - np.arange(len(positions)))
        return positions[
            (positions - np.repeat(positions[bounds[:-1]], np.diff(bounds))) % 2 == 0
        ]

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. ``word_ids`` maps symbols to words and is ascending in input and output."""
        finished = [(symbols[:0], word_ids[:0])]
        symbols = symbols.copy()
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        while len(symbols):
            bounds = run_bounds(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))
            positions = self._without_overlaps(
                self._due_places(ranks, min_ranks, np.diff(bounds).max()), word_ids
            )
            symbols[positions] = self._merged[ranks[positions]]
            ranks[positions] = -1
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [merged_positions, np.maximum(merged_positions - 1, 0)]
            )
            ranks[stale_positions] = self._pair_ranks(
                symbols, word_ids, stale_positions
            )
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]


def _parse_tokenizer_config(definition: str) -> dict:
    config = json.loads(definition)
    unsupported = [
        option for option in UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for token in config["added_tokens"]
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if token[option]
    ]
    if config["model"].get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(sorted(set(unsupported)))}."
        )
    return config


def _is_per_character_step(step: dict | None) -> bool:
    if step is None:
        return True
    if step["type"] == "Sequence":
        return all(
            map(
                _is_per_character_step,
                step.get("normalizers", []) + step.get("pretokenizers", []),
            )
        )
    return (step["type"], step.get("pattern")) in PER_CHARACTER_STEPS and step.get(
        "content", " "
    ) == " "


class Encoder:
    """Encodes strings to packed token ids using the vocabulary of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        config = _parse_tokenizer_config(definition)
        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64))
        self._inner_ids, self._final_ids = (
            self._character_ids(vocabulary, suffix) for suffix in ("", word_suffix)
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = load_tokenizer(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        is_per_char = _is_per_character_step(
            config["normalizer"]
        ) and _is_per_character_step(config["pre_tokenizer"])
        whitespace_map, letter_map = (
            self._plain_spellings() if is_per_char else ({}, {})
        )
        self._plain_word = re.compile(
            f"[{''.join(whitespace_map)}][{''.join(letter_map)}]+"
            if letter_map
            else "(?!)"
        )
        self._spelling = str.maketrans(whitespace_map | letter_map)
        self.encode = CachingEncoder(tokenizer, self._encode_strings)

    @staticmethod
    def _character_ids(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
        """Build a lookup table from code point to the token id of that character plus ``suffix``, or -1 if absent."""
        ids = np.full(0x110000, -1, np.int32)
        for token, token_id in vocabulary.items():
            if token and token[1:] == suffix:
                ids[ord(token[0])] = token_id
        return ids

    def _words(self, text: str) -> Iterator[str | int]:
        """Normalize and pre-tokenize ``text`` into words, yielding added tokens as their ids."""
        for part in self._added_pattern.split(text):
            if part in self._added:
                yield self._added[part]
            elif part := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                yield from (
                    (word for word, _ in self._splitter.pre_tokenize_str(part))
                    if self._splitter
                    else [part]
                )

    def _plain_spellings(self) -> tuple[dict[str, str], dict[str, str]]:
        """Precompute how ``_words`` maps leading whitespace and letters, omitting characters that split the word.

        Nearly every string is one whitespace character followed by letters. These tables give that case a fast path
        that skips the normalizer and pre-tokenizer.
        """

        def normalize_prefix(text: str) -> str | None:
            words = list(self._words(f"{text}a"))
            return words[0].removesuffix("a") if len(words) == 1 else None

        may_miss_added_token = any(
            not token.strip(string.whitespace + SAFE_LETTERS) for token in self._added
        )
        if may_miss_added_token or (prefix := normalize_prefix(" a")) is None:
            return {}, {}
        whitespace_map = {char: normalize_prefix(char) for char in string.whitespace}
        letter_map = {
            letter: normalize_prefix(f" a{letter}") for letter in SAFE_LETTERS
        }
        return (
            {
                char: mapped
                for char, mapped in whitespace_map.items()
                if mapped is not None
            },
            {
                letter: mapped.removeprefix(prefix)
                for letter, mapped in letter_map.items()
                if mapped is not None
            },
        )

    def _split(self, text: str) -> list[str | int]:
        return (
            [text.translate(self._spelling)]
            if self._plain_word.fullmatch(text)
            else list(self._words(text))
        )

    def _encode_strings(self, texts: list[str]) -> pa.Array:
        words_per_text = list(map(self._split, texts))
        words = [word for text_words in words_per_text for word in text_words]
        # Represent each added token as a single-symbol word so that it is never merged.
        added_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in added_ids:
            words[index] = " "
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        last_positions = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._inner_ids[code_points]
        symbols[last_positions] = self._final_ids[code_points[last_positions]]
        symbols[last_positions[list(added_ids)]] = list(added_ids.values())
        ids, word_ids = self._merges.merge(
            symbols[symbols >= 0], parent_indices(lengths)[symbols >= 0]
        )
        word_to_text = parent_indices(
            np.fromiter(map(len, words_per_text), np.int64, len(words_per_text))
        )
        return pack_ids(ids, np.bincount(word_to_text[word_ids], minlength=len(texts)))


def _unicode_to_bytes() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 characters map to themselves; the rest start at U+0100."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    visible_map = {chr(byte): byte for byte in range(256) if byte not in escaped_bytes}
    return visible_map | {
        chr(256 + index): byte for index, byte in enumerate(escaped_bytes)
    }


class Decoder:
    """Decodes lists of token ids. Tokens are joined with spaces if the tokenizer file defines no decoder."""

    def __init__(self, definition: str):
        config = _parse_tokenizer_config(definition)
        ids = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _unicode_to_bytes() if config["decoder"] else {}
        token_bytes = [None] * (max(ids.values(), default=0) + 1)
        for token, token_id in ids.items():
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._is_known = np.array(
            [*(value is not None for value in token_bytes), False]
        )
        self._separator = b"" if config["decoder"] else b" "

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy().view(np.uint32)
        is_known = self._is_known.take(ids, mode="clip")
        offsets = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._spellings.take(ids[is_known])
        )
        joined = pc.binary_join(tokens, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


def _load_tokenizer_definition(df: DataFrame, tokenizer_file: str | None) -> str:
    apply_plan_settings(df.sparkSession)
    definition = read_tokenizer(df.sparkSession, tokenizer_file)
    _parse_tokenizer_config(definition)
    return definition


def encode(
    documents: DataFrame, tokenizer_file: str | None = None, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column: an array, or little-endian 32-bit integers if ``packed``.

    The ids match the ``tokenizers`` library with no special tokens added, truncation or padding. When ranks tie,
    the leftmost pair merges first. Null or empty text produces no ids, and long text is encoded in full. Rows are
    independent, so duplicate rows, null ids and empty input need no special handling. An existing ``token_ids``
    column is replaced; all other columns are preserved.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession,
        Encoder,
        _load_tokenizer_definition(documents, tokenizer_file),
    )

    def encode_block(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return ids if packed else unpack_ids(ids)

    encode_udf = blockwise_udf(encode_block, "binary" if packed else "array<int>")
    return documents.withColumn("token_ids", encode_udf(text_or_empty().cast("binary")))


def decode(sequences: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` (array or packed) into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, an empty sequence decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    An existing ``decoded`` column is replaced; all other columns are preserved.
    """
    get_decoder = cache_per_worker(
        sequences.sparkSession,
        Decoder,
        _load_tokenizer_definition(sequences, tokenizer_file),
    )
    is_packed = sequences.select("token_ids").schema[0].dataType == BinaryType()

    def decode_block(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(
            unpack_ids(ids.fill_null(b"")) if is_packed else ids
        )

    ids = F.col("token_ids") if is_packed else F.col("token_ids").try_cast("array<int>")
    return sequences.withColumn("decoded", blockwise_udf(decode_block, "string")(ids))


def round_trip(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Compute ``decode(encode(documents, packed=True))`` using one Python worker per task instead of two."""
    definition = _load_tokenizer_definition(documents, tokenizer_file)
    get_codec = cache_per_worker(
        documents.sparkSession, lambda spec: (Encoder(spec), Decoder(spec)), definition
    )

    def round_trip_block(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(unpack_ids(ids))], ["token_ids", "decoded"]
        )

    result_struct = blockwise_udf(round_trip_block, "token_ids binary, decoded string")(
        text_or_empty().cast("binary")
    )
    result_df = documents.withColumn("token_ids", result_struct)
    return result_df.withColumns(
        {name: result_df["token_ids"][name] for name in ("token_ids", "decoded")}
    )
