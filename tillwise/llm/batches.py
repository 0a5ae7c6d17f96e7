"""Arrow batch utilities for Spark tasks, with memory usage bounded by the block size or the longest document."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 * 2**20
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the segment each element belongs to, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes and the string offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return all words and the word count per text. ``table`` translates each byte, mapping separators to spaces."""
    data, offsets = flatten_bytes(texts)
    data = translate_bytes(data, table)
    in_word = data != SPACE
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in slices_by_size(_value_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def release_memory() -> None:
    """Release memory freed by a task to the operating system.

    Spark reuses Python workers. Without this, the Arrow and libc allocators would each retain their peak
    allocation, so a step's memory footprint would include that of earlier steps.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def blockwise_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a scalar Arrow UDF that applies ``func`` to a string or array column one block at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices_by_size(_value_lengths(values), BLOCK_BYTES):
                yield func(values[row_slice])
        release_memory()

    return F.arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        for last_group_start, _ in pairwise(run_bounds(combined[key].to_numpy())[-2:]):
            pending = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    yield from pending


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[[str], Built], definition: str
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily computes ``build(definition)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["definition"])
            release_memory()
        return cache["built"]

    return get_or_build
