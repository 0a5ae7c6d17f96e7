"""Exact substring deduplication with sparse suffix arrays: remove every long byte string that repeats in a corpus.

Sorting all suffixes would shuffle a few hundred times the corpus size. Instead, every window of ``min_length``
bytes selects a content-defined anchor: the position of its minimum-hash substring (its minimizer). Equal windows
select the same offset, so only the suffixes that start at anchors need sorting.

1. Anchors are bucketed by their leading bytes. Singleton buckets cannot contain a repeat and are dropped.
2. Each remaining anchor is shuffled with a chunk of its text: the bytes of all windows that selected it.
3. Within a bucket, deep-shallow sorting orders the forward and the backward suffixes from the anchors. A window is
   repeated if its anchor has long enough common prefixes with another anchor in both directions.
4. Oversized buckets are salted into parts that are sorted separately. Each part's distinct chunks then go through
   another pass, which buckets windows by a longer substring, until no bucket is oversized.

Hashes are used only for partitioning; equality is always checked on the bytes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    flatten_bytes,
    run_bounds,
    rebatch_by_text_size,
    rebatch_by_key,
)
from tillwise.llm.corpus import DOC_TYPE, key_documents, collect_spans
from tillwise.llm.suffix_sorting import Suffixes, suffix_array
from tillwise.operators.frames import repartition_for_compute, union_all
from tillwise.operators.salting import with_group_size
from tillwise.sources.scratch import materialize, materialize_result

SCAN_BYTES = 2**16
HASH_FACTOR = 0x9E3779B97F4A7C15
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A chunk covers ``windows`` consecutive windows from byte ``start``; the first begins ``lead`` bytes before the
# anchor. It also represents the identical chunks in the following ``extra`` bytes of periodic text.
POSITION_COLUMNS = ("start", "lead", "windows", "extra")
ANCHOR_SCHEMA = f"doc {DOC_TYPE}, bucket bigint, " + ", ".join(
    f"{name} int" for name in POSITION_COLUMNS
)
CHUNK_SCHEMA = f"{ANCHOR_SCHEMA}, text binary"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication. Only ``min_length``, the shortest repeat in bytes, affects the result.

    Multikey quicksort stops at ``shallow_depth`` bytes, and buckets are sorted in parts of ``part_size`` chunks.
    """

    min_length: int = 200
    shallow_depth: int = 63
    part_size: int = 512

    def __post_init__(self):
        if self.min_length < 1 or self.part_size < 2:
            raise ValueError(
                "A repeat needs at least one byte, and a part at least two pieces."
            )

    @property
    def anchor_length(self) -> int:
        return max(self.min_length // 4, 1)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets (leads) within a window."""
        return self.min_length - self.anchor_length + 1


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from one position to ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _select_anchors(
    data: np.ndarray, settings: SubstringDedupSettings
) -> tuple[np.ndarray, ...]:
    """Return the start offset, anchor position and anchor hash of each run of windows that share an anchor."""
    scan_results = []
    for scan_start in range(0, len(data) - settings.min_length + 1, SCAN_BYTES):
        hashes = data[
            scan_start : scan_start + SCAN_BYTES + settings.min_length - 1
        ] * np.uint64(HASH_FACTOR)
        for step in _doubling_steps(settings.anchor_length):
            hashes = (
                hashes[:-step] * np.uint64(pow(HASH_FACTOR, step, 2**64))
                + hashes[step:]
            )
        minimizers = hashes & ~np.uint64(2**32 - 1) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(settings.leads):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = run_bounds(minimizers)[:-1]
        anchors = (minimizers[starts] & np.uint64(2**32 - 1)).astype(np.int64)
        scan_results.append(
            (scan_start + starts, scan_start + anchors, hashes[anchors].view(np.int64))
        )
    starts, anchors, hashes = map(np.concatenate, zip(*scan_results))
    run_starts = run_bounds(anchors)[:-1]
    return starts[run_starts], anchors[run_starts], hashes[run_starts]


def _collapse_periodic_chunks(
    data: np.ndarray, chunks: dict[str, np.ndarray], min_length: int
) -> np.ndarray:
    """Return a mask that keeps only the first two of each run of identical chunks, as in ``-----``.

    The second chunk's ``extra`` is updated in place to cover the rest of the run.
    """
    start = chunks["start"]
    windows = chunks["windows"]
    bounds = run_bounds(chunks["document"], chunks["bucket"], chunks["lead"], windows)
    keep_mask = np.ones(len(start), bool)
    for run in np.flatnonzero(np.diff(bounds) > 2):
        first, last = bounds[run], bounds[run + 1] - 1
        period = windows[first]
        run_bytes = data[start[first] : start[last] + period - 1 + min_length]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            chunks["extra"][first + 1] = start[last] - start[first + 1]
            keep_mask[first + 2 : last + 1] = False
    return keep_mask


def _extract_anchors(
    batch: pa.RecordBatch, settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of a batch of documents, without text. Windows that cross a document boundary are skipped."""
    data, offsets = flatten_bytes(batch["text"])
    if len(data) < settings.min_length:
        return
    starts, anchors, hashes = _select_anchors(data, settings)
    past_last_window = np.maximum(offsets[1:] - settings.min_length + 1, offsets[:-1])
    bounds = np.unique(np.concatenate([starts, offsets, past_last_window]))
    doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_document = bounds[:-1] < past_last_window[doc_indices]
    start = bounds[:-1][in_document]
    doc_indices = doc_indices[in_document]
    anchor_indices = np.searchsorted(starts, start, "right") - 1
    chunks = {
        "document": doc_indices,
        "bucket": hashes[anchor_indices],
        "start": start,
        "lead": anchors[anchor_indices] - start,
        "windows": np.diff(bounds)[in_document],
        "extra": np.zeros_like(start),
    }
    keep_mask = _collapse_periodic_chunks(data, chunks, settings.min_length)
    chunks["start"] = start - offsets[doc_indices]
    positions = {name: chunks[name].astype(np.int32) for name in POSITION_COLUMNS}
    yield pa.record_batch(
        {"doc": batch["doc"].take(doc_indices), "bucket": chunks["bucket"], **positions}
    ).filter(keep_mask)


def _attach_chunk_text(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Explode each document's ``anchors`` into one row per chunk and attach the chunk's bytes."""
    data, offsets = flatten_bytes(batch["text"])
    text = data.tobytes()
    anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
    doc_indices = batch["anchors"].value_parent_indices().to_numpy()
    starts = offsets[doc_indices] + anchors["start"].to_numpy()
    ends = starts + anchors["windows"].to_numpy() - 1 + min_length
    chunk_texts = pa.array(
        [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    return anchors.add_column(0, "doc", batch["doc"].take(doc_indices)).append_column(
        "text", chunk_texts
    )


def _find_repeated_lead_bounds(
    chunks: pa.RecordBatch, settings: SubstringDedupSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum lead among each chunk's windows that repeat within its part.

    The maximum is -1 for a chunk with no repeated window.
    """
    data, offsets = flatten_bytes(chunks["text"])
    lead = chunks["lead"].to_numpy()
    windows = chunks["windows"].to_numpy()
    anchors = offsets[:-1] + lead
    bounds = run_bounds(chunks["part"].to_numpy())
    forward_suffixes = Suffixes(data, anchors, offsets[1:])
    backward_suffixes = Suffixes(
        data[::-1], len(data) - anchors, len(data) - offsets[:-1]
    )
    order, forward_lcp = suffix_array(forward_suffixes, bounds, settings.shallow_depth)
    backward_order, backward_lcp = suffix_array(
        backward_suffixes, bounds, settings.shallow_depth
    )
    backward_rank = np.argsort(backward_order)[order]
    chunk_max_lead = lead[order]
    chunk_min_lead = (lead - windows + 1)[order]
    min_lead = np.full(len(chunks), settings.leads)
    max_lead = np.full(len(chunks), -1)
    for window_lead in range(settings.leads):
        # Suffixes with a common prefix are adjacent, so a running count of LCPs below its length gives a group id.
        candidates = np.flatnonzero(
            (chunk_min_lead <= window_lead) & (window_lead <= chunk_max_lead)
        )
        forward_group = np.cumsum(forward_lcp < settings.min_length - window_lead)[
            candidates
        ]
        backward_group = np.cumsum(backward_lcp < window_lead)[
            backward_rank[candidates]
        ]
        window_order = np.argsort(forward_group << 32 | backward_group, kind="stable")
        counts = np.diff(
            run_bounds(forward_group[window_order], backward_group[window_order])
        )
        repeated = order[candidates[window_order[np.repeat(counts > 1, counts)]]]
        min_lead[repeated], max_lead[repeated] = (
            np.minimum(min_lead[repeated], window_lead),
            window_lead,
        )
    return min_lead, max_lead


def _find_repeats_in_partitions(
    chunks: pa.RecordBatch, settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    """Yield repeated windows as chunks without text, then the distinct chunks of each part of an oversized bucket.

    The batch must contain complete parts. All windows of a chunk overlap, so including those between two repeated
    windows covers no additional bytes.
    """
    min_lead, max_lead = _find_repeated_lead_bounds(chunks, settings)
    columns = {
        name: chunks[name] for name in ("doc", "bucket", *POSITION_COLUMNS, "text")
    }
    repeated = columns | {
        "start": (
            chunks["start"].to_numpy() + chunks["lead"].to_numpy() - max_lead
        ).astype(np.int32),
        "windows": (max_lead - min_lead + 1).astype(np.int32),
        "bucket": pa.nulls(len(chunks), pa.int64()),
        "text": pa.nulls(len(chunks), pa.binary()),
    }
    yield pa.record_batch(repeated).filter(max_lead >= 0)
    oversized = np.flatnonzero(chunks["group_size"].to_numpy() > settings.part_size)
    dedup_keys = zip(
        *(chunks[name].take(oversized).to_pylist() for name in ("part", "lead", "text"))
    )
    yield pa.record_batch(columns).take(
        np.fromiter(dict(zip(dedup_keys, oversized)).values(), np.int64)
    )


def _run_sort_pass(chunks: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "part"):
            yield from _find_repeats_in_partitions(batch, settings)

    num_parts = F.ceil(F.col("group_size") / settings.part_size)
    salted = chunks.withColumn(
        "part", F.xxhash64("bucket", F.pmod(F.xxhash64("doc", "start"), num_parts))
    )
    return materialize(
        repartition_for_compute(salted, "part")
        .sortWithinPartitions("part")
        .mapInArrow(find_repeats, CHUNK_SCHEMA)
    )


def _filter_shared_buckets(chunks: DataFrame) -> DataFrame:
    return with_group_size(chunks, "bucket", ["doc"]).filter(F.col("group_size") > 1)


def _build_initial_chunks(
    texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield from _extract_anchors(batch, settings)

    def attach_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield _attach_chunk_text(batch, settings.min_length)

    def collect_shared_anchors() -> DataFrame:
        shared = _filter_shared_buckets(
            materialize(texts.mapInArrow(find_anchors, ANCHOR_SCHEMA))
        )
        return shared.groupBy("doc").agg(
            F.collect_set(F.struct("group_size", "bucket", *POSITION_COLUMNS)).alias(
                "anchors"
            )
        )

    candidate_docs = texts.join(
        materialize_result(texts.sparkSession, collect_shared_anchors), "doc"
    )
    return candidate_docs.mapInArrow(
        attach_text, CHUNK_SCHEMA.replace("bucket", "group_size bigint, bucket")
    )


def _bucket_by_band(
    chunks: DataFrame, width: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Split chunks into bands of ``width`` leads and bucket each by the bytes common to all windows in its band."""
    lead = F.col("lead")
    chunk_min_lead = F.col("lead") - F.col("windows") + 1
    band_min = F.col("band") * width
    band_max = F.least(band_min + (width - 1), F.lit(settings.leads - 1))
    max_lead = F.least(lead, band_max)
    min_lead = F.greatest(chunk_min_lead, band_min)

    def slice_text(first_lead: Column, last_lead: Column) -> Column:
        return F.substring(
            "text", lead - first_lead + 1, first_lead - last_lead + settings.min_length
        )

    bands = F.sequence(
        F.floor(chunk_min_lead / width).cast("int"), F.floor(lead / width).cast("int")
    )
    return chunks.withColumn("band", F.explode(bands)).select(
        "doc",
        F.xxhash64("band", slice_text(band_min, band_max)).alias("bucket"),
        (F.col("start") + lead - max_lead).alias("start"),
        max_lead.alias("lead"),
        (max_lead - min_lead + 1).alias("windows"),
        "extra",
        slice_text(max_lead, min_lead).alias("text"),
    )


def _repeated_spans(texts: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    chunks = _build_initial_chunks(texts, settings)
    width = settings.leads
    repeated = []
    while True:
        pass_result = _run_sort_pass(chunks, settings)
        repeated.append(pass_result.filter(F.col("text").isNull()))
        pending = pass_result.filter(F.col("text").isNotNull())
        if pending.isEmpty():
            break
        width = -(-width // 4)
        chunks = _filter_shared_buckets(_bucket_by_band(pending, width, settings))
    end = F.col("start") + F.col("windows") + F.col("extra") + (settings.min_length - 1)
    return collect_spans(union_all(repeated).select("doc", "start", end.alias("end")))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    return pa.array(
        map(remove_from_text, texts.to_pylist(), spans.to_pylist()), pa.binary()
    )


def dedup_substrings(
    documents: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, the ``kept`` bytes,
    and those bytes decoded as ``text``, with split characters replaced by U+FFFD. Matches never cross document
    boundaries, but may overlap or repeat within a document. All occurrences are removed, so no tie-break is needed.

    Null text is treated as empty, and long text is never truncated. Duplicate rows count as repeats of each other.
    Null ids are kept, other columns are ignored, and empty input returns no rows.
    """
    texts = key_documents(documents).withColumn("text", F.col("text").cast("binary"))
    with _eager_shuffle_cleanup(documents.sparkSession):
        spans = materialize_result(
            documents.sparkSession, lambda: _repeated_spans(texts, settings)
        )
    has_spans = F.col("spans").isNotNull()
    removed = F.coalesce("spans", F.array())
    # Send text to the Python UDF only if it has spans to remove.
    remaining = F.arrow_udf(_remove_spans, "binary")(
        F.when(has_spans, F.col("text")).otherwise(F.lit(b"")), removed
    )
    return (
        texts.join(spans, "doc", "left")
        .select(
            "doc.doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            removed.alias("removed"),
            F.when(has_spans, remaining).otherwise(F.col("text")).alias("kept"),
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
    )
