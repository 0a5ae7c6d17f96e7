"""Positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document: each segment covers a few megabytes of text, with word positions numbered
consecutively across the segment. Each row holds one term's posting list for one segment, so even the most frequent
terms are split across segments and a search loads only one segment at a time. Rows with a null term form the
document directory, which stores each document's start offset within its segment.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    release_memory,
    run_bounds,
    slices_by_size,
    split_words,
    rebatch_by_text_size,
)
from tillwise.llm.corpus import DOC_TYPE, NORMALIZED_WORD_PATTERN, key_documents
from tillwise.llm.token_records import _resolve_file_system
from tillwise.operators.frames import repartition_for_compute
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import output_folder, scratch_folder

SEGMENT_BYTES = 12 * 2**20
CANDIDATES_AT_ONCE = 500_000

INDEX_SCHEMA = f"segment bigint, term binary, gaps array<int>, doc {DOC_TYPE}, first bigint, n_words bigint"
PHRASE_SCHEMA = "phrase bigint, words array<string>"
MATCH_SCHEMA = (
    f"doc {DOC_TYPE}, phrase bigint, start bigint, end bigint, skipped bigint"
)

# Lowercases A-Z and maps every non-word byte to a space.
WORD_TRANSLATION_TABLE = bytes(
    byte if re.fullmatch(NORMALIZED_WORD_PATTERN, chr(byte)) else ord(" ")
    for byte in bytes.maketrans(
        string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
    )
)


def _build_segment(segment: int, batch: pa.RecordBatch) -> pa.Table:
    """Build the delta-encoded posting lists and the document directory for a batch of documents."""
    words, word_counts = split_words(batch["text"], WORD_TRANSLATION_TABLE)
    encoded = words.dictionary_encode()
    postings = encoded.indices.to_numpy().astype(np.int64) << 32
    postings |= np.arange(len(postings))
    postings.sort()
    bounds = run_bounds(postings >> 32)
    positions = postings.astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    posting_lists = pa.table(
        {
            "term": encoded.dictionary,
            "gaps": pa.ListArray.from_arrays(bounds.astype(np.int32), gaps),
        }
    )
    directory = pa.table(
        {
            "doc": batch["doc"],
            "first": lengths_to_offsets(word_counts)[:-1],
            "n_words": word_counts,
        }
    )
    rows = pa.concat_tables([posting_lists, directory], promote_options="default")
    return rows.add_column(0, "segment", pa.repeat(segment, len(rows)))


class _Postings:
    """One segment's postings as sorted keys, with the term id in the high 32 bits and the position in the low 32."""

    def __init__(self, term_ids: np.ndarray, gaps: pa.ListArray, term_count: int):
        order = np.argsort(term_ids)
        gaps = gaps.take(order)
        counts = pc.list_value_length(gaps).to_numpy()
        prefix_sums = lengths_to_offsets(gaps.flatten().to_numpy())
        keys = prefix_sums[1:] + np.repeat(
            (term_ids[order].astype(np.int64) << 32)
            - prefix_sums[lengths_to_offsets(counts)[:-1]],
            counts,
        )
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.bounds = np.searchsorted(keys, np.arange(term_count + 1) << 32)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or an out-of-range value if there is none."""
        next_keys = self.keys.take(
            np.searchsorted(self.keys, (term_ids << 32) + positions), mode="clip"
        )
        return np.minimum(next_keys - (term_ids << 32), 2**32 - 2)


def _match_phrases(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``phrase, start, end`` arrays for matches of equal-length phrases, given as rows of term ids.

    Candidate starts come from the rarest term's positions minus its offset in the phrase. Candidates are pruned
    by checking, from rarest to most frequent, that each term occurs at its offset or up to ``slop`` positions
    later. The remaining candidates are then verified in phrase order.
    """
    frequencies = np.diff(postings.bounds)[phrases]
    rarity_order = np.argsort(frequencies, axis=1)
    min_frequencies = frequencies.min(axis=1)
    for chunk in slices_by_size(min_frequencies * (slop + 1), CANDIDATES_AT_ONCE):
        chunk_indices = np.arange(chunk.start, chunk.stop)
        rarest_terms = phrases[chunk_indices, rarity_order[chunk, 0]]
        phrase_idx = chunk_indices[parent_indices(min_frequencies[chunk])]
        max_starts = (
            postings.keys[
                concat_ranges(postings.bounds[rarest_terms], min_frequencies[chunk])
            ]
            & 2**32 - 1
        ) - rarity_order[phrase_idx, 0]
        starts = max_starts[:, None] - np.arange(slop + 1)
        phrase_idx, start = np.divmod(
            np.unique(((phrase_idx[:, None] << 32) + starts)[starts >= 0]), 2**32
        )
        for rank in range(phrases.shape[1]):
            offset = rarity_order[phrase_idx, rank]
            distance = postings.next_position(
                phrases[phrase_idx, offset], start + offset
            ) - (start + offset)
            within_slop = distance <= np.where(offset == 0, 0, slop)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        last_position = start
        for offset in range(1, phrases.shape[1]):
            last_position = postings.next_position(
                phrases[phrase_idx, offset], last_position + 1
            )
        within_slop = last_position - start < phrases.shape[1] + slop
        yield phrase_idx[within_slop], start[within_slop], last_position[
            within_slop
        ] + 1


def _search_segment(
    rows: pa.Table, terms: pa.Array, phrases_by_length: list[tuple], slop: int
) -> Iterator[pa.RecordBatch]:
    posting_lists = rows.filter(rows["term"].is_valid())
    directory = rows.filter(rows["term"].is_null())
    directory = directory.sort_by("first").combine_chunks().to_batches()[0]
    doc_offsets = directory["first"].to_numpy()
    doc_lengths = directory["n_words"].to_numpy()
    postings = _Postings(
        pc.index_in(posting_lists["term"], terms).to_numpy(),
        posting_lists["gaps"].combine_chunks(),
        len(terms),
    )
    for phrase_ids, phrases in phrases_by_length:
        for phrase_idx, start, end in _match_phrases(postings, phrases, slop):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            matches = {
                "doc": directory["doc"].take(doc_idx),
                "phrase": phrase_ids[phrase_idx],
                "start": start - doc_offsets[doc_idx],
                "end": end - doc_offsets[doc_idx],
                "skipped": end - start - phrases.shape[1],
            }
            yield pa.record_batch(matches).filter(
                matches["end"] <= doc_lengths[doc_idx]
            )


def write_phrase_blocks(phrases: DataFrame, block_size: int) -> list[Folder]:
    """Write phrases to scratch files of at most ``block_size`` rows each.

    The input is evaluated twice. Empty input still produces one file.
    """
    folder = scratch_folder(phrases.sparkSession)
    repartitioned = phrases.repartition(max(-(-phrases.count() // block_size), 1))
    repartitioned.write.option("maxRecordsPerFile", block_size).parquet(folder.path)
    return [folder / name for name in folder.names()]


def _read_phrase_block(uri: str) -> tuple[pa.Array, list[tuple]]:
    """Read a block and return its distinct terms and, for each phrase length, the phrase ids and term id matrix."""
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        block = pq.ParquetFile(file).read(["phrase", "words"], use_threads=False)
    phrase_ids = block["phrase"].to_numpy()
    words = block["words"].combine_chunks()
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    lengths = pc.list_value_length(words).to_numpy()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    return encoded.dictionary, [
        (
            phrase_ids[lengths == length],
            term_ids[starts[lengths == length, None] + np.arange(length)],
        )
        for length in np.unique(lengths[lengths > 0])
    ]


@dataclass(frozen=True)
class PhraseIndex:
    """Positional index of words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    rows: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, destination: str | None = None
    ) -> "PhraseIndex":
        """Index every word of every row without a shuffle, writing to a new ``destination`` folder or scratch space."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 24
            for segment, batch in enumerate(
                rebatch_by_text_size(batches, SEGMENT_BYTES), first_segment
            ):
                yield from _build_segment(segment, batch).to_batches()
            release_memory()

        spark = documents.sparkSession
        path = output_folder(spark, destination).path
        key_documents(documents).mapInArrow(
            index_partition, INDEX_SCHEMA
        ).write.parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc, n_words`` for every indexed row."""
        return self.rows.filter(F.col("n_words").isNotNull()).select("doc", "n_words")

    def search(self, phrases: Sequence[Sequence[str]], slop: int = 0) -> DataFrame:
        """Return ``doc, phrase, start, end, skipped`` for every position where a phrase match starts.

        A match contains the phrase's words in order, with at most ``slop`` other words between them. ``skipped``
        counts those words and is 0 for an exact match. ``phrase`` is the index into ``phrases``. Every task loads
        all of ``phrases``, so keep its size bounded. Positions are word offsets, and ``end`` is exclusive.
        """
        phrases_df = self.rows.sparkSession.createDataFrame(
            list(enumerate(map(list, phrases))), PHRASE_SCHEMA
        )
        (block,) = write_phrase_blocks(phrases_df, max(len(phrases), 1))
        return self.search_block(block, slop)

    def search_block(self, block: Folder, slop: int = 0) -> DataFrame:
        """Like ``search``, but take a ``phrase, words`` file from ``write_phrase_blocks``, read directly by each task."""
        if slop < 0:
            raise ValueError("The slop must not be negative.")
        uri = block.uri()

        def search_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _search_segment(
                pa.Table.from_batches(batches), *_read_phrase_block(uri), slop
            )
            release_memory()

        phrases = self.rows.sparkSession.read.schema(PHRASE_SCHEMA).parquet(block.path)
        terms = phrases.select(
            F.explode(F.col("words").cast("array<binary>")).alias("term")
        ).distinct()
        posting_lists = self.rows.join(F.broadcast(terms), "term", "left_semi")
        pruned_index = posting_lists.unionByName(
            self.rows.filter(F.col("n_words") > 0).drop("term", "gaps"),
            allowMissingColumns=True,
        )
        return (
            repartition_for_compute(pruned_index, "segment")
            .groupBy("segment")
            .applyInArrow(search_segment, MATCH_SCHEMA)
        )
