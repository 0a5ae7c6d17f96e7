"""Near-duplicate detection with SimHash fingerprints and a grid range join.

A fingerprint is split into 32 two-bit segments and embedded as the vector of their bit counts. Flipping one bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance. Points in range differ on at most ``max_distance`` axes. The axes are assigned to groups round-robin, with
one grid of unit cells for each way to exclude ``max_distance`` groups, so two points in range share a cell in at
least one grid. Within a cell, candidate pairs in Manhattan range are verified by their exact Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import release_memory, rebatch_by_key
from tillwise.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    key_documents,
    pack_rows,
    corpus_sort_key,
    words,
)
from tillwise.operators.frames import repartition_for_compute
from tillwise.operators.graphs import connected_components
from tillwise.operators.groups import top_per_group
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.salting import (
    salted_join,
    with_group_aggregate,
    with_group_size,
)
from tillwise.sources.scratch import materialize, materialize_result

AXES = 32
LOW_BIT_OF_EACH_SEGMENT = 0x5555_5555_5555_5555
# Probability that two unrelated fingerprints have the same bit count in a given segment.
AXIS_AGREEMENT = 3 / 8
WANTED_CELL_SIZE = 64
MAX_GRIDS = 256


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Fingerprints use shingles of ``shingle_words`` words and match at a Hamming distance of at most ``max_distance``.
    Cells with more than ``tile_size`` points are split into tiles and compared pairwise, without affecting the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.tile_size < 1
            or not 0 <= self.max_distance < AXES
        ):
            raise ValueError(
                f"Shingles and tiles must not be empty, and the distance must lie below {AXES}."
            )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's SimHash and return ``doc, fingerprint, rows``.

    Each sum counts the votes for two hash bits at once, one in each 32-bit half of a long.
    """
    shingle_count = F.greatest(
        F.size("words") - (shingle_words - 1), F.least(F.size("words"), F.lit(1))
    )
    word_columns = [f"word_{i}" for i in range(shingle_words)]
    shifted_words = (
        F.slice("words", i + 1, shingle_count).alias(name)
        for i, name in enumerate(word_columns)
    )
    hashes = (
        key_documents(documents)
        .select(
            "doc", words(ascii_lower("text"), NON_WHITESPACE_PATTERN).alias("words")
        )
        .select(
            "doc",
            F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("place", "shingle"),
        )
        .withColumn(
            "hash",
            F.xxhash64(F.concat_ws(" ", *(f"shingle.{name}" for name in word_columns))),
        )
    )
    votes = hashes.groupBy("doc").agg(
        F.count("place").alias("shingles"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
        *(
            F.expr(f"sum((hash >>> {bit}) & {2**32 + 1}L) AS votes_{bit}")
            for bit in range(32)
        ),
    )
    majority_bits_sql = " | ".join(
        f"(bigint(2 * ((votes_{bit % 32} >>> {bit // 32 * 32}) & {2**32 - 1}L) > shingles) << {bit})"
        for bit in range(64)
    )
    return votes.select(
        "doc",
        F.expr(f"if(shingles = 0, 0L, {majority_bits_sql}) AS fingerprint"),
        "rows",
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its bit count, encoded in unary as 00, 01 or 11.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    low = fingerprint.bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(LOW_BIT_OF_EACH_SEGMENT)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs use more and finer grids to keep cells small."""
    num_groups = max_distance + 1
    while (
        num_points * AXIS_AGREEMENT ** (AXES * (1 - max_distance / num_groups))
        > WANTED_CELL_SIZE
        and num_groups < AXES
        and comb(num_groups + 1, max_distance) <= MAX_GRIDS
    ):
        num_groups += 1
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(AXES)
            if axis % num_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(num_groups), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each ``left``, ``right`` pair and return every node's root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _range_join(points: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges between fingerprints in the same block that are within ``max_distance`` bits.

    Blocks must be complete and sorted by ``weight``, the sum of a point's coordinates. Each point is compared with
    its successors until the weight difference alone exceeds the distance. Only a spanning forest of the verified
    pairs is returned, so even a dense cell produces fewer edges than points.
    """
    block = points["block"].to_numpy()
    weight = points["weight"].to_numpy()
    embeddings, bits = (
        points[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    distinct, node_ids = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(distinct))
    left = right = np.arange(len(points))
    while len(left):
        left = left[right + 1 < len(points)]
        right = right[right + 1 < len(points)] + 1
        in_sweep = (block[left] == block[right]) & (
            weight[right] - weight[left] <= max_distance
        )
        left, right = left[in_sweep], right[in_sweep]
        candidates = np.flatnonzero(
            np.bitwise_count(embeddings[left] ^ embeddings[right]) <= max_distance
        )
        verified = candidates[
            np.bitwise_count(bits[left[candidates]] ^ bits[right[candidates]])
            <= max_distance
        ]
        roots = _union_roots(roots, node_ids[left[verified]], node_ids[right[verified]])
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"first": distinct[roots[has_parent]], "second": distinct[has_parent]}
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``first, second`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in grid_masks(fingerprints.count(), settings.max_distance)
        )
    )
    cells = (
        fingerprints.select("fingerprint", F.posexplode(masks).alias("grid", "axes"))
        .withColumn(
            "cell",
            F.xxhash64(
                "grid",
                embed_fingerprint(F.col("fingerprint")).bitwiseAND(F.col("axes")),
            ),
        )
        .select("fingerprint", "cell")
    )
    num_tiles = F.ceil(F.col("group_size") / settings.tile_size)
    tile_id = F.pmod(F.hash("fingerprint"), num_tiles)
    points = (
        with_group_size(cells, "cell", ["fingerprint"])
        .filter(F.col("group_size") > 1)
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            F.xxhash64(
                "cell",
                F.least(tile_id, "other_tile"),
                F.greatest(tile_id, "other_tile"),
            ).alias("block"),
            F.bit_count("fingerprint").alias("weight"),
            embed_fingerprint(F.col("fingerprint")).alias("point"),
            "fingerprint",
        )
    )
    max_distance = settings.max_distance

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            yield _range_join(batch, max_distance)
        release_memory()

    sorted_points = repartition_for_compute(points, "block").sortWithinPartitions(
        "block", "weight"
    )
    return sorted_points.mapInArrow(find_edges, "first bigint, second bigint")


def _find_component_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``fingerprint, leader``, mapping each distinct fingerprint to the first document in its component."""

    def compute() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.min(corpus_sort_key()).alias("first")
            )
        )
        components = connected_components(
            materialize(find_fingerprint_edges(distinct, settings))
        )
        labelled = materialize(
            distinct.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
        )
        isolated = labelled.filter(F.isnull("component"))
        connected = labelled.dropna(subset="component")
        with_leader = with_group_aggregate(
            connected, "component", ["fingerprint"], "leader", F.min, "first"
        )
        leaders = with_leader.select("fingerprint", "leader.doc").union(
            isolated.select("fingerprint", "first.doc")
        )
        return leaders.toDF("fingerprint", "leader")

    return materialize_result(fingerprints.sparkSession, compute)


def near_duplicate_components(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row, including duplicate rows: ``doc_id``, ``fingerprint`` (a long) and
    ``component_id``, the smallest id in the component. ``component_id`` is null only if every id in the component
    is null. Empty input returns no rows, and other columns are ignored.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A fingerprint bit is set if it is
    set in more than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than a shingle counts as
    one shingle. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    """
    fingerprints = materialize(_compute_fingerprints(documents, settings.shingle_words))
    return (
        salted_join(
            fingerprints,
            _find_component_representatives(fingerprints, settings),
            "fingerprint",
            ["doc"],
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
        )
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component of ``near_duplicate_components``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the text hash and then by the
    other columns, so identical rows are deduplicated too. All null and blank texts belong to one component.
    """
    fingerprints = materialize(_compute_fingerprints(documents, settings.shingle_words))
    is_leader = F.col("doc") == F.col("leader")
    joined = salted_join(
        fingerprints,
        _find_component_representatives(fingerprints, settings),
        "fingerprint",
        ["doc"],
    )
    duplicates = materialize(
        joined.filter(~is_leader | (F.col("rows") > 1)).select(
            "doc", is_leader.alias("stays_once")
        )
    )
    unique_rows = pack_rows(documents).join(
        broadcast_if_small(duplicates), "doc", "left_anti"
    )
    if (duplicated_leaders := duplicates.filter("stays_once")).isEmpty():
        return unique_rows.select("row.*")
    leader_rows = pack_rows(documents).join(
        broadcast_if_small(duplicated_leaders), "doc", "left_semi"
    )
    deduplicated = top_per_group(
        leader_rows,
        ["doc"],
        [F.col("row").dropFields("text").cast("string")],
        1,
        "copy",
    )
    return unique_rows.union(deduplicated.drop("copy")).select("row.*")
