import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    read_stored_records,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import simhash
from tillwise.llm.queries import simhash_components


def fingerprint(text):
    words = split_on_whitespace((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def brute_force_near_duplicates(records):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in records]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = brute_force_components(
        distinct_fingerprints, brute_force_edges(distinct_fingerprints, 3)
    )
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def test_corpus_components_match_all_pairs_comparison(spark, small_corpus):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_near_duplicates(
            read_stored_records(small_corpus)
        )
    ]
    assert_same_rows(rows(simhash_components(spark, small_corpus)), expected)


def test_edge_case_rows_and_short_texts_match_brute_force(spark):
    records = [
        *edge_case_rows(),
        (1, "a b"),
        (2, "A\tB"),
        (3, "a b c d"),
        (4, generate_text(1, 900)),
        (5, generate_text(1, 900) + " more"),
    ]
    actual = rows(simhash.near_duplicate_components(documents(spark, records)))
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        brute_force_near_duplicates(records),
    )


@pytest.mark.parametrize(
    "distance, wanted_cell_size", [(3, 64), (3, 0.0001), (5, 64), (0, 64)]
)
def test_tiled_grids_preserve_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, distance, wanted_cell_size
):
    monkeypatch.setattr(simhash, "WANTED_CELL_SIZE", wanted_cell_size)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(700):
        base_fp = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        fingerprints.append(
            base_fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = rows(
        simhash.find_fingerprint_edges(
            fingerprints_df,
            simhash.SimHashSettings(max_distance=distance, tile_size=16),
        )
    )
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_embedded_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    pairs_df = spark.range(200).select(
        F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b")
    )
    hamming_distance = F.bit_count(
        simhash.embed_fingerprint(F.col("a")).bitwiseXOR(
            simhash.embed_fingerprint(F.col("b"))
        )
    )
    for a, b, actual in rows(pairs_df, "a", "b", hamming_distance):
        manhattan = sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )
        assert actual == manhattan <= ((a ^ b) % 2**64).bit_count()


def test_grid_count_increases_with_corpus_size():
    assert [
        len(simhash.grid_masks(n_points, 3)) for n_points in (10**3, 10**7, 2 * 10**10)
    ] == [4, 10, 56]


def test_keeps_exactly_one_complete_row_per_component(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    records = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (8, None),
        (7, " "),
        (None, other_text),
        (None, other_text),
    ]
    deduped_df = simhash.drop_near_duplicates(documents(spark, records))
    assert_same_rows(
        rows(deduped_df), with_extra_columns([(3, text), (7, " "), (None, other_text)])
    )


def test_empty_input_returns_no_components(spark):
    assert rows(simhash.near_duplicate_components(documents(spark, []))) == []
