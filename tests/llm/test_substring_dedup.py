import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_records,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import substring_dedup
from tillwise.llm.queries import deduplicated_substrings
from tillwise.llm.substring_dedup import SubstringDedupSettings, dedup_substrings
from tillwise.llm.suffix_sorting import Suffixes, blind_trie_order, suffix_array

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 20]), max_size=12
).map(b"".join)


def brute_force_substring_dedup(records, length=200):
    """Return the expected ``doc_id, n_bytes, n_spans, kept`` rows by counting every window of ``length`` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), int)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = 1
        kept_bytes = np.frombuffer(text, np.uint8)[removed_mask == 0].tobytes()
        result.append(
            (
                doc_id,
                len(text),
                np.count_nonzero(np.diff(removed_mask, prepend=0) == 1),
                kept_bytes,
            )
        )
    return result


def run_dedup(spark, records, dedup_settings=SubstringDedupSettings()):
    result = rows(
        dedup_substrings(documents(spark, records), dedup_settings),
        "doc_id",
        "n_bytes",
        "removed",
        "kept",
    )
    return [
        (doc_id, size, len(spans), kept_bytes)
        for doc_id, size, spans, kept_bytes in result
    ]


@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=12))
def test_blind_trie_sorts_lexicographically(strings):
    assert [strings[index] for index in blind_trie_order(strings)] == sorted(strings)


@settings(deadline=None)
@given(
    REPETITIVE_BYTES.filter(lambda text: len(text) > 1),
    st.sampled_from([0, 7, 20, 1_000]),
)
def test_suffix_array_sorts_each_bucket_and_computes_lcp(text, shallow_depth):
    bounds = np.array([0, len(text) // 2, len(text)])
    suffixes = Suffixes(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        np.full(len(text), len(text)),
    )
    order, lcp = suffix_array(suffixes, bounds, shallow_depth)
    for first, end in pairwise(bounds):
        expected = sorted(text[start:] for start in range(first, end))
        assert [text[start:] for start in order[first:end]] == expected
        assert lcp[first:end].tolist() == [
            -1,
            *(len(os.path.commonprefix(pair)) for pair in pairwise(expected)),
        ]


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupSettings(16, 7, 10_000),
        SubstringDedupSettings(17, 7, 40),
        SubstringDedupSettings(1),
    ],
    ids=str,
)
def test_repetitive_texts_match_brute_force(spark, monkeypatch, repeats):
    monkeypatch.setattr(substring_dedup, "SCAN_BYTES", 100)
    rng = random.Random(repeats.min_length)
    records = [
        (doc_id, "".join(rng.choices("aabé", k=rng.randint(0, 120))))
        for doc_id in range(150)
    ]
    records += [(200, "x" * 16), (201, "y" * 18), (202, "pq" * 100 + "z"), (203, "w")]
    assert_same_rows(
        run_dedup(spark, records, repeats),
        brute_force_substring_dedup(records, repeats.min_length),
    )


def test_skewed_buckets_periodic_text_and_edge_cases_match_brute_force(spark):
    common = generate_text("common", 25)
    passage = generate_text("passage", 60).encode("ascii", "ignore").decode()
    records = [
        *edge_case_rows(),
        *(
            (
                i,
                f"{generate_text(i % 50, 12)} {common} {generate_text(i % 45 + 100, 12)}",
            )
            for i in range(60)
        ),
        *((100 + i, generate_text("copy")) for i in range(40)),
        (200, f"<{passage[:199]}>"),
        (201, f"[{passage[:199]}]"),
        (202, f"<{passage[-200:]}>"),
        (203, f"[{passage[-200:]}]"),
        (204, passage[-200:-100]),
        (205, f"start {'-' * 100_000} middle {'abcdefg' * 1_000} end"),
        (206, "=" * 200),
        (207, "(" + "abcdefg" * 29),
    ]
    assert_same_rows(
        run_dedup(spark, records, SubstringDedupSettings(part_size=16)),
        brute_force_substring_dedup(records),
    )


def test_finds_duplicates_across_parts_of_skewed_bucket(spark):
    prefix = generate_text("passage", 60).encode("ascii", "ignore").decode()[:197]
    records = [(doc_id, f"{prefix}{doc_id % 70:03d}") for doc_id in range(120)]
    assert_same_rows(
        run_dedup(spark, records, SubstringDedupSettings(part_size=16)),
        brute_force_substring_dedup(records),
    )


def test_corpus_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, n_spans, kept_bytes in brute_force_substring_dedup(
            read_stored_records(folder)
        )
    ]
    assert_same_rows(rows(deduplicated_substrings(spark, folder)), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []
