import random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    normalized_words,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import phrase_index
from tillwise.llm.decontamination import (
    OverlapRule,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tillwise.llm.phrase_index import PhraseIndex


def benchmark(spark, items):
    return spark.createDataFrame(
        [(*item, "x") for item in items], "item_id bigint, text string, words string"
    )


def find_phrase_matches(words, phrase, slop):
    for start in range(len(words)):
        remaining = iter(range(start, min(start + len(phrase) + slop, len(words))))
        positions = [
            next((pos for pos in remaining if words[pos] == word), None)
            for word in phrase
        ]
        if positions and positions[0] == start and None not in positions:
            yield start, positions[-1] + 1, positions[-1] + 1 - start - len(phrase)


def brute_force_contamination(text, items):
    words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalized_words(item)
        size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_search_matches_full_scan(spark, tmp_path, monkeypatch, slop):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(slop)
    records = [
        (
            doc_id,
            " ".join(rng.choices(["a", "A,", "b", "c", "É"], k=rng.randint(0, 30))),
        )
        for doc_id in range(60)
    ]
    phrases = [
        rng.choices(["a", "a", "b", "c", "É", "absent"], k=rng.randint(0, 5))
        for _ in range(40)
    ]
    PhraseIndex.build(documents(spark, records), tmp_path / "index")
    matches_df = PhraseIndex.open(spark, str(tmp_path / "index")).search(phrases, slop)
    expected = [
        (doc_id, phrase_id, *match)
        for doc_id, text in records
        for phrase_id, phrase in enumerate(phrases)
        for match in find_phrase_matches(normalized_words(text), phrase, slop)
    ]
    assert_same_rows(
        rows(matches_df, "doc.doc_id", "phrase", "start", "end", "skipped"), expected
    )


QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Two Words"),
    (None, "unnamed item"),
    (3, None),
    (4, " ?! "),
]
FIRST_WINDOW = " ".join(QUESTION.split()[:13])
RECORDS = [
    *edge_case_rows(),
    (1, f"{generate_text(1, 247)} {FIRST_WINDOW}"),
    (2, f"{generate_text(2, 248)} {FIRST_WINDOW}"),
    (3, f"two, WORDS! {QUESTION} {QUESTION}"),
    (3, f"two, WORDS! {QUESTION} {QUESTION}"),
    (3, "clean"),
    (4, FIRST_WINDOW.replace(" ", " inserted ", 2)),
    (None, "an unnamed item"),
]


def test_blockwise_report_matches_brute_force_on_edge_cases(spark):
    report_df = contamination_report(
        documents(spark, RECORDS),
        benchmark(spark, BENCHMARK_ITEMS),
        OverlapRule(block_windows=20),
    )
    actual = rows(report_df, "doc_id", "n_words", "n_hit", "contaminated", "items")
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_contamination(text, BENCHMARK_ITEMS))
            for doc_id, text in RECORDS
        ],
    )
    assert rows(report_df.where("size(near_items) > 0"), "doc_id", "near_items") == [
        (4, ["10", "9"])
    ]


def test_ngram_shared_by_all_items_is_matched_once(spark):
    benchmark_df = benchmark(
        spark, [(item_id, f"{FIRST_WINDOW} answer{item_id}") for item_id in range(300)]
    )
    matches_df = find_benchmark_matches(
        PhraseIndex.build(documents(spark, [(1, f"before {FIRST_WINDOW}")])),
        benchmark_df,
    )
    assert rows(
        matches_df.selectExpr("start", "end", "size(array_distinct(item_ids))")
    ) == [(1, 14, 300)]


def test_groups_ngrams_across_blocks_without_collecting_to_driver(spark, monkeypatch):
    benchmark_df = benchmark(
        spark, [(item_id, f"{FIRST_WINDOW} answer{item_id}") for item_id in range(30)]
    )
    index = PhraseIndex.build(documents(spark, [(1, f"before {FIRST_WINDOW}")]))
    with monkeypatch.context() as patch:
        for action in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df),
                action,
                lambda *_: pytest.fail("The windows left the cluster."),
            )
        matches_df = find_benchmark_matches(
            index, benchmark_df, OverlapRule(block_windows=25)
        )
    assert rows(matches_df.selectExpr("start", "end", "size(item_ids)")) == [
        (1, 14, 30)
    ]


def test_drops_only_contaminated_rows(spark):
    clean_records = [
        record
        for record in RECORDS
        if not brute_force_contamination(record[1], BENCHMARK_ITEMS)[2]
    ]
    assert len(clean_records) == len(RECORDS) - 4
    clean_df = drop_contaminated(
        documents(spark, RECORDS), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(rows(clean_df), with_extra_columns(clean_records))


def test_empty_inputs_return_no_matches(spark):
    assert (
        rows(
            contamination_report(
                documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    report_df = contamination_report(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert rows(report_df) == [(1, 2, 0, False, [], [], [])]
