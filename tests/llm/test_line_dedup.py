import random

import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    read_stored_records,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm.line_dedup import (
    WinnowingSettings,
    dedup_lines,
    drop_repeated_lines,
    compute_fingerprints,
)
from tillwise.llm.queries import deduplicated_lines


def brute_force_line_dedup(records, min_lines=1):
    """Remove repeated runs of ``min_lines`` non-blank lines, keeping the first occurrence. Assumes unique ids."""
    first_seen, result = {}, []
    for doc_id, text in sorted(records):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r\v\f"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r\v\f")
        ]
        for start in range(len(non_blank) - min_lines + 1):
            line_numbers, run = zip(*non_blank[start : start + min_lines])
            if first_seen.setdefault(run, (doc_id, line_numbers[-1])) < (
                doc_id,
                line_numbers[0],
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
            )
        )
    return result


@pytest.mark.parametrize(
    "settings",
    [WinnowingSettings(3, 2), WinnowingSettings(6, 2), WinnowingSettings(1, 1)],
    ids=str,
)
def test_winnowing_finds_all_duplicate_runs(spark, settings):
    rng = random.Random(1)
    lines = ["a", " a\r", "b", "b", "c", "é", "", " "]
    records = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 40))))
        for doc_id in range(80)
    ]
    records.append((-1, "z\n" * 20))
    actual = rows(dedup_lines(documents(spark, records), settings), "doc_id", "text")
    assert_same_rows(actual, brute_force_line_dedup(records, settings.min_lines))


def test_corpus_line_dedup_matches_brute_force(spark, small_corpus):
    actual = rows(deduplicated_lines(spark, small_corpus), "doc_id", "text")
    assert_same_rows(actual, brute_force_line_dedup(read_stored_records(small_corpus)))


@pytest.mark.parametrize("words, line_words", [(60, 60), (60, 30), (4, 4)])
def test_removes_duplicate_passages_of_one_or_two_lines(spark, words, line_words):
    passage = generate_text("passage", words, line_words)
    records = [(1, passage), (2, passage), (3, f"above\n{passage}\nbelow")]
    actual = rows(dedup_lines(documents(spark, records)), "doc_id", "text")
    assert_same_rows(actual, [(1, passage), (2, ""), (3, "above\nbelow")])


def test_winnowing_selects_about_two_fingerprints_per_window(spark):
    n_fingerprints = compute_fingerprints(
        documents(spark, [(1, generate_text(1, 4_000, line_words=2))]),
        WinnowingSettings(10, 2),
    ).count()
    assert n_fingerprints == pytest.approx(2_000 * 2 / 10, rel=0.15)


def test_preserves_edge_case_rows_and_removes_later_duplicates(spark):
    run = generate_text("run", 30)
    body = generate_text("own", 20)
    duplicates = [
        (None, f"{body}\n{run}"),
        (2, f"{run}\n"),
        (3, f"{run}\n{body}"),
        (3, f"{run}\n{body}"),
    ]
    corpus_df = documents(spark, [*edge_case_rows(), (1, run), *duplicates])
    deduped_df = drop_repeated_lines(corpus_df, WinnowingSettings(3, 2))
    assert_same_rows(
        rows(deduped_df),
        with_extra_columns(
            [*edge_case_rows(), (1, run), (None, body), (3, body), (3, body)]
        ),
    )
    deduped_df = drop_repeated_lines(corpus_df)
    assert_same_rows(
        rows(deduped_df),
        with_extra_columns([*edge_case_rows(), (1, run), (3, body), (3, body)]),
    )


def test_run_shared_by_texts_with_same_id_is_kept_once(spark):
    run = generate_text("run", 30)
    actual = rows(
        dedup_lines(documents(spark, [(1, f"a\n{run}"), (1, f"b\n{run}")])), "removed"
    )
    assert_same_rows(actual, [([],), ([{"start": 1, "end": 4}],)])


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(documents(spark, []))) == []
