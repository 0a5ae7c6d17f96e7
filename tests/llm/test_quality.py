import re
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    split_on_whitespace,
    with_extra_columns,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import quality
from tillwise.llm.corpus import read_table
from tillwise.llm.queries import quality_verdicts

BASE_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)

# Synthetic texts designed to fail the quality rules.
LOW_QUALITY_RECORDS = [
    (1, generate_text(1, 49)),
    (2, "buy it now " * 30),
    (3, generate_text(3).replace(" ", " | ")),
    (4, generate_text(4).upper().replace(" ", "!! ")),
    (5, "- " + generate_text(5).replace("\n", "...\n- ")),
]
SINGLE_WARNING_RECORD = (6, generate_text(6).replace("\n", "...\n"))


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\t\r 😀", max_size=60), min_size=1, max_size=5))
def test_metrics_match_brute_force(texts):
    metrics = quality.measure(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()
    assert [tuple(row[name] for name in BASE_METRICS) for row in metrics] == list(
        map(brute_force, texts)
    )


def test_persisted_ledger_includes_every_edge_case_row(spark, tmp_path):
    quality.build_ledger(documents(spark, edge_case_rows()), tmp_path / "ledger")
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert_same_rows(
        rows(ledger_df, "doc_id", *BASE_METRICS),
        [(doc_id, *brute_force(text)) for doc_id, text in edge_case_rows()],
    )


def test_keeps_rows_at_threshold_and_drops_low_quality_rows(spark):
    half_repeated = (
        f"{generate_text(7, 25)} {generate_text(8, 50)} {generate_text(7, 25)}"
    )
    valid_records = [
        SINGLE_WARNING_RECORD,
        (7, half_repeated),
        (8, generate_text(8, 50)),
        (8, generate_text(8, 50)),
        (None, generate_text(9)),
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, [*LOW_QUALITY_RECORDS, *valid_records, (9, None)])
    )
    assert_same_rows(rows(filtered_df), with_extra_columns(valid_records))


def test_filter_computes_metrics_once_without_shuffle(spark, small_corpus, capsys):
    quality.drop_low_quality(read_table(spark, small_corpus, "documents")).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_ablation_matches_policy_with_rule_removed(spark):
    ledger_df = quality.build_ledger(
        documents(spark, [*LOW_QUALITY_RECORDS, SINGLE_WARNING_RECORD])
    )
    base_policy = quality.PROSE_POLICY

    def remove_rule(version, rule):
        return replace(
            base_policy,
            version=version,
            fatal={*base_policy.fatal} - {rule},
            warnings={*base_policy.warnings} - {rule},
        )

    policies = [
        *quality.POLICIES,
        *(remove_rule(version, rule) for version, rule in enumerate(quality.RULES, 10)),
    ]
    doc_counts = dict(
        rows(
            quality.compare_policies(ledger_df, policies),
            "policy_version",
            "documents_kept",
        )
    )
    ablations = {row.rule: row for row in quality.rule_ablations(ledger_df).collect()}
    assert (doc_counts[1], doc_counts[2]) == (4, 1)
    for version, rule in enumerate(quality.RULES, 10):
        assert ablations[rule].documents_regained == doc_counts[version] - doc_counts[2]
    assert ablations["many_capitals"].always_with == ["many_exclamations"]
    assert ablations["many_cut_lines"][1:] == (2, 1, 1, 88, [], ["only_bullets"])


def test_quality_verdicts_match_labels(spark, large_corpus):
    labeled_df = quality_verdicts(spark, large_corpus).join(
        read_table(spark, large_corpus, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(labeled_df.filter("n_words >= 50"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_ablations_list_every_rule_for_empty_ledger(spark):
    ledger_df = quality.build_ledger(documents(spark, []))
    assert rows(ledger_df) == [] and rows(
        quality.rule_ablations(ledger_df), "failing"
    ) == [(0,)] * len(quality.RULES)


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.rule_mask(["no_such_rule"])
