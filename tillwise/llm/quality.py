"""Rule-based text quality filtering, with failures stored as bitmasks.

Metrics are computed and rules are evaluated once per document. The results table (the ledger) stores the metrics
and a 64-bit mask of failed rules for each document. Policies and rule ablations are then evaluated from the
bitmasks without rescanning the text.
"""

import operator
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    blockwise_udf,
    flatten_bytes,
    parent_indices,
    split_words,
    translate_bytes,
)
from tillwise.llm.corpus import NON_WHITESPACE_PATTERN, text_or_empty
from tillwise.operators.frames import literal_table
from tillwise.session import apply_plan_settings
from tillwise.sources.scratch import output_folder

WHITE_SPACE = string.whitespace.encode()
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
LINE_PATTERNS = {"n_bullet_lines": r"^\s*(-|\*|•) ", "n_cut_lines": r"(\.\.\.|…)\s*$"}
METRICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *COUNTED_CHARACTERS,
    *LINE_PATTERNS,
)

# Failure condition for each rule. A rule's position determines its bit in stored ledgers, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "many_capitals": "100 * n_capitals > 40 * word_chars",
    "many_exclamations": "100 * n_exclamations > 25 * n_words",
    "many_digits": "100 * n_digits > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "small_vocabulary": "n_distinct_words * n_distinct_words < 4 * n_words",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_cut_lines": "100 * n_cut_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


def rule_mask(rules: Iterable[str]) -> int:
    rules = set(rules)
    if unknown := rules - RULES.keys():
        raise ValueError(f"Unknown quality rules: {', '.join(sorted(unknown))}.")
    return sum(RULE_BITS[name] for name in rules)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerance`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        warning_count = F.bit_count(failures.bitwiseAND(rule_mask(self.warnings)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerance
        )


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "many_capitals", "many_exclamations"),
    warnings=(
        "many_digits",
        "repeated_lines",
        "odd_word_length",
        "small_vocabulary",
        "only_bullets",
        "many_cut_lines",
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(left * (right.max(initial=0) + 1) + right)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        is_match = translate_bytes(
            data, bytes(byte in byte_set for byte in range(256))
        ).view(bool)
        return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))

    counts = {
        name: count_bytes(byte_set) for name, byte_set in COUNTED_CHARACTERS.items()
    }
    return counts | {
        "word_chars": np.diff(offsets) - count_bytes(WHITE_SPACE + CONTINUATION_BYTES)
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, counts = split_words(
        texts, bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
    )
    doc_idx = parent_indices(counts)
    word_ids = _factorize(words)
    doc_word_ids = _factorize_pairs(doc_idx, word_ids)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    trigram_ids = _factorize_pairs(
        doc_word_ids[starts],
        _factorize_pairs(word_ids[starts + 1], word_ids[starts + 2]),
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    for offset in range(3):
        in_repeated_trigram[repeated_starts + offset] = True
    return {
        "n_words": counts,
        "n_distinct_words": np.bincount(
            doc_idx[_is_first_occurrence(doc_word_ids)], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            doc_idx[in_repeated_trigram], minlength=len(texts)
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    doc_lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(doc_lines.flatten(), NON_WHITESPACE_PATTERN)
    lines = doc_lines.flatten().filter(has_word)
    doc_idx = pc.list_parent_indices(doc_lines).filter(has_word).to_numpy()
    doc_idx_by_metric = {
        "n_lines": doc_idx,
        "n_dup_lines": doc_idx[
            ~_is_first_occurrence(_factorize_pairs(doc_idx, _factorize(lines)))
        ],
    }
    for name, pattern in LINE_PATTERNS.items():
        doc_idx_by_metric[name] = doc_idx[
            pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        ]
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in doc_idx_by_metric.items()
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``METRICS`` for each UTF-8 text. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text, and
    ``n_dup_lines`` counts the lines that duplicate an earlier line.
    """
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return pa.StructArray.from_arrays([counts[name] for name in METRICS], METRICS)


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col``, the metrics and the ``failures`` bitmask.

    The ``inline`` generator prevents downstream filters from re-evaluating the UDF.
    """
    apply_plan_settings(documents.sparkSession)
    metrics_udf = blockwise_udf(
        measure, ", ".join(f"{name} bigint" for name in METRICS)
    )
    failure_bits = (
        F.when(F.expr(rule), RULE_BITS[name]).otherwise(0).cast("long")
        for name, rule in RULES.items()
    )
    metrics = documents.select(
        passthrough_col, F.inline(F.array(metrics_udf(text_or_empty().cast("binary"))))
    )
    return metrics.withColumn("failures", reduce(operator.add, failure_bits))


def build_ledger(documents: DataFrame, destination: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, the ``METRICS`` and the ``failures`` bitmask for each input row.

    The ledger is written as Parquet to a new ``destination`` folder or to scratch space. Null and empty texts
    have all-zero metrics and fail ``too_short``. Long texts are not truncated. A value equal to a threshold passes.
    Ids are passed through, so they may be null or duplicated; other columns are ignored. Empty input produces an
    empty ledger.
    """
    spark = documents.sparkSession
    path = output_folder(spark, destination).path
    ledger = _evaluate_rules(documents, F.col("doc_id").cast("long"))
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def failed_rule_names(failures: Column) -> Column:
    """Decode a failure bitmask into an array of rule names."""
    return F.array_compact(
        F.array(
            *(
                F.when(failures.bitwiseAND(bit) != 0, name)
                for name, bit in RULE_BITS.items()
            )
        )
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_low_quality(documents: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, including duplicates, with all columns unchanged.

    Uses the same failure bitmask as ``build_ledger``, but computes it inline on each row to avoid shuffling text.
    """
    return (
        _evaluate_rules(documents, F.struct("*").alias("row"))
        .filter(policy.keeps(F.col("failures")))
        .select("row.*")
    )


def _count_failure_patterns(ledger: DataFrame) -> DataFrame:
    """Count documents and words per combination of failed rules, always including a row for no failures."""
    zero_row = literal_table(
        ledger.sparkSession,
        [(0, 0, 0)],
        "failures bigint, documents bigint, words bigint",
    )
    return zero_row.union(
        ledger.groupBy("failures").agg(F.count("*"), F.sum("n_words"))
    )


def _total(col_name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def rule_ablations(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """For each rule, count the documents that fail it, fail only it, and would be recovered by disabling it.

    ``always_with`` lists the other rules failed by all documents that fail the rule, and ``ever_with`` lists
    those failed by at least one.
    """
    failures, bit = F.col("failures"), F.col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    other_failures = failures.bitwiseAND(F.bitwise_not(bit))
    is_recovered = ~policy.keeps(failures) & policy.keeps(other_failures)
    rules = (
        F.struct(F.lit(name).alias("rule"), F.lit(value).alias("bit"))
        for name, value in RULE_BITS.items()
    )
    return (
        _count_failure_patterns(ledger)
        .select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            _total("documents", fails_rule).alias("failing"),
            _total("documents", failures == bit).alias("failing_alone"),
            _total("documents", is_recovered).alias("documents_regained"),
            _total("words", is_recovered).alias("words_regained"),
            failed_rule_names(F.bit_and(F.when(fails_rule, other_failures))).alias(
                "always_with"
            ),
            failed_rule_names(F.bit_or(F.when(fails_rule, other_failures))).alias(
                "ever_with"
            ),
        )
    )


def compare_policies(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Count the documents kept, documents rejected and words kept for each policy version."""
    policy_results = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            policy.keeps(F.col("failures")).alias("kept"),
        )
        for policy in policies
    )
    return (
        _count_failure_patterns(ledger)
        .select("*", F.inline(F.array(*policy_results)))
        .groupBy("policy_version")
        .agg(
            _total("documents", F.col("kept")).alias("documents_kept"),
            _total("documents", ~F.col("kept")).alias("documents_rejected"),
            _total("words", F.col("kept")).alias("words_kept"),
        )
    )
