"""Deduplicate runs of lines across a corpus using winnowing fingerprints.

Consecutive lines are hashed as k-grams, and the minimum hash in each window of k-grams is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Two copies of a run that spans a full window select the same k-gram, so
joining on fingerprints finds every such run. Each shared fingerprint is then expanded to the windows that selected
it, and each window is compared with the earliest occurrence of the same lines. Adjacent or overlapping duplicates
are merged into maximal runs. Comparing only with the earliest occurrence avoids an all-pairs join on frequent runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    index_array,
    key_documents,
    pack_rows,
    corpus_sort_key,
    collect_spans,
    text_or_empty,
)
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.salting import with_group_aggregate, with_group_size
from tillwise.sources.scratch import materialize, materialize_result

WHITESPACE_CHARS = " \t\r\v\f"


@dataclass(frozen=True)
class WinnowingSettings:
    """Settings for line deduplication.

    Duplicate runs of at least ``min_lines`` lines are removed; ``gram_lines`` only controls fingerprint density.

    A line can be a whole paragraph or document, so by default every line is fingerprinted and deduplicated.
    A higher ``min_lines`` preserves shorter runs regardless of word count, which suits text such as source code.
    """

    min_lines: int = 1
    gram_lines: int = 1

    def __post_init__(self):
        if not 1 <= self.gram_lines <= self.min_lines:
            raise ValueError(
                "A gram needs at least one line, and at most as many as a run."
            )

    @property
    def window(self) -> int:
        return self.min_lines - self.gram_lines + 1


def compute_fingerprints(
    documents: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Return ``doc, fingerprint, lines`` for each k-gram selected by winnowing.

    ``lines`` holds the ``number, hash`` of each line in the windows that selected the k-gram.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(WHITESPACE_CHARS))).alias("hash"),
        )

    def hash_gram(start: Column) -> Column:
        return F.xxhash64(F.slice("lines", start + 1, settings.gram_lines)["hash"])

    def find_leftmost_minimum(start: Column) -> Column:
        window = F.slice("grams", start + 1, settings.window)
        return (start + F.array_position(window, F.array_min(window)) - 1).cast("int")

    def is_new_minimum(start: Column) -> Column:
        return ~F.get("minima", start).eqNullSafe(F.get("minima", start - 1))

    def build_fingerprint(index: Column) -> Column:
        start = F.col("changes")[index]
        end = F.col("changes")[index + 1]
        return F.struct(
            F.col("grams")[F.col("minima")[start]].alias("fingerprint"),
            F.slice("lines", start + 1, end - start + (settings.min_lines - 1)).alias(
                "lines"
            ),
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), hash_line),
        lambda line: line["hash"] != F.xxhash64(F.lit("")),
    )
    return (
        key_documents(documents)
        .select("doc", lines.alias("lines"))
        .withColumn(
            "grams",
            F.transform(
                index_array(F.size("lines") - (settings.gram_lines - 1)), hash_gram
            ),
        )
        .withColumn(
            "minima",
            F.transform(
                index_array(F.size("grams") - (settings.window - 1)),
                find_leftmost_minimum,
            ),
        )
        .withColumn(
            "changes", F.filter(index_array(F.size("minima") + 1), is_new_minimum)
        )
        .select(
            "doc",
            F.inline(
                F.transform(index_array(F.size("changes") - 1), build_fingerprint)
            ),
        )
    )


def _find_duplicate_runs(
    documents: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Return ``doc, spans`` with the maximal ranges of line numbers to remove."""
    fingerprints = materialize(compute_fingerprints(documents, settings))
    candidates = with_group_size(fingerprints, "fingerprint", ["doc"]).filter(
        F.col("group_size") > 1
    )

    def build_window(start: Column) -> Column:
        lines = F.slice("lines", start + 1, settings.min_lines)
        first_line = lines[0]["number"]
        last_line = lines[settings.min_lines - 1]["number"]
        return F.struct(
            lines["hash"].alias("hashes"),
            first_line.alias("start"),
            (last_line + 1).alias("end"),
        )

    window_array = F.transform(
        index_array(F.size("lines") - (settings.min_lines - 1)), build_window
    )
    windows = materialize(candidates.select("doc", F.inline(window_array)))
    with_earliest = with_group_aggregate(
        windows, "hashes", ["doc"], "earliest", F.min, corpus_sort_key("end")
    )
    is_duplicate = (F.col("doc") != F.col("earliest.doc")) | (
        F.col("start") >= F.col("earliest.end")
    )
    return collect_spans(
        with_earliest.filter(is_duplicate).select("doc", "start", "end")
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def exclude_spans(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Wrap the lines in a single-element array so the text is split once, not once per span.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), exclude_spans)[0], "\n"
    )


def _remove_duplicate_runs(
    documents: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Return each ``row`` with deduplicated text, plus the removed ``spans`` (null if there are none)."""
    duplicate_runs = materialize_result(
        documents.sparkSession, lambda: _find_duplicate_runs(documents, settings)
    )
    text, spans = F.col("row.text"), F.col("spans")
    deduped_text = F.when(spans.isNull(), text).otherwise(
        _remove_line_spans(text_or_empty(text), spans)
    )
    joined = pack_rows(documents).join(
        broadcast_if_small(duplicate_runs), "doc", "left"
    )
    return joined.select(
        F.col("row").withField("text", deduped_text).alias("row"), "spans"
    )


def dedup_lines(
    documents: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed`` line ranges for each input row.

    A line is removed if it belongs to ``min_lines`` consecutive lines that occur in full earlier in the corpus:
    in a document with a lower id, or earlier in the same document. By default, only the first occurrence of each
    line is kept. Comparison ignores leading and trailing whitespace. Blank lines are skipped when matching and
    removed only from inside such a ``min_lines`` window, so by default they are preserved. Ranges are zero-based
    and end-exclusive.

    Null and empty texts are unchanged, and long texts are not truncated. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and text do not precede one another, so they all keep the
    same lines. Other columns are ignored, and empty input returns no rows.
    """
    return _remove_duplicate_runs(documents, settings).select(
        "row.doc_id", "row.text", F.coalesce("spans", F.array()).alias("removed")
    )


def drop_repeated_lines(
    documents: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, keeping other columns and dropping rows that lose all their words."""
    should_keep = F.col("spans").isNull() | F.col("row.text").rlike(
        NON_WHITESPACE_PATTERN
    )
    return (
        _remove_duplicate_runs(documents, settings).filter(should_keep).select("row.*")
    )
