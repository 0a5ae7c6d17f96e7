"""Detect and remove training documents that contain benchmark passages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    NORMALIZED_WORD_PATTERN,
    ascii_lower,
    index_array,
    merge_spans,
    pack_rows,
    text_or_empty,
    words,
)
from tillwise.llm.phrase_index import PhraseIndex, write_phrase_blocks
from tillwise.operators.frames import union_all
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated if exact matches of benchmark windows cover at least ``min_percent`` of its words.

    A window is ``window_words`` consecutive words of a benchmark item; a shorter item is a single window. Near
    matches with up to ``slop`` inserted words are reported but do not count towards the threshold. ``block_windows``
    limits how many windows are broadcast and searched at a time; a larger benchmark takes several passes over the
    index.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 2
    block_windows: int = 200_000

    def __post_init__(self):
        if self.window_words < 1 or self.block_windows < 1:
            raise ValueError("Windows and blocks of windows must not be empty.")


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per distinct window: its ``words``, the ``item_ids`` containing it and a unique ``phrase`` id."""
    num_windows = F.greatest(
        F.size("words") - (rule.window_words - 1), F.least(F.size("words"), F.lit(1))
    )
    ngrams = F.transform(
        index_array(num_windows),
        lambda start: F.slice("words", start + 1, rule.window_words),
    )
    items = benchmark.select(
        "item_id",
        words(ascii_lower(text_or_empty()), NORMALIZED_WORD_PATTERN).alias("words"),
    )
    windows = items.select(
        F.col("item_id").cast("string"),
        F.explode(F.array_distinct(ngrams)).alias("words"),
    )
    # Wrap ids in a struct so that collect_set keeps nulls.
    distinct_windows = windows.groupBy("words").agg(
        F.collect_set(F.struct("item_id"))["item_id"].alias("item_ids")
    )
    return materialize(
        distinct_windows.withColumn("phrase", F.monotonically_increasing_id())
    )


def find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc, start, end, skipped, item_ids`` for every window match; ``skipped`` is 0 for exact matches.

    A window shared by many items, such as a task instruction, is searched and reported only once.
    """
    block_matches = []
    for block in write_phrase_blocks(
        _build_benchmark_windows(benchmark, rule), rule.block_windows
    ):
        items = benchmark.sparkSession.read.schema(
            "phrase bigint, item_ids array<string>"
        ).parquet(block.path)
        matches = index.search_block(block, rule.slop).join(
            broadcast_if_small(items), "phrase"
        )
        block_matches.append(materialize(matches.drop("phrase")))
    return union_all(block_matches)


def _compute_overlaps(
    index: PhraseIndex, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    matches = find_benchmark_matches(index, benchmark, rule)
    is_exact = F.col("skipped") == 0
    exact_spans = merge_spans(matches.filter(is_exact), ["doc"])
    coverage = exact_spans.groupBy("doc").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    exact_item_ids = F.collect_set(F.when(is_exact, F.col("item_id")))
    item_matches = matches.withColumn("item_id", F.explode("item_ids"))
    items_per_doc = item_matches.groupBy("doc").agg(
        F.sort_array(exact_item_ids).alias("items"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_item_ids)).alias(
            "near_items"
        ),
    )
    num_matched = F.coalesce("n_hit", F.lit(0))
    return (
        index.documents()
        .join(items_per_doc.join(coverage, "doc", "left"), "doc", "left")
        .select(
            "doc",
            "n_words",
            num_matched.alias("n_hit"),
            (
                (num_matched > 0)
                & (100 * num_matched >= rule.min_percent * F.col("n_words"))
            ).alias("contaminated"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "items", "near_items")
            ),
        )
    )


def contamination_report(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """Check documents, or a stored index of them, for overlap with a benchmark of ``item_id, text`` rows.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches),
    ``contaminated``, the matched word ``spans``, the ``items`` matched exactly and the ``near_items`` matched only
    with insertions.

    Documents with null or empty text have no words and are clean; items with such text have no windows. Long texts
    are indexed in full. The threshold is inclusive. Duplicate rows are preserved, and duplicate item ids are listed
    once. An item with a null id counts towards contamination but is not listed. Other columns are ignored. An empty
    corpus returns no rows, and an empty benchmark marks every document as clean.
    """

    def build_report() -> DataFrame:
        index = corpus if isinstance(corpus, PhraseIndex) else PhraseIndex.build(corpus)
        return (
            _compute_overlaps(index, benchmark, rule)
            .select("doc.doc_id", "*")
            .drop("doc")
        )

    return materialize_result(benchmark.sparkSession, build_report)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows that ``contamination_report`` marks as clean, preserving duplicates and all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            _compute_overlaps(PhraseIndex.build(documents), benchmark, rule)
            .filter("contaminated")
            .select("doc")
        )

    contaminated_keys = materialize_result(
        documents.sparkSession, find_contaminated_keys
    )
    return (
        pack_rows(documents)
        .join(broadcast_if_small(contaminated_keys), "doc", "left_anti")
        .select("row.*")
    )
