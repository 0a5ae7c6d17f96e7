"""Shared helpers for document operators: document keys, word splitting and joining results back to the input.

- Null text is treated as an empty string.
- A document's key is its ``doc_id`` plus a hash of its text. Rows with different texts are therefore separate
  documents even if their ids are null or equal. Rows with the same key get identical results, one per row.
- Other columns are ignored, regardless of name. Operators that return documents pass them through.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import apply_plan_settings

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters. Apply ``ascii_lower`` first.
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DOC_TYPE = "struct<doc_id: bigint, digest: bigint>"


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the files under ``paths`` by name, size and modification time, without opening them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def text_or_empty(column: Column | str = "text") -> Column:
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"), F.lit("")
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
    )


def key_documents(documents: DataFrame) -> DataFrame:
    """Select the document key ``doc`` and the ``text``. Neither column is ever null."""
    apply_plan_settings(documents.sparkSession)
    return documents.select(_document_key().alias("doc"), text_or_empty().alias("text"))


def pack_rows(documents: DataFrame) -> DataFrame:
    """Select the ``doc`` key and nest the input in a ``row`` struct to avoid collisions with intermediate columns."""
    return documents.select(_document_key().alias("doc"), F.struct("*").alias("row"))


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Build the corpus sort key: ``doc_id`` with nulls last, then the text hash, then the ``tiebreakers`` columns."""
    return F.struct(F.col("doc.doc_id").isNull().alias("lacks_id"), "doc", *tiebreakers)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def index_array(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` spans per group. Each group must belong to a single text."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def collect_spans(spans: DataFrame) -> DataFrame:
    """Return ``doc, spans``, with each document's merged spans collected into a sorted array."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merge_spans(spans, ["doc"]).groupBy("doc").agg(sorted_spans.alias("spans"))
