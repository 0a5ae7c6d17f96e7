"""Queries that run each operator on a stored corpus with default settings, returning one audit row per document.

``folder`` contains ``documents.parquet``, plus ``benchmark.parquet`` and ``labels.parquet`` for the queries that
need them. Large outputs are reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe, licenses, pii, quality, token_records, toxicity
from tillwise.llm.corpus import read_table
from tillwise.llm.decontamination import contamination_report
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.simhash import near_duplicate_components
from tillwise.llm.substring_dedup import dedup_substrings


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate component."""
    components = near_duplicate_components(_read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and prose policies."""
    return quality.apply_policy(
        quality.build_ledger(_read_documents(spark, folder))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        F.array_join(quality.failed_rule_names(F.col("failures")), ",").alias(
            "failed_rules"
        ),
        "policy_version",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's validated email, IP, card and phone matches, and list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return pii.find_personal_data(_read_documents(spark, folder)).documents.select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.round_trip(_read_documents(spark, folder)).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_record_round_trip(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Write the corpus as token records, then read back each record's offset, length and checksum."""
    output_path = token_records.write_token_records(
        _read_documents(spark, folder), destination
    )
    return token_records.read_token_records(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word overlap with the benchmark, matched items and contamination status."""
    return contamination_report(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        _array_size("near_items").alias("n_near_items"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the three base licenses, all detected licenses and the top score."""
    base_template_ids = [
        licenses.TEMPLATES.index(template) for template in licenses.BASE_TEMPLATES
    ]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return licenses.scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(licenses.license_labels(base_matches), ",").alias("base_labels"),
        F.array_join(licenses.license_labels(F.col("matches")), ",").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication, with counts of the removed runs and lines."""
    n_removed_lines = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return dedup_lines(_read_documents(spark, folder)).select(
        "doc_id",
        _array_size("removed").alias("n_removed_runs"),
        n_removed_lines.alias("n_removed_lines"),
        "text",
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes in duplicate substrings and a digest of the remaining bytes."""
    return dedup_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.5
) -> DataFrame:
    """Fit a classifier chain on the labelled documents, then return probabilities and a toxic flag for every document."""
    documents = _read_documents(spark, folder)
    chain = toxicity.fit_chain_from_keywords(
        documents, read_table(spark, folder, "labels")
    )
    score = F.col("probabilities")[toxicity.TOXIC]
    return chain.score(documents).select(
        "doc_id",
        (score > threshold).alias("toxic"),
        score.alias("toxicity"),
        *(
            F.col("probabilities")[name].alias(f"p_{name}")
            for name in toxicity.CATEGORY_KEYWORDS
        ),
    )
