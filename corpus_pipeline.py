"""Convert raw documents to token ids: quality filtering, line and near-duplicate removal, decontamination and BPE.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet`` and
``benchmark.parquet``. Every stage except the last preserves its input columns, regardless of their names.
Long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.corpus import files_digest, read_table, table_path
from tillwise.llm.decontamination import OverlapRule, drop_contaminated
from tillwise.llm.line_dedup import drop_repeated_lines
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose policy, including null and empty texts. Duplicates and null ids are kept."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents with only duplicate lines, and recompute ``n_chars``.

    Null and empty texts are kept. Null ids sort last, and rows with the same id and text keep the same lines.
    """
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the lowest id in each group of near duplicates, duplicate rows or blank texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), OverlapRule(slop=0)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` (little-endian 32-bit integers), the token count and digests for each row.

    ``decoded_sha256`` is the digest of the text decoded from the token ids. A null or empty text has no tokens.
    """
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]

# Tables that a stage reads in addition to its input documents.
EXTRA_STAGE_INPUTS = {"benchmark_decontamination": ["benchmark"]}
INPUT_MARKER = "_INPUT"


def _is_up_to_date(output: Folder | None, input_digest: str) -> bool:
    return (
        output is not None
        and (output / INPUT_MARKER).exists()
        and output.read_marker(INPUT_MARKER) == input_digest
    )


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the previous stage's Parquet output, and return the final output.

    If ``destination`` is set, outputs are persisted there and a rerun skips completed stages whose input files
    are unchanged. Changing the documents therefore reruns all stages; changing the benchmark reruns only the last two.
    """
    output_root = output_folder(spark, destination)
    path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        extra_paths = [
            table_path(sf_dir, table) for table in EXTRA_STAGE_INPUTS.get(name, [])
        ]
        input_digest = (
            "" if destination is None else files_digest(spark, [path, *extra_paths])
        )
        if not _is_up_to_date(
            output := (output_root / name).current_version(), input_digest
        ):
            with (output_root / name).new_version() as output:
                stage(spark, spark.read.parquet(path), sf_dir).write.parquet(
                    output.path
                )
                output.write_marker(INPUT_MARKER, input_digest)
        path = output.path
    return spark.read.parquet(path)
