"""Streaming ingestion of order CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.frames import union_all
from tillwise.sources.batch_store import Table
from tillwise.sources.csv_files import read_text_lines, assemble_records
from tillwise.sources.csv_records import parse_lines
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source
from tillwise.streaming.runner import Intake, StreamJob

LOADED_ORDERS = Table(
    "orders",
    "order_id bigint, customer_id bigint, order_date date, status string, shipping_country string, file_name string",
)
QUARANTINE = Table(
    "quarantine",
    "line_id bigint, file_name string, raw_line string, reason string, column_name string",
)


def stream_csv_order_ingest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Ingest each arriving order CSV file exactly once into a typed table, quarantining invalid records.

    Returns the loaded and rejected row counts and the date range of the loaded orders for each file.
    """
    job = StreamJob(spark, source, destination, "ingested_orders", intake)
    store = job.store

    def ingest_records(lines: DataFrame) -> None:
        records = materialize(parse_lines(lines, BASE_TABLES["orders"]))
        store.write(LOADED_ORDERS, records.filter(F.col("reason").isNull()))
        store.write(QUARANTINE, records.filter(F.col("reason").isNotNull()))

    def ingest_files(lines: DataFrame) -> None:
        """Ingest a micro-batch of complete files. A missing header must not fail the stream."""
        ingest_records(
            assemble_records(lines, BASE_TABLES["orders"], require_header=False)
        )

    if intake.landing:
        job.run(
            read_text_lines(
                job.file_reader(intake.files_per_batch), f"{intake.landing}/orders_csv"
            ),
            ingest_files,
        )
    else:
        order_csv_lines = job.shop.csv_lines.filter(F.col("dataset") == "orders")
        job.run(
            job.read(
                "csv_lines", arrival=F.hash("file_name"), replayed=order_csv_lines
            ),
            ingest_records,
        )
    return (
        union_all([store.read(LOADED_ORDERS), store.read(QUARANTINE)])
        .groupBy("file_name")
        .agg(
            F.count("order_id").alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
