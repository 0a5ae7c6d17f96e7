"""CSV import and export for the base tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import or_zero
from tillwise.operators.frames import (
    row_sum,
    literal_table,
    table_row_counts,
    union_all,
)
from tillwise.reports.quality import dataset_profile
from tillwise.rules import SEED
from tillwise.session import apply_plan_settings, map_concurrently
from tillwise.sources.csv_files import (
    read_text_lines,
    assemble_records,
    write_csv_table,
)
from tillwise.sources.csv_records import parse_records
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import BASE_TABLES, CSV_LINES, TEXT
from tillwise.sources.scratch import materialize, output_folder
from tillwise.sources.shop import (
    RAW,
    Shop,
    Source,
    export_name,
    open_shop,
    source_folder,
)
from tillwise.sources.synthetic import (
    generate_customers,
    generate_order_items,
    generate_orders,
    generate_products,
)
from tillwise.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quality.rejected_records"
EXPORT_FOLDER = "csv_export"


def _union_rejected_records(parsed: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        records.filter(F.col("reason").isNotNull()).select(
            *CSV_LINES.names, "reason", "column_name"
        )
        for records in parsed
    )


def _profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null cell count and total characters in text columns."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        text_cols = [field.name for field in df.schema if field.dataType == TEXT]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            row_sum(F.count_if(F.col(column).isNull()) for column in df.columns).alias(
                "null_cells"
            ),
            row_sum(or_zero(F.sum(F.length(column))) for column in text_cols).alias(
                "text_chars"
            ),
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def _csv_paths(folder: Folder) -> dict[str, Folder]:
    return {name: folder / f"{name}.csv" for name in BASE_TABLES}


def _parse_dataset(spark: SparkSession, source: Source, dataset: str) -> DataFrame:
    """Parse and validate a dataset's records from the raw lines table, falling back to ``<dataset>.csv``."""
    if (
        isinstance(source, Shop)
        or (source_folder(spark, source) / export_name("csv_lines")).exists()
    ):
        return parse_records(open_shop(spark, source).csv_lines, dataset)
    folder = source_folder(spark, source)
    file = _csv_paths((folder / EXPORT_FOLDER).current_version() or folder)[dataset]
    if not file.exists():
        raise FileNotFoundError(
            f"The source holds no table of raw CSV lines, and lacks {file}."
        )
    apply_plan_settings(spark)
    records = assemble_records(
        read_text_lines(spark.read, file.path), BASE_TABLES[dataset]
    )
    return parse_records(records.withColumn("dataset", F.lit(dataset)), dataset)


def read_customers_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Read well-formed raw customer records into a typed table, preserving quotes, whitespace and Unicode."""
    parsed = _parse_dataset(spark, source, "customers")
    return parsed.filter(F.col("reason").isNull()).select(
        "line_id", *BASE_TABLES["customers"].names
    )


def csv_rejected_records(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Quarantine every raw record that cannot be loaded, with its rejection reason, so the export can be fixed."""
    parsed = map_concurrently(
        spark, partial(_parse_dataset, spark, source), BASE_TABLES
    )
    return Warehouse(spark, destination).materialize_table(
        _union_rejected_records(parsed), QUARANTINE_TABLE
    )


def load_csv_tables(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Load the four CSV datasets into typed tables, overwriting earlier versions, and reconcile row counts.

    Records that cannot be loaded go to a quarantine table with their file name. The job fails unless the
    loaded and quarantined row counts add up to the source record count. The destination can then be used as
    the source of other jobs.
    """
    warehouse = Warehouse(spark, destination)

    def parse_and_materialize(dataset: str) -> DataFrame:
        rejected_raw_line = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
        return materialize(
            _parse_dataset(spark, source, dataset).withColumn(
                "raw_line", rejected_raw_line
            )
        )

    parsed = dict(
        zip(BASE_TABLES, map_concurrently(spark, parse_and_materialize, BASE_TABLES))
    )
    outputs = {QUARANTINE_TABLE: _union_rejected_records(parsed.values())} | {
        f"{RAW}.{name}": df.filter(F.col("reason").isNull()).select(
            *BASE_TABLES[name].names
        )
        for name, df in parsed.items()
    }
    stored = warehouse.materialize_tables(outputs)
    count_queries = [
        table_row_counts(parsed),
        stored[QUARANTINE_TABLE].groupBy("dataset").count(),
        _profile_tables({name: stored[f"{RAW}.{name}"] for name in BASE_TABLES}).drop(
            "text_chars"
        ),
    ]
    source_counts, rejected_counts, loaded_counts = map_concurrently(
        spark, lambda df: df.collect(), count_queries
    )
    summary = []
    for name, loaded, null_cells in loaded_counts:
        expected = dict(source_counts)[name]
        rejected = dict(rejected_counts).get(name, 0)
        if loaded != expected - rejected:
            raise RuntimeError(
                f"{name}: {expected - rejected} records were accepted but {loaded} rows are stored."
            )
        summary.append((name, expected, loaded, rejected, null_cells))
    schema = "table_name string, records bigint, loaded_rows bigint, rejected_rows bigint, null_cells bigint"
    return literal_table(spark, summary, schema)


def export_csv_tables(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Export each base table losslessly to a ``<table>.csv`` folder, replacing the previous export.

    The four folders are read back, then published together as the current version of ``csv_export``.
    Returns the row count, empty field count and total text length of each exported table.
    """
    shop = open_shop(spark, source)
    with (output_folder(spark, destination) / EXPORT_FOLDER).new_version() as export:
        files = _csv_paths(export)
        written = map_concurrently(
            spark,
            lambda name: write_csv_table(shop.table(name), files[name].path),
            files,
        )
        profiles = _profile_tables(dict(zip(files, written))).collect()
    return literal_table(
        spark,
        profiles,
        "table_name string, row_count bigint, empty_fields bigint, text_chars bigint",
    )


def generate_sample_shop(
    spark: SparkSession,
    destination: str,
    *,
    customers: int = 1_000,
    products: int = 42,
    orders: int = 5_000,
    seed: int = SEED,
) -> DataFrame:
    """Write a synthetic shop dataset of the given size as CSV, ready to load, and return its profile."""
    if min(customers, products) < 1:
        raise ValueError("A shop needs at least one customer and one product.")
    tables = {
        "customers": generate_customers(spark, customers, seed),
        "products": generate_products(spark, products, seed),
        "orders": generate_orders(spark, customers, orders, seed),
    }
    shop = Shop.of(
        **tables,
        order_items=generate_order_items(tables["orders"], tables["products"], seed),
    )
    export_csv_tables(spark, shop, destination)
    return dataset_profile(spark, shop)
