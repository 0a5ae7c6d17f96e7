"""Clean loaded tables: normalize labels, deduplicate order items and enforce referential integrity."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import MONEY, total
from tillwise.operators.frames import row_sum, combine_single_rows, union_all
from tillwise.operators.joins import lookup_join
from tillwise.session import map_concurrently
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import RAW, Shop, Source, is_folder, open_shop, source_folder
from tillwise.sources.warehouse import Warehouse

LABEL_COLUMNS = {
    "customers": ("country", "segment"),
    "products": ("category",),
    "orders": ("status", "shipping_country"),
    "order_items": (),
}


def _trim_to_null(column: str) -> Column:
    return F.nullif(F.trim(column), F.lit(""))


def _normalize_labels(df: DataFrame, label_cols: tuple[str, ...]) -> DataFrame:
    """Normalize labels to their most frequent spelling and lowercase ``status``. Keep the input row in ``original``."""
    normalized = df.withColumn("original", F.struct("*"))
    for column in label_cols:
        normalized = normalized.withColumn(column, F.lower(_trim_to_null(column)))
    lowercased = normalized
    for column in (column for column in label_cols if column != "status"):
        counts = df.groupBy(_trim_to_null(column).alias("spelling")).count()
        most_frequent = F.min_by("spelling", F.struct(-F.col("count"), "spelling"))
        canonical = materialize(
            counts.groupBy(F.lower("spelling").alias(column)).agg(
                most_frequent.alias("usual")
            )
        )
        normalized = (
            lookup_join(normalized, canonical, column, "left", lowercased)
            .withColumn(column, F.col("usual"))
            .drop("usual")
        )
    return normalized


def _check_foreign_key(
    df: DataFrame, parent_df: DataFrame, key: str, may_be_null: bool
) -> DataFrame:
    """Set ``reason`` on rows whose ``key`` matches no clean row in ``parent_df``, keeping any existing reason."""
    parent_keys = parent_df.groupBy(key).agg(
        F.bool_or(F.isnull("reason")).alias("is_clean")
    )
    entity = key.removesuffix("_id")
    reason = (
        F.when(F.isnull(key), None if may_be_null else f"missing_{entity}")
        .when(F.isnull("is_clean"), f"unknown_{entity}")
        .when(~F.col("is_clean"), f"quarantined_{entity}")
    )
    return (
        lookup_join(df, parent_keys, key, "left")
        .withColumn("reason", F.coalesce("reason", reason))
        .drop("is_clean")
    )


def _clean_and_validate_tables(spark: SparkSession, shop: Shop) -> dict[str, DataFrame]:
    """Return each table's cleaned rows, with the ``original`` row and the quarantine ``reason``, if any."""

    def clean_table(name: str) -> DataFrame:
        df = (
            shop.table(name).dropDuplicates(["item_id"])
            if name == "order_items"
            else shop.table(name)
        )
        return materialize(
            _normalize_labels(df, LABEL_COLUMNS[name]).withColumn(
                "reason", F.lit(None).cast("string")
            )
        )

    tables = dict(zip(BASE_TABLES, map_concurrently(spark, clean_table, BASE_TABLES)))
    orders = materialize(
        _check_foreign_key(
            tables["orders"], tables["customers"], "customer_id", may_be_null=True
        )
    )
    items = _check_foreign_key(
        tables["order_items"], tables["products"], "product_id", may_be_null=False
    )
    return tables | {
        "orders": orders,
        "order_items": materialize(
            _check_foreign_key(items, orders, "order_id", False)
        ),
    }


def build_clean_tables(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the four base tables, so that ``destination`` can be the source of any report.

    Labels are trimmed and normalized to their most frequent spelling, and order items are deduplicated. Orders with
    unknown customers, and items without a known product or a clean order, go to ``quarantine.<table>`` with their
    original values and a reason. Returns row counts by outcome for each table.
    """
    shop = open_shop(spark, source)
    warehouse = Warehouse(spark, destination)
    if is_folder(source) and source_folder(spark, source).uri() == warehouse.root.uri():
        raise ValueError(
            "The clean tables need a destination of their own; they would replace the loaded ones."
        )
    validated = _clean_and_validate_tables(spark, shop)
    outputs = {}
    for name, df in validated.items():
        outputs[f"{RAW}.{name}"] = df.filter(F.isnull("reason")).select(
            *BASE_TABLES[name].names
        )
        outputs[f"quarantine.{name}"] = df.dropna(subset="reason").select(
            "original.*", "reason"
        )
    stored = warehouse.materialize_tables(outputs)

    def summarize_table(name: str) -> DataFrame:
        label_changes = (
            ~F.col(column).eqNullSafe(F.col(f"original.{column}"))
            for column in LABEL_COLUMNS[name]
        )
        is_repaired = F.isnull("reason") & reduce(
            operator.or_, label_changes, F.lit(False)
        )
        return combine_single_rows(
            shop.table(name).agg(F.count("*").alias("input_rows")),
            validated[name].agg(F.count_if(is_repaired).alias("repaired_rows")),
            stored[f"quarantine.{name}"].agg(F.count("*").alias("quarantined_rows")),
            stored[f"{RAW}.{name}"].agg(
                F.count("*").alias("clean_rows"),
                row_sum(
                    F.count_distinct(column) for column in LABEL_COLUMNS[name]
                ).alias("label_values"),
                (
                    total("subtotal")
                    if name == "order_items"
                    else F.lit(None).cast(MONEY)
                ).alias("clean_amount"),
            ),
        ).withColumn("table_name", F.lit(name))

    return union_all(map(summarize_table, BASE_TABLES)).select(
        "table_name",
        (F.col("input_rows") - F.col("quarantined_rows") - F.col("clean_rows")).alias(
            "repeated_rows"
        ),
        "quarantined_rows",
        "clean_rows",
        "repaired_rows",
        "label_values",
        "clean_amount",
    )
