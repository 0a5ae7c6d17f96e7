"""Row-level change detection between two full loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.frames import combine_single_rows, union_all
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.shop import Source, open_shop
from tillwise.sources.warehouse import Warehouse

COMPARED_TABLES = ("customers", "orders", "order_items")
SUMMARY_TABLE = "changes.summary"
CHANGE_TYPES = ("added", "removed", "changed")


def diff_rows(old_df: DataFrame, new_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``row_id, change_type, changed_columns, old, new`` for each key (``columns[0]``) whose row differs.

    Each load is deduplicated by key first. If a key has conflicting rows, the maximum in struct order is kept.
    """
    old_df, new_df = (
        df.groupBy(F.col(columns[0]).alias("row_id")).agg(
            F.max(F.struct(*columns)).alias(side)
        )
        for side, df in (("old", old_df), ("new", new_df))
    )
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in columns
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, "row_id", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "row_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "old",
            "new",
        )
    )


def compare_loads(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    earlier: Source,
    tables: tuple[str, ...] = COMPARED_TABLES,
) -> DataFrame:
    """Return the rows added, removed or changed in ``source`` relative to the ``earlier`` load.

    Writes these rows with their old and new values to ``changes.<table>``, and per-table counts, including
    unchanged rows, to ``changes.summary``. Comparisons are null-safe, and strings are not normalized.
    """
    old = open_shop(spark, earlier)
    new = open_shop(spark, source)
    warehouse = Warehouse(spark, destination)
    changes = {
        name: diff_rows(old.table(name), new.table(name), BASE_TABLES[name].names)
        for name in tables
    }
    diff_tables = warehouse.materialize_tables(
        {f"changes.{name}": df for name, df in changes.items()}
    )

    def summarize_changes(name: str) -> DataFrame:
        counts = (
            F.count_if(F.col("change_type") == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        )
        key_count_df = new.table(name).agg(
            F.count_distinct(BASE_TABLES[name].names[0]).alias("ids")
        )
        unchanged = F.col("ids") - F.col("added") - F.col("changed")
        summary_df = combine_single_rows(
            diff_tables[f"changes.{name}"].agg(*counts), key_count_df
        )
        return summary_df.select(
            F.lit(name).alias("table_name"), *CHANGE_TYPES, unchanged.alias("unchanged")
        )

    warehouse.materialize_table(
        union_all(map(summarize_changes, tables)), SUMMARY_TABLE
    )
    return union_all(
        diff_tables[f"changes.{name}"]
        .select(F.lit(name).alias("table_name"), "*")
        .drop("old", "new")
        for name in tables
    )
