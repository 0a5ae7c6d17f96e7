"""Data quality reports: row counts, rule violations, and their impact on reported revenue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import or_zero, rounded_ratio, total, sum_or_zero
from tillwise.operators.frames import (
    combine_single_rows,
    literal_table,
    table_row_counts,
    union_all,
)
from tillwise.operators.joins import key_counts, lookup_join
from tillwise.rules import COMPLETED, FINAL_STATUSES
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.shop import Shop, Source, open_shop
from tillwise.sources.warehouse import Warehouse

FAILURES_TABLE = "quality.failed_rows"


def base_table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the four base tables."""
    shop = open_shop(spark, source)
    return table_row_counts({name: shop.table(name) for name in BASE_TABLES})


def dataset_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return a one-row summary across all statuses: row counts, revenue, average order value and date range."""
    shop = open_shop(spark, source)
    order_value = F.when(F.col("order_id").isNotNull(), F.col("value"))
    item_stats = (
        shop.order_items.groupBy("order_id")
        .agg(F.count("*").alias("rows"), sum_or_zero("subtotal").alias("value"))
        .agg(
            or_zero(F.sum("rows")).alias("item_rows"),
            sum_or_zero("value").alias("total_revenue"),
            rounded_ratio(F.sum(order_value), F.count(order_value)).alias(
                "avg_order_value"
            ),
        )
    )
    order_stats = shop.orders.agg(
        F.count("*").alias("order_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_stats = shop.customers.agg(F.count("*").alias("customer_rows"))
    product_stats = shop.products.agg(F.count("*").alias("product_rows"))
    return combine_single_rows(
        customer_stats, product_stats, order_stats, item_stats
    ).select(
        "customer_rows",
        "product_rows",
        "order_rows",
        *item_stats.columns,
        "first_order_date",
        "last_order_date"
    )


def _find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    return lookup_join(child_df, parent_df.select(join_key), join_key, "left_anti")


def _failing_rows(shop: Shop) -> dict[str, dict[str, DataFrame]]:
    """Return the failing rows by table and rule. ``copies``, where present, is the number of duplicates."""
    items = shop.order_items
    orders = shop.orders
    products = shop.products
    duplicate_counts = key_counts(items, "item_id").withColumn(
        "copies", F.col("count") - 1
    )
    return {
        "order_items": {
            "repeated_item": duplicate_counts.filter(F.col("copies") > 0),
            "unknown_order": _find_orphan_rows(items, orders, "order_id"),
            "unknown_product": _find_orphan_rows(items, products, "product_id"),
            "nonpositive_quantity": items.filter(F.col("quantity") <= 0),
            "subtotal_mismatch": items.filter(
                F.col("subtotal") != F.col("quantity") * F.col("unit_price")
            ),
        },
        "orders": {
            "unknown_customer": _find_orphan_rows(
                orders, shop.customers, "customer_id"
            ),
            "missing_date": orders.filter(F.col("order_date").isNull()),
            "unexpected_status": orders.filter(
                F.col("status").isNull() | ~F.col("status").isin(*FINAL_STATUSES)
            ),
            "no_items": orders.join(
                key_counts(items, "order_id").select("order_id"),
                "order_id",
                "left_anti",
            ),
        },
        "products": {
            "unusable_price": products.filter(
                F.col("price").isNull() | (F.col("price") <= 0)
            )
        },
    }


def data_quality_audit(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Count the rows that violate the uniqueness, referential integrity and business rules the reports rely on.

    The ID of each failing row is written to ``quality.failed_rows`` with the rule it violates.
    """
    shop = open_shop(spark, source)
    checks = [
        (table, rule, df)
        for table, rules in _failing_rows(shop).items()
        for rule, df in rules.items()
    ]
    failures = union_all(
        df.select(
            F.lit(rule).alias("rule_name"),
            F.lit(table).alias("table_name"),
            F.col(BASE_TABLES[table].names[0]).alias("row_id"),
            (F.col("copies") if "copies" in df.columns else F.lit(1)).alias(
                "failed_rows"
            ),
        )
        for table, rule, df in checks
    )
    stored_failures = Warehouse(spark, destination).materialize_table(
        failures, FAILURES_TABLE
    )
    failure_counts = stored_failures.groupBy("rule_name").agg(
        F.sum("failed_rows").alias("failed_rows")
    )
    row_counts = table_row_counts({table: shop.table(table) for table, _, _ in checks})
    return (
        literal_table(
            spark,
            [(table, rule) for table, rule, _ in checks],
            "table_name string, rule_name string",
        )
        .join(row_counts, "table_name")
        .join(failure_counts, "rule_name", "left")
        .select(
            "rule_name",
            F.col("row_count").alias("checked_rows"),
            or_zero("failed_rows").alias("failed_rows"),
        )
    )


def _sum_if(condition: Column, amount_col: str) -> Column:
    return sum_or_zero(F.when(condition, F.col(amount_col)))


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly revenue between the revenue mart and the reports.

    Mart revenue is report revenue plus the revenue of orders whose status differs only in case. The last
    three amounts are included in report revenue and may overlap: revenue excluded from customer-level
    reports, revenue excluded from product-level reports, and revenue added by duplicate line items.
    """
    shop = open_shop(spark, source)
    match_flag = F.lit(True).alias("known")
    is_unmatched = F.col("known").isNull()
    per_order = (
        shop.order_items.groupBy("item_id", "order_id", "product_id", "subtotal")
        .agg(total("subtotal").alias("revenue"))
        .transform(
            lookup_join,
            shop.products.select("product_id", match_flag),
            "product_id",
            "left",
            shop.order_items,
        )
        .groupBy("order_id")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            _sum_if(is_unmatched, "revenue").alias("no_product"),
            total(F.col("revenue") - F.col("subtotal")).alias("repeated"),
        )
    )
    is_exact_status = F.col("status") == COMPLETED
    return (
        shop.orders.filter(F.lower("status") == COMPLETED)
        .transform(
            lookup_join,
            shop.customers.select("customer_id", match_flag),
            "customer_id",
            "left",
        )
        .join(per_order, "order_id", "left")
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("mart_orders"),
            sum_or_zero("revenue").alias("mart_revenue"),
            F.count_if(is_exact_status & F.col("revenue").isNotNull()).alias(
                "report_orders"
            ),
            _sum_if(is_exact_status, "revenue").alias("report_revenue"),
            _sum_if(~is_exact_status, "revenue").alias("other_case_revenue"),
            _sum_if(is_exact_status & is_unmatched, "revenue").alias(
                "no_customer_revenue"
            ),
            _sum_if(is_exact_status, "no_product").alias("no_product_revenue"),
            _sum_if(is_exact_status, "repeated").alias("repeated_revenue"),
        )
        .withColumn("month", month_label("month"))
    )
