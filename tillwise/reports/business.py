"""The ten business reports.

All reports aggregate the line items of orders whose status exactly matches ``status``, including duplicates.
Strings are grouped without normalization, and nulls form their own group. Sums and averages ignore nulls.
Descending sorts put null amounts first, so that missing data is visible at the top of a report.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since, has_churned, month_label, month_start
from tillwise.functions.money import to_money, percent, rounded_ratio, total
from tillwise.models.facts import (
    buyers,
    category_orders,
    count_distinct_ids,
    customer_totals,
    join_lines,
    join_totals,
    order_headers,
    sales_by_profile,
    sold_orders,
)
from tillwise.models.mart import with_growth
from tillwise.rules import AS_OF, CHURN_DAYS, COMPLETED
from tillwise.sources.shop import Source, open_shop


def sales_overview(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return a single row with total revenue, order count, distinct buyers and average line item value."""
    shop = open_shop(spark, source)
    return sold_orders(shop, status).agg(
        total("revenue").alias("total_revenue"),
        count_distinct_ids(shop, "order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        rounded_ratio(total("revenue"), F.sum("priced_lines")).alias("avg_item_value"),
    )


def sales_by_category(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return order count, units sold, revenue, average list price and revenue share per product category.

    An order is counted in every category it contains. ``avg_price`` averages line items, unweighted by quantity.
    """
    shop = open_shop(spark, source)
    return (
        category_orders(shop, status)
        .groupBy("category")
        .agg(
            count_distinct_ids(shop, "order_id").alias("total_orders"),
            F.sum("units_sold").alias("units_sold"),
            total("revenue").alias("revenue"),
            rounded_ratio(total("list_prices"), F.sum("listed_lines")).alias(
                "avg_price"
            ),
        )
        .withColumn(
            "revenue_pct",
            percent("revenue", F.sum("revenue").over(Window.partitionBy())),
        )
        .orderBy(F.desc_nulls_first("revenue"), "category")
    )


def monthly_sales_trend(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return revenue and order count per month, with growth over the previous month that had sales."""
    shop = open_shop(spark, source)
    monthly_sales = (
        sold_orders(shop, status)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            total("revenue").alias("revenue"),
            count_distinct_ids(shop, "order_id").alias("orders"),
        )
    )
    return with_growth(monthly_sales.withColumn("month", month_label("month")))


def top_customers(
    spark: SparkSession, source: Source, *, status: str = COMPLETED, count: int = 10
) -> DataFrame:
    """Return the top customers by spend with their order statistics, breaking ties by ascending customer ID."""
    shop = open_shop(spark, source)
    profile_columns = ("name", "segment", "country")
    return (
        buyers(shop, sold_orders(shop, status), profile_columns)
        .orderBy(F.desc_nulls_first("total_spent"), "customer_id")
        .limit(count)
        .select(
            "customer_id",
            *profile_columns,
            "total_orders",
            "total_spent",
            "avg_order_value",
            F.col("first_order_date").alias("first_order"),
            F.col("last_order_date").alias("last_order"),
        )
    )


def product_profitability(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return margin and total profit for each product with sales, based on its current list price."""
    shop = open_shop(spark, source)
    line_items = join_lines(
        shop, order_headers(shop, status), shop.order_items, "order_id", ["quantity"]
    )
    units_by_product = line_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold")
    )
    sold_products = join_totals(
        shop,
        shop.products.drop("stock"),
        units_by_product,
        "product_id",
        ["units_sold"],
    )
    unit_profit = F.col("price") - F.col("cost")
    return sold_products.select(
        "product_id",
        "name",
        "category",
        F.col("price").alias("selling_price"),
        "cost",
        to_money(unit_profit).alias("gross_profit"),
        percent(unit_profit, "price").alias("margin_pct"),
        "units_sold",
        to_money(F.col("units_sold") * unit_profit).alias("total_profit"),
    ).orderBy(F.desc_nulls_first("total_profit"), "product_id")


def customer_churn_status(
    spark: SparkSession,
    source: Source,
    *,
    status: str = COMPLETED,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Label each buyer ``Churned`` or ``Active`` by days since their last order, longest inactive first."""
    shop = open_shop(spark, source)
    profile_columns = ("name", "segment", "country")
    is_churned = has_churned("last_order_date", as_of, churn_days)
    return (
        buyers(shop, sold_orders(shop, status), profile_columns)
        .select(
            "customer_id",
            *profile_columns,
            "last_order_date",
            "total_orders",
            "total_spent",
            days_since("last_order_date", as_of).alias("days_since_order"),
            F.when(is_churned, "Churned").otherwise("Active").alias("churn_status"),
        )
        .orderBy(F.desc_nulls_first("days_since_order"), "customer_id")
    )


def repeat_vs_one_time(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return the count and average spend of repeat and one-time customers. All guests count as one customer."""
    shop = open_shop(spark, source)
    customer_type = F.when(F.col("total_orders") > 1, "Repeat").otherwise("One-Time")
    return (
        customer_totals(shop, sold_orders(shop, status))
        .groupBy(customer_type.alias("customer_type"))
        .agg(
            F.count("*").alias("customer_count"),
            rounded_ratio(total("total_spent"), F.count("total_spent")).alias(
                "avg_spending"
            ),
        )
        .orderBy("customer_type")
    )


def sales_by_country(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return order count and revenue by the customer's home country, regardless of shipping destination."""
    shop = open_shop(spark, source)
    return (
        sales_by_profile(shop, sold_orders(shop, status), "country")
        .select("country", "total_orders", "total_revenue")
        .orderBy(F.desc_nulls_first("total_revenue"), "country")
    )


def segment_performance(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return buyer and order counts, revenue, average line item value and revenue per buyer by customer segment."""
    shop = open_shop(spark, source)
    return (
        sales_by_profile(shop, sold_orders(shop, status), "segment")
        .withColumn("revenue_per_customer", rounded_ratio("total_revenue", "customers"))
        .orderBy(F.desc_nulls_first("total_revenue"), "segment")
    )


def quarterly_segment_sales(
    spark: SparkSession, source: Source, *, status: str = COMPLETED
) -> DataFrame:
    """Return order count, revenue and average line item value per calendar quarter and customer segment."""
    shop = open_shop(spark, source)
    periods = {"year": F.year("order_date"), "quarter": F.quarter("order_date")}
    return (
        sales_by_profile(shop, sold_orders(shop, status), "segment", **periods)
        .withColumnsRenamed({"total_orders": "orders", "total_revenue": "revenue"})
        .drop("customers")
        .orderBy(
            F.asc_nulls_last("year"),
            "quarter",
            F.desc_nulls_first("revenue"),
            "segment",
        )
    )
