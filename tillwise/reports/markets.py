"""Revenue by market: year-over-year growth, cross-border sales, and the drill-down cube."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import fraction, growth_percent, total, sum_or_zero
from tillwise.models.facts import category_orders, sales_by_profile, sold_orders
from tillwise.operators.joins import in_bounded_tasks
from tillwise.rules import AS_OF
from tillwise.sources.shop import Source, open_shop
from tillwise.sources.warehouse import Warehouse

CUBE_TABLE = "analytics.revenue_cube"


def market_growth(
    spark: SparkSession, source: Source, *, year: int = AS_OF.year
) -> DataFrame:
    """Compute year-over-year revenue growth per country for each quarter of ``year``.

    A country with sales in either year gets all four quarters. Growth is null unless prior-year revenue is positive.
    """
    shop = open_shop(spark, source)
    orders = sold_orders(shop).filter(
        F.col("order_date").between(date(year - 1, 1, 1), date(year, 12, 31))
    )
    quarterly_sales = sales_by_profile(
        shop,
        orders,
        "country",
        year=F.year("order_date"),
        quarter=F.quarter("order_date"),
    )

    def sum_revenue(target_year: int, quarter: int) -> Column:
        return sum_or_zero(
            F.when(
                (F.col("year") == target_year) & (F.col("quarter") == quarter),
                F.col("total_revenue"),
            )
        )

    comparisons = [
        F.struct(
            F.lit(quarter).alias("quarter"),
            sum_revenue(year, quarter).alias("revenue"),
            sum_revenue(year - 1, quarter).alias("prior_year_revenue"),
        )
        for quarter in (1, 2, 3, 4)
    ]
    revenue = F.col("revenue")
    prior = F.col("prior_year_revenue")
    return (
        quarterly_sales.groupBy("country")
        .agg(F.array(*comparisons).alias("quarters"))
        .select("country", F.inline("quarters"))
        .withColumn("yoy_growth_pct", F.when(prior > 0, growth_percent(revenue, prior)))
        .withColumn(
            "trend",
            F.when(revenue > prior, "Growing")
            .when(revenue < prior, "Declining")
            .otherwise("Flat"),
        )
    )


def _normalize_country(col_name: str) -> Column:
    return F.nullif(F.trim(F.lower(col_name)), F.lit(""))


def cross_border_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders and revenue by home and shipping country, ignoring case and leading or trailing spaces."""
    shop = open_shop(spark, source)
    sales = sales_by_profile(
        shop, sold_orders(shop), "country", shipped_to=F.col("shipping_country")
    )
    return (
        sales.groupBy(
            _normalize_country("country").alias("home_country"),
            _normalize_country("shipped_to").alias("shipping_country"),
        )
        .agg(
            F.sum("total_orders").alias("orders"),
            total("total_revenue").alias("revenue"),
        )
        .withColumn(
            "order_share",
            fraction(
                "orders", F.sum("orders").over(Window.partitionBy("home_country"))
            ),
        )
        .withColumn(
            "is_cross_border", F.col("home_country") != F.col("shipping_country")
        )
    )


def _with_rollup_rows(rows: DataFrame, dimension: str, flag: str) -> DataFrame:
    """Emit each row twice: unchanged with ``flag`` set to 0, and with a null ``dimension`` and ``flag`` set to 1.

    Unlike grouping sets, this preserves the partitioning, so the rollup needs no extra shuffle.
    """
    exploded = rows.withColumn(flag, F.explode(F.lit([0, 1])))
    return exploded.withColumn(dimension, F.when(F.col(flag) == 0, F.col(dimension)))


def revenue_cube(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Materialize a cube of revenue and exact order and customer counts by month, country, segment and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month 8, country 4, segment 2, category 1),
    which distinguishes rollup nulls from nulls in the data.

    To avoid distinct counts, each dimension is rolled up at the grain where it stops being single-valued:
    category per order, month per customer, and country and segment last, where the counts are additive.
    """
    shop = open_shop(spark, source)
    customer_keys = ["customer_id", "category", "all_categories"]
    per_order = (
        category_orders(shop)
        .filter(F.col("customer_id").isNotNull())
        .withColumn("month", month_start("order_date"))
        .transform(in_bounded_tasks, ["order_id"], shop.order_items)
        .transform(_with_rollup_rows, "category", "all_categories")
        .groupBy("order_id", *customer_keys, "month")
        .agg(total("revenue").alias("revenue"))
    )
    # To limit skew, pre-aggregate to one row per customer, month and category before repartitioning by customer.
    per_customer = (
        per_order.groupBy(*customer_keys, "month")
        .agg(total("revenue").alias("revenue"), F.count("*").alias("orders"))
        .transform(in_bounded_tasks, ["customer_id"], shop.order_items)
        .transform(_with_rollup_rows, "month", "all_months")
        .groupBy(*customer_keys, "month", "all_months")
        .agg(total("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    cell_keys = ["month", "all_months", "category", "all_categories"]
    per_profile = (
        per_customer.join(
            in_bounded_tasks(shop.customers, ["customer_id"], shop.order_items),
            "customer_id",
        )
        .groupBy(*cell_keys, "country", "segment")
        .agg(
            total("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count("*").alias("customers"),
        )
    )
    profile_groupings = (["country", "segment"], ["country"], ["segment"], [])
    cube = (
        per_profile.groupingSets(
            [cell_keys + keys for keys in profile_groupings],
            *cell_keys,
            "country",
            "segment"
        )
        .agg(
            F.grouping_id().alias("all_profiles"),
            total("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
        )
        .select(
            (
                8 * F.col("all_months")
                + 2 * F.col("all_profiles")
                + F.col("all_categories")
            )
            .cast("int")
            .alias("rolled_up"),
            month_label("month").alias("month"),
            "country",
            "segment",
            "category",
            "revenue",
            "orders",
            "customers",
        )
    )
    return Warehouse(spark, destination).materialize_table(cube, CUBE_TABLE)
