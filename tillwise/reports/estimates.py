"""Fast approximate aggregations using fixed-size sketches or sampling, each with a known error."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.draws import uniform
from tillwise.functions.money import or_zero, rounded_ratio
from tillwise.models.facts import (
    sold_lines_with_products,
    customer_totals,
    order_totals,
    filter_orders_by_status,
    purchases,
    sold_lines,
    sold_orders,
)
from tillwise.operators.frames import union_all
from tillwise.rules import SEED
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop
from tillwise.sources.warehouse import Warehouse

BUYER_SKETCH_TABLE = "analytics.monthly_buyer_sketches"

# Distinct-count sketches hold 2**14 entries, which gives a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)
RANK_ACCURACY = 10_000

# Tracking this many products bounds each count's error to 0.03% of the quarter's line items.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0045


def buyers_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up stored monthly buyer sketches into monthly, quarterly, yearly and all-time estimates."""
    periods = F.array(
        month_label("month"),
        F.date_format("month", "yyyy-'Q'Q"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
        )
    )


def approx_unique_buyers(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per country for months, quarters, years and all time.

    One HyperLogLog sketch is stored per country and month; longer periods are computed by merging those sketches.
    """
    shop = open_shop(spark, source)
    monthly_sketches = (
        customer_totals(shop, purchases(shop), month_start("order_date").alias("month"))
        .join(shop.customers, "customer_id")
        .groupBy("country", "month")
        .agg(
            F.sum("total_orders").alias("orders"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    return buyers_by_period(
        Warehouse(spark, destination).materialize_table(
            monthly_sketches, BUYER_SKETCH_TABLE
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly quartiles and upper percentiles of order totals to show the spread that averages hide."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        sold_orders(open_shop(spark, source))
        .filter(F.col("revenue").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("revenue", quantiles, RANK_ACCURACY).alias("values"),
        )
        .select(
            "month", "orders", F.posexplode("values").alias("position", "order_value")
        )
        .select(
            month_label("month").alias("month"),
            F.lit(list(PERCENTILES))[F.col("position")].alias("percentile"),
            "orders",
            "order_value",
        )
    )


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each quarter's most frequently sold products, with memory use independent of catalogue size.

    Every product on at least 0.5% of the quarter's line items is reported, and none on less than 0.4%.
    """
    top_k = int(1 / BEST_SELLER_SHARE) + 1
    top_products = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(top_k), F.lit(TRACKED_PRODUCTS)
    )
    return (
        sold_lines(open_shop(spark, source))
        .dropna(subset=["order_date", "product_id"])
        .groupBy(
            F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
        )
        .agg(top_products.alias("frequent"), F.count("*").alias("quarter_lines"))
        .select(
            "year",
            "quarter",
            F.inline("frequent").alias("product_id", "lines_estimate"),
            "quarter_lines",
        )
        .filter(F.col("lines_estimate") >= BEST_SELLER_SHARE * F.col("quarter_lines"))
    )


def approx_category_buyer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the buyer overlap for each pair of categories, to size cross-selling audiences.

    Each category's buyers are aggregated into one theta sketch, which avoids a customer-level self-join. Only
    the sketches are joined, once per category pair.
    """
    category_sketches = materialize(
        sold_lines_with_products(open_shop(spark, source), "category")
        .dropna(subset=["customer_id", "category"])
        .groupBy("category")
        .agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("audience"))
        .withColumn("position", F.row_number().over(Window.orderBy("category")))
    )
    left_df = category_sketches.toDF("category_a", "audience_a", "earlier")
    right_df = (
        category_sketches.toDF("category_b", "audience_b", "position")
        .filter(F.col("position") > 1)
        .withColumn("earlier", F.explode(F.sequence(F.lit(1), F.col("position") - 1)))
    )
    union = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return left_df.join(right_df, "earlier").select(
        "category_a",
        "category_b",
        union.alias("either_estimate"),
        F.least(overlap, union).alias("both_estimate"),
    )


def sampled_revenue_estimate(
    spark: SparkSession, source: Source, *, sample_percent: int = 10, seed: int = SEED
) -> DataFrame:
    """Estimate monthly revenue and its standard error from a sample of orders.

    Sampling is deterministic on the order ID, so line items are filtered during the scan and only sampled
    rows are shuffled.
    """
    if not 0 < sample_percent <= 100:
        raise ValueError(
            f"sample_percent must lie between 1 and 100, not {sample_percent}."
        )
    shop = open_shop(spark, source)
    is_sampled = uniform(seed, "order_id") < sample_percent / 100
    orders = filter_orders_by_status(shop).select(
        "order_id", month_start("order_date").alias("month")
    )
    sampled_totals = orders.filter(is_sampled).join(
        order_totals(shop.order_items.filter(is_sampled)), "order_id"
    )
    variance_factor = 100 * (100 - sample_percent) / sample_percent**2
    return (
        union_all(
            [
                orders.select("month", is_sampled.alias("drawn")),
                sampled_totals.select("month", "revenue"),
            ]
        )
        .groupBy("month")
        .agg(
            F.count("drawn").alias("orders"),
            F.count_if("drawn").alias("sampled_orders"),
            rounded_ratio(or_zero(F.sum("revenue")) * 100, F.lit(sample_percent)).alias(
                "revenue_estimate"
            ),
            F.sqrt(variance_factor * or_zero(F.sum(F.pow("revenue", 2)))).alias(
                "standard_error"
            ),
        )
        .withColumn("month", month_label("month"))
    )
