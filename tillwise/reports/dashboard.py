"""KPIs and datasets for the revenue dashboard, ready to visualize in any BI tool."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.churn.features import churn_features
from tillwise.functions.dates import has_churned, month_start
from tillwise.functions.money import fraction, or_zero, total, sum_or_zero
from tillwise.models.facts import orders_with_totals, materialize_order_totals
from tillwise.models.mart import in_month_order, mart_months
from tillwise.operators.frames import combine_single_rows
from tillwise.reports.business import (
    sales_by_category,
    sales_by_country,
    segment_performance,
)
from tillwise.rules import AS_OF, CHURN_DAYS, COMPLETED, HIGH_RISK
from tillwise.sources.shop import Shop, Source, open_shop


def revenue_trend(mart: DataFrame) -> DataFrame:
    """Return the revenue mart as a time series sorted by month."""
    return in_month_order(mart).select(
        "month",
        "revenue",
        F.col("total_orders").alias("orders"),
        F.col("unique_customers").alias("customers"),
    )


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and order count per product category, sorted by descending revenue."""
    return sales_by_category(spark, source).select(
        "category", "revenue", F.col("total_orders").alias("orders")
    )


def category_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``category_revenue`` with each category's unrounded share of total revenue."""
    share = fraction("revenue", F.sum("revenue").over(Window.partitionBy()))
    return (
        category_revenue(spark, source)
        .withColumn("revenue_share", share)
        .orderBy(F.desc_nulls_first("revenue"), "category")
    )


def country_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and order count per customer country, sorted by descending revenue."""
    return sales_by_country(spark, source).select(
        "country",
        F.col("total_revenue").alias("revenue"),
        F.col("total_orders").alias("orders"),
    )


def segment_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and buyer count per customer segment, sorted by descending revenue."""
    return segment_performance(spark, source).select(
        "segment", F.col("total_revenue").alias("revenue"), "customers"
    )


def _sales_aggregates() -> list[Column]:
    return [
        sum_or_zero("revenue").alias("total_revenue"),
        or_zero(F.sum("total_orders")).alias("total_orders"),
        F.max("unique_customers").alias("active_customers"),
    ]


def headline_kpis(mart: DataFrame, churn_labels: DataFrame) -> DataFrame:
    """Compute a single row of dashboard KPIs from the mart and any table with a ``churned`` label per buyer.

    ``active_customers`` is the peak monthly customer count. The churn rate uses observed labels, not predictions.
    """
    churn_metrics = churn_labels.agg(
        F.count("*").alias("scored_customers"),
        F.count_if(F.col("churned") == 1).alias("churned_customers"),
        fraction(100 * F.sum("churned"), F.count("*")).alias("churn_rate"),
    )
    return combine_single_rows(mart.agg(*_sales_aggregates()), churn_metrics)


def _monthly_totals_with_churn(shop: Shop, as_of: date, churn_days: int) -> DataFrame:
    """Compute the mart's monthly totals, plus ``buyers`` and ``churned`` counts by month of last purchase.

    Pre-aggregation limits each customer's window partition to one row per month, regardless of order volume.
    """
    is_purchase = (F.col("status") == COMPLETED) & F.col("priced_lines").isNotNull()
    last_purchase_date = F.max("bought_on").over(Window.partitionBy("customer_id"))
    is_buyer = F.col("is_last") & F.col("is_known")
    return (
        orders_with_totals(shop)
        .filter(F.lower("status") == COMPLETED)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            total("revenue").alias("revenue"),
            F.bool_or(is_purchase).alias("bought"),
            F.max(F.when(is_purchase, F.col("order_date"))).alias("bought_on"),
        )
        .withColumn(
            "is_last",
            F.col("bought") & F.col("bought_on").eqNullSafe(last_purchase_date),
        )
        .join(
            shop.customers.select("customer_id", F.lit(True).alias("is_known")),
            "customer_id",
            "left",
        )
        .groupBy("month")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("customer_id").alias("unique_customers"),
            total("revenue").alias("revenue"),
            F.count_if(is_buyer).alias("buyers"),
            F.count_if(is_buyer & has_churned("bought_on", as_of, churn_days)).alias(
                "churned"
            ),
        )
    )


def kpi_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Compute revenue, order count, active customers and churn rate in a single pass over the base tables."""
    shop = open_shop(spark, source)
    if shop.unique_ids:
        churn_rate = fraction(100 * F.sum("churned"), F.sum("buyers")).alias(
            "churn_rate"
        )
        return _monthly_totals_with_churn(shop, as_of, churn_days).agg(
            *_sales_aggregates(), churn_rate
        )
    # A duplicate order ID can belong to several customers, so per-customer totals cannot be rolled up by month.
    shop = materialize_order_totals(shop)
    churn_labels = churn_features(spark, shop, as_of=as_of, churn_days=churn_days)
    return headline_kpis(mart_months(shop), churn_labels).drop(
        "scored_customers", "churned_customers"
    )


def churn_probability_histogram(predictions: DataFrame, bins: int = 20) -> DataFrame:
    """Count customers per equal-width ``churn_probability`` bin. Empty bins are kept; the last bin includes 1."""
    probability = F.col("churn_probability")
    # Floating-point error can push probability * bins across a bin edge, so compare with the nearest edge directly.
    nearest_edge = F.rint(probability * bins).cast("int")
    bin_index = nearest_edge - (probability < nearest_edge / bins).cast("int")
    counts = (
        predictions.filter(probability.isNotNull())
        .groupBy(F.least(bin_index, F.lit(bins - 1)).alias("bin"))
        .agg(F.count("*").alias("customers"))
    )
    all_bins = predictions.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").cast("int").alias("bin")
    )
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("bin") / bins).alias("bin_start"),
            ((F.col("bin") + 1) / bins).alias("bin_end"),
            or_zero("customers").alias("customers"),
        )
        .orderBy("bin")
    )


def top_churn_risks(
    predictions: DataFrame, threshold: float = HIGH_RISK, count: int = 10
) -> DataFrame:
    """Return the top rows by ``churn_probability`` strictly above ``threshold``, breaking ties by ascending ID."""
    high_risk_df = predictions.filter(F.col("churn_probability") > threshold)
    return high_risk_df.orderBy(F.desc("churn_probability"), "customer_id").limit(count)


def high_risk_watchlist(
    predictions: DataFrame, threshold: float = HIGH_RISK, count: int = 10
) -> DataFrame:
    """Return the highest-risk customers for retention outreach, with their spend and recency."""
    return top_churn_risks(predictions, threshold, count).select(
        "customer_id", "total_spent", "days_since_last_order", "churn_probability"
    )
