"""Next-month revenue forecast by country."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import to_money, or_zero
from tillwise.models.facts import sales_by_profile, sold_orders
from tillwise.rules import AS_OF
from tillwise.sources.shop import Source, open_shop

HISTORY_MONTHS = 24
BASE_MONTH_LAGS = (1, 2, 3)


def add_seasonal_forecast(monthly_revenue: DataFrame) -> DataFrame:
    """Add ``forecast_revenue`` to a gapless series of ``country, month, revenue``, using only prior months.

    Each of a country's last three months is scaled by a seasonal factor: the growth in total revenue across
    all countries over the same months a year earlier. Pooling gives a seasonal estimate to markets too small
    to have their own, and the median of the three projections is robust to one outlier month.
    """

    def lag_months(col_name: str, offset: int) -> Column:
        return (
            F.lag(col_name, offset)
            .over(Window.partitionBy("country").orderBy("month"))
            .cast("double")
        )

    def project_from_lag(offset: int) -> Column:
        growth_ratio = F.try_divide(
            lag_months("all_markets", 12), lag_months("all_markets", 12 + offset)
        )
        seasonal_factor = F.when(growth_ratio > 0, growth_ratio).otherwise(1.0)
        return or_zero(lag_months("revenue", offset)) * seasonal_factor

    median = F.sort_array(F.array(*map(project_from_lag, BASE_MONTH_LAGS)))[
        len(BASE_MONTH_LAGS) // 2
    ]
    return (
        monthly_revenue.withColumn(
            "all_markets", F.sum("revenue").over(Window.partitionBy("month"))
        )
        .withColumn("forecast_revenue", F.greatest(median, F.lit(0.0)))
        .drop("all_markets")
    )


def revenue_forecast_next_month(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    backtest_months: int = 6
) -> DataFrame:
    """Forecast revenue by customer country for the month after ``as_of``, and backtest the preceding months.

    Each backtest row contains the point-in-time forecast, the actual revenue, and the previous month's
    revenue as a naive baseline.
    """
    shop = open_shop(spark, source)
    next_month = F.add_months(F.lit(as_of.replace(day=1)), 1)
    first_month = F.add_months(next_month, -HISTORY_MONTHS)
    orders = sold_orders(shop).filter(
        F.col("order_date").between(first_month, F.lit(as_of))
    )
    monthly_revenue = (
        sales_by_profile(shop, orders, "country", month=month_start("order_date"))
        .groupBy("country")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month", "total_revenue"))
            ).alias("by_month")
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_MONTHS))))
        .withColumn("month", F.add_months(first_month, "month"))
        .select(
            "country",
            "month",
            to_money(or_zero(F.try_element_at("by_month", "month"))).alias("revenue"),
        )
    )
    return (
        add_seasonal_forecast(monthly_revenue)
        .withColumn(
            "prev_month_revenue",
            F.lag("revenue").over(Window.partitionBy("country").orderBy("month")),
        )
        .filter(F.col("month") >= F.add_months(next_month, -backtest_months))
        .select(
            "country",
            month_label("month").alias("month"),
            F.when(F.col("month") < next_month, F.col("revenue")).alias(
                "actual_revenue"
            ),
            "prev_month_revenue",
            "forecast_revenue",
        )
    )
