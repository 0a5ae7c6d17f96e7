"""Month-over-month revenue drivers and daily revenue anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import (
    fraction,
    to_money,
    or_zero,
    rounded_ratio,
    total,
    sum_or_zero,
)
from tillwise.models.facts import sales_by_profile, sold_lines, sold_orders
from tillwise.operators.frames import null_safe_join
from tillwise.rules import AS_OF
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop


def revenue_growth_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price and assortment effects.

    For a product with units sold in both months, the volume effect is its change in units at the previous month's
    average price, and the price effect is the remainder. For any other product, the entire change is an assortment
    effect. Line items without a date, a quantity, a subtotal or a known product are excluded.
    """
    shop = open_shop(spark, source)
    is_current_month = F.col("months_later") == 0
    monthly_product_sales = (
        sold_lines(shop)
        .dropna(subset=["order_date", "quantity", "subtotal"])
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), total("subtotal").alias("revenue"))
        .join(shop.products.select("product_id", "category"), "product_id")
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "product_id",
            "category",
            F.add_months("month", "months_later").alias("month"),
        )
        .agg(
            F.sum(F.when(is_current_month, F.col("units"))).alias("units"),
            F.sum(F.when(~is_current_month, F.col("units"))).alias("prev_units"),
            sum_or_zero(F.when(is_current_month, F.col("revenue"))).alias("revenue"),
            sum_or_zero(F.when(~is_current_month, F.col("revenue"))).alias(
                "prev_revenue"
            ),
        )
    )
    sold_in_both_months = F.coalesce(
        (F.col("units") > 0) & (F.col("prev_units") > 0), F.lit(False)
    )
    revenue_delta = F.col("revenue") - F.col("prev_revenue")
    units_delta = (F.col("units") - F.col("prev_units")).cast("decimal(15,0)")
    volume_effect = rounded_ratio(units_delta * F.col("prev_revenue"), "prev_units")
    return (
        monthly_product_sales.groupBy(month_label("month").alias("month"), "category")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("prev_revenue").alias("prev_month_revenue"),
            sum_or_zero(F.when(sold_in_both_months, volume_effect)).alias(
                "volume_effect"
            ),
            sum_or_zero(
                F.when(sold_in_both_months, revenue_delta - volume_effect)
            ).alias("price_effect"),
            sum_or_zero(F.when(~sold_in_both_months, revenue_delta)).alias(
                "assortment_effect"
            ),
            F.max("month").alias("first_day"),
            F.max(F.when(F.col("units").isNotNull(), F.col("month"))).alias("sold_in"),
        )
        .withColumn("last_sold_in", F.max("sold_in").over(Window.partitionBy()))
        .filter(F.col("first_day") <= F.col("last_sold_in"))
        .drop("first_day", "sold_in", "last_sold_in")
    )


def daily_revenue_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(AS_OF.year - 1, 1, 1),
    end: date = AS_OF,
    history_weeks: int = 13,
) -> DataFrame:
    """Score each customer country's daily revenue against the same weekday in the preceding weeks.

    The score is the deviation from the median of those days divided by their median absolute deviation (MAD), and
    is null if the MAD is zero. Days without sales count as 0, so missing data appears as a drop in revenue.
    """
    if history_weeks < 1 or history_weeks % 2 == 0 or start > end:
        raise ValueError(
            "The history must be an odd number of weeks, and the start must not lie after the end."
        )
    shop = open_shop(spark, source)
    dated_orders = sold_orders(shop).filter(F.col("order_date").isNotNull())
    history_start = F.lit(start - timedelta(weeks=history_weeks))
    sales = sales_by_profile(
        shop, dated_orders, "country", calendar_date=F.col("order_date")
    )
    sales = materialize(sales.select("country", "calendar_date", "total_revenue"))
    offsets = F.sequence(F.lit(0), F.datediff(F.lit(end), history_start))
    country_offsets = (
        sales.select("country").distinct().withColumn("offset", F.explode(offsets))
    )
    date_spine = country_offsets.select(
        "country", F.date_add(history_start, "offset").alias("calendar_date")
    )
    weekday_window = Window.partitionBy(
        "country", F.dayofweek("calendar_date")
    ).orderBy("calendar_date")

    def median(values: Column | str) -> Column:
        return to_money(F.sort_array(values)[history_weeks // 2])

    deviations = F.transform(
        "history", lambda revenue: F.abs(revenue - F.col("usual_revenue"))
    )
    return (
        null_safe_join(date_spine, sales, ["country", "calendar_date"], "left")
        .select(
            "country",
            "calendar_date",
            to_money(or_zero("total_revenue")).alias("revenue"),
        )
        .withColumn(
            "history",
            F.collect_list("revenue").over(
                weekday_window.rowsBetween(-history_weeks, -1)
            ),
        )
        .filter(F.col("calendar_date") >= start)
        .withColumn("usual_revenue", median("history"))
        .withColumn("usual_deviation", median(deviations))
        .withColumn(
            "anomaly_score",
            fraction(F.col("revenue") - F.col("usual_revenue"), "usual_deviation"),
        )
        .drop("history")
    )
