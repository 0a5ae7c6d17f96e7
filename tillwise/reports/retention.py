"""Customer acquisition, retention and churn over time.

Purchases are pre-aggregated to one row per customer and day or month. This bounds each customer's window
partition by the date range, even for an account that places a third of all orders. Rolling counts are running
sums of deltas on the days customers enter and leave the window, which avoids exploding purchases by day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import fraction, to_money, or_zero, sum_or_zero
from tillwise.models.facts import customer_totals, filter_known_customers, purchases
from tillwise.operators.frames import union_all
from tillwise.rules import AS_OF, CHURN_DAYS
from tillwise.sources.shop import Source, open_shop

HISTORY_START = date(2023, 1, 1)


def _date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day")
    )


def _running_sum(delta: Column | str) -> Column:
    """Return the running sum of ``delta`` over a DataFrame with one row per calendar ``day``."""
    return or_zero(F.sum(delta).over(Window.orderBy("day")))


def _explode_rows(*rows: dict[str, object]) -> Column:
    """Explode each input row into the given rows. Columns missing from a row default to 0."""
    names = list(dict.fromkeys(name for row in rows for name in row))
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(row.get(name, 0)).alias(name) for name in names))
                for row in rows
            )
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase cohort."""
    shop = open_shop(spark, source)
    active_months = customer_totals(
        shop, purchases(shop), month_start("order_date").alias("month")
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort"))
    return (
        filter_known_customers(shop, active_months)
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_buyers"),
            sum_or_zero("total_spent").alias("revenue"),
        )
        .select(
            month_label("cohort").alias("cohort_month"),
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_buyers",
            fraction("active_buyers", cohort_size).alias("retention"),
            "revenue",
        )
    )


def churn_rate_history(
    spark: SparkSession,
    source: Source,
    *,
    start: date = HISTORY_START,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the point-in-time churn rate at each month end, using only purchases made up to that date."""
    shop = open_shop(spark, source)
    active_months = customer_totals(
        shop, purchases(shop), F.last_day("order_date").alias("month_end")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_end")
    activity_periods = filter_known_customers(shop, active_months).withColumns(
        {
            "is_first": F.row_number().over(customer_window) == 1,
            "lapses_at": F.last_day(F.date_add("last_order_date", churn_days + 1)),
            "returns_at": F.lead("month_end").over(customer_window),
        }
    )
    churn_flag = F.coalesce(F.col("lapses_at") < F.col("returns_at"), F.lit(True)).cast(
        "int"
    )
    deltas = (
        activity_periods.select(
            "customer_id",
            _explode_rows(
                {"day": F.col("month_end"), "joined": F.col("is_first").cast("int")},
                {"day": F.col("lapses_at"), "churned": churn_flag},
                {"day": F.col("returns_at"), "churned": -churn_flag},
            ),
        )
        .filter(
            (F.col("day") <= as_of) & ((F.col("joined") != 0) | (F.col("churned") != 0))
        )
        .groupBy("customer_id", "day")
        .agg(F.sum("joined").alias("joined"), F.sum("churned").alias("churned"))
    )
    month_ends = _date_spine(spark, start, as_of).filter(
        F.col("day") == F.last_day("day")
    )
    return (
        union_all([deltas, month_ends])
        .groupBy("day")
        .agg(
            F.sum("joined").alias("joined"),
            F.count_if(F.col("churned") > 0).alias("newly_churned"),
            F.count_if(F.col("churned") < 0).alias("won_back"),
        )
        .select(
            F.col("day").alias("as_of_date"),
            _running_sum("joined").alias("buyers"),
            _running_sum(F.col("newly_churned") - F.col("won_back")).alias(
                "churned_buyers"
            ),
            "newly_churned",
            "won_back",
        )
        .withColumn("churn_rate", fraction(100 * F.col("churned_buyers"), "buyers"))
        .filter(F.col("as_of_date") >= start)
        .orderBy("as_of_date")
    )


def new_vs_returning_revenue(
    spark: SparkSession, source: Source, *, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Break down monthly revenue by purchase type: new, returning, reactivated or guest.

    Only a customer's first order of the day can be ``New`` or ``Reactivated``; the rest are ``Returning``.
    """
    shop = open_shop(spark, source)
    prev_order_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    daily = (
        purchases(shop)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
            F.min_by(or_zero("revenue"), "order_id").alias("first_revenue"),
        )
        .withColumn("gap", F.datediff("order_date", prev_order_date))
    )
    guest_case = F.when(F.col("customer_id").isNull(), "Guest")
    first_order = {
        "purchase_type": guest_case.when(F.col("gap").isNull(), "New")
        .when(F.col("gap") > churn_days, "Reactivated")
        .otherwise("Returning"),
        "orders": 1,
        "revenue": F.col("first_revenue"),
    }
    other_orders = {
        "purchase_type": guest_case.otherwise("Returning"),
        "orders": F.col("orders") - 1,
        "revenue": F.col("revenue") - F.col("first_revenue"),
    }
    return (
        daily.select(
            "customer_id",
            month_start("order_date").alias("month"),
            _explode_rows(first_order, other_orders),
        )
        .filter(F.col("orders") > 0)
        .groupBy("month", "purchase_type")
        .agg(
            F.sum("orders").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("month", month_label("month"))
    )


def time_to_second_order(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute a Kaplan-Meier curve of the time from first to second order for each segment.

    Customers without a second order by ``as_of`` are right-censored: they count as at risk through that date.
    """
    shop = open_shop(spark, source)
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    second_order_date = F.when(
        F.col("total_orders") > 1, F.col("order_date")
    ).otherwise(F.lead("order_date").over(customer_window))
    durations = (
        customer_totals(
            shop, purchases(shop).filter(F.col("order_date") <= as_of), "order_date"
        )
        .withColumns(
            {
                "second_order": second_order_date,
                "visit": F.row_number().over(customer_window),
            }
        )
        .filter(F.col("visit") == 1)
        .join(shop.customers, "customer_id")
        .groupBy(
            "segment",
            F.datediff(F.coalesce("second_order", F.lit(as_of)), "order_date").alias(
                "days"
            ),
        )
        .agg(
            F.count("*").alias("customers"), F.count("second_order").alias("repeaters")
        )
    )
    segment_window = Window.partitionBy("segment")
    conditional_survival = 1 - F.col("repeaters") / F.col("at_risk")
    return (
        durations.withColumn(
            "at_risk", F.sum("customers").over(segment_window.orderBy(F.desc("days")))
        )
        .filter(F.col("repeaters") > 0)
        .withColumn(
            "still_one_time",
            F.product(conditional_survival).over(segment_window.orderBy("days")),
        )
        .select("segment", "days", "at_risk", "repeaters", "still_one_time")
    )


def rolling_daily_kpis(
    spark: SparkSession,
    source: Source,
    *,
    start: date = HISTORY_START,
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute daily sales, trailing 30-day revenue and exact customer count, and the non-churned customer count."""
    shop = open_shop(spark, source)
    trailing_days = 30
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    daily = customer_totals(shop, purchases(shop), "order_date").withColumn(
        "next_day", next_order_date
    )
    customer_delta = F.col("customer_id").isNotNull().cast("int")
    revenue = F.col("total_spent")

    def get_expiry_date(window_days: int) -> Column:
        """Return the date a purchase stops counting its customer: after ``window_days`` or at their next purchase."""
        return F.least(F.date_add("order_date", window_days), "next_day")

    deltas = daily.select(
        _explode_rows(
            {
                "day": F.col("order_date"),
                "orders": F.col("total_orders"),
                "revenue": revenue,
                "recent": customer_delta,
                "unchurned": customer_delta,
            },
            {
                "day": F.date_add("order_date", trailing_days),
                "expired_revenue": revenue,
            },
            {"day": get_expiry_date(trailing_days), "recent": -customer_delta},
            {"day": get_expiry_date(churn_days + 1), "unchurned": -customer_delta},
        )
    )
    return (
        union_all(
            [deltas.filter(F.col("day") <= as_of), _date_spine(spark, start, as_of)]
        )
        .groupBy("day")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in deltas.columns
                if name != "day"
            )
        )
        .select(
            F.col("day").alias("calendar_date"),
            "orders",
            to_money("revenue").alias("revenue"),
            to_money(_running_sum(F.col("revenue") - F.col("expired_revenue"))).alias(
                "revenue_30d"
            ),
            _running_sum("recent").alias("customers_30d"),
            _running_sum("unchurned").alias("unchurned_customers"),
        )
        .filter(F.col("calendar_date") >= start)
        .orderBy("calendar_date")
    )
