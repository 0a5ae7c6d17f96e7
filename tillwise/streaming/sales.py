"""Streaming sales aggregations over order lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import hour_start, month_label, month_start
from tillwise.functions.money import total
from tillwise.models.facts import filter_orders_by_status
from tillwise.operators.frames import null_safe_join, sum_by_keys
from tillwise.operators.groups import top_per_group
from tillwise.operators.joins import lookup_join
from tillwise.sources.batch_store import Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.shop import Source
from tillwise.streaming.deliveries import (
    MAX_DELAY,
    day_number,
    distinct_day_numbers,
    arrival_delay,
    delivery_log,
    deduplicate_and_log,
    read_log_for_days,
)
from tillwise.streaming.runner import Intake, StreamJob

MONTHLY_REVENUE = Table(
    "monthly_revenue",
    "month string, category string, line_count bigint, units_sold bigint, revenue decimal(18,2)",
)
HOURLY_SALES = Table(
    "hourly_sales",
    "hour_start timestamp_ntz, category string, line_count bigint, units bigint, ordered_value decimal(18,2), "
    "late_lines bigint",
    keys=("hour_start", "category"),
)
RANKINGS = Table(
    "rankings",
    "window_start date, product_rank int, product_id bigint, units bigint",
    keys=("window_start", "product_rank"),
)

_LINE = (
    "item_id bigint, order_id bigint, product_id bigint, quantity bigint, unit_price decimal(18,2), "
    "subtotal decimal(18,2), created_at timestamp_ntz, received_at timestamp_ntz"
)
COUNTED_LINES = delivery_log("counted_lines", _LINE)
TOO_LATE_LINES = Table("too_late_lines", _LINE, keys=("item_id",))

LATE_AFTER = timedelta(hours=1)


def stream_monthly_revenue(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Incrementally maintain revenue per month and category from the lines of completed orders.

    As in the batch reports, rows are not deduplicated and there is no lateness cutoff.
    """
    job = StreamJob(spark, source, destination, "live_monthly_revenue", intake)
    orders = RangedTable.of(
        filter_orders_by_status(job.shop).select("order_id", "order_date"), "order_id"
    )
    products = RangedTable.of(
        job.shop.products.select("product_id", "category"), "product_id"
    )

    def process_batch(items: DataFrame) -> None:
        deltas = (
            lookup_join(items, orders.near(items), "order_id")
            .groupBy(month_start("order_date").alias("month"), "product_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units_sold"),
                total("subtotal").alias("revenue"),
            )
            .join(products.near(items), "product_id")
            .withColumn("month", month_label("month"))
            .drop("product_id")
        )
        job.store.replace(
            MONTHLY_REVENUE,
            sum_by_keys(["month", "category"], job.store.read(MONTHLY_REVENUE), deltas),
        )

    job.run(job.read("order_items", arrival=F.col("item_id")), process_batch)
    return job.store.read(MONTHLY_REVENUE)


def stream_hourly_category_sales(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
) -> DataFrame:
    """Incrementally maintain demand per hour and category from the deduplicated order line feed.

    A late-arriving line updates its event hour. Lines received over seven days late go to ``too_late_lines`` instead.
    """
    job = StreamJob(spark, source, destination, "live_hourly_sales", intake)
    store, keys = job.store, HOURLY_SALES.keys
    exceeds_max_delay = arrival_delay("created_at") > MAX_DELAY

    def process_batch(lines: DataFrame) -> None:
        store.write(TOO_LATE_LINES, lines.filter(exceeds_max_delay).distinct())
        accepted_lines = lines.filter(~exceeds_max_delay)
        deltas = (
            deduplicate_and_log(
                store,
                COUNTED_LINES,
                accepted_lines,
                "item_id",
                "created_at",
                distinct_day_numbers(accepted_lines, "created_at"),
            )
            .transform(
                lookup_join,
                job.shop.products.select("product_id", "category"),
                "product_id",
                "left",
            )
            .groupBy(hour_start("created_at").alias("hour_start"), "category")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                total("subtotal").alias("ordered_value"),
                F.count_if(arrival_delay("created_at") > LATE_AFTER).alias(
                    "late_lines"
                ),
            )
        )
        store.write(
            HOURLY_SALES,
            sum_by_keys(
                keys,
                null_safe_join(store.read(HOURLY_SALES), deltas, keys, "left_semi"),
                deltas,
            ),
        )

    job.run(job.read("order_item_feed", arrival=F.col("received_at")), process_batch)
    return store.read(HOURLY_SALES)


def stream_trending_products(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
    window_days: int = 7,
    count: int = 5,
) -> DataFrame:
    """Incrementally maintain the top products by units over sliding windows that start daily at midnight.

    Each batch recomputes rankings only for the windows that contain its lines.
    """
    job = StreamJob(spark, source, destination, "live_trending_products", intake)
    store = job.store

    def process_batch(lines: DataFrame) -> None:
        days = distinct_day_numbers(lines, "created_at")
        deduplicate_and_log(store, COUNTED_LINES, lines, "item_id", "created_at", days)
        affected_window_starts = sorted(
            {day - offset for day in days for offset in range(window_days)}
        )
        units = (
            read_log_for_days(store, COUNTED_LINES, days, margin_days=window_days - 1)
            .groupBy(F.to_date("created_at").alias("day"), "product_id")
            .agg(F.sum("quantity").alias("units"))
            .withColumn(
                "window_start",
                F.explode(
                    F.array(
                        *(F.date_sub("day", offset) for offset in range(window_days))
                    )
                ),
            )
            .filter(day_number("window_start").isin(affected_window_starts))
            .groupBy("window_start", "product_id")
            .agg(F.sum("units").alias("units"))
        )
        top_products = top_per_group(
            units,
            ["window_start"],
            [F.desc("units"), "product_id"],
            count,
            "product_rank",
        )
        store.write(RANKINGS, top_products)

    is_eligible = (
        F.col("product_id").isNotNull()
        & (F.col("quantity") > 0)
        & (arrival_delay("created_at") <= MAX_DELAY)
    )
    job.run(
        job.read("order_item_feed", arrival=F.col("received_at")).filter(is_eligible),
        process_batch,
    )
    return store.read(RANKINGS)
