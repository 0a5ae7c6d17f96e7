"""Backfill of the daily category sales table in batches of months."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.money import total
from tillwise.models.facts import category_orders, filter_orders_by_status
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.scratch import output_folder
from tillwise.sources.shop import Shop, Source, open_shop

DAILY_SALES = Table(
    "daily_sales",
    "order_date date, category string, orders bigint, units_sold bigint, revenue decimal(18,2), month string",
    keys=("month", "order_date", "category"),
    partition_by=("month",),
)


def _get_monthly_order_id_ranges(shop: Shop) -> dict[str, tuple[int, int]]:
    """Return the minimum and maximum completed order id for each month that has completed orders."""
    id_ranges = (
        filter_orders_by_status(shop)
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.min("order_id"), F.max("order_id"))
        .withColumn("month", month_label("month"))
    )
    return {
        month: (min_id, max_id)
        for month, min_id, max_id in id_ranges.collect()
        if month
    }


def _aggregate_daily_sales(
    shop: Shop, months: Sequence[str], id_ranges: dict[str, tuple[int, int]]
) -> DataFrame:
    """Aggregate completed orders, units and revenue by day and category. ``months`` must be sorted ascending."""
    starts = [F.lit(f"{month}-01").cast("date") for month in months]
    in_months = F.col("order_date").between(
        starts[0], F.last_day(starts[-1])
    ) & month_start("order_date").isin(starts)
    # Order items have no date, but order ids increase over time, so an id range filter enables file skipping.
    id_bounds = [bound for month in months for bound in id_ranges.get(month, ())]
    in_id_range = F.col("order_id").between(
        min(id_bounds, default=0), max(id_bounds, default=0)
    )
    filtered_shop = shop.with_tables(
        orders=shop.orders.filter(in_months),
        order_items=shop.order_items.filter(in_id_range),
    )
    return (
        category_orders(filtered_shop)
        .groupBy("order_date", "category")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units_sold").alias("units_sold"),
            total("revenue").alias("revenue"),
        )
        .withColumn("month", month_label("order_date"))
    )


def backfill_daily_sales(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    first_month: str = "0001-01",
    last_month: str = "9999-12",
    redo: bool = False,
    months_per_step: int = 12,
) -> DataFrame:
    """Backfill daily category sales for a range of months (``yyyy-MM``) and return the full table.

    Finished months are checkpointed with each batch and skipped by later runs, unless ``redo`` forces the
    range to be recomputed. A recomputed month is overwritten even if the new result is empty.
    """
    if date.fromisoformat(f"{first_month}-01") > date.fromisoformat(f"{last_month}-01"):
        raise ValueError(
            f"The first month, {first_month}, lies after the last, {last_month}."
        )
    shop = open_shop(spark, source)
    store = BatchStore(output_folder(spark, destination) / "backfill")
    id_ranges = _get_monthly_order_id_ranges(shop)
    finished, outdated = (
        set(store.progress.get(state, [])) for state in ("finished", "outdated")
    )
    requested = {
        month
        for month in id_ranges.keys() | finished | outdated
        if first_month <= month <= last_month
    }
    if redo:
        finished, outdated = finished - requested, outdated | requested
    for months in batched(sorted(requested - finished), months_per_step):
        finished |= set(months)
        with store.batch(
            finished=sorted(finished), outdated=sorted(outdated - finished)
        ):
            existing_sales = store.read(DAILY_SALES).filter(
                F.col("month").isin(*months)
            )
            store.write(
                DAILY_SALES,
                _aggregate_daily_sales(shop, months, id_ranges),
                remove=existing_sales,
                bulk=True,
            )
    return store.read(DAILY_SALES).drop("month")
