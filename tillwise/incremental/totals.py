"""Incremental refresh of monthly and per-customer totals from the order and order item feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import has_churned, month_label, month_start
from tillwise.functions.money import or_zero, total
from tillwise.incremental.feeds import BATCHES, apply_feeds
from tillwise.incremental.ledger import (
    OrderLedger,
    net_revenue,
    aggregate_customer_totals,
    negate_amounts,
)
from tillwise.models.mart import in_month_order, with_growth
from tillwise.operators.frames import union_all
from tillwise.rules import AS_OF, CHURN_DAYS, COMPLETED, FEEDS_AS_OF
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import output_folder
from tillwise.sources.shop import Source, open_shop

ORDER_FEEDS = ("order_updates", "order_item_feed")

MONTH_COUNTS = ("total_orders", "unique_customers", "priced_lines")
MART = Table(
    "mart_revenue_summary",
    "month string, total_orders bigint, unique_customers bigint, revenue decimal(18,2), "
    "prev_month_revenue decimal(18,2), mom_growth_pct decimal(18,1), priced_lines bigint",
)
CUSTOMER_TOTALS = Table(
    "customer_totals",
    "customer_id bigint, total_orders bigint, total_spent decimal(18,2), last_order_date date, was_churned boolean",
    keys=("customer_id",),
)
CHURN_STATUS = Table("churn_status", f"{CUSTOMER_TOTALS.schema}, is_churned boolean")


def _is_completed() -> Column:
    return F.lower("status") == COMPLETED


def _monthly_contributions(period_totals: DataFrame) -> DataFrame:
    """Aggregate customer totals by month. Each customer has one row per month, so distinct counts are additive."""
    return period_totals.groupBy(month_label("period").alias("month")).agg(
        F.sum("orders").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
        F.sum("priced_lines").alias("priced_lines"),
        total("revenue").alias("revenue"),
    )


def _build_mart(*contributions: DataFrame) -> DataFrame:
    count_aggs = (F.sum(name).alias(name) for name in MONTH_COUNTS)
    monthly_totals = (
        union_all(contributions)
        .groupBy("month")
        .agg(net_revenue().alias("revenue"), *count_aggs)
    )
    return with_growth(monthly_totals.filter(F.col("total_orders") > 0))


def refresh_mart_incrementally(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally refresh the revenue mart from new, late-arriving and corrected orders and lines.

    Each batch replaces only the affected customers' contributions, so only their months change, including
    any month that an order moves out of. The result is identical to a full rebuild.
    """
    shop = open_shop(spark, source)
    store = BatchStore(output_folder(spark, destination) / "current_mart")
    ledger = OrderLedger(store, _is_completed(), month_start("order_date"))
    if not store.version:
        with store.batch():
            period_totals = ledger.load(
                shop.orders, ledger.load_lines(shop.order_items)
            )
            store.replace(MART, _build_mart(_monthly_contributions(period_totals)))

    def refresh_months(updates: DataFrame, lines: DataFrame) -> None:
        _, old_totals, new_totals = ledger.apply(updates, ledger.apply_lines(lines))
        retractions = negate_amounts(
            _monthly_contributions(old_totals), [*MONTH_COUNTS, "revenue"]
        )
        store.replace(
            MART,
            _build_mart(
                store.read(MART), retractions, _monthly_contributions(new_totals)
            ),
        )

    apply_feeds(store, shop, ORDER_FEEDS, batches, refresh_months)
    return in_month_order(store.read(MART).drop("priced_lines"))


def _with_order_totals(customers: DataFrame, daily_totals: DataFrame) -> DataFrame:
    joined = customers.join(
        aggregate_customer_totals(daily_totals), "customer_id", "left"
    )
    return joined.withColumn("total_orders", or_zero("total_orders"))


def refresh_churn_status_incrementally(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    exported_on: date = AS_OF,
    as_of: date = FEEDS_AS_OF,
    churn_days: int = CHURN_DAYS,
    batches: int = 1,
) -> DataFrame:
    """Refresh customer totals from the change feeds and report who churned or reactivated by ``as_of``.

    Totals are recomputed only for the current and previous customers of changed orders. The churn flag is
    recomputed for everyone, since a customer can churn through elapsed time alone.
    """
    shop = open_shop(spark, source)
    store = BatchStore(output_folder(spark, destination) / "current_churn_status")
    ledger = OrderLedger(store, _is_completed(), F.col("order_date"))
    customers = RangedTable(store, CUSTOMER_TOTALS, "customer_id")
    if not store.version:
        with store.batch():
            daily_totals = ledger.load(shop.orders, ledger.load_lines(shop.order_items))
            totals = _with_order_totals(
                shop.customers.select("customer_id"), daily_totals
            )
            customers.replace(
                totals.withColumn(
                    "was_churned",
                    has_churned("last_order_date", exported_on, churn_days),
                )
            )

    def refresh_customers(updates: DataFrame, lines: DataFrame) -> None:
        customer_ids, _, daily_totals = ledger.apply(updates, ledger.apply_lines(lines))
        customers.write(
            _with_order_totals(
                customers.matching(customer_ids).select("customer_id", "was_churned"),
                daily_totals,
            )
        )

    apply_feeds(store, shop, ORDER_FEEDS, batches, refresh_customers)
    with store.batch():
        is_churned = has_churned("last_order_date", as_of, churn_days)
        return store.replace(
            CHURN_STATUS, customers.read().withColumn("is_churned", is_churned)
        )
