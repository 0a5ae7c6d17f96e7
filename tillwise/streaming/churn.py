"""Streaming churn jobs: alert on inactive customers and rescore customers whose orders change."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.churn.features import PROFILE_COLUMNS, build_features_from_totals
from tillwise.churn.forest import ChurnModel, ChurnSettings, score_churn
from tillwise.churn.scoring import ensure_saved_model
from tillwise.incremental.ledger import OrderLedger, aggregate_customer_totals
from tillwise.models.current import current_items
from tillwise.operators.frames import repartition_for_compute, union_all
from tillwise.rules import AS_OF, CHURN_DAYS, COMPLETED
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.deliveries import day_number
from tillwise.streaming.runner import Intake, StreamJob

# Order dates are stored twice: by customer to look up order history, and by day to find customers due for a check.
ORDER_DAYS = Table("order_days", "customer_id bigint, order_date date")
CUSTOMERS_BY_DAY = Table("customers_by_day", "day int, customer_id bigint")
ALERTS = Table(
    "alerts",
    "customer_id bigint, last_order_date date, churned_on date, returned_on date",
    keys=("customer_id",),
)
SCORES = Table(
    "scores",
    "customer_id bigint, total_orders bigint, total_spent decimal(18,2), churn_probability double, "
    "churn_prediction int",
    keys=("customer_id",),
)


def inactivity_alerts(
    order_days: DataFrame, today: Column, churn_days: int
) -> DataFrame:
    """Return one row per gap of more than ``churn_days`` between an order and the next order or ``today``."""
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        order_days.filter(F.col("order_date") <= today)
        .distinct()
        .select(
            "customer_id",
            F.col("order_date").alias("last_order_date"),
            F.date_add("order_date", churn_days + 1).alias("churned_on"),
            next_order_date.alias("returned_on"),
        )
        .filter(F.col("churned_on") <= F.coalesce("returned_on", today))
    )


def _advance_alerts(
    store: BatchStore, target_date: date, churn_days: int, *new_order_days: DataFrame
) -> None:
    """Advance event time to ``target_date`` and recompute alerts affected by the elapsed days or new orders."""
    previous_date = store.progress.get("today", target_date.isoformat())
    store.progress["today"] = max(previous_date, target_date.isoformat())
    today = F.lit(store.progress["today"]).cast("date")
    elapsed_days = (
        date.fromisoformat(store.progress["today"]) - date.fromisoformat(previous_date)
    ).days
    # An order can change an alert on two days: when it is placed and when its age exceeds the churn threshold.
    trigger_days = F.array(
        *(F.unix_date(today) - F.col("id") - age for age in (0, churn_days + 1))
    )
    due_days = store.spark.range(elapsed_days, numPartitions=1).select(
        F.explode(trigger_days).alias("day")
    )
    due_customers = RangedTable(store, CUSTOMERS_BY_DAY, "day").matching(due_days)
    affected_ids = materialize(
        union_all([*new_order_days, due_customers]).select("customer_id").distinct()
    )
    alerts = inactivity_alerts(
        RangedTable(store, ORDER_DAYS, "customer_id").matching(affected_ids),
        today,
        churn_days,
    )
    store.write(ALERTS, alerts, remove=affected_ids)


def stream_churn_alerts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
    as_of: date = AS_OF,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Persist an alert when a customer exceeds ``churn_days`` without an order, and close it on their next order.

    Event time follows the latest order date seen, so alerts also fire for customers with no further events. When
    the input ends, it advances to ``as_of``. A late-arriving order inside a gap retracts or updates that gap's alert.
    """
    job = StreamJob(spark, source, destination, "live_churn_alerts", intake)
    store = job.store

    def process_batch(orders: DataFrame) -> None:
        new_order_days = RangedTable(store, ORDER_DAYS, "customer_id").write(
            orders.distinct()
        )
        RangedTable(store, CUSTOMERS_BY_DAY, "day").write(
            new_order_days.withColumn("day", day_number("order_date"))
        )
        if max_order_date := new_order_days.agg(F.max("order_date")).first()[0]:
            _advance_alerts(
                store, min(max_order_date, as_of), churn_days, new_order_days
            )

    completed_orders = job.read("orders", arrival=F.col("order_id")).filter(
        F.lower("status") == COMPLETED
    )
    job.run(
        completed_orders.select("customer_id", "order_date").dropna(), process_batch
    )
    if store.progress.get("today", "") < as_of.isoformat():
        with store.batch():
            _advance_alerts(store, as_of, churn_days)
    return store.read(ALERTS)


def stream_churn_scoring(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake(),
    settings: ChurnSettings = ChurnSettings(),
) -> DataFrame:
    """Rescore a customer with the saved churn model whenever one of their orders changes.

    If an order is reassigned, its previous customer is also rescored, or removed if they have no order lines left.
    The stream only runs inference: if ``destination`` has no model, one is trained on the source export first.
    """
    job = StreamJob(spark, source, destination, "live_churn_scores", intake)
    store, shop = job.store, job.shop
    model = ChurnModel.load(
        ensure_saved_model(Warehouse(spark, job.root.path), shop, settings)
    )
    profiles = RangedTable.of(
        shop.customers.select("customer_id", *PROFILE_COLUMNS), "customer_id"
    )
    ledger = OrderLedger(
        store,
        (F.col("status") == COMPLETED) & (F.col("item_count") > 0),
        F.col("order_date"),
    )
    if not store.version:
        with store.batch():
            ledger.load(
                shop.orders, current_items(shop.order_items, shop.order_item_feed)
            )

    def rescore_customers(updates: DataFrame) -> None:
        affected_ids, _, daily_totals = ledger.apply(updates)
        features = build_features_from_totals(
            shop.with_tables(customers=profiles.near(affected_ids)),
            aggregate_customer_totals(daily_totals),
        )
        store.write(
            SCORES,
            score_churn(model, repartition_for_compute(features, "customer_id")),
            remove=affected_ids,
        )

    job.run(job.read("order_updates", arrival=F.col("received_at")), rescore_customers)
    return store.read(SCORES)
