"""Incremental upserts into the orders table from the change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.incremental.feeds import BATCHES, apply_feeds
from tillwise.models.current import CHANGE_ORDER
from tillwise.operators.groups import latest_per_key
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import output_folder
from tillwise.sources.shop import Source, open_shop

ORDERS = Table(
    "orders",
    "order_id bigint, customer_id bigint, order_date date, status string, shipping_country string, "
    "changed_at timestamp_ntz, update_id bigint",
    keys=("order_id",),
)


def with_null_change_metadata(snapshot: DataFrame) -> DataFrame:
    """Add null ``changed_at`` and ``update_id`` columns so that snapshot rows sort before any update."""
    null_col = F.lit(None)
    return snapshot.withColumns(
        {
            "changed_at": null_col.cast("timestamp_ntz"),
            "update_id": null_col.cast("long"),
        }
    )


def get_latest_updates(existing_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, dropping any that are no newer than the stored version."""
    applied = existing_orders.filter(F.col("update_id").isNotNull()).select(
        F.col("order_id").alias("applied_to"), F.struct(*CHANGE_ORDER).alias("applied")
    )
    is_stale = [
        F.col("order_id") == F.col("applied_to"),
        F.struct(*CHANGE_ORDER) <= F.col("applied"),
    ]
    return latest_per_key(updates.drop("received_at"), ["order_id"], CHANGE_ORDER).join(
        applied, is_stale, "left_anti"
    )


def merge_order_updates(store: BatchStore, updates: DataFrame) -> None:
    """Upsert only the orders changed by this batch. The merge is idempotent."""
    orders = RangedTable(store, ORDERS, "order_id")
    orders.write(get_latest_updates(orders.near(updates), updates))


def upsert_orders(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    batches: int = BATCHES
) -> DataFrame:
    """Merge the order change feed into the orders table without a full reload, and return the table.

    Each order takes all its values from its latest change, so late-arriving older updates are ignored.
    """
    shop = open_shop(spark, source)
    store = BatchStore(output_folder(spark, destination) / "current_orders")
    orders = RangedTable(store, ORDERS, "order_id")
    if not store.version:
        with store.batch():
            orders.replace(with_null_change_metadata(shop.orders))
    apply_feeds(
        store, shop, ["order_updates"], batches, partial(merge_order_updates, store)
    )
    return (
        orders.read()
        .drop("changed_at")
        .withColumnRenamed("update_id", "last_update_id")
    )
