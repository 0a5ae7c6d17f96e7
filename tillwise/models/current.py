"""Build the shop's current state by applying the change feeds to the exported snapshot."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillwise.operators.groups import latest_per_key
from tillwise.operators.joins import lookup_join
from tillwise.sources.shop import Shop

# Order changes by event time, then by id. Arrival time is ignored.
CHANGE_ORDER = ("changed_at", "update_id")


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key and inserting new keys."""
    return lookup_join(target, updates.select(key), key, "left_anti").unionByName(
        updates.select(*target.columns)
    )


def apply_latest_updates(
    snapshot: DataFrame, updates: DataFrame, key: str
) -> DataFrame:
    """Upsert the latest update for each key into the snapshot."""
    latest = latest_per_key(updates.drop("received_at"), [key], CHANGE_ORDER)
    return snapshot.join(updates.select(key).distinct(), key, "left_anti").unionByName(
        latest.select(*snapshot.columns)
    )


def current_items(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert distinct feed rows into the item snapshot, preserving duplicates among unchanged rows."""
    return upsert_rows(snapshot, feed.select(*snapshot.columns).distinct(), "item_id")


def current_shop(shop: Shop) -> Shop:
    """Return a ``Shop`` with up-to-date customers, orders and items, usable as input to any job."""
    current = shop.with_tables(
        customers=apply_latest_updates(
            shop.customers, shop.customer_updates, "customer_id"
        ),
        orders=apply_latest_updates(shop.orders, shop.order_updates, "order_id"),
        order_items=current_items(shop.order_items, shop.order_item_feed),
    )
    return replace(
        current,
        item_origin=shop.order_items.unionByName(
            shop.order_item_feed, allowMissingColumns=True
        ),
    )
