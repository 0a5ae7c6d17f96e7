"""Exactly-once batch processing of change feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.frames import union_all
from tillwise.operators.ranges import equi_depth_ranges
from tillwise.session import map_concurrently
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.schemas import FEEDS
from tillwise.sources.scratch import materialize, short_lived_scratch
from tillwise.sources.shop import Shop

BATCHES = 3


def _consumed_ids_table(feed: str) -> Table:
    return Table(f"consumed_{feed}", f"{FEEDS[feed].names[0]} bigint")


def apply_feeds(
    store: BatchStore,
    shop: Shop,
    feeds: Sequence[str],
    batches: int,
    handler: Callable[..., None],
) -> None:
    """Call ``handler`` with one batch from each feed, in ``received_at`` order, committing after each call.

    Consumed ids are committed together with the batch's writes. A rerun or restart processes only the rows
    whose ids have not been consumed, regardless of ``received_at``. Redelivered rows are deduplicated by id.
    """

    def read_unconsumed(feed: str) -> DataFrame:
        consumed = store.read(_consumed_ids_table(feed))
        return materialize(
            shop.table(feed)
            .dropDuplicates(consumed.columns)
            .join(consumed, consumed.columns, "left_anti")
        )

    pending = map_concurrently(store.spark, read_unconsumed, feeds)
    received_at = F.col("received_at")
    for in_batch in equi_depth_ranges(
        union_all(df.select(received_at) for df in pending), received_at, batches
    ).values():
        with short_lived_scratch(store.spark), store.batch():
            handler(*(df.filter(in_batch) for df in pending))
            for feed, df in zip(feeds, pending):
                store.write(_consumed_ids_table(feed), df.filter(in_batch))
