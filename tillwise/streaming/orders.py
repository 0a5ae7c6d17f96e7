"""Streaming order jobs: maintain the status board and match order lines to order updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import or_zero
from tillwise.incremental.orders import get_latest_updates
from tillwise.models.current import current_items
from tillwise.models.facts import order_totals
from tillwise.operators.frames import sum_by_keys, union_all
from tillwise.operators.joins import lookup_join
from tillwise.operators.ordered import with_running_sums
from tillwise.session import map_concurrently
from tillwise.sources.batch_store import Table
from tillwise.sources.key_ranges import RangedTable
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source
from tillwise.streaming.deliveries import (
    MAX_DELAY,
    distinct_day_numbers,
    arrival_delay,
    delivery_log,
    deduplicate_and_log,
    read_log_for_days,
)
from tillwise.streaming.runner import Intake, StreamJob

STATUS_BOARD = Table(
    "board",
    "status string, shipping_country string, orders bigint, order_value decimal(18,2)",
)
BOARD_ORDERS = Table(
    "orders",
    "order_id bigint, status string, shipping_country string, order_value decimal(18,2), "
    "changed_at timestamp_ntz, update_id bigint",
    keys=("order_id",),
)

SEEN_LINES = delivery_log("lines", "item_id bigint, order_id bigint, at timestamp_ntz")
SEEN_UPDATES = delivery_log(
    "updates", "update_id bigint, order_id bigint, customer_id bigint, at timestamp_ntz"
)
MATCHES = Table(
    "matches",
    "item_id bigint, order_id bigint, created_at timestamp_ntz, matching_updates bigint, first_update_id bigint, "
    "customer_id bigint",
    keys=("item_id",),
)
MATCH_TOLERANCE = timedelta(hours=1)


def stream_order_status_board(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake()
) -> DataFrame:
    """Incrementally maintain order count and value per status and shipping country from the order stream.

    A changed order is retracted from its previous group and added to its new one. Empty groups are dropped.
    """
    job = StreamJob(spark, source, destination, "live_status_board", intake)
    store = job.store
    group_cols = ["status", "shipping_country"]
    orders = RangedTable(store, BOARD_ORDERS, "order_id")
    totals = order_totals(current_items(job.shop.order_items, job.shop.order_item_feed))
    order_values = RangedTable.of(
        materialize(totals.select("order_id", "revenue")), "order_id"
    )

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *group_cols,
            F.lit(sign).alias("orders"),
            (sign * F.col("order_value")).alias("order_value")
        )

    def process_batch(updates: DataFrame) -> None:
        existing = orders.near(updates)
        changed = (
            get_latest_updates(existing, updates)
            .join(order_values.near(updates), "order_id", "left")
            .withColumns(
                {"status": F.lower("status"), "order_value": or_zero("revenue")}
            )
        )
        changed = orders.write(changed)
        retracted = existing.join(changed, "order_id", "left_semi")
        board = sum_by_keys(
            group_cols,
            store.read(STATUS_BOARD),
            to_deltas(changed, 1),
            to_deltas(retracted, -1),
        )
        store.replace(STATUS_BOARD, board.filter(F.col("orders") > 0))

    job.run(job.read("order_updates", arrival=F.col("received_at")), process_batch)
    return store.read(STATUS_BOARD)


def match_lines(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """For each line, count its order's updates within ``MATCH_TOLERANCE`` and find the earliest match.

    The start and end boundaries of each line's time range are sorted together with its order's updates, and a
    running sum counts the updates before each boundary. The difference is the match count, and the start count
    identifies the first match. This avoids a many-to-many join on orders with many lines and updates.
    """
    # On timestamp ties, side sorts updates after start boundaries and before end boundaries, so both are inclusive.
    boundaries = (
        lines.select("item_id", "order_id", F.col("at").alias("created_at"))
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn("at", F.col("created_at") + F.col("side") * MATCH_TOLERANCE)
    )
    update_events = updates.select("update_id", "order_id", "customer_id", "at")
    timeline = union_all(
        [boundaries, update_events.withColumns({"side": F.lit(0), "updates": F.lit(1)})]
    )
    running_counts = with_running_sums(
        timeline, ["order_id"], ["at", "side", "update_id", "item_id"], ["updates"]
    )
    running_counts = materialize(
        running_counts.drop("at", "side", "updates", "updates_total")
    )
    ranges = (
        running_counts.filter(F.col("item_id").isNotNull())
        .groupBy("item_id", "order_id", "created_at")
        .agg(
            F.min("updates_before").alias("start"), F.max("updates_before").alias("end")
        )
        .withColumn("matching_updates", F.col("end") - F.col("start"))
        .withColumn(
            "updates_before", F.when(F.col("matching_updates") > 0, F.col("start"))
        )
        .drop("start", "end")
    )
    indexed_updates = running_counts.filter(F.col("update_id").isNotNull()).select(
        "order_id",
        "updates_before",
        F.col("update_id").alias("first_update_id"),
        "customer_id",
    )
    return lookup_join(
        ranges,
        indexed_updates,
        ["order_id", "updates_before"],
        "left",
        origin=running_counts,
    ).drop("updates_before")


def stream_order_line_match(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    intake: Intake = Intake()
) -> DataFrame:
    """Join the line and order update streams to flag lines with no order update within one hour.

    Each line is written immediately, matched or not, and upserted when an update for its order arrives later.
    """
    job = StreamJob(spark, source, destination, "live_line_matches", intake)
    store = job.store

    def read_within_max_delay(
        table: str, event_time_col: str, *columns: str
    ) -> DataFrame:
        stream = job.read(table, arrival=F.col("received_at")).filter(
            arrival_delay(event_time_col) <= MAX_DELAY
        )
        return stream.select(*columns, "order_id", F.col(event_time_col).alias("at"))

    def process_batch(events: DataFrame) -> None:
        days = distinct_day_numbers(events, "at")
        logs = {"item_id": SEEN_LINES, "update_id": SEEN_UPDATES}
        new_lines, new_updates = map_concurrently(
            spark,
            lambda key: deduplicate_and_log(
                store, logs[key], events.dropna(subset=key), key, "at", days
            ),
            logs,
        )
        affected_ids = materialize(
            union_all([new_lines, new_updates]).select("order_id").distinct()
        )
        # New updates affect lines up to one hour away, and those lines can match updates one hour beyond that.
        lines, updates = (
            lookup_join(
                read_log_for_days(store, log, days, margin_days),
                affected_ids,
                "order_id",
                "left_semi",
            )
            for log, margin_days in ((SEEN_LINES, 1), (SEEN_UPDATES, 2))
        )
        store.write(
            MATCHES,
            match_lines(
                union_all([lines, new_lines.filter(F.col("order_id").isNull())]),
                updates,
            ),
        )

    line_stream = read_within_max_delay("order_item_feed", "created_at", "item_id")
    update_stream = read_within_max_delay(
        "order_updates", "changed_at", "update_id", "customer_id"
    )
    job.run(union_all([line_stream, update_stream]), process_batch)
    return store.read(MATCHES)
