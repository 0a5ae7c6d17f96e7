"""Check that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    max_partition_rows,
    read_shop,
    rows,
    fetch_sql_rows,
    crash_at_commit,
    write_table,
)
from tillwise.churn.forest import ChurnSettings
from tillwise.sources import batch_store, key_ranges
from tillwise.sources.batch_store import BatchStore
from tillwise.sources.folders import Folder
from tillwise.streaming.churn import stream_churn_alerts, stream_churn_scoring
from tillwise.streaming.ingest import stream_csv_order_ingest
from tillwise.streaming.orders import (
    match_lines,
    stream_order_line_match,
    stream_order_status_board,
)
from tillwise.streaming.runner import Intake
from tillwise.streaming.sales import (
    MONTHLY_REVENUE,
    TOO_LATE_LINES,
    stream_hourly_category_sales,
    stream_monthly_revenue,
    stream_trending_products,
)

STREAMED_TABLES = {
    stream_monthly_revenue: ["order_items"],
    stream_hourly_category_sales: ["order_item_feed"],
    stream_trending_products: ["order_item_feed"],
    stream_order_status_board: ["order_updates"],
    stream_order_line_match: ["order_item_feed", "order_updates"],
    stream_churn_alerts: ["orders"],
}
SMALL_FOREST = ChurnSettings(num_trees=5, max_depth=4)


def write_shuffled_landing_files(shop, landing_dir, tables):
    """Split each table's rows randomly across three files and return a config that reads one file per batch."""
    for table in tables:
        records = read_shop(shop)[table]
        random.Random(table).shuffle(records)
        for file_index in range(3):
            write_table(
                landing_dir / table / f"{file_index}.parquet",
                table,
                records[file_index::3],
            )
    return Intake(landing=str(landing_dir), files_per_batch=1)


def run_until_caught_up(spark, job, shop, landing_dir, **options):
    """Run a streaming job until it has processed every file in the landing directory."""
    return job(
        spark,
        shop,
        str(landing_dir / "results"),
        intake=Intake(str(landing_dir)),
        **options,
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_output_is_unaffected_by_out_of_order_arrival_and_restart(
    spark, awkward_shop, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(batch_store, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 100)
    stream_config = write_shuffled_landing_files(
        awkward_shop, tmp_path / "landing", STREAMED_TABLES[job]
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), crash_at_commit(2):
        job(spark, awkward_shop, str(tmp_path), intake=stream_config)
    assert_job_matches_sql(
        spark, job, awkward_shop, str(tmp_path), intake=stream_config
    )


def test_polling_job_updates_table_until_stopped(spark, worked_example, tmp_path):
    def ingest_and_get_revenue(batch_number, subtotal):
        write_table(
            tmp_path / "draft.parquet",
            "order_items",
            [(batch_number, 101, 1, 1, None, Decimal(subtotal))],
        )
        (tmp_path / "draft.parquet").rename(
            tmp_path / "order_items" / f"{batch_number}.parquet"
        )
        deadline = time.monotonic() + 120
        while (
            store := BatchStore(Folder(spark, tmp_path / "live_monthly_revenue"))
        ).version < batch_number:
            assert time.monotonic() < deadline
            time.sleep(0.2)
        return rows(store.read(MONTHLY_REVENUE), "revenue")

    (tmp_path / "order_items").mkdir()
    stream_config = Intake(str(tmp_path), poll_seconds=1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_monthly_revenue,
            spark,
            worked_example,
            str(tmp_path),
            intake=stream_config,
        )
        try:
            assert ingest_and_get_revenue(1, 5) == [(5,)]
            assert ingest_and_get_revenue(2, 7) == [(12,)]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result(), "line_count") == [(2,)]


def test_late_arriving_lines_are_written_to_separate_table(
    spark, awkward_shop, tmp_path
):
    stream_hourly_category_sales(spark, awkward_shop, str(tmp_path))
    store = BatchStore(Folder(spark, tmp_path / "live_hourly_sales"))
    expected_sql = "SELECT DISTINCT * FROM order_item_feed WHERE received_at > created_at + INTERVAL 168 HOUR"
    assert store.version == 3
    assert_same_rows(
        rows(store.read(TOO_LATE_LINES)), fetch_sql_rows(awkward_shop, expected_sql)
    )


def test_match_across_midnight_is_preserved_after_later_order_update(
    spark, empty_shop, tmp_path
):
    def ingest_and_get_matches(table, key, record, event_time):
        write_table(
            tmp_path / table / f"{key}.parquet",
            table,
            [(key, *record, event_time, event_time)],
        )
        matches = run_until_caught_up(
            spark, stream_order_line_match, empty_shop, tmp_path
        )
        return rows(matches, "matching_updates", "first_update_id")

    (tmp_path / "order_updates").mkdir()
    order = (7, None, None, None, None)
    # January 8 and 9 fall in different weekly storage partitions.
    assert ingest_and_get_matches(
        "order_item_feed", 1, order, datetime(2025, 1, 9, 0, 10)
    ) == [(0, None)]
    assert ingest_and_get_matches(
        "order_updates", 2, order, datetime(2025, 1, 8, 23, 50)
    ) == [(1, 2)]
    assert ingest_and_get_matches(
        "order_updates", 3, order, datetime(2025, 1, 12, 12, 0)
    ) == [(1, 2)]


def test_churn_alert_opens_on_inactivity_closes_on_reorder_and_is_retracted_by_late_order(
    spark, empty_shop, tmp_path
):
    def ingest_and_get_alerts(as_of, *order_dates):
        for day in order_dates:
            write_table(
                tmp_path / "orders" / f"{day}.parquet",
                "orders",
                [(day.toordinal(), 9, day, "completed")],
            )
        return rows(
            run_until_caught_up(
                spark, stream_churn_alerts, empty_shop, tmp_path, as_of=as_of
            )
        )

    first_order_date = date(2024, 1, 1)
    churn_date = date(2024, 6, 30)
    reorder_date = date(2024, 8, 1)
    assert (
        ingest_and_get_alerts(date(2024, 6, 29), first_order_date, reorder_date) == []
    )
    assert ingest_and_get_alerts(churn_date) == [
        (9, first_order_date, churn_date, None)
    ]
    assert ingest_and_get_alerts(reorder_date) == [
        (9, first_order_date, churn_date, reorder_date)
    ]
    assert ingest_and_get_alerts(reorder_date, date(2024, 4, 1)) == []


def test_csv_files_are_ingested_exactly_once(spark, empty_shop, tmp_path):
    def ingest_csv(filename, *records):
        (tmp_path / "orders_csv").mkdir(exist_ok=True)
        header = "order_id,customer_id,order_date,status,shipping_country"
        (tmp_path / "orders_csv" / filename).write_text(
            "\n".join([header, *records, ""])
        )
        if filename == "b.csv":
            os.utime(
                tmp_path / "orders_csv" / filename, (10**9, 10**9)
            )  # Backdate to simulate an archived file.
        return sorted(
            rows(
                run_until_caught_up(
                    spark, stream_csv_order_ingest, empty_shop, tmp_path
                )
            )
        )

    # The unterminated quote is a synthetic edge case; it must not consume the next record.
    first_summary = ("a.csv", 2, 1, date(2024, 1, 2), date(2024, 3, 4))
    assert ingest_csv(
        "a.csv", "1,1,2024-01-02,x,y", '2,1,,"open,y', "3,1,2024-03-04,x,y"
    ) == [first_summary]
    assert ingest_csv("b.csv", "", "4,,,,", '5,,,"two', 'lines",') == [
        first_summary,
        ("b.csv", 2, 0, None, None),
    ]


def test_bulk_order_line_matching_is_spread_across_tasks(spark, many_partitions):
    event_time = F.lit("2025-01-02 12:00:00").cast("timestamp_ntz").alias("at")
    order_id = F.when(F.col("id") % 2 == 0, 7).alias("order_id").cast("long")
    lines = spark.range(8_000).select(
        F.col("id").alias("item_id"), order_id, event_time
    )
    updates = (
        spark.range(7, 9)
        .select("id", "id", "id", event_time)
        .toDF("update_id", "order_id", "customer_id", "at")
    )
    matched = match_lines(lines, updates)
    assert_same_rows(
        rows(matched.groupBy("first_update_id").count()), [(7, 4_000), (None, 4_000)]
    )
    assert max_partition_rows(matched) < 2_000


def test_churn_score_is_deleted_when_only_order_is_returned(
    spark, small_shop, tmp_path
):
    ((order_id, customer_id),) = fetch_sql_rows(
        small_shop,
        """SELECT min(order_id), customer_id
           FROM shop_orders SEMI JOIN shop_order_items USING (order_id) SEMI JOIN shop_customers USING (customer_id)
           GROUP BY customer_id HAVING count(*) = 1 ORDER BY 1 LIMIT 1""",
    )

    def ingest_and_get_scored_customers(update_id, status):
        event_time = datetime(2025, 1, update_id)
        update = (
            update_id,
            order_id,
            customer_id,
            event_time.date(),
            status,
            None,
            event_time,
            event_time,
        )
        write_table(
            tmp_path / "order_updates" / f"{update_id}.parquet",
            "order_updates",
            [update],
        )
        return rows(
            run_until_caught_up(
                spark, stream_churn_scoring, small_shop, tmp_path, settings=SMALL_FOREST
            ),
            "customer_id",
        )

    assert ingest_and_get_scored_customers(1, "completed") == [(customer_id,)]
    assert ingest_and_get_scored_customers(2, "returned") == []
