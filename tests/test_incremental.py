"""Incremental jobs must match a full rebuild regardless of interruptions, reruns or batch boundaries."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_job_matches_sql,
    assert_same_rows,
    read_shop,
    rows,
    crash_at_commit,
    write_shop,
)
from tillwise.incremental.backfill import backfill_daily_sales
from tillwise.incremental.ledger import OrderLedger
from tillwise.incremental.orders import merge_order_updates, upsert_orders
from tillwise.incremental.profiles import (
    customer_profile_history,
    merge_profile_updates,
)
from tillwise.incremental.totals import (
    refresh_churn_status_incrementally,
    refresh_mart_incrementally,
)
from tillwise.sources import key_ranges
from tillwise.sources.batch_store import BatchStore
from tillwise.sources.folders import Folder
from tillwise.sources.shop import open_shop

FEED_JOBS = [
    upsert_orders,
    refresh_mart_incrementally,
    refresh_churn_status_incrementally,
    customer_profile_history,
]


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 200)


@pytest.mark.parametrize("job", FEED_JOBS)
def test_applies_late_rows_at_or_before_high_watermark(
    spark, worked_example, tmp_path, job
):
    earlier = datetime(2025, 1, 2)
    watermark = datetime(2025, 1, 9)
    feeds = {
        "order_updates": [
            (9, 103, 2, date(2024, 7, 4), "completed", None, watermark, watermark)
        ],
        "order_item_feed": [(90, 101, 1, 1, None, Decimal(3), watermark, watermark)],
        "customer_updates": [
            (9, 1, None, None, "Norland", "Gold", None, None, watermark, watermark)
        ],
    }
    job(
        spark,
        write_shop(tmp_path / "before", **read_shop(worked_example) | feeds),
        str(tmp_path),
        batches=1,
    )
    feeds["order_updates"] += [
        (10, 101, 1, date(2023, 12, 31), "returned", None, watermark, watermark),
        (2, 102, 2, date(2024, 5, 1), "completed", None, earlier, earlier),
    ]
    feeds["order_item_feed"].append(
        (80, 103, 1, 1, None, Decimal(1_000), earlier, earlier)
    )
    feeds["customer_updates"] += [
        (10, 2, None, None, "Sudland", None, None, None, watermark, watermark),
        (2, 1, None, None, "Westland", "Gold", None, None, earlier, earlier),
    ]
    updated_shop = write_shop(tmp_path / "after", **read_shop(worked_example) | feeds)
    assert_job_matches_sql(spark, job, updated_shop, str(tmp_path), batches=1)


@pytest.mark.parametrize("job", FEED_JOBS)
def test_interrupted_job_resumes_with_different_batch_count_and_is_idempotent(
    spark, awkward_shop, tmp_path, job
):
    with pytest.raises(Stopped), crash_at_commit(3):
        job(spark, awkward_shop, str(tmp_path), batches=4)
    for _ in range(2):
        assert_job_matches_sql(spark, job, awkward_shop, str(tmp_path), batches=1)


@pytest.mark.parametrize(
    ("job", "merge", "feed"),
    [
        (upsert_orders, merge_order_updates, "order_updates"),
        (customer_profile_history, merge_profile_updates, "customer_updates"),
    ],
)
def test_replaying_old_updates_is_idempotent(
    spark, awkward_shop, tmp_path, job, merge, feed
):
    job(spark, awkward_shop, str(tmp_path), batches=1)
    store = BatchStore(Folder(spark, next(tmp_path.iterdir())))
    with store.batch():
        merge(
            store,
            open_shop(spark, awkward_shop)
            .table(feed)
            .filter(F.month("received_at") < 3),
        )
    assert_job_matches_sql(spark, job, awkward_shop, str(tmp_path))


def test_recomputes_only_affected_months_and_drops_empty_months(
    spark, worked_example, tmp_path, monkeypatch
):
    refresh_mart_incrementally(spark, worked_example, str(tmp_path))
    now = datetime(2025, 1, 2)
    date_updates = [(1, 102, 1, date(2024, 3, 1), "Completed", None, now, now)]
    updated_shop = write_shop(
        tmp_path / "later",
        **read_shop(worked_example) | {"order_updates": date_updates},
    )
    recomputed_ids = set()
    original_contributions = OrderLedger._contributions

    def spy_contributions(ledger, orders):
        recomputed_ids.update(rows(orders, "order_id"))
        return original_contributions(ledger, orders)

    monkeypatch.setattr(OrderLedger, "_contributions", spy_contributions)
    mart = rows(
        refresh_mart_incrementally(spark, updated_shop, str(tmp_path)),
        "month",
        "revenue",
        "mom_growth_pct",
    )
    assert recomputed_ids == {(102,)}
    assert [month for month, _, _ in mart] == [
        "2023-12",
        "2024-03",
        "2024-07",
        "2024-10",
        "2024-12",
    ]
    assert mart[1] == ("2024-03", 48, Decimal("-91.1"))


def count_partition_writes(destination):
    return Counter(
        path.name.removeprefix("month=") for path in destination.rglob("month=*")
    )


def test_resumed_backfill_skips_completed_months(spark, awkward_shop, tmp_path):
    with pytest.raises(Stopped), crash_at_commit(2):
        backfill_daily_sales(
            spark, awkward_shop, str(tmp_path), first_month="2023-03", months_per_step=2
        )
    assert_job_matches_sql(spark, backfill_daily_sales, awkward_shop, str(tmp_path))
    assert [
        count_partition_writes(tmp_path)[f"2023-0{month}"] for month in range(2, 8)
    ] == [1, 1, 1, 2, 2, 1]


def test_backfill_redo_overwrites_only_selected_partitions(
    spark, worked_example, tmp_path
):
    backfill_daily_sales(spark, worked_example, str(tmp_path))
    shop = open_shop(spark, worked_example)
    single_order_shop = shop.with_tables(orders=shop.orders.filter("order_id = 103"))
    table = backfill_daily_sales(
        spark, single_order_shop, str(tmp_path), first_month="2024-01", redo=True
    )
    assert_same_rows(
        rows(table.select("order_date").distinct()),
        [(date(2023, 12, 31),), (date(2024, 7, 4),)],
    )
    assert count_partition_writes(tmp_path) == {
        "2023-12": 1,
        "2024-02": 2,
        "2024-07": 2,
    }
