"""A batch must read what it touches, however long the history behind it is."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows, write_shop, write_table
from tillwise.churn.forest import ChurnSettings
from tillwise.incremental.orders import upsert_orders
from tillwise.incremental.profiles import customer_profile_history
from tillwise.incremental.totals import (
    refresh_churn_status_incrementally,
    refresh_mart_incrementally,
)
from tillwise.operators.frames import literal_table
from tillwise.sources import key_ranges
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.folders import Folder
from tillwise.sources.key_ranges import RangedTable
from tillwise.streaming.churn import stream_churn_alerts, stream_churn_scoring
from tillwise.streaming.orders import stream_order_status_board
from tillwise.streaming.runner import Intake
from tillwise.streaming.sales import stream_monthly_revenue

NOW = datetime(2025, 1, 2)
BATCH = {
    "order_updates": [(1, 150, 151, NOW.date(), "returned", None, NOW, NOW)],
    "order_item_feed": [(152, 153, 1, 1, None, 9, NOW, NOW)],
    "customer_updates": [(1, 150, None, None, "Norland", None, None, None, NOW, NOW)],
}


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 100)


@pytest.fixture
def lookups(monkeypatch):
    """The number of rows in the ranges that each lookup opens."""
    counts, near = [], RangedTable.near

    def counting(table, batch):
        counts.append((found := near(table, batch)).count())
        return found

    monkeypatch.setattr(RangedTable, "near", counting)
    return counts


def test_a_growing_table_is_resized_and_lookups_open_only_their_range(
    spark, tmp_path, capsys
):
    store = BatchStore(Folder(spark, tmp_path))
    table = RangedTable(
        store, Table("values", "id bigint, value bigint", keys=("id",)), "id"
    )
    wanted = literal_table(spark, [(7_000,), (None,)], "id bigint")
    for first, last in [(0, 50), (50, 300), (300, 3_000)]:
        with store.batch():
            table.write(
                spark.range(first, last)
                .select(F.col("id") * 1_000, "id")
                .toDF("id", "value")
            )
        assert table.near(wanted).count() <= 110
    with store.batch():
        table.write(
            literal_table(spark, [(None, 1)], "id bigint, value bigint"), remove=wanted
        )
    near = RangedTable(
        BatchStore(store.folder),
        Table("values", "id bigint, value bigint", ("id",)),
        "id",
    ).near(wanted)
    assert_same_rows(rows(near.filter("value IN (1, 7)")), [(None, 1), (1_000, 1)])
    assert table.read().count() == 3_000
    near.explain()
    assert "PartitionFilters: [isnotnull(key_range" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        upsert_orders,
        customer_profile_history,
        refresh_mart_incrementally,
        refresh_churn_status_incrementally,
        stream_order_status_board,
        stream_monthly_revenue,
        stream_churn_scoring,
    ],
)
def test_a_batch_reads_about_the_same_with_ten_times_the_history(
    spark, tmp_path, lookups, job
):
    def rows_read(history):
        lookups.clear()
        folder = tmp_path / str(history)
        ids = range(history)
        tables = BATCH | {
            "customers": [(key,) for key in ids],
            "products": [(key,) for key in ids],
            "orders": [(key, key, NOW.date(), "completed") for key in ids],
            "order_items": [(key, key, key, 1, None, 5) for key in ids],
        }
        write_table(
            folder / "order_updates" / "1.parquet",
            "order_updates",
            BATCH["order_updates"],
        )
        write_table(
            folder / "order_items" / "1.parquet",
            "order_items",
            tables["order_items"][150:152],
        )
        options = (
            {"intake": Intake(str(folder))} if job.__name__.startswith("stream") else {}
        )
        if job is stream_churn_scoring:
            # The forest needs some churned buyers to learn from.
            tables["orders"][:20] = [
                (key, key, date(2023, 1, 2), "completed") for key in ids[:20]
            ]
            options["settings"] = ChurnSettings(num_trees=1, max_depth=1)
        job(spark, write_shop(folder, **tables), **options)
        return sum(lookups)

    assert 0 < rows_read(2_000) <= 1.1 * rows_read(200)


def test_closing_an_alert_reads_about_the_same_with_ten_times_the_history(
    spark, tmp_path, empty_shop, lookups
):
    def rows_read(history):
        folder = tmp_path / str(history)
        silent = [(key, key, date(2024, 1, 2), "completed") for key in range(history)]
        for name, orders in (
            ("silent", silent),
            ("return", [(-1, 150, date(2024, 12, 2), "completed")]),
        ):
            lookups.clear()
            write_table(folder / "orders" / f"{name}.parquet", "orders", orders)
            alerts = stream_churn_alerts(
                spark, empty_shop, str(folder / "results"), intake=Intake(str(folder))
            )
        assert rows(alerts.dropna(subset="returned_on"), "customer_id") == [(150,)]
        return sum(lookups)

    assert 0 < rows_read(2_000) <= 1.1 * rows_read(200)
