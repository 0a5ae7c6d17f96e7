"""Check that task count, not task size, grows with the input, and that no rows are shuffled unnecessarily."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    max_partition_rows,
    rows,
    session_settings,
    fetch_sql_rows,
    write_shop,
)
from tillwise.baskets.recommendations import (
    select_top_recommendations,
    generate_candidates,
)
from tillwise.models.facts import orders_with_totals
from tillwise.operators import joins
from tillwise.plans.publishing import publish_business_reports
from tillwise.reports.business import sales_by_category
from tillwise.reports.markets import revenue_cube
from tillwise.reports.products import product_return_rates
from tillwise.reports.quality import data_quality_audit
from tillwise.sources import key_ranges
from tillwise.sources.batch_store import BatchStore, Table
from tillwise.sources.folders import Folder
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import open_shop

ROWS_PER_TASK = 500


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Simulate large tables: shrink tasks and use shuffle joins, leaving partition coalescing enabled."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    # Hot key detection uses a fixed sample size, which must be scaled down with the task size.
    monkeypatch.setattr(joins, "SAMPLED_HOT_ROWS", 30)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory):
    """Write a shop with 4,000 three-line orders, where every fifth line references the same product."""
    statuses = ("completed", "completed", "completed", "returned")
    return write_shop(
        tmp_path_factory.mktemp("busy"),
        customers=[(key,) for key in range(900)],
        products=[
            (key, None, f"category {key % 5}" if key % 7 else None, 3, 2)
            for key in range(200)
        ],
        orders=[
            (key, key % 901, date(2024, 1 + key % 3, 1), statuses[key % 4])
            for key in range(4_000)
        ],
        order_items=[
            (key, key // 3, key % 201 if key % 5 else 1, 1, 3, 3)
            for key in range(12_000)
        ],
    )


@pytest.fixture(scope="module")
def bulk_order_shop(tmp_path_factory):
    """Write a shop with 4,000 three-line orders and one 3,000-line order. A few lines have a null order id."""
    statuses = ("completed", "Returned", "cancelled", "pending")
    order_ids = [key // 3 if key % 500 else None for key in range(12_000)] + [
        4_001
    ] * 3_000
    return write_shop(
        tmp_path_factory.mktemp("bulk"),
        products=[(key, None, f"category {key % 2}", 3, 2) for key in range(4)],
        orders=[
            (key, key % 901, date(2024, 1, 1), statuses[key % 4])
            for key in range(4_002)
        ],
        order_items=[
            (key, order_id, key % 5, 1, 3, 3 if key % 7 else None)
            for key, order_id in enumerate(order_ids)
        ],
    )


@pytest.fixture
def stages(spark, request):
    """Yield a function that lists the Spark stages executed since this fixture was set up."""
    sc = spark.sparkContext
    job_group = request.node.nodeid

    def get_executed_stages():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        executed_stages = [
            info
            for info in map(tracker.getStageInfo, stage_ids)
            if info and info.numCompletedTasks
        ]
        return [status_store.lastStageAttempt(info.stageId) for info in executed_stages]

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_executed_stages
    sc.setLocalProperty("spark.jobGroup.id", None)


def max_shuffle_rows_per_task(get_stages):
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in get_stages())


def test_category_sales_task_size_is_bounded(spark, busy_shop, small_tasks, stages):
    assert_job_matches_sql(spark, sales_by_category, busy_shop)
    assert max_shuffle_rows_per_task(stages) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    ("how", "spread_by"), [("inner", None), ("left", "id"), ("left_anti", None)]
)
def test_lookup_join_handles_hot_and_null_keys_with_bounded_partitions(
    spark, small_tasks, how, spread_by
):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 != 1, F.col("id"))
    facts = spark.range(12_000, numPartitions=12).withColumn("key", join_key)
    lookup = spark.range(9_000).toDF("key")
    joined = joins.lookup_join(facts, lookup, "key", how, spread_by=spread_by)
    assert_same_rows(rows(joined), rows(facts.join(lookup, "key", how)))
    assert max_partition_rows(joined) < 4 * ROWS_PER_TASK


def test_cube_does_not_shuffle_rows_once_per_grouping_set(
    spark, busy_shop, small_tasks, stages
):
    assert_job_matches_sql(spark, revenue_cube, busy_shop)
    assert max(stage.shuffleWriteRecords() for stage in stages()) <= 12_000


def test_data_quality_audit_task_size_is_bounded(spark, busy_shop, small_tasks, stages):
    assert_job_matches_sql(spark, data_quality_audit, busy_shop)
    assert max_shuffle_rows_per_task(stages) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "key",
    ["CASE WHEN id % 2 = 0 THEN 7 WHEN id > 5 THEN id END", "nullif(id div 2, 3)"],
)
def test_key_counts_are_exact_with_bounded_partitions(spark, small_tasks, key):
    keys = spark.range(12_000).select(F.expr(key).alias("key"))
    assert_same_rows(
        rows(joins.key_counts(keys, "key")), rows(keys.groupBy("key").count())
    )
    assert max_partition_rows(joins.key_counts(keys, "key")) < ROWS_PER_TASK


def test_return_rates_task_size_is_bounded(spark, busy_shop, small_tasks, stages):
    assert_job_matches_sql(spark, product_return_rates, busy_shop)
    assert max_shuffle_rows_per_task(stages) < 10 * ROWS_PER_TASK


def test_return_rates_task_size_is_bounded_with_bulk_order(
    spark, bulk_order_shop, small_tasks, stages
):
    assert_job_matches_sql(spark, product_return_rates, bulk_order_shop)
    assert max_shuffle_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_published_reports_do_not_shuffle_all_lines_to_one_task(
    spark, busy_shop, small_tasks, stages
):
    assert_job_matches_sql(spark, publish_business_reports, busy_shop)
    assert max_shuffle_rows_per_task(stages) < 9_000


@pytest.mark.parametrize("source", ["busy_shop", "bulk_order_shop"])
def test_order_totals_task_size_is_bounded(spark, small_tasks, stages, request, source):
    shop_dir = request.getfixturevalue(source)
    orders = orders_with_totals(open_shop(spark, shop_dir))
    expected = """SELECT order_id, nullif(count(item_id), 0), if(count(item_id) > 0, count(subtotal), NULL),
                         sum(subtotal)
                  FROM shop_orders LEFT JOIN shop_order_items USING (order_id) GROUP BY ALL"""
    assert_same_rows(
        rows(orders, "order_id", "item_count", "priced_lines", "revenue"),
        fetch_sql_rows(shop_dir, expected),
    )
    assert max_shuffle_rows_per_task(stages) < 2 * ROWS_PER_TASK


def test_recommendations_are_ranked_without_shuffling_every_candidate(
    spark, many_partitions, stages
):
    history = spark.range(2_000).selectExpr(
        "id AS order_id", "id div 4 AS customer_id", "id % 200 AS product_id"
    )
    products = spark.range(200).selectExpr(
        "id AS product_id", "id % 20 AS range_id", "10L AS orders"
    )
    recommendations = select_top_recommendations(
        generate_candidates(materialize(history), materialize(products), 5),
        5,
        (0.1, 0.2, 0.3),
    )
    assert len(rows(recommendations)) == 500 * 5 * 3
    assert max(stage.shuffleWriteRecords() for stage in stages()) < 3 * 2_000


def test_lookup_across_all_key_ranges_shuffles_only_batch_rows(
    spark, tmp_path, monkeypatch, small_tasks, request
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_RANGE", 1_000)
    store = BatchStore(Folder(spark, tmp_path))
    table = key_ranges.RangedTable(
        store, Table("values", "id bigint, value bigint", keys=("id",)), "id"
    )
    table.replace(spark.range(6_000).withColumn("value", F.lit(1)))
    table.write(
        spark.range(0, 6_000, 3).withColumn("value", F.lit(2)),
        remove=spark.range(100, 101),
    )
    stages = request.getfixturevalue("stages")
    actual = rows(table.matching(spark.range(0, 6_000, 100)))
    assert_same_rows(
        actual,
        [(key, 1 if key % 3 else 2) for key in range(0, 6_000, 100) if key != 100],
    )
    assert max(stage.shuffleWriteRecords() for stage in stages()) < 200


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filter_has_no_false_negatives_regardless_of_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    keys = spark.range(-500, 500).selectExpr("nullif(id, 0) AS key")
    inserted_keys = keys.filter("key IS NULL OR key % 40 = 0").selectExpr(
        "int(key) AS key"
    )
    matched_keys = rows(joins.build_bloom_filter(inserted_keys, "key")(keys))
    assert (
        set(rows(inserted_keys)) <= set(matched_keys)
        and len(set(matched_keys)) == len(matched_keys) < 500
    )
