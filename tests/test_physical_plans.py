"""Check physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import rows, session_settings
from tillwise.plans.csv_exchange import load_csv_tables
from tillwise.plans.publishing import CONTROL_COLUMNS, refresh_dashboard_datasets
from tillwise.reports import business, changes, customers, products, retention
from tillwise.reports.dashboard import kpi_summary
from tillwise.sources import synthetic
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop


def get_physical_plan(df, capsys):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.explain()
    return capsys.readouterr().out


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.mark.parametrize("report", CONTROL_COLUMNS)
def test_reports_push_down_filters_and_prune_columns(spark, small_shop, capsys, report):
    plan = get_physical_plan(report(spark, small_shop), capsys)
    assert "EqualTo(status,completed)" in plan
    assert not re.search(
        "email|unit_price|stock|item_id|NestedLoop|Cartesian|Python", plan
    )


@pytest.mark.parametrize("report", CONTROL_COLUMNS)
def test_reports_do_not_force_broadcast_of_base_tables(
    spark, worked_example, many_partitions, capsys, report
):
    assert "Broadcast" not in get_physical_plan(report(spark, worked_example), capsys)


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_rfm_scores,
        customers.duplicate_customer_accounts,
        changes.order_updates_with_profile,
        products.product_return_rates,
        retention.new_vs_returning_revenue,
    ],
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    spark, small_shop, capsys, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(job(spark, small_shop), capsys),
    )


def test_top_products_limit_is_applied_before_shuffle(spark, small_shop, capsys):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(products.top_products_by_category(spark, small_shop), capsys),
    )


@pytest.fixture(scope="module")
def skewed_shop(spark):
    """Return a shop where one order accounts for a third of the order items."""
    catalogue = synthetic.generate_products(spark, 5_000)
    orders = synthetic.generate_orders(spark, 100, 60_000)
    skewed_order_id = F.when(F.col("item_id") % 3 == 0, 1).otherwise(F.col("order_id"))
    items = synthetic.generate_order_items(orders, catalogue).withColumn(
        "order_id", skewed_order_id
    )
    return Shop.of(
        products=catalogue, orders=orders, order_items=materialize(items.repartition(8))
    )


@pytest.mark.parametrize("job", [business.sales_by_category, products.stock_cover])
def test_hot_order_key_uses_broadcast_join(
    spark, skewed_shop, many_partitions, capsys, job
):
    plan = get_physical_plan(job(spark, skewed_shop), capsys)
    assert "SortMergeJoin [order_id" in plan and "Not(EqualTo(order_id,1))" in plan
    assert "BroadcastHashJoin [order_id" in plan


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (business.sales_by_category, 1),
        (kpi_summary, 1),
        (refresh_dashboard_datasets, 2),
    ],
)
def test_order_items_have_no_redundant_scans(
    spark, medium_shop, many_partitions, written, job, scans
):
    job(spark, medium_shop).transform(materialize)
    assert "".join(written).count("shop_order_items.parquet") == scans


def test_each_raw_record_is_parsed_once(spark, small_shop, written):
    load_csv_tables(spark, small_shop)
    assert sorted(re.findall(r"EqualTo\(dataset,(\w+)\)", "".join(written))) == sorted(
        BASE_TABLES
    )


def test_duplicates_in_every_table_are_counted_without_join_explosion(spark):
    def duplicate_rows(df):
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(10_000)))
        ).drop("copy")

    product = synthetic.generate_products(spark, 1)
    order = synthetic.generate_orders(spark, 1, 1).withColumn(
        "status", F.lit("completed")
    )
    item = synthetic.generate_order_items(order, product)
    shop = Shop.of(
        unique_ids=False,
        products=duplicate_rows(product),
        orders=duplicate_rows(order),
        order_items=duplicate_rows(item),
    )
    actual = rows(business.sales_by_category(spark, shop), "total_orders", "revenue")
    assert actual == [(1, item.first().subtotal * 10**12)]
