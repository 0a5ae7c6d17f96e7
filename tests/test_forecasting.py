"""Models with no exact expected output are evaluated by their accuracy on held-out data."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    reference_auc,
    rows,
    fetch_sql_rows,
    write_shop,
)
from tillwise.forecasting.customers import (
    BACKTEST_TABLE,
    churn_forward_backtest,
    customer_spend_forecast,
)
from tillwise.forecasting.revenue import revenue_forecast_next_month
from tillwise.reports.clusters import RFM_COLUMNS, customer_behaviour_clusters
from tillwise.reports.customers import customer_rfm_scores
from tillwise.sources.shop import open_shop
from tillwise.sources.warehouse import Warehouse

JOINED_LINES_SQL = """
    FROM shop_customers JOIN shop_orders USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
"""


def load_shop_as_of(spark, folder, cutoff_date):
    shop = open_shop(spark, folder)
    return shop.with_tables(
        orders=shop.orders.where(F.col("order_date") <= cutoff_date)
    )


def test_churn_predictions_cover_active_customers_without_leakage(spark, awkward_shop):
    predicted = churn_forward_backtest(spark, awkward_shop)
    expected_sql = f"""
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date <= DATE '2024-07-04'),
               DATE '2024-07-04' - max(order_date) FILTER (order_date <= DATE '2024-07-04') AS recency,
               (count(*) FILTER (order_date BETWEEN DATE '2024-07-05' AND DATE '2024-12-31') = 0)::INTEGER
        {JOINED_LINES_SQL} GROUP BY customer_id HAVING recency <= 180"""
    assert_same_rows(
        rows(predicted.drop("lapse_probability")),
        fetch_sql_rows(awkward_shop, expected_sql),
    )
    predicted_at_cutoff = churn_forward_backtest(
        spark, load_shop_as_of(spark, awkward_shop, date(2024, 7, 4))
    )
    assert_same_rows(
        rows(predicted.drop("lapsed")), rows(predicted_at_cutoff.drop("lapsed"))
    )


def test_churn_predictions_beat_recency_baseline(spark, large_shop, tmp_path):
    predicted = churn_forward_backtest(spark, large_shop, str(tmp_path)).toPandas()
    auc = {
        name: reference_auc(predicted.lapsed, predicted[name])
        for name in ("lapse_probability", "recency_days")
    }
    assert auc["lapse_probability"] > auc["recency_days"]
    stored_metrics = Warehouse(spark, str(tmp_path)).read(BACKTEST_TABLE)
    assert dict(rows(stored_metrics, "predictor", "roc_auc")) == pytest.approx(auc)


def test_spend_forecasts_cover_all_buyers_without_leakage(spark, awkward_shop):
    predicted = customer_spend_forecast(spark, awkward_shop)
    expected_sql = f"""
        SELECT customer_id, coalesce(sum(subtotal) FILTER (order_date <= DATE '2024-10-02'), 0),
               coalesce(sum(subtotal) FILTER (order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'), 0)
        {JOINED_LINES_SQL} GROUP BY customer_id HAVING min(order_date) <= DATE '2024-10-02'"""
    assert_same_rows(
        rows(predicted.drop("predicted_spend")),
        fetch_sql_rows(awkward_shop, expected_sql),
    )
    assert all(
        0 <= value < float("inf") for (value,) in rows(predicted, "predicted_spend")
    )
    predicted_at_cutoff = customer_spend_forecast(
        spark, load_shop_as_of(spark, awkward_shop, date(2024, 10, 2))
    )
    assert_same_rows(
        rows(predicted.drop("actual_spend")),
        rows(predicted_at_cutoff.drop("actual_spend")),
    )


def with_outliers(shop):
    """Move a third of the orders to a single pre-cutoff date, and a third of the line items into one such order."""
    in_spike = F.col("order_id") % 3 == 0
    spike_orders = shop.orders.where(in_spike & (F.col("status") == "completed")).join(
        shop.customers, "customer_id"
    )
    order_date = F.when(in_spike, date(2024, 8, 15)).otherwise(F.col("order_date"))
    order_id = F.when(
        F.col("item_id") % 3 == 0, max(rows(spike_orders, "order_id"))[0]
    ).otherwise(F.col("order_id"))
    return shop.with_tables(
        orders=shop.orders.withColumn("order_date", order_date),
        order_items=shop.order_items.withColumn("order_id", order_id),
    )


@pytest.mark.parametrize("disturbed", [False, True])
def test_spend_forecasts_beat_mean_baseline(spark, large_shop, disturbed):
    shop = open_shop(spark, large_shop)
    predicted = customer_spend_forecast(
        spark, with_outliers(shop) if disturbed else shop
    ).toPandas()
    actual = predicted.actual_spend.astype(float)
    forecast = predicted.predicted_spend
    assert (actual - forecast).abs().mean() < 0.8 * (
        actual - actual.mean()
    ).abs().mean()
    assert forecast[actual > 0].mean() > 2 * forecast[actual <= 0].mean()


def test_revenue_forecasts_beat_previous_month_baseline(spark, large_shop):
    backtest = (
        revenue_forecast_next_month(spark, large_shop)
        .where("month < '2025'")
        .toPandas()
    )
    actual = backtest.actual_revenue.astype(float)
    baseline = backtest.prev_month_revenue.astype(float)
    assert (actual - backtest.forecast_revenue).abs().sum() < 0.8 * (
        actual - baseline
    ).abs().sum()


def test_revenue_forecasts_cover_all_countries_without_leakage(spark, awkward_shop):
    forecasts = revenue_forecast_next_month(spark, awkward_shop)
    query = f"""SELECT country, strftime(order_date, '%Y-%m'), sum(subtotal) {JOINED_LINES_SQL}
                AND year(order_date) IN (2023, 2024) GROUP BY ALL"""
    revenue = Counter(
        {
            (country, month): amount or 0
            for country, month, amount in fetch_sql_rows(awkward_shop, query)
        }
    )
    months = [f"2024-{number:02d}" for number in range(6, 13)] + ["2025-01"]
    expected = [
        (
            country,
            month,
            revenue[country, month] if month < "2025" else None,
            revenue[country, prev_month],
        )
        for country in {country for country, _ in revenue}
        for prev_month, month in zip(months, months[1:])
    ]
    assert_same_rows(rows(forecasts.drop("forecast_revenue")), expected)
    cutoff_forecasts = revenue_forecast_next_month(
        spark, load_shop_as_of(spark, awkward_shop, date(2024, 9, 30))
    )
    full_by_country, cutoff_by_country = (
        dict(rows(df.where("month = '2024-10'"), "country", "forecast_revenue"))
        for df in (forecasts, cutoff_forecasts)
    )
    assert full_by_country == dict.fromkeys(full_by_country, 0) | cutoff_by_country


def test_revenue_forecasts_reproduce_seasonality_with_sharp_peak(spark, tmp_path):
    revenue = {month: 100 + 5 * month for month in range(1, 13)} | {11: 900}
    months = [(year, month) for year in (2023, 2024) for month in range(1, 13)]
    shop = write_shop(
        tmp_path,
        customers=[(1, None, None, "Norland")],
        orders=[
            (key, 1, date(*month, 5), "completed") for key, month in enumerate(months)
        ],
        order_items=[
            (key, key, 1, 1, None, Decimal(revenue[month]))
            for key, (_, month) in enumerate(months)
        ],
    )
    forecasts = rows(
        revenue_forecast_next_month(spark, shop).orderBy("month"), "forecast_revenue"
    )
    assert [value for (value,) in forecasts] == pytest.approx(
        [135, 140, 145, 150, 900, 160, 105]
    )


def test_clusters_are_compact(spark, medium_shop):
    clustered = customer_behaviour_clusters(spark, medium_shop).toPandas()
    points = np.log1p(clustered[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == clustered.cluster).mean() > 0.98
    assert (
        distances[np.arange(len(points)), clustered.cluster].sum()
        < 0.5 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "worked_example", "empty_shop"])
def test_every_buyer_is_assigned_a_cluster(spark, request, shop):
    folder = request.getfixturevalue(shop)
    clustered = customer_behaviour_clusters(spark, folder).where(
        F.col("cluster").between(0, 3)
    )
    columns = ("customer_id", *RFM_COLUMNS)
    assert_same_rows(
        rows(clustered, *columns), rows(customer_rfm_scores(spark, folder), *columns)
    )


def test_buyers_with_identical_features_share_a_cluster(spark, worked_example):
    shop = open_shop(spark, worked_example)
    orders = shop.orders.where("order_id IN (103, 104)").withColumn(
        "order_date", F.lit(date(2024, 7, 4))
    )
    assert rows(
        customer_behaviour_clusters(spark, shop.with_tables(orders=orders)), "cluster"
    ) == [(0,), (0,)]


@pytest.mark.parametrize(
    ("shop", "counts"), [("worked_example", [3, 3, 14]), ("empty_shop", [0, 0, 0])]
)
def test_forecasts_handle_sparse_or_empty_history(spark, request, shop, counts):
    models = (
        churn_forward_backtest,
        customer_spend_forecast,
        revenue_forecast_next_month,
    )
    results = [rows(model(spark, request.getfixturevalue(shop))) for model in models]
    assert list(map(len, results)) == counts
    assert all(np.isfinite(row[-1]) for result in results for row in result)
