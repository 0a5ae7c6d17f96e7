"""Check each estimate against the exact result, within its documented error bound."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows, fetch_sql_rows
from tillwise.models.facts import sold_lines
from tillwise.reports import estimates
from tillwise.sources import synthetic
from tillwise.sources.shop import Shop, open_shop

COMPLETED_LINES_SQL = "(FROM shop_orders JOIN shop_order_items USING (order_id) WHERE status = 'completed')"


@pytest.fixture(params=["awkward_shop", "large_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_unique_buyers(spark, shop):
    exact = fetch_sql_rows(
        shop,
        f"""SELECT country, period, count(DISTINCT order_id), count(DISTINCT customer_id)
            FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), year(order_date) || '-Q' || quarter(order_date),
                                    year(order_date)::VARCHAR, 'all']) AS period
                  FROM {COMPLETED_LINES_SQL} JOIN shop_customers USING (customer_id) WHERE order_date IS NOT NULL)
            GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3] for row in rows(estimates.approx_unique_buyers(spark, shop))
    }
    assert actual == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03, abs=1)


def test_order_value_quantiles(spark, shop):
    orders = f"""SELECT strftime(order_date, '%Y-%m') AS month, order_id, sum(subtotal) AS total
                 FROM {COMPLETED_LINES_SQL} GROUP BY ALL"""
    values = dict(
        fetch_sql_rows(
            shop,
            f"SELECT month, list(total) FROM ({orders}) WHERE total IS NOT NULL GROUP BY month",
        )
    )
    actual = rows(estimates.approx_order_value_quantiles(spark, shop))
    expected = [
        (month, percentile, len(values[month]))
        for month in values
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for month, percentile, count, estimate in actual:
        assert estimate in values[month]
        assert (
            sum(value < estimate for value in values[month])
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            sum(value <= estimate for value in values[month])
            >= (percentile / 100 - 0.005) * count
        )


def check_best_sellers(actual, exact):
    line_counts = Counter()
    for year, quarter, _, count in exact:
        line_counts[year, quarter] += count
    reported = {row[:3]: row[3:] for row in actual}
    assert reported.keys() <= {row[:3] for row in exact}
    for year, quarter, product, count in exact:
        total_lines = line_counts[year, quarter]
        if estimate := reported.get((year, quarter, product)):
            assert count >= 0.004 * total_lines
            assert estimate == (
                pytest.approx(count, abs=0.001 * total_lines),
                total_lines,
            )
        else:
            assert count < 0.005 * total_lines


def test_best_sellers(spark, shop):
    query = f"""SELECT year(order_date), quarter(order_date), product_id, count(*) FROM {COMPLETED_LINES_SQL}
                WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""
    check_best_sellers(
        rows(estimates.approx_best_sellers(spark, shop)), fetch_sql_rows(shop, query)
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    orders = synthetic.generate_orders(spark, customers=10, count=1_000)
    product = F.floor(F.pow(10**9, F.pmod(F.xxhash64("id"), F.lit(10**6)) / 10**6))
    items = spark.range(2_000_000).select(
        (F.col("id") % 1_000 + 1).alias("order_id"), product.alias("product_id")
    )
    shop = Shop.of(orders=orders, order_items=items)
    exact = rows(
        sold_lines(shop)
        .groupBy(F.year("order_date"), F.quarter("order_date"), "product_id")
        .count()
    )
    assert len(exact) > 8 * 5 * estimates.TRACKED_PRODUCTS
    check_best_sellers(rows(estimates.approx_best_sellers(spark, shop)), exact)


def test_category_overlap(spark, shop):
    buyers_sql = f"""SELECT category, list(DISTINCT customer_id) FROM {COMPLETED_LINES_SQL} JOIN shop_products USING (product_id)
                 WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY category"""
    buyers = {
        category: set(customers)
        for category, customers in fetch_sql_rows(shop, buyers_sql)
    }
    actual = rows(estimates.approx_category_buyer_overlap(spark, shop))
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(buyers), 2))
    for first, second, approx_union, approx_intersection in actual:
        union = len(buyers[first] | buyers[second])
        intersection = len(buyers[first] & buyers[second])
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=0.03 * union
        )


def test_sampled_revenue(spark, shop):
    exact = fetch_sql_rows(
        shop,
        """SELECT month, count(*), sum(total), sum(total * total)
           FROM (SELECT strftime(order_date, '%Y-%m') AS month, order_id, coalesce(sum(subtotal), 0)::DOUBLE AS total
                 FROM shop_orders LEFT JOIN shop_order_items USING (order_id) WHERE status = 'completed' GROUP BY ALL)
           GROUP BY month""",
    )
    actual = {
        row[0]: row[1:] for row in rows(estimates.sampled_revenue_estimate(spark, shop))
    }
    assert len(actual) == len(exact)
    for month, order_count, revenue, sum_of_squares in exact:
        actual_count, sample_size, estimate, _ = actual[month]
        assert actual_count == order_count and abs(
            sample_size - order_count / 10
        ) <= 6 * math.sqrt(order_count * 0.09)
        assert abs(float(estimate) - revenue) <= 6 * math.sqrt(9 * sum_of_squares)


def test_standard_error_matches_sample_regardless_of_row_order(spark, medium_shop):
    orders = open_shop(spark, medium_shop).orders
    items = orders.select("order_id", F.lit(2).cast("decimal(18,2)").alias("subtotal"))
    actual, repartitioned = (
        rows(
            estimates.sampled_revenue_estimate(
                spark, Shop.of(orders=df, order_items=items)
            )
        )
        for df in (orders, orders.repartition(7))
    )
    assert_same_rows(actual, repartitioned)
    for _, _, sample_size, estimate, standard_error in actual:
        assert (estimate, standard_error) == (
            20 * sample_size,
            pytest.approx(math.sqrt(360 * sample_size)),
        )
