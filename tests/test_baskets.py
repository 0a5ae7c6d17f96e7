import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_job_matches_sql,
    assert_same_rows,
    connect_duckdb,
    max_partition_rows,
    rows,
    fetch_sql_rows,
    write_shop,
)
from tillwise.baskets import recommendations
from tillwise.baskets.affinity import frequent_product_bundles, product_pair_affinity
from tillwise.baskets.network import product_centrality, product_families
from tillwise.baskets.recommendations import (
    select_top_recommendations,
    generate_candidates,
    cluster_products,
    product_recommendations,
)
from tillwise.operators import cooccurrence, graphs
from tillwise.operators.cooccurrence import frequent_itemsets, frequent_pairs
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import open_shop

JOINED_LINES_SQL = """
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed'
"""


@pytest.mark.parametrize("min_shared", [2, 4])
def test_frequent_itemsets_match_brute_force(
    spark, many_partitions, monkeypatch, min_shared
):
    monkeypatch.setattr(cooccurrence, "TILE_SIZE", 3)
    monkeypatch.setattr(cooccurrence, "ORDINARY_BASKET", 4)
    rng = random.Random(min_shared)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 3, 3, 5, 9, 9, 14])))
        for _ in range(40)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_itemsets(
        materialize(spark.createDataFrame(basket_items, "basket long, item long")),
        min_shared,
        4,
    )
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    assert_same_rows(
        rows(itemsets_df),
        [
            (list(subset), count)
            for subset, count in counts.items()
            if count >= min_shared
        ],
    )


def test_full_catalogue_basket_is_counted_without_pair_explosion(spark):
    full_basket_df = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 6), (2, 7), (3, 6), (3, 7)], "basket long, item long"
    )
    result = frequent_pairs(full_basket_df.union(small_baskets_df), 2)
    assert_same_rows(
        rows(result.pairs, "first", "second", "shared"), [(5, 6, 2), (6, 7, 3)]
    )
    assert result.blocks is None


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(2).sample(range(10_000), 1_000)
    chain = ids[:700]
    star = ids[700:998]
    pair = ids[998:]
    edges = [*pairwise(chain), *((star[0], spoke) for spoke in star[1:]), tuple(pair)]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        graphs.connected_components(
            spark.createDataFrame(edges, "first long, second long")
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def power_iteration(shop, iterations):
    products = [
        product_id
        for (product_id,) in fetch_sql_rows(
            shop, "SELECT product_id FROM shop_products"
        )
    ]
    weights = np.zeros((len(products), len(products)))
    for (basket,) in fetch_sql_rows(
        shop, f"SELECT list(DISTINCT product_id) {JOINED_LINES_SQL} GROUP BY order_id"
    ):
        for first, second in permutations(basket, 2):
            weights[products.index(first), products.index(second)] += 1
    weights[weights < 2] = 0
    degrees = (weights > 0).sum(axis=1)
    assert degrees.min() == 0
    weights[degrees == 0] = 1
    scores = np.full(len(products), 1 / len(products))
    for _ in range(iterations):
        scores = 0.15 / len(products) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return list(zip(products, degrees.tolist(), scores.tolist()))


def test_centrality_matches_dense_power_iteration(spark, awkward_shop, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 7)
    assert_same_rows(
        rows(product_centrality(spark, awkward_shop)), power_iteration(awkward_shop, 20)
    )


def write_basket_shop(folder, num_products, baskets):
    line_items = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    return write_shop(
        folder,
        customers=[(order,) for order in range(len(baskets))],
        products=[(product,) for product in range(num_products)],
        orders=[
            (order, order, date(2024, 1, 1), "completed")
            for order in range(len(baskets))
        ],
        order_items=[(item_id, *item) for item_id, item in enumerate(line_items)],
    )


def test_overlapping_bulk_baskets_match_full_pair_enumeration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "ORDINARY_BASKET", 4)
    rng = random.Random(1)
    bulk_baskets = [
        range(30),
        range(30),
        range(10, 45),
        range(20, 50),
        range(0, 50, 2),
        *[range(52, 58)] * 3,
    ]
    small_baskets = [
        rng.choices(range(55), [1 / (1 + index % 25) for index in range(55)], k=2)
        for _ in range(600)
    ]
    shop = write_basket_shop(tmp_path, 60, bulk_baskets + small_baskets)
    for job in (product_pair_affinity, product_families):
        assert_job_matches_sql(spark, job, shop)
    assert_same_rows(
        rows(product_centrality(spark, shop, iterations=3)), power_iteration(shop, 3)
    )


def test_identical_full_catalogue_baskets_avoid_pair_explosion(spark, tmp_path):
    size = 100_000
    shop = write_basket_shop(tmp_path, size, [range(size), range(size), [7, 70_000]])
    affinity_df = (
        product_pair_affinity(spark, shop).where("product_id = 7").orderBy("pair_rank")
    )
    assert rows(affinity_df, "other_product_id", "shared_baskets") == [
        (70_000, 3),
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 2),
    ]
    assert rows(frequent_product_bundles(spark, shop)) == []
    families_df = (
        product_families(spark, shop, min_shared=2).drop("product_id").distinct()
    )
    assert rows(families_df) == [(0, size, size - 1)]
    centrality_df = product_centrality(spark, shop, iterations=2).agg(
        F.min("neighbours"), F.sum("score")
    )
    assert_same_rows(rows(centrality_df), [(size - 1, 1.0)])
    recommendations_df = product_recommendations(
        spark, shop, taste_weights=(0.1,)
    ).orderBy("offer_rank")
    assert rows(recommendations_df, "customer_id", "product_id") == [
        (2, product) for product in range(5)
    ]


def test_hub_node_joins_are_spread_across_partitions(spark, many_partitions):
    spokes_df = spark.range(16_000).select(
        F.col("id").alias("basket"), (F.col("id") % 8_000 + 1).alias("item")
    )
    star = frequent_pairs(
        materialize(spokes_df.union(spokes_df.withColumn("item", F.lit(0)))), 2
    )
    assert max_partition_rows(star.with_baskets(star.pairs, "first")) < 4_000
    components_df = graphs.connected_components(star.pairs.select("first", "second"))
    assert (
        max_partition_rows(components_df) < 4_000
        and components_df.select("component").distinct().count() == 1
    )


def test_recommendations_match_brute_force_top_k(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "STRETCH", 4)
    rng = random.Random(4)
    orders = [
        (rng.randrange(25), set(rng.sample(range(30), rng.randint(1, 4))))
        for _ in range(90)
    ]
    orders += [(98, {product}) for product in range(28)] + [
        (99, {product}) for product in range(30)
    ]
    purchases = defaultdict(Counter)
    for customer, basket in orders:
        purchases[customer].update(basket)
    sales = Counter(product for _, basket in orders for product in basket)
    pair_counts = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )
    clusters = {product: {product} for product in sales}
    for product in sales:
        neighbours = [
            (-pair_counts[product, other] / sales[other] ** 0.5, other)
            for other in sales
            if pair_counts[product, other] > 1
        ]
        if neighbours:
            clusters |= dict.fromkeys(
                merged := clusters[product] | clusters[min(neighbours)[1]], merged
            )

    def score(customer, product):
        cluster_share = sales[product] / sum(
            sales[other] for other in clusters[product]
        )
        preference = (
            sum(purchases[customer][other] for other in clusters[product])
            * cluster_share
        )
        return sales[product] / sales.total() + 0.2 * preference

    expected = []
    for customer, products in purchases.items():
        ranked = sorted(
            (-score(customer, product), product)
            for product in sales.keys() - products.keys()
        )
        expected += [
            (customer, product, -neg_score, rank)
            for rank, (neg_score, product) in enumerate(ranked[:5], 1)
        ]
    line_items = [
        (order_id, customer, product)
        for order_id, (customer, basket) in enumerate(orders)
        for product in basket
    ]
    history_df = materialize(
        spark.createDataFrame(
            line_items, "order_id long, customer_id long, product_id long"
        )
    )
    recommendations_df = select_top_recommendations(
        generate_candidates(history_df, cluster_products(history_df), 5), 5, (0.2,)
    )
    assert_same_rows(
        rows(recommendations_df, "customer_id", "product_id", "score", "offer_rank"),
        expected,
    )


def test_recommendations_outperform_random_and_best_seller_baselines(spark, large_shop):
    recommended = product_recommendations(spark, large_shop).toPandas()
    purchases = (
        connect_duckdb(large_shop)
        .sql(
            f"""SELECT customer_id, product_id, min(order_date) > DATE '2024-09-30' AS later {JOINED_LINES_SQL}
            AND order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY ALL"""
        )
        .df()
    )
    history = purchases[~purchases.later]
    assert recommended.groupby(
        "customer_id"
    ).product_id.nunique().to_dict() == dict.fromkeys(history.customer_id, 5)
    assert recommended.merge(history).empty
    assert (
        recommended.bought_later.sum()
        == recommended.merge(purchases).bought_later.sum()
        == len(recommended.merge(purchases))
    )
    random_hit_rate = purchases.later.sum() / (
        history.customer_id.nunique() * history.product_id.nunique()
    )
    assert recommended.bought_later.mean() > 10 * random_hit_rate
    best_sellers_df = product_recommendations(spark, large_shop, taste_weights=(0,))
    assert (
        recommended.bought_later.sum()
        > 1.1 * best_sellers_df.where("bought_later").count()
    )


def test_orders_after_cutoff_do_not_leak_into_recommendations(spark, awkward_shop):
    shop = open_shop(spark, awkward_shop)
    truncated_shop = shop.with_tables(
        orders=shop.orders.where(F.col("order_date") <= date(2024, 9, 30))
    )
    actual, expected = (
        rows(product_recommendations(spark, source).drop("bought_later"))
        for source in (shop, truncated_shop)
    )
    assert actual
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", [product_centrality, product_recommendations])
def test_empty_input_returns_no_rows(spark, empty_shop, job):
    assert rows(job(spark, empty_shop)) == []
