"""Product recommendations for each customer, based on co-purchases.

Each product is linked to its nearest neighbour by co-purchase similarity, and the connected components form product
clusters (``range_id``). A customer's affinity for a product (``taste``) is their purchase count in its cluster times
the product's share of the cluster's sales. Recommendations are ranked by ``popularity + weight * taste``.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import fraction, or_zero
from tillwise.models.facts import sold_lines_with_products
from tillwise.operators.cooccurrence import nearest_neighbours, frequent_pairs
from tillwise.operators.frames import union_all
from tillwise.operators.graphs import connected_components
from tillwise.operators.groups import top_per_group
from tillwise.operators.joins import lookup_join, task_count
from tillwise.operators.ordered import with_running_sums
from tillwise.session import run_concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop

HISTORY_END = date(2024, 9, 30)
RECOMMENDATION_KEY = ["customer_id", "product_id"]

# Chunk size for popularity rankings, which bounds array sizes for customers who own much of the catalogue.
STRETCH = 1_000


def cluster_products(history: DataFrame) -> DataFrame:
    """Cluster all sold products by cosine similarity of their baskets and return ``product_id, range_id, orders``."""
    pairs = frequent_pairs(
        history.select("order_id", "product_id").toDF("basket", "item"), min_shared=2
    )
    edges = nearest_neighbours(
        pairs, 1, lambda shared, baskets: shared / F.sqrt(baskets)
    )
    clusters = connected_components(
        materialize(edges.select("node", "neighbour").toDF("first", "second"))
    )
    sales = history.groupBy("product_id").agg(F.count("*").alias("orders"))
    joined = sales.join(clusters.toDF("product_id", "range_id"), "product_id", "left")
    return materialize(
        joined.select(
            "product_id",
            F.coalesce("range_id", "product_id").alias("range_id"),
            "orders",
        )
    )


def _rank_by_popularity(products: DataFrame, *group_cols: str) -> DataFrame:
    """Return each product's zero-based rank (``place``) and ``share`` of orders, overall or per ``group_cols``."""
    order_by = [F.desc("orders"), "product_id"]
    sum_cols = ["orders", "products"]
    return with_running_sums(
        products.withColumn("products", F.lit(1)), group_cols, order_by, sum_cols
    ).select(
        "range_id",
        "product_id",
        F.col("products_before").alias("place"),
        fraction("orders", "orders_total").alias("share"),
    )


def _ranking_entry(**metrics: Column) -> Column:
    """Build a struct of a product and its ranking metrics. An entry without metrics marks an owned product."""
    fields = (
        metrics.get(name, F.lit(None)).cast("double").alias(name)
        for name in ("popularity", "share")
    )
    return F.struct("product_id", *fields)


def _get_top_ranked_products(
    owned: DataFrame, ranking: DataFrame, entry: Column, count: int, *group_cols: str
) -> DataFrame:
    """Return the top ``n + count`` entries of a ranking for each customer who owns ``n`` of its products.

    This always includes the top ``count`` products they do not own. Each chunk is returned as one ``entries``
    array, which is much cheaper to shuffle than one row per rank.
    """
    rank = F.col("place")
    sorted_entries = F.sort_array(F.collect_list(F.struct(rank, entry.alias("entry"))))[
        "entry"
    ]
    chunks = ranking.groupBy(*group_cols, (rank - rank % STRETCH).alias("first")).agg(
        sorted_entries.alias("entries")
    )
    required_chunks = (
        owned.groupBy("customer_id", "parts", *group_cols)
        .agg(
            (F.count("*") + count - 1).alias("last"),
            F.sum("purchases").alias("purchases"),
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0), "last", F.lit(STRETCH))))
    )
    length = F.least(F.col("last") - F.col("first") + 1, F.lit(STRETCH)).cast("int")
    joined = lookup_join(
        materialize(required_chunks), materialize(chunks), [*group_cols, "first"]
    )
    return joined.select(
        "customer_id",
        "parts",
        "purchases",
        F.slice("entries", 1, length).alias("entries"),
    )


def generate_candidates(
    history: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return ``customer_id, product_id, popularity, taste`` for products that can reach a customer's top ``count``.

    ``history`` has distinct ``order_id, customer_id, product_id`` rows and should be materialized; ``products`` is
    its ``cluster_products`` output. Within a cluster the score increases with popularity, so for any weight only
    the top products overall and in the customer's own clusters can qualify. This pruning is exact and leaves a few
    rows per purchase.

    The result is partitioned by customer and the salt column ``part``. The salt is null unless the customer owns
    more than ``STRETCH`` products, in which case it spreads their rows across several tasks.
    """
    purchases = materialize(
        history.groupBy(*RECOMMENDATION_KEY).agg(F.count("*").alias("purchases"))
    )
    salt_counts = purchases.groupBy("customer_id").agg(
        F.ceil(F.count("*") / STRETCH).alias("parts")
    )
    owned = lookup_join(
        purchases,
        materialize(salt_counts.filter(F.col("parts") > 1)),
        "customer_id",
        "left",
    )
    owned_with_clusters = lookup_join(
        owned, products.drop("orders"), "product_id", origin=purchases
    )
    global_ranking = materialize(
        _rank_by_popularity(products)
        .drop("range_id")
        .withColumnRenamed("share", "popularity")
    )
    cluster_ranking = _rank_by_popularity(products, "range_id").join(
        global_ranking.drop("place"), "product_id"
    )
    popularity = F.col("popularity")
    entries = F.col("entries")
    cluster_candidates = _get_top_ranked_products(
        owned_with_clusters,
        cluster_ranking,
        _ranking_entry(popularity=popularity, share=F.col("share")),
        count,
        "range_id",
    )
    global_candidates = _get_top_ranked_products(
        owned, global_ranking, _ranking_entry(popularity=popularity), count
    ).drop("purchases")
    excluded = owned.select(
        "customer_id", "parts", F.array(_ranking_entry()).alias("entries")
    )
    entry_groups = F.when(F.isnull("parts"), F.array(entries)).otherwise(
        F.transform(entries, lambda entry: F.array(entry))
    )
    return (
        union_all([cluster_candidates, global_candidates, excluded])
        .withColumn("entries", F.explode(entry_groups))
        .withColumn("part", F.pmod(F.xxhash64(entries[0]["product_id"]), "parts"))
        .repartition(task_count(purchases, fan_out=count), "customer_id", "part")
        .select("customer_id", "part", "purchases", F.inline(entries))
        .groupBy(*RECOMMENDATION_KEY, "part")
        .agg(
            F.max(popularity).alias("popularity"),
            or_zero(F.max(F.col("purchases") * F.col("share"))).alias("taste"),
            F.bool_or(popularity.isNull()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .drop("is_owned")
    )


def select_top_recommendations(
    candidates: DataFrame, count: int, weights: tuple[float, ...]
) -> DataFrame:
    """Return the top ``count`` candidates per customer and ``weight``, with ``score`` and ``offer_rank``.

    Ranking reuses the existing partitioning. Only the top rows of each salt bucket are shuffled again.
    """
    weighted = candidates.withColumn(
        "weight", F.explode(F.lit([float(weight) for weight in weights]))
    )
    scored = weighted.withColumn(
        "score", F.col("popularity") + F.col("weight") * F.col("taste")
    )

    def select_top(df: DataFrame, *group_cols: str) -> DataFrame:
        order_by = [F.desc("score"), "product_id"]
        return top_per_group(
            df, ["customer_id", *group_cols, "weight"], order_by, count, "offer_rank"
        )

    unsalted_top = select_top(scored.filter(F.isnull("part")), "part")
    return unsalted_top.unionByName(
        select_top(select_top(scored.filter(F.isnotnull("part")), "part"))
    ).drop("part")


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = HISTORY_END,
    count: int = 5,
    taste_weights: tuple[float, ...] = (0.003, 0.01, 0.03, 0.1, 0.3),
    trial_days: int = 90,
) -> DataFrame:
    """Recommend products that each buyer has not bought by the cutoff, and flag those they bought later.

    The weight is chosen from ``taste_weights`` by a backtest: recommendations are generated ``trial_days`` before
    the cutoff, and the weight with the most hits by the cutoff is used. Ties go to the smaller weight. Data after
    the cutoff never affects the recommendations.
    """
    if min(taste_weights, default=-1) < 0:
        raise ValueError(
            "At least one taste weight is needed, and none may be negative."
        )
    shop = open_shop(spark, source)
    dated_orders = shop.orders.filter(F.col("order_date").isNotNull())
    orders = lookup_join(
        dated_orders, shop.customers.select("customer_id"), "customer_id", "left_semi"
    )
    lines = sold_lines_with_products(shop.with_tables(orders=orders)).select(
        "order_id", *RECOMMENDATION_KEY, "order_date"
    )
    lines = materialize(lines.distinct())

    def is_on_or_before(day: date) -> Column:
        return F.col("order_date") <= day

    def generate_candidates_as_of(day: date) -> DataFrame:
        history = lines.filter(is_on_or_before(day))
        return generate_candidates(history, cluster_products(history), count)

    def select_best_weight() -> float:
        if len(taste_weights) == 1:
            return taste_weights[0]
        backtest = select_top_recommendations(
            generate_candidates_as_of(cutoff - timedelta(trial_days)),
            count,
            taste_weights,
        )
        purchases = (
            lines.filter(is_on_or_before(cutoff)).select(*RECOMMENDATION_KEY).distinct()
        )
        hits = dict(
            backtest.join(purchases, RECOMMENDATION_KEY)
            .groupBy("weight")
            .count()
            .collect()
        )
        return max(sorted(taste_weights), key=lambda weight: hits.get(weight, 0))

    weight, candidates = run_concurrently(
        spark, select_best_weight, lambda: generate_candidates_as_of(cutoff)
    )
    later_purchases = (
        lines.filter(~is_on_or_before(cutoff))
        .select(*RECOMMENDATION_KEY, F.lit(True).alias("bought_later"))
        .distinct()
    )
    return (
        select_top_recommendations(candidates, count, (weight,))
        .join(later_purchases, RECOMMENDATION_KEY, "left")
        .fillna({"bought_later": False})
        .select("customer_id", "offer_rank", "product_id", "score", "bought_later")
    )
