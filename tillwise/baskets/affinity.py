"""Product pair affinity and frequent itemset mining over order baskets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.money import fraction
from tillwise.models.facts import sold_lines
from tillwise.operators.cooccurrence import (
    nearest_neighbours,
    frequent_itemsets,
    frequent_pairs,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Materialize the distinct products (``item``) in each order (``basket``), ignoring quantities."""
    basket_items = order_lines.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(basket_items.dropna().distinct())


def count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def product_pair_affinity(
    spark: SparkSession, source: Source, *, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each product's top co-purchased products in completed orders, with confidence and lift."""
    basket_items = get_basket_items(sold_lines(open_shop(spark, source)))
    cooccurrence = frequent_pairs(basket_items, min_shared)
    top_neighbours = materialize(
        nearest_neighbours(cooccurrence, count, lambda shared, _: shared)
    )
    confidence = fraction("shared", "node_baskets")
    return cooccurrence.with_baskets(top_neighbours, "node").select(
        F.col("node").alias("product_id"),
        F.col("neighbour").alias("other_product_id"),
        F.col("rank").alias("pair_rank"),
        F.col("shared").alias("shared_baskets"),
        confidence.alias("confidence"),
        fraction(
            confidence,
            fraction("neighbour_baskets", F.lit(count_baskets(basket_items))),
        ).alias("lift"),
    )


def frequent_product_bundles(
    spark: SparkSession,
    source: Source,
    *,
    min_size: int = 2,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: float = 0.00001,
) -> DataFrame:
    """Return frequent product itemsets as bundle candidates.

    An itemset must appear in at least ``min_baskets`` completed orders and in at least a ``min_support``
    fraction of all baskets.
    """
    if not 2 <= min_size <= max_size:
        raise ValueError(
            f"Bundle sizes must rise from at least 2, not run from {min_size} to {max_size}."
        )
    basket_items = get_basket_items(sold_lines(open_shop(spark, source)))
    basket_count = count_baskets(basket_items)
    min_support_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * basket_count)
    )
    return (
        frequent_itemsets(basket_items, min_support_count, max_size)
        .filter(F.size("items") >= min_size)
        .select(
            *(
                F.get("items", index).alias(f"product_{index + 1}")
                for index in range(max_size)
            ),
            F.size("items").alias("bundle_size"),
            F.col("shared").alias("baskets"),
            fraction("shared", F.lit(basket_count)).alias("support"),
        )
    )
