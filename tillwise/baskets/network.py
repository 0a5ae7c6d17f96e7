"""Connected components and PageRank on the product co-purchase graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.baskets.affinity import get_basket_items
from tillwise.functions.money import or_zero
from tillwise.models.facts import sold_lines_with_products
from tillwise.operators.cooccurrence import Cooccurrence, frequent_pairs
from tillwise.operators.frames import sum_by_keys
from tillwise.operators.graphs import (
    EdgeBlocks,
    symmetrize_edges,
    connected_components,
    pagerank,
)
from tillwise.operators.groups import with_group_aggregates
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Source, open_shop


def find_strong_edges(
    cooccurrence: Cooccurrence, min_overlap_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return a materialized edge list and the node degrees (``node, links``) of the strong-edge graph.

    An edge is strong if its Jaccard similarity is at least ``min_overlap_percent`` percent. The edge list
    preserves connectivity but may omit edges; the degrees count every strong edge.

    Within a block, similarity depends only on the two items' basket counts. Degrees are therefore computed
    per frequency bucket, and each item only needs an edge to the least frequent item in the other group.
    """

    def is_strong(
        shared_col: str,
        baskets_col: str = "first_baskets",
        other_baskets_col: str = "second_baskets",
    ) -> Column:
        union_size = F.col(baskets_col) + F.col(other_baskets_col) - F.col(shared_col)
        return (F.col(shared_col) > 0) & (
            100 * F.col(shared_col) >= min_overlap_percent * union_size
        )

    pairs = cooccurrence.with_baskets(cooccurrence.pairs, "first", "second")
    edges = materialize(
        pairs.filter(is_strong("shared") & ~is_strong("in_block")).select(
            "first", "second"
        )
    )
    degrees = symmetrize_edges(edges).select("node", F.lit(1).alias("links"))
    if cooccurrence.blocks is not None:
        frequency_buckets = (
            cooccurrence.grouped_items()
            .groupBy("group", "baskets")
            .agg(F.count("*"), F.min("item"))
        )
        target_buckets = materialize(
            frequency_buckets.toDF("other_group", "other_baskets", "others", "other")
        )
        source_buckets = target_buckets.select("other_group", "other_baskets").toDF(
            "group", "baskets"
        )
        is_same_bucket = (F.col("group") == F.col("other_group")) & (
            F.col("baskets") == F.col("other_baskets")
        )
        bucket_adjacency = materialize(
            lookup_join(
                lookup_join(cooccurrence.block_arcs(), source_buckets, "group"),
                target_buckets,
                "other_group",
            )
            .filter(is_strong("shared", "baskets", "other_baskets"))
            .groupBy("group", "baskets", "other_group")
            .agg(
                F.sum(F.col("others") - is_same_bucket.cast("int")).alias("links"),
                F.min_by("other", "other_baskets").alias("rarest"),
            )
        )
        block_edges = lookup_join(
            cooccurrence.grouped_items(), bucket_adjacency, ["group", "baskets"]
        )
        edges = materialize(edges.union(block_edges.select("item", "rarest")))
        degrees = degrees.union(block_edges.select("item", "links"))
    return edges, sum_by_keys(["node"], degrees)


def product_families(
    spark: SparkSession,
    source: Source,
    *,
    min_shared: int = 3,
    min_overlap_percent: int = 5
) -> DataFrame:
    """Group products into families using connected components over strong co-purchase edges.

    An edge is strong if at least ``min_shared`` orders contain both products and their Jaccard similarity is
    at least ``min_overlap_percent`` percent. Each family is identified by its smallest product id.
    """
    shop = open_shop(spark, source)
    cooccurrence = frequent_pairs(
        get_basket_items(sold_lines_with_products(shop)), min_shared
    )
    edges, degrees = find_strong_edges(cooccurrence, min_overlap_percent)
    family_members = with_group_aggregates(
        materialize(connected_components(edges).join(degrees, "node")),
        ["component"],
        "node",
        family_id=F.min("node"),
        family_size=F.count("*"),
    )
    return shop.products.join(
        family_members.withColumnRenamed("node", "product_id"), "product_id", "left"
    ).select(
        "product_id",
        F.coalesce("family_id", "product_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        or_zero("links").alias("links"),
    )


def product_centrality(
    spark: SparkSession,
    source: Source,
    *,
    min_shared: int = 2,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on the co-purchase graph to identify the most central products.

    An edge's weight is the number of completed orders that contain both products. The scores sum to 1.
    """
    shop = open_shop(spark, source)
    cooccurrence = frequent_pairs(
        get_basket_items(sold_lines_with_products(shop)), min_shared
    )
    edges = cooccurrence.pairs.withColumnRenamed("shared", "weight")
    blocks = None
    if cooccurrence.blocks is not None:
        node_groups = cooccurrence.grouped_items().select(
            F.col("item").alias("node"), "group"
        )
        blocks = EdgeBlocks(
            node_groups,
            materialize(
                cooccurrence.block_arcs().withColumnRenamed("shared", "weight")
            ),
        )
    nodes = shop.products.select(F.col("product_id").alias("node"))
    return pagerank(nodes, edges, iterations, damping, blocks).withColumnRenamed(
        "node", "product_id"
    )
