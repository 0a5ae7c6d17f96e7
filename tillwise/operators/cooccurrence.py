"""Exact item co-occurrence counts for baskets of any size.

Pair enumeration is quadratic in basket size, so it is done only for ordinary baskets. Items that appear in exactly
the same bulk baskets form a group, and bulk co-occurrence is counted between groups. Two groups that share enough
bulk baskets form a block, which represents all their item pairs without enumerating them. For example, a
wholesaler ordering the whole catalogue twice produces one group and one block.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import or_zero
from tillwise.operators.frames import union_all
from tillwise.operators.graphs import symmetrize_edges
from tillwise.operators.groups import top_per_group
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize

# Baskets with more items than this are bulk baskets. The threshold affects the query plan, not the results.
ORDINARY_BASKET = 256
# Target rows per tile (salt bucket) on one side of a many-to-many join.
TILE_SIZE = 64

PAIR_COLUMNS = ["first", "second"]


@dataclass(frozen=True)
class Cooccurrence:
    """Result of ``frequent_pairs``. An item pair is frequent if it is in ``pairs`` or covered by a block."""

    # item, baskets, group: items that meet the minimum support. The group is null for items in no bulk basket.
    items: DataFrame
    # first, second, shared, in_block: pairs that co-occur in an ordinary basket, with first < second.
    # ``in_block`` is the part of ``shared`` that is also counted in a block, or 0.
    pairs: DataFrame
    # first, second, shared: group pairs (first <= second) and their shared bulk basket count. None if no blocks exist.
    blocks: DataFrame | None
    # Memberships: (basket, item) for ordinary baskets, and (basket, group) for bulk baskets, if any.
    ordinary: DataFrame
    bulk: DataFrame | None

    def grouped_items(self) -> DataFrame:
        return self.items.filter(F.col("group").isNotNull())

    def block_arcs(self) -> DataFrame:
        """Return each block as ``group, other_group, shared`` edges in both directions."""
        return (
            symmetrize_edges(self.blocks)
            .distinct()
            .toDF("group", "other_group", "shared")
        )

    def with_baskets(self, df: DataFrame, *item_cols: str) -> DataFrame:
        """Add a ``<column>_baskets`` count for each of the given item columns."""
        joined = df
        counts = self.items.select("item", "baskets")
        for column in item_cols:
            joined = lookup_join(
                joined, counts.toDF(column, f"{column}_baskets"), column, origin=df
            )
        return joined


def _tiled_join(left: DataFrame, right: DataFrame, on: str, right_id: str) -> DataFrame:
    """Perform a salted inner join, spreading keys that are skewed on both sides across many tasks."""
    tiles = right.groupBy(on).agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles"))
    replicated = lookup_join(left, tiles, on).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    salted = lookup_join(right, tiles, on).withColumn(
        "tile", F.pmod(F.xxhash64(right_id), "tiles")
    )
    return replicated.join(salted.hint("merge"), [on, "tiles", "tile"]).drop(
        "tiles", "tile"
    )


def _basket_pairs(basket_items: DataFrame) -> DataFrame:
    first, second = (
        basket_items.withColumnRenamed("item", column) for column in PAIR_COLUMNS
    )
    return first.join(second, "basket").filter(F.col("first") < F.col("second"))


def _join_item_groups(pairs: DataFrame, items: DataFrame, how: str) -> DataFrame:
    joined = pairs
    groups = items.select("item", "group").dropna()
    for column in PAIR_COLUMNS:
        joined = lookup_join(
            joined, groups.toDF(column, f"{column}_group"), column, how, origin=pairs
        )
    return joined


def _common_bulk_baskets(pairs: DataFrame, bulk: DataFrame) -> DataFrame:
    """Return one row per pair and bulk ``basket`` shared by its two groups.

    Expands the group with fewer baskets, then semi-joins against the other.
    """
    group_cols = ("first_group", "second_group")
    memberships = bulk.select("basket", "group")
    candidates = _tiled_join(
        pairs.withColumn("group", F.least(*group_cols)), memberships, "group", "basket"
    )
    return candidates.withColumn("group", F.greatest(*group_cols)).join(
        memberships, ["basket", "group"], "left_semi"
    )


def frequent_pairs(basket_items: DataFrame, min_shared: int) -> Cooccurrence:
    """Find item pairs that co-occur in at least ``min_shared`` baskets.

    ``basket_items`` must have distinct, non-null ``basket, item`` rows. It is read several times and should
    be materialized.
    """
    if min_shared < 2:
        raise ValueError(f"A pair must share at least two baskets, not {min_shared}.")
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    bulk_sizes = materialize(sizes.filter(F.col("size") > ORDINARY_BASKET))
    with_sizes = lookup_join(basket_items, bulk_sizes, "basket", "left")
    is_bulk = F.col("size").isNotNull()
    # The group key is the bulk basket count plus a 128-bit fingerprint of those baskets.
    hashes = (
        F.bit_xor(F.when(is_bulk, F.xxhash64(F.lit(half), "basket"))).alias(half)
        for half in ("high", "low")
    )
    group_key = F.when(
        F.count("size") > 0, F.struct(F.count("size").alias("bulk_baskets"), *hashes)
    )
    item_counts = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"), group_key.alias("group")
    )
    items = materialize(item_counts.filter(F.col("baskets") >= min_shared))
    frequent_rows = materialize(
        lookup_join(with_sizes, items.drop("baskets"), "item", origin=basket_items)
    )
    ordinary = frequent_rows.filter(~is_bulk).select("basket", "item")
    pair_counts = (
        _basket_pairs(ordinary).groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared"))
    )
    is_frequent = F.col("shared") >= min_shared
    if bulk_sizes.isEmpty():
        pairs = materialize(
            pair_counts.filter(is_frequent).withColumn("in_block", F.lit(0))
        )
        return Cooccurrence(items, pairs, None, ordinary, None)

    bulk = materialize(
        frequent_rows.filter(is_bulk).select("basket", "group").distinct()
    )
    with_groups = materialize(
        _join_item_groups(materialize(pair_counts), items, "left")
    )
    group_cols = ["first_group", "second_group"]
    bulk_counts = (
        _common_bulk_baskets(with_groups.select(*group_cols).dropna().distinct(), bulk)
        .groupBy(*group_cols)
        .count()
    )
    pairs = lookup_join(
        with_groups, materialize(bulk_counts), group_cols, "left"
    ).select(
        *PAIR_COLUMNS,
        (F.col("shared") + or_zero("count")).alias("shared"),
        F.when(F.col("count") >= min_shared, F.col("count"))
        .otherwise(0)
        .alias("in_block"),
    )
    first, second = (
        bulk.filter(F.col("group.bulk_baskets") >= min_shared).toDF("basket", column)
        for column in PAIR_COLUMNS
    )
    group_pairs = _tiled_join(first, second, "basket", "second").filter(
        F.col("first") <= F.col("second")
    )
    blocks = materialize(
        group_pairs.groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .filter(is_frequent)
    )
    pairs = materialize(pairs.filter(is_frequent))
    return Cooccurrence(
        items, pairs, None if blocks.isEmpty() else blocks, ordinary, bulk
    )


def nearest_neighbours(
    cooccurrence: Cooccurrence,
    count: int,
    similarity: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return each item's top ``count`` neighbours as ``node, neighbour, shared, neighbour_baskets, rank``.

    ``similarity`` takes the shared basket count and the neighbour's basket count, and must be proportional to the
    former. Ties go to the smaller neighbour id. Only the top ``count + 1`` items of a block are candidates, since
    one of them may be the node itself.
    """
    columns = ("neighbour", "neighbour_baskets", "shared")
    order_by = [
        similarity(F.col("shared"), F.col("neighbour_baskets")).desc(),
        "neighbour",
    ]
    candidates = cooccurrence.with_baskets(
        symmetrize_edges(cooccurrence.pairs), "neighbour"
    ).select("node", *columns)
    if cooccurrence.blocks is not None:
        group_items = cooccurrence.grouped_items()
        group_candidates = group_items.select(
            "group", "item", "baskets", F.lit(1)
        ).toDF("other_group", *columns)
        top_items = top_per_group(
            group_candidates, ["other_group"], order_by, count + 1, "rank"
        ).drop("shared", "rank")
        group_neighbours = lookup_join(
            cooccurrence.block_arcs(), top_items, "other_group"
        )
        top_neighbours = materialize(
            top_per_group(group_neighbours, ["group"], order_by, count + 1, "rank")
        )
        block_pairs = lookup_join(group_items, top_neighbours, "group").select(
            F.col("item").alias("node"), *columns
        )
        candidates = (
            candidates.union(block_pairs.filter(F.col("node") != F.col("neighbour")))
            .groupBy("node", "neighbour", "neighbour_baskets")
            .agg(F.max("shared").alias("shared"))
        )
    return top_per_group(candidates, ["node"], order_by, count, "rank")


def _expand_all_pairs(cooccurrence: Cooccurrence) -> DataFrame:
    """Return ``first, second, shared`` with blocks expanded into item pairs, for outputs that need every pair."""
    pairs = cooccurrence.pairs.drop("in_block")
    if cooccurrence.blocks is None:
        return pairs
    group_items = cooccurrence.grouped_items().select("group", "item")
    first_expanded = _tiled_join(
        cooccurrence.block_arcs(), group_items.toDF("group", "first"), "group", "first"
    )
    block_pairs = _tiled_join(
        first_expanded,
        group_items.toDF("other_group", "second"),
        "other_group",
        "second",
    )
    block_pairs = block_pairs.filter(F.col("first") < F.col("second")).select(
        *pairs.columns
    )
    return materialize(
        pairs.union(block_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )


def frequent_itemsets(
    basket_items: DataFrame, min_shared: int, max_size: int
) -> DataFrame:
    """Return ``items, shared`` for every frequent itemset of size 2 to ``max_size``, with items sorted ascending.

    Itemsets are extended as in Eclat: each frequent itemset becomes an item at the next level, in a basket keyed by
    its prefix. MLlib's FP-growth has no size limit, so a few identical bulk baskets would make it list every subset.
    """
    basket_items = basket_items.withColumn("item", F.array("item"))
    levels = []
    itemset = F.array_append("first", F.element_at("second", -1))
    for size in range(2, max_size + 1):
        cooccurrence = frequent_pairs(basket_items, min_shared)
        pairs = _expand_all_pairs(cooccurrence)
        levels.append(pairs.select(itemset.alias("items"), "shared"))
        if size == max_size or pairs.isEmpty():
            break
        first_items = cooccurrence.ordinary.withColumnRenamed("item", "first")
        occurrences = [
            lookup_join(
                _basket_pairs(cooccurrence.ordinary),
                pairs,
                PAIR_COLUMNS,
                "left_semi",
                origin=first_items,
            )
        ]
        if cooccurrence.bulk is not None:
            with_groups = materialize(
                _join_item_groups(pairs, cooccurrence.items, "inner")
            )
            occurrences.append(_common_bulk_baskets(with_groups, cooccurrence.bulk))
        next_level = union_all(occurrences).select(
            F.struct("basket", "first").alias("basket"), itemset.alias("item")
        )
        basket_items = materialize(next_level)
    return union_all(levels)
