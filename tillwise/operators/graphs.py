"""Algorithms on undirected graphs stored as edge DataFrames with columns ``first, second``, one row per edge."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import shuffle_key
from tillwise.operators.frames import sum_by_keys
from tillwise.operators.joins import lookup_join
from tillwise.operators.salting import aggregate_per_salt, salt, salted_join
from tillwise.sources.scratch import materialize

# Nodes with more edges than this are salted into several buckets to avoid join skew.
EDGES_PER_PART = 100_000
ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into one ``node, neighbour`` row per direction, keeping its other columns."""
    directions = (("first", "second"), ("second", "first"))
    arcs = F.array(
        *(
            F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
            for src, dst in directions
        )
    )
    return edges.select(F.inline(arcs), *edges.drop("first", "second").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge. Each component is labelled with one of its node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours, until no edges remain. Each iteration removes a constant fraction of the
    nodes, so even a long chain converges in O(log n) iterations, and no component is shuffled to a single task.
    Salting handles the skew from high-degree nodes and giant components.
    """
    spark = edges.sparkSession
    mappings = []
    for step in count():
        hashes = (
            F.struct(shuffle_key(step, endpoint), F.col(endpoint).alias("id"))
            for endpoint in ("node", "neighbour")
        )
        min_hashes = aggregate_per_salt(
            symmetrize_edges(edges),
            "node",
            ["neighbour"],
            "component",
            F.min,
            F.least(*hashes),
        )
        mapping = materialize(min_hashes.withColumn("component", F.col("component.id")))
        mappings.append(mapping.select("node", "component").distinct())
        for endpoint, opposite in (("first", "second"), ("second", "first")):
            endpoint_mapping = mapping.toDF(endpoint, "salt", f"{endpoint}_component")
            edges = edges.withColumn("salt", salt(spark, opposite)).join(
                endpoint_mapping, [endpoint, "salt"]
            )
        component_cols = ("first_component", "second_component")
        edges = materialize(
            edges.select(
                F.least(*component_cols).alias("first"),
                F.greatest(*component_cols).alias("second"),
            )
            .filter(F.col("first") != F.col("second"))
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping, labels.toDF("component", "final"), "component", ["node"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


@dataclass(frozen=True)
class EdgeBlocks:
    """Implicit edges: each node in a group is adjacent to every other node in the groups linked to that group."""

    # Columns: node, group
    groups: DataFrame
    # Columns: group, other_group, weight (stored in both directions)
    arcs: DataFrame


def _make_propagator(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that sends ``key, value`` rows as weighted messages along (sender, receiver, weight) edges.

    High-degree senders are salted into several buckets to avoid join skew.
    """
    edges = edges.toDF("key", "receiver", "weight")
    salt_counts = materialize(
        edges.groupBy("key").agg(F.ceil(F.count("*") / EDGES_PER_PART).alias("parts"))
    )
    salted_edges = lookup_join(edges, salt_counts, "key").withColumn(
        "part", F.pmod(F.xxhash64("receiver"), "parts")
    )
    salted_edges = materialize(salted_edges.drop("parts"))
    hot_senders = salt_counts.filter(F.col("parts") > 1)
    has_hot_senders = not hot_senders.isEmpty()

    def propagate(values: DataFrame) -> DataFrame:
        max_salt = F.coalesce("parts", F.lit(1)) - 1 if has_hot_senders else F.lit(0)
        senders = values.join(hot_senders, "key", "left") if has_hot_senders else values
        messages = senders.withColumn(
            "part", F.explode(F.sequence(F.lit(0), max_salt))
        ).join(salted_edges, ["key", "part"])
        return messages.select(
            F.col("receiver").alias("key"),
            (F.col("value") * F.col("weight")).alias("value"),
        )

    return propagate


def _make_neighbour_aggregator(
    edges: DataFrame, blocks: EdgeBlocks | None
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that maps per-node ``key, value`` rows to the weighted sum of each node's neighbour values.

    A block propagates one group's total to all nodes of another. Each node's own contribution is subtracted.
    """
    explicit_edges = symmetrize_edges(edges).select(
        "node", "neighbour", F.col("weight") - F.col("in_block")
    )
    if blocks is None:
        to_nodes = _make_propagator(explicit_edges)
        return lambda values: sum_by_keys(["key"], to_nodes(values))
    self_loops = lookup_join(
        blocks.groups,
        blocks.arcs.filter(F.col("group") == F.col("other_group")),
        "group",
    )
    to_nodes = _make_propagator(
        explicit_edges.union(self_loops.select("node", "node", -F.col("weight")))
    )
    to_groups = _make_propagator(blocks.arcs)
    to_members = _make_propagator(blocks.groups.select("group", "node", F.lit(1)))

    def sum_neighbours(values: DataFrame) -> DataFrame:
        values = materialize(values)
        by_group = values.join(blocks.groups.toDF("key", "group"), "key").select(
            F.col("group").alias("key"), "value"
        )
        return sum_by_keys(
            ["key"],
            to_nodes(values),
            to_members(sum_by_keys(["key"], to_groups(sum_by_keys(["key"], by_group)))),
        )

    return sum_neighbours


def _degrees(edges: DataFrame, blocks: EdgeBlocks | None) -> DataFrame:
    """Return each node's degree and weighted degree as ``node, neighbours, strength``."""
    is_outside_block = (F.col("in_block") == 0).cast("long")
    degrees = symmetrize_edges(edges).select(
        "node", is_outside_block, F.col("weight") - F.col("in_block")
    )
    if blocks is not None:
        group_sizes = blocks.groups.groupBy(F.col("group").alias("other_group")).count()
        degree = F.col("count") - (F.col("group") == F.col("other_group")).cast("int")
        per_group = lookup_join(blocks.arcs, group_sizes, "other_group").groupBy(
            "group"
        )
        per_group = per_group.agg(
            F.sum(degree).alias("neighbours"),
            F.sum(degree * F.col("weight")).alias("strength"),
        )
        degrees = degrees.union(
            lookup_join(blocks.groups, per_group, "group").select(
                "node", "neighbours", "strength"
            )
        )
    return sum_by_keys(["node"], degrees.toDF("node", "neighbours", "strength")).filter(
        F.col("neighbours") > 0
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    blocks: EdgeBlocks | None = None,
) -> DataFrame:
    """Run PageRank over edges with a ``weight``, from uniform initial scores. Return ``node, neighbours, score``.

    An edge's ``in_block`` is the portion of its weight already represented in ``blocks``. Isolated nodes distribute
    their score evenly over all nodes. They all have the same score, so it is tracked as a scalar and each
    iteration processes only the connected nodes.
    """
    degrees = materialize(_degrees(edges, blocks))
    sum_neighbours = _make_neighbour_aggregator(edges, blocks)
    num_nodes = max(nodes.count(), 1)
    num_isolated = num_nodes - degrees.count()
    isolated_score = 1 / num_nodes
    scores = degrees.withColumn("score", F.lit(isolated_score))
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * num_isolated * isolated_score
        ) / num_nodes
        contributions = sum_neighbours(
            scores.select("node", F.col("score") / F.col("strength")).toDF(
                "key", "value"
            )
        )
        scores = degrees.join(contributions.toDF("node", "score"), "node")
        scores = scores.withColumn("score", isolated_score + damping * F.col("score"))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores.drop("strength"), "node", "left").fillna(
        {"neighbours": 0, "score": isolated_score}
    )
