"""Truncation of a fitted random forest to a smaller depth.

Trees are grown level by level, and no split depends on the levels below it. Truncating a deep forest is therefore
equivalent to training at a smaller depth with the same data, seed and number of trees.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel

from tillwise.churn.forest import ChurnModel
from tillwise.sources.scratch import scratch_folder

_LEAF = {"leftChild": -1, "rightChild": -1}


def _prune_tree(
    tree: pa.StructArray, depth: int, node_index: int = 0, start_id: int = 0
) -> list[dict]:
    """Return the subtree at ``node_index`` pruned to ``depth``, in preorder and renumbered from ``start_id``.

    As in training, sibling leaves that predict the same class are collapsed into their parent.
    """
    node = tree[node_index].as_py() | {"id": start_id}
    if depth and node["leftChild"] >= 0:
        left = _prune_tree(tree, depth - 1, node["leftChild"], start_id + 1)
        right = _prune_tree(
            tree, depth - 1, node["rightChild"], start_id + 1 + len(left)
        )
        if (
            len(left) + len(right) > 2
            or left[0]["prediction"] != right[0]["prediction"]
        ):
            return [
                node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
                *left,
                *right,
            ]
    return [node | _LEAF]


def truncate_to_depth(model: ChurnModel, depth: int) -> ChurnModel:
    """Truncate the model to ``depth``, which must not exceed its own, without rereading the training data.

    The forest's saved nodes are collected to the driver. Their number is bounded by the settings, not the data size.
    """
    if not 0 <= depth <= model.settings.max_depth:
        raise ValueError(
            f"A forest of depth {model.settings.max_depth} contains none of depth {depth}."
        )
    if depth == model.settings.max_depth:
        return model
    spark = model.codes.sparkSession
    original_dir = scratch_folder(spark, "forest")
    pruned_dir = scratch_folder(spark, "forest")
    model.forest.save(original_dir.path)
    saved_nodes = spark.read.parquet((original_dir / "data").path)
    table = (
        saved_nodes.select("*", "nodeData.id")
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    nodes = table["nodeData"].combine_chunks()
    roots = np.flatnonzero(table["id"].to_numpy() == 0)
    pruned_nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, root in enumerate(roots)
        for node in _prune_tree(nodes[root:], depth)
    ]
    pruned_table = pa.Table.from_pylist(
        pruned_nodes, table.select(saved_nodes.columns).schema
    )
    spark.createDataFrame(pruned_table, saved_nodes.schema).write.parquet(
        (pruned_dir / "data").path
    )
    spark.read.parquet((original_dir / "treesMetadata").path).write.parquet(
        (pruned_dir / "treesMetadata").path
    )
    spark.read.text((original_dir / "metadata").path).write.text(
        (pruned_dir / "metadata").path
    )
    forest = RandomForestClassificationModel.load(pruned_dir.path)
    forest.set(forest.maxDepth, depth)
    return ChurnModel(
        forest,
        model.codes,
        model.split,
        replace(model.settings, max_depth=depth),
        model.missing_value,
    )
