"""Per-feature contributions to each buyer's churn probability.

Each split on the decision path from root to leaf changes the churn probability, and the change is attributed
to the split feature. Averaged over the trees, the contributions sum to exactly the difference between the
buyer's probability and the forest's base probability.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.churn.features import FEATURES
from tillwise.churn.forest import (
    ChurnModel,
    ChurnSettings,
    train_churn_model,
    prepare_training_data,
)
from tillwise.functions.learning import positive_probability
from tillwise.sources.scratch import scratch_folder
from tillwise.sources.shop import Source

CONTRIBUTION_COLUMNS = [f"{name}_credit" for name in FEATURES]

# Broadcast threshold for the leaf table. The leaves of 100 trees of depth 10 take at most 9 MB.
BROADCAST_BYTES = 64 * 2**20


def _load_forest_nodes(spark: SparkSession, model: ChurnModel) -> dict[str, np.ndarray]:
    """Save the forest and collect its nodes in preorder. Their number is bounded by the settings, not the data size."""
    folder = scratch_folder(spark, "forest")
    model.forest.save(folder.path)
    weights = F.col("nodeData.impurityStats")
    nodes = spark.read.parquet((folder / "data").path).select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        # A tree with an empty bootstrap sample has zero weight and does not affect the score, so it is dropped.
        F.try_divide(weights[1], weights[0] + weights[1]).alias("probability"),
    )
    table = (
        nodes.dropna().toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    return {name: table[name].to_numpy() for name in table.column_names}


def compute_leaf_contributions(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return the root probability and each feature's contribution along the path, per ``tree`` and ``leaf``."""
    nodes = _load_forest_nodes(spark, model)
    probability = nodes["probability"]
    root = np.arange(len(probability)) - nodes["id"]
    is_leaf = nodes["leftChild"] < 0
    contributions = np.zeros((len(probability), len(FEATURES)))
    level = np.unique(root)
    while (parents := level[~is_leaf[level]]).size:
        level = np.concatenate(
            [
                root[parents] + nodes[side][parents]
                for side in ("leftChild", "rightChild")
            ]
        )
        parents = np.tile(parents, 2)
        contributions[level] = contributions[parents]
        contributions[level, nodes["featureIndex"][parents]] += (
            probability[level] - probability[parents]
        )
    leaves_before = np.cumsum(is_leaf) - is_leaf
    columns = {
        "tree": nodes["tree"],
        "leaf": leaves_before - leaves_before[root],
        "base": probability[root],
    }
    columns |= dict(zip(CONTRIBUTION_COLUMNS, contributions.T))
    leaves = pa.table({name: values[is_leaf] for name, values in columns.items()})
    leaves_df = spark.createDataFrame(leaves)
    return F.broadcast(leaves_df) if leaves.nbytes <= BROADCAST_BYTES else leaves_df


def explain_scores(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Return one row per feature for each buyer in ``churn_features``, ranked by absolute ``contribution``."""
    predictions = model.forest.transform(
        model.feature_vectors(features), {model.forest.leafCol: "leaves"}
    )
    buyer_cols = ["customer_id", "churn_probability", *FEATURES]
    avg_contributions = (
        predictions.withColumn("churn_probability", positive_probability())
        .select(
            *buyer_cols,
            F.posexplode(vector_to_array(F.col("leaves")).cast("array<bigint>")).alias(
                "tree", "leaf"
            ),
        )
        .join(
            compute_leaf_contributions(features.sparkSession, model), ["tree", "leaf"]
        )
        .groupBy(*buyer_cols)
        .agg(
            F.avg("base").alias("base_probability"),
            *(F.avg(name).alias(name) for name in CONTRIBUTION_COLUMNS),
        )
    )
    effects = (
        F.struct(
            (-F.abs(contribution_col)).alias("weakness"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("feature_value"),
            F.col(contribution_col).alias("contribution"),
        )
        for name, contribution_col in zip(FEATURES, CONTRIBUTION_COLUMNS)
    )
    contribution = F.col("effect.contribution")
    return avg_contributions.select(
        "*", F.posexplode(F.sort_array(F.array(*effects))).alias("position", "effect")
    ).select(
        "customer_id",
        (F.col("position") + 1).alias("impact_rank"),
        "effect.feature",
        "effect.feature_value",
        contribution,
        F.when(contribution > 0, "up")
        .when(contribution < 0, "down")
        .otherwise("none")
        .alias("direction"),
        "base_probability",
        "churn_probability",
    )


def churn_score_explanations(
    spark: SparkSession, source: Source, *, settings: ChurnSettings = ChurnSettings()
) -> DataFrame:
    """Train the churn forest and report which features raise or lower each buyer's churn probability.

    A buyer's eight contributions and ``base_probability`` sum to their ``churn_probability``.
    """
    data = prepare_training_data(spark, source, settings)
    return explain_scores(train_churn_model(data, settings), data.buyers)
