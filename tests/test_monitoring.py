import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tillwise.churn.features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_FEATURES,
    churn_features,
    add_frequency_features,
)
from tillwise.churn.forest import ChurnSettings
from tillwise.churn.monitoring import (
    churn_feature_drift,
    churn_gains_by_decile,
    compute_feature_drift,
    compute_gains_by_decile,
)
from tillwise.models.current import current_shop
from tillwise.sources.shop import open_shop


def test_gains_keep_tied_scores_in_one_decile(spark):
    buyers = [(1, 10, 0.9), (1, None, 0.5), (0, 7, 0.5), (0, 3, 0.1)]
    scored = spark.createDataFrame(
        buyers, "churned int, total_spent int, churn_probability double"
    )
    expected = [
        (1, 1, 1, 10, 0.9, 0.9, 1.0, 0.5, 2.0),
        (3, 2, 1, 0, 0.5, 0.5, 0.5, 1.0, 4 / 3),
        (8, 1, 0, 0, 0.1, 0.1, 0.0, 1.0, 1.0),
    ]
    assert_same_rows(rows(compute_gains_by_decile(scored)), expected, ordered=True)


def test_top_holdout_deciles_have_higher_churn_rate(spark, medium_shop):
    gains = churn_gains_by_decile(
        spark, medium_shop, settings=ChurnSettings(num_trees=10, max_depth=5)
    ).collect()
    assert gains[2].cumulative_lift > 1.3 and gains[-1].churned_share < 0.1
    assert (gains[-1].cumulative_recall, gains[-1].cumulative_lift) == (1, 1)


def test_population_stability_index_matches_pandas(
    spark, awkward_shop, many_partitions
):
    shop = open_shop(spark, awkward_shop)
    snapshots = [
        add_frequency_features(churn_features(spark, source)).toPandas()
        for source in (shop, current_shop(shop))
    ]
    combined = pd.concat(snapshots, keys=[0, 1], names=["side"]).reset_index()
    numeric = combined[list(NUMERIC_FEATURES)].astype(float)
    bins = (
        (10 * (numeric.rank(method="min") - 1) // numeric.count())
        .join(combined[list(CATEGORICAL_COLUMNS)])
        .map(repr)
    )
    expected = {}
    for feature in bins:
        counts = pd.crosstab(bins[feature], combined.side) + 0.5
        baseline, current = (counts[side] / counts[side].sum() for side in (0, 1))
        expected[feature] = ((current - baseline) * np.log(current / baseline)).sum()
    assert dict(
        rows(churn_feature_drift(spark, shop), "feature", "stability_index")
    ) == pytest.approx(expected)


def test_only_drifted_feature_is_flagged_for_retraining(spark, small_shop):
    features = churn_features(spark, small_shop)
    first, *others = rows(
        compute_feature_drift(features, features.withColumn("age", F.col("age") + 20)),
        "feature",
        "verdict",
    )
    assert (
        first == ("age", "retrain")
        and [verdict for _, verdict in others] == ["stable"] * 7
    )
