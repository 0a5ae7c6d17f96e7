"""Check that tuning reuses one forest across depths and matches the metrics of fitting each setting separately."""

from dataclasses import replace
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import reference_auc, rows
from tillwise.churn import tuning
from tillwise.churn.depths import truncate_to_depth
from tillwise.churn.forest import (
    ChurnSettings,
    score_churn,
    train_churn_model,
    prepare_training_data,
)
from tillwise.operators import splits

DEEP_FOREST = ChurnSettings(num_trees=20, max_depth=8)


@pytest.fixture(scope="module")
def data(spark, awkward_shop):
    return prepare_training_data(spark, awkward_shop, DEEP_FOREST)


@pytest.fixture(scope="module")
def deep_model(data):
    return train_churn_model(data, DEEP_FOREST)


@pytest.mark.parametrize("depth", [0, 2, 5])
def test_truncated_forest_matches_forest_trained_at_same_depth(data, deep_model, depth):
    truncated = truncate_to_depth(deep_model, depth)
    retrained = train_churn_model(data, replace(DEEP_FOREST, max_depth=depth))
    assert truncated.settings == retrained.settings
    assert (
        truncated.forest.totalNumNodes
        == retrained.forest.totalNumNodes
        < deep_model.forest.totalNumNodes
    )
    actual, expected = (
        dict(rows(score_churn(model, data.buyers), "customer_id", "churn_probability"))
        for model in (truncated, retrained)
    )
    assert actual == expected


@pytest.mark.parametrize("depth", [-1, 9])
def test_truncate_rejects_out_of_range_depth(deep_model, depth):
    with pytest.raises(ValueError, match="contains none"):
        truncate_to_depth(deep_model, depth)


def test_tuning_reuses_fits_across_depths_and_runs_large_fits_sequentially(
    spark, awkward_shop, data, monkeypatch
):
    active_fits, concurrency_at_start = [], []

    def train_and_track_concurrency(*args, **kwargs):
        active_fits.append(None)
        concurrency_at_start.append(len(active_fits))
        model = train_churn_model(*args, **kwargs)
        active_fits.pop()
        return model

    monkeypatch.setattr(tuning, "train_churn_model", train_and_track_concurrency)
    rows_per_task = sum(data.sizes.train.values()) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(splits, "FULL_TASK_ROWS", rows_per_task)
    shallow_result, _ = tuning.churn_model_tuning(
        spark, awkward_shop, depths=(2, 4), tree_counts=(5,), folds=2
    ).collect()
    assert concurrency_at_start == [1, 1, 1]

    aucs = []
    for fold in range(2):
        in_fold = F.col("class_position") % 2 == fold
        model = train_churn_model(
            data, ChurnSettings(num_trees=5, max_depth=2), only=~in_fold
        )
        scores = score_churn(
            model, data.buyers.where(in_fold & ~F.col("is_test"))
        ).toPandas()
        aucs.append(reference_auc(scores.churned, scores.churn_probability))
    assert (
        shallow_result.min_auc,
        shallow_result.mean_auc,
        shallow_result.max_auc,
    ) == pytest.approx((min(aucs), mean(aucs), max(aucs)))
