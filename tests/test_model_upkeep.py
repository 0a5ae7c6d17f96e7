"""Tests for churn model calibration and promotion."""

import random

import numpy as np
import pytest

from tests.support import rows
from tillwise.churn.calibration import churn_probability_calibration, fit_isotonic_steps
from tillwise.churn.features import churn_stratified_split
from tillwise.churn.forest import ChurnSettings
from tillwise.churn.promotion import retrain_and_promote_churn_model

SMALL = ChurnSettings(num_trees=5, max_depth=4)


def test_distributed_isotonic_regression_matches_least_squares_fit(
    spark, many_partitions
):
    rng = random.Random(0)
    scores = np.array([rng.randrange(40) / 40 for _ in range(300)])
    labels = np.array([int(rng.random() < score) for score in scores])
    scored = spark.createDataFrame(
        list(zip(scores.tolist(), labels.tolist())), "score double, label int"
    )
    steps = fit_isotonic_steps(scored, "label", "score")
    levels = np.unique(scores)
    for level in levels:
        lows, highs = levels[levels <= level], levels[levels >= level]
        expected = max(
            min(labels[(low <= scores) & (scores <= high)].mean() for high in highs)
            for low in lows
        )
        assert [value for lower_bound, value in steps if lower_bound <= level][
            -1
        ] == pytest.approx(expected)
