import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tillwise.churn.features import churn_class_balance, churn_stratified_split
from tillwise.operators.encoding import UNSEEN_CODE, category_codes, encode_categories
from tillwise.operators.splits import (
    SplitSizes,
    balanced_class_weights,
    stratified_split,
)
from tillwise.reports.dashboard import churn_probability_histogram, high_risk_watchlist


@pytest.fixture(scope="module")
def scored(spark):
    labels = [1, 1, 1, 0, 1, 0, 1, 0, 0, 0]
    probabilities = [1.0, 0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.3, 0.1, 0.0]
    return spark.createDataFrame(
        [
            (key, label, p, int(p > 0.5), 0, 0)
            for key, (label, p) in enumerate(zip(labels, probabilities), 1)
        ],
        "customer_id long, churned int, churn_probability double, guess int, total_spent int, "
        "days_since_last_order int",
    )


def test_watchlist_threshold_is_exclusive(scored):
    assert rows(high_risk_watchlist(scored), "customer_id") == [(1,), (2,), (3,), (4,)]


def test_histogram_includes_empty_bins_and_final_upper_bound(scored):
    counts = dict.fromkeys([0, 2, 6, 10, 12, 14, 18, 19], 1) | {16: 2}
    assert rows(churn_probability_histogram(scored)) == [
        (n, n / 20, (n + 1) / 20, counts.get(n, 0)) for n in range(20)
    ]


@pytest.mark.parametrize("bins", [20, 49])
def test_histogram_assigns_boundary_values_to_correct_bins(spark, bins):
    values = [
        (value,)
        for n in range(bins)
        for value in (n / bins, math.nextafter((n + 1) / bins, 0))
    ]
    histogram = churn_probability_histogram(
        spark.createDataFrame(values, "churn_probability double"), bins
    )
    assert rows(histogram, "customers") == [(2,)] * bins


@pytest.mark.parametrize(
    ("sizes", "test"),
    [
        ({0: 7, 1: 8}, {0: 1, 1: 2}),
        ({1: 2, 0: 2}, {0: 1, 1: 0}),
        ({0: 10, 1: 6}, {0: 3, 1: 1}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_allocates_test_rows_by_largest_remainder(sizes, test):
    assert SplitSizes.divide(sizes, 0.2).test == test


def test_class_weights_balance_non_empty_classes():
    assert balanced_class_weights({0: 30, 1: 10, 2: 0}) == {0: 40 / 60, 1: 2.0}


def test_split_is_exact_random_and_independent_of_partitioning(spark, many_partitions):
    labelled = spark.range(5_001).withColumn(
        "label", (F.col("id") % 4 == 0).cast("int")
    )
    sizes = SplitSizes.of(labelled, "label", 0.2)

    def get_test_ids(df, seed):
        return {
            key
            for (key,) in rows(
                stratified_split(df, "label", ["id"], sizes, seed).filter("is_test"),
                "id",
            )
        }

    test_ids = get_test_ids(labelled, 42)
    assert (len(test_ids), sum(key % 4 == 0 for key in test_ids)) == (1_001, 250)
    assert sum(test_ids) / len(test_ids) == pytest.approx(2_500, abs=150)
    assert (
        get_test_ids(labelled.repartition(3).sortWithinPartitions(F.desc("id")), 42)
        == test_ids
    )
    assert len(get_test_ids(labelled, 43) & test_ids) < 300


def test_split_sizes_match_class_balance_report(spark, awkward_shop):
    split = (
        churn_stratified_split(spark, awkward_shop)
        .groupBy("churned")
        .agg(F.count("*"), F.count_if("is_test"))
    )
    assert_same_rows(
        rows(split),
        rows(
            churn_class_balance(spark, awkward_shop), "churned", "buyers", "test_rows"
        ),
    )


def test_encoding_uses_code_point_order_and_keeps_unseen_categories(spark):
    known = ["B", "a", "ｗ", "🏝", None]
    codes = category_codes(
        spark.createDataFrame([(value,) for value in known], "place string"), ["place"]
    )
    new_df = spark.createDataFrame(
        [(value,) for value in [*known, "new"]], "place string"
    )
    assert dict(rows(encode_categories(new_df, codes, ["place"]))) == dict(
        zip(known, range(5))
    ) | {"new": UNSEEN_CODE}
