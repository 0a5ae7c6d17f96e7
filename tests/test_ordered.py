"""Check that the operators for very large groups match standard window functions."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows
from tillwise.operators.groups import latest_per_key, with_group_aggregates
from tillwise.operators.ordered import (
    exact_medians,
    with_quantile_bands,
    with_previous_value,
    with_running_sums,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def events(spark):
    """Return events skewed towards one group, with a long run of null values."""
    rng = random.Random(5)
    records = [
        (
            rng.choice(["hot"] * 8 + [None, None, "b", f"single {step}"]),
            step,
            rng.choice([None, -2, 1, 1, 7, step]),
        )
        for step in range(600)
    ]
    records = [
        (group, step, None if 100 < step < 400 else value)
        for group, step, value in records
    ]
    return spark.createDataFrame(
        rng.sample(records, len(records)), "group string, step int, value int"
    )


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_sums(events, by):
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(F.desc("step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = events.select(
        "*",
        *(
            F.coalesce(F.sum("value").over(window), F.lit(0))
            for window in (preceding_window, group_window)
        ),
    )
    assert_same_rows(
        rows(with_running_sums(events, by, [F.desc("step")], ["value"])), rows(expected)
    )


def test_previous_value_is_forward_filled_across_all_null_partitions(events):
    expected = events.withColumn(
        "last",
        F.expr("lag(value) IGNORE NULLS OVER (PARTITION BY group ORDER BY step)"),
    )
    assert_same_rows(
        rows(with_previous_value(events, ["group"], ["step"], F.col("value"), "last")),
        rows(expected),
    )


def test_medians(events):
    values_by_group = defaultdict(list)
    for group, _, value in rows(events.dropna(subset="value")):
        values_by_group[group].append(value)
    actual = exact_medians(events.dropna(subset="value"), ["group"], "value", "median")
    assert dict(rows(actual)) == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }


@pytest.mark.parametrize("size", [1, 3, 600])
def test_quantile_bands_use_count_of_strictly_smaller_values(events, size):
    banded = rows(
        with_quantile_bands(
            events.fillna(0).filter(F.col("step") < size), 7, band=F.col("value")
        ),
        "value",
        "band",
    )
    values = [value for value, _ in banded]
    assert banded == [
        (value, 1 + 7 * sum(other < value for other in values) // size)
        for value in values
    ]


def test_group_aggregates(events):
    expected = events.withColumn(
        "total", F.sum("value").over(Window.partitionBy("group"))
    )
    assert_same_rows(
        rows(with_group_aggregates(events, ["group"], "step", total=F.sum("value"))),
        rows(expected),
    )


def test_latest_per_key_preserves_nulls(events):
    expected = {row[0]: row for row in sorted(rows(events), key=lambda row: row[1])}
    assert_same_rows(
        rows(latest_per_key(events, ["group"], ["step"])), expected.values()
    )
