"""Reproducible stratified splits and class weights for model training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.draws import shuffle_key
from tillwise.functions.money import fraction
from tillwise.operators.ordered import with_running_sums

# Training sets use one partition per SMALL_TASK_ROWS up to FEW_TASKS partitions, then one per FULL_TASK_ROWS.
SMALL_TASK_ROWS = 5_000
FEW_TASKS = 8
FULL_TASK_ROWS = 250_000


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count (``rows``) and fraction of all rows (``share``)."""
    counts = df.groupBy(label_col).agg(F.count("*").alias("rows"))
    return counts.withColumn(
        "share", fraction("rows", F.sum("rows").over(Window.partitionBy()))
    )


def balanced_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute row weights that give every non-empty class the same total weight."""
    non_empty = {label: count for label, count in class_counts.items() if count}
    return {
        label: sum(non_empty.values()) / (count * len(non_empty))
        for label, count in non_empty.items()
    }


@dataclass(frozen=True)
class SplitSizes:
    """Train and test row counts per class."""

    train: dict[int, int]
    test: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, label_col: str, test_size: float) -> "SplitSizes":
        return cls.divide(dict(df.groupBy(label_col).count().collect()), test_size)

    @classmethod
    def divide(cls, class_counts: Mapping[int, int], test_size: float) -> "SplitSizes":
        """Round the test row count up and allocate it by largest remainder, breaking ties by the smaller label."""
        if not 0 <= test_size <= 1:
            raise ValueError(f"test_size must lie between 0 and 1, not {test_size}.")
        total_rows = sum(class_counts.values())
        test_rows = math.ceil(Fraction(str(test_size)) * total_rows)
        quotas = {
            label: Fraction(test_rows * class_counts[label], total_rows)
            for label in sorted(class_counts)
        }
        test_counts = {label: math.floor(quota) for label, quota in quotas.items()}
        by_remainder = sorted(
            quotas, key=lambda label: test_counts[label] - quotas[label]
        )
        for label in by_remainder[: test_rows - sum(test_counts.values())]:
            test_counts[label] += 1
        return cls(
            {label: class_counts[label] - test_counts[label] for label in test_counts},
            test_counts,
        )


def lookup_by_class(label_col: str, values: Mapping[int, float]) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return F.coalesce(
        *(F.when(F.col(label_col) == label, value) for label, value in values.items()),
        F.lit(None),
    )


def stratified_split(
    df: DataFrame, label_col: str, keys: Sequence[str], sizes: SplitSizes, seed: int
) -> DataFrame:
    """Randomly order each class and flag its first rows as ``is_test``, using the exact counts in ``sizes``.

    The result includes ``class_position``, the row's index within its class; take it modulo k for stratified
    folds. Rows are ordered by a hash of the first key, with any other keys breaking ties, so the split is
    independent of input order and partitioning.
    """
    hashed = df.withColumns({"_draw": shuffle_key(seed, keys[0]), "_rows": F.lit(1)})
    position = F.col("_rows_before")
    return with_running_sums(hashed, [label_col], ["_draw", *keys], ["_rows"]).select(
        *df.columns,
        position.alias("class_position"),
        (position < lookup_by_class(label_col, sizes.test)).alias("is_test"),
    )


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort rows deterministically by ``keys``.

    MLlib seeds its sampling per partition, so a seeded fit is reproducible only with the same partition layout.
    """
    num_partitions = max(
        min(1 + row_count // SMALL_TASK_ROWS, FEW_TASKS), row_count // FULL_TASK_ROWS
    )
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Return the number of concurrent fits on ``row_count`` rows needed to give every core a full task.

    Each fit caches its data until it finishes, so additional fits would only evict each other's cached data.
    """
    return math.ceil(spark.sparkContext.defaultParallelism * FULL_TASK_ROWS / row_count)
