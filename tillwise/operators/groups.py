"""Per-group operations that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.frames import null_safe_join

NUM_SALTS = 1024


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], row_id: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, equivalent to a window partitioned on ``by``.

    Rows are salted on ``row_id`` and each group's result is replicated once per salt the group uses, so a skewed
    group is joined in up to ``NUM_SALTS`` buckets while a single-row group costs one row. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(NUM_SALTS)))
    per_group = salted.groupBy(*by).agg(
        F.collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(
        salted, per_group.withColumn("_salt", F.explode("_salt")), [*by, "_salt"]
    ).drop("_salt")


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit on the map side, so each task shuffles at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window, so keys with many versions are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
