"""Salted joins and group aggregates that spread each key's rows across tasks.

Rows are partitioned by key and a salt, which is a hash of columns that vary within the key. The number of salts
equals the number of shuffle partitions, so a key of any size spreads over the whole cluster, and only one partial
aggregate per salt is sent to a single task. No sampling, upfront counting or broadcasting is needed, which suits
iterative algorithms.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import shuffle_partitions

_SALT = "_salt"


def salt(spark: SparkSession, *columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(shuffle_partitions(spark))).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted equivalent of an inner, left, semi or anti ``df.join(lookup, on)``.

    Each ``lookup`` row is replicated only for the salts that occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn(_SALT, salt(df.sparkSession, *salt_cols))
    join_keys = [on] if isinstance(on, str) else on
    salted_lookup = salted.select(*join_keys, _SALT).distinct().join(lookup, join_keys)
    return salted.join(salted_lookup, [*join_keys, _SALT], how).drop(_SALT)


def aggregate_per_salt(
    df: DataFrame,
    by: str,
    salt_cols: Sequence[Column | str],
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Return one row per key and salt with the key's overall aggregate, which must be ``sum``, ``min`` or ``max``."""
    salt_expr = salt(df.sparkSession, *salt_cols).alias(_SALT)
    partial_aggregates = df.groupBy(by, salt_expr).agg(
        agg_func(value).alias(output_col)
    )
    return partial_aggregates.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(by))
    )


def with_group_aggregate(
    df: DataFrame,
    by: str,
    salt_cols: Sequence[Column | str],
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Add ``agg_func(value).over(Window.partitionBy(by))`` for a non-null key. ``df`` is read twice.

    Unlike ``groups.with_group_aggregates``, this supports only ``sum``, ``min`` and ``max``, but avoids collecting
    a set of salts per key, which matters when keys are nearly unique.
    """
    salted = df.withColumn(_SALT, salt(df.sparkSession, *salt_cols))
    return salted.join(
        aggregate_per_salt(df, by, salt_cols, output_col, agg_func, value), [by, _SALT]
    ).drop(_SALT)


def with_group_size(
    df: DataFrame, by: str, salt_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size``, the number of rows with the same key."""
    return with_group_aggregate(df, by, salt_cols, "group_size", F.sum, F.lit(1))
