"""Helpers for combining DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.session import shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by_keys(keys: Sequence[str], *totals: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by ``keys``. A sum is null if all its inputs are null."""
    unioned = union_all(totals)
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in unioned.columns if name not in keys)
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so that null keys match each other as they do in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before compute-heavy work, since Spark sizes partitions by bytes alone."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0).cast("long"))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as job metrics, from literals so that no Python worker is needed."""
    fields = StructType.fromDDL(schema).fields
    literals = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    ]
    row_type = StructType(fields).simpleString()
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*literals).cast(f"array<{row_type}>"))
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
