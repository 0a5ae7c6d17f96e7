"""Exact running sums, ranks and lagged values over groups of any size, including the whole table.

Spark processes each window partition in a single task. This module first range-partitions rows by
``(group, order)`` into evenly sized slices, so a large group spans many slices. Windows run within each slice,
and a small table of per-slice summaries corrects the results for groups that cross slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.money import or_zero
from tillwise.operators.frames import null_safe_join
from tillwise.sources.scratch import materialize

_SLICE = "_slice"
Order = Sequence[Column | str]


def _assign_slices(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition rows and add a slice id. Boundaries are sampled, so materialize to keep the ids stable."""
    return materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, F.spark_partition_id())
    )


def _preceding_rows_window(window: WindowSpec, *order_by: Column | str) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def _with_slice_carry(
    df: DataFrame, per_slice: DataFrame, by: Sequence[str], carry: dict[str, Column]
) -> DataFrame:
    """Add the ``carry`` columns, computed over a group's slice summaries, to groups that span several slices.

    Only the first and last groups in a slice can cross a boundary, so at most two rows per slice are broadcast.
    """
    split_groups = (
        per_slice.withColumns(
            carry | {"_pieces": F.count("*").over(Window.partitionBy(*by))}
        )
        .filter(F.col("_pieces") > 1)
        .select(*by, _SLICE, *carry)
    )
    return null_safe_join(df, F.broadcast(split_groups), [*by, _SLICE], "left").drop(
        _SLICE
    )


def with_running_sums(
    df: DataFrame, by: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """For each of ``sum_cols``, add the group's exclusive running sum ``<col>_before`` and total ``<col>_total``.

    ``order_by`` must be unique within a group. Summing a column of ones gives exact positions and group sizes.
    """
    sliced = _assign_slices(df, by, order_by)
    slice_window = Window.partitionBy(*by, _SLICE)
    group_window = Window.partitionBy(*by)
    local_sums, carry = {}, {}
    for column in sum_cols:
        before_col = f"{column}_before"
        total_col = f"{column}_total"
        local_sums[before_col] = F.sum(column).over(
            _preceding_rows_window(slice_window, *order_by)
        )
        local_sums[total_col] = F.sum(column).over(slice_window)
        carry[f"_{before_col}"] = F.sum(column).over(
            _preceding_rows_window(group_window, _SLICE)
        )
        carry[f"_{total_col}"] = F.sum(column).over(group_window) - or_zero(column)
    per_slice = sliced.groupBy(*by, _SLICE).agg(
        *(F.sum(column).alias(column) for column in sum_cols)
    )
    return (
        _with_slice_carry(sliced.withColumns(local_sums), per_slice, by, carry)
        .withColumns({name: or_zero(name) + or_zero(f"_{name}") for name in local_sums})
        .drop(*carry)
    )


def with_previous_value(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in the group's preceding rows, ascending by ``order_by``.

    For a value that is never null, such as a struct, this is equivalent to ``lag``. On a union of lookup rows
    and version rows, where only the version rows have a value, it acts as an as-of join.
    """
    sliced = _assign_slices(df, by, order_by)
    slice_window = Window.partitionBy(*by, _SLICE)
    group_window = Window.partitionBy(*by)
    lagged = sliced.withColumn(
        output_col,
        F.last(value, ignorenulls=True).over(
            _preceding_rows_window(slice_window, *order_by)
        ),
    )
    last_non_null = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    per_slice = sliced.groupBy(*by, _SLICE).agg(last_non_null.alias("_closing"))
    carry = {
        "_carried": F.last("_closing", ignorenulls=True).over(
            _preceding_rows_window(group_window, _SLICE)
        )
    }
    return (
        _with_slice_carry(lagged, per_slice, by, carry)
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop("_carried")
    )


def value_ranks(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Per group and distinct value, count equal (``rows``), smaller (``rows_before``) and all (``rows_total``) rows."""
    frequencies = df.groupBy(*by, value_col).agg(F.count("*").alias("rows"))
    return with_running_sums(frequencies, by, [value_col], ["rows"])


def covers_position(position: Column) -> Column:
    """Return whether a ``value_ranks`` row holds the value at the 1-based ``position`` in its sorted group."""
    return (F.col("rows_before") < position) & (
        position <= F.col("rows_before") + F.col("rows")
    )


def exact_medians(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values when the count is even."""
    lower, upper = (F.shiftright(F.col("rows_total") + offset, 1) for offset in (1, 2))
    middle_values = value_ranks(df, by, value_col).filter(
        covers_position(lower) | covers_position(upper)
    )
    return middle_values.groupBy(*by).agg(F.avg(value_col).alias(output_col))


def with_quantile_bands(df: DataFrame, num_bands: int, **measures: Column) -> DataFrame:
    """Add the exact quantile band of each measure: ``1 + floor(num_bands * rows with a smaller value / total rows)``.

    Ties share a band; nulls get no band and are not counted. Only the ``num_bands - 1`` cut points of each
    measure are collected. Comparing against them avoids a join on the value, which a very common value would
    skew. ``df`` is read twice.
    """
    values = df.select(*(expr.alias(name) for name, expr in measures.items()))
    ranks = value_ranks(
        values.unpivot([], list(measures), "measure", "value").dropna(),
        ["measure"],
        "value",
    )
    band_end = F.call_function(
        "div", F.col("band") * F.col("rows_total") + (num_bands - 1), F.lit(num_bands)
    )
    cut_points = (
        ranks.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .filter((F.col("band") < num_bands) & covers_position(band_end))
        .select("measure", "value")
        .collect()
    )

    def assign_band(name: str) -> Column:
        exceeded = (
            (measures[name] > point.value).cast("int")
            for point in cut_points
            if point.measure == name
        )
        return sum(exceeded, F.when(measures[name].isNotNull(), 1))

    return df.withColumns({name: assign_band(name) for name in measures})
