"""Split a table into contiguous ranges of one column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equi_depth_ranges(df: DataFrame, key: Column, num_ranges: int) -> dict[str, Column]:
    """Split a non-null ``key`` into up to ``num_ranges`` ascending ranges with roughly equal row counts.

    Returns a dict from each range's upper bound, as a string, to its filter predicate. Empty input gives an empty dict.
    """
    if num_ranges < 1:
        raise ValueError(f"At least one batch is needed, not {num_ranges}.")
    cut_points = (
        F.percentile_approx(key, [i / num_ranges for i in range(1, num_ranges)])
        if num_ranges > 1
        else F.array()
    )
    bounds = F.array_sort(F.array_union(cut_points, F.array(F.max(key))))
    min_key, upper_bounds = df.agg(
        F.min(key).cast("string"), bounds.cast("array<string>")
    ).first()
    if min_key is None:
        return {}
    key_type = df.select(key).schema[0].dataType
    ranges = {}
    lower_bound_filter = key >= F.lit(min_key).cast(key_type)
    for upper in upper_bounds:
        bound = F.lit(upper).cast(key_type)
        ranges[upper], lower_bound_filter = (
            lower_bound_filter & (key <= bound),
            key > bound,
        )
    return ranges
