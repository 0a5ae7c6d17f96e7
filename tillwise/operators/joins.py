"""Skew-aware joins to a lookup table, for data where a few hot keys account for many rows.

Adaptive query execution (AQE) splits join partitions by compressed size, so it misses a key with millions of
identical rows. This module detects hot keys by row count and joins their rows without shuffling them.

AQE also coalesces partitions by compressed size, which can leave one task sorting and grouping millions of narrow
rows. The row count therefore also determines the number of partitions for a large table.
"""

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillwise.operators.salting import salted_join
from tillwise.rules import SEED
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import materialize

# The hot key threshold is half the average row count per task, clamped to these bounds.
MIN_HOT_ROWS = 200
MAX_COLD_ROWS = 2_000_000
# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
SAMPLED_HOT_ROWS = 200

ROWS_PER_TASK = 500_000

MAX_LISTED_KEYS = 1_000
MAX_BROADCAST_BYTES = 8 * 2**20
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**20

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _size_in_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_broadcastable(rows: DataFrame) -> bool:
    return _size_in_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small, to avoid shuffling a much wider join side."""
    return F.broadcast(table) if _size_in_bytes(table) <= MAX_BROADCAST_BYTES else table


def _cached_row_count(rows: DataFrame) -> int:
    if rows not in _row_count_cache:
        _row_count_cache[rows] = rows.count()
    return _row_count_cache[rows]


def task_count(origin: DataFrame, fan_out: int = 1) -> int:
    """Return the task count for ``fan_out`` rows per ``origin`` row, at least the session's shuffle partitions."""
    return max(
        shuffle_partitions(origin.sparkSession),
        -(-_cached_row_count(origin) * fan_out // ROWS_PER_TASK),
    )


def _is_large(origin: DataFrame) -> bool:
    """Return whether tasks would exceed ``ROWS_PER_TASK`` after Spark coalesces to one partition per core."""
    spark = origin.sparkSession
    return _cached_row_count(origin) > ROWS_PER_TASK * min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )


def in_bounded_tasks(rows: DataFrame, keys: list[str], origin: DataFrame) -> DataFrame:
    """Repartition by non-skewed ``keys`` if ``origin`` is large, scaling the partition count with its size."""
    return rows.repartition(task_count(origin), *keys) if _is_large(origin) else rows


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return up to ``MAX_LISTED_KEYS + 1`` values of ``key``, including null, that would overload a task."""
    row_count = _cached_row_count(rows)
    if row_count < MIN_HOT_ROWS:
        return []
    threshold = min(
        max(row_count // (2 * shuffle_partitions(rows.sparkSession)), MIN_HOT_ROWS),
        MAX_COLD_ROWS,
    )
    fraction = min(SAMPLED_HOT_ROWS / threshold, 1.0)
    counts = rows.select(key).sample(fraction=fraction, seed=SEED).groupBy(key).count()
    return [
        value
        for value, _ in counts.filter(F.col("count") >= fraction * threshold).take(
            MAX_LISTED_KEYS + 1
        )
    ]


def _cached_hot_keys(rows: DataFrame, key: str) -> list:
    """Return ``hot_keys``, memoized per DataFrame and column."""
    cache = _hot_keys_cache.setdefault(rows, {})
    if key not in cache:
        cache[key] = hot_keys(rows, key)
    return cache[key]


def bounded_group_by(
    rows: DataFrame, keys: list[str], origin: DataFrame
) -> GroupedData:
    """Group by ``keys`` with bounded task sizes, unless the first key is skewed and needs map-side aggregation."""
    should_repartition = _is_large(origin) and not _cached_hot_keys(origin, keys[0])
    return (
        in_bounded_tasks(rows, keys[:1], origin) if should_repartition else rows
    ).groupBy(*keys)


def _is_null_or_in(key: str, values: list) -> Column:
    return F.col(key).isNull() | F.col(key).isin(
        [value for value in values if value is not None]
    )


def _bounded_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, origin: DataFrame
) -> DataFrame:
    return in_bounded_tasks(rows, on, origin).join(
        in_bounded_tasks(lookup, on, origin), on, how
    )


def _one_pass_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    origin: DataFrame,
    is_hot: Column,
    spread_by: str,
) -> DataFrame:
    """Join by salting hot key rows on ``spread_by`` and replicating their lookup rows for every salt."""
    num_salts = task_count(origin)
    salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    salted = rows.withColumn(
        "_salt",
        F.when(
            is_hot, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
        ).otherwise(0),
    )
    salted_lookup = lookup.withColumn("_salt", F.explode(salts))
    return _bounded_join(salted, salted_lookup, [*on, "_salt"], how, origin).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run a skew-aware equivalent of an inner, left, semi or anti ``rows.join(lookup, on)``.

    Spark broadcasts a small lookup automatically. For a large one, only the lookup rows for hot keys are broadcast,
    and the rest use a shuffle join. If the hot keys cannot be listed or their lookup rows are too large,
    all rows are salted instead. Either way ``rows`` is read twice, unless ``spread_by`` names a non-skewed
    column to salt on.

    Hot keys are detected on the first join column. Pass the source table of ``rows`` as ``origin`` if it is
    cheaper to scan. Sampling affects only the query plan, never the result.
    """
    on = [on] if isinstance(on, str) else on
    origin = rows if origin is None else origin
    if _is_broadcastable(lookup):
        return rows.join(lookup, on, how)
    hot_values = _cached_hot_keys(origin, on[0])
    if not hot_values:
        return _bounded_join(rows, lookup, on, how, origin)
    if len(hot_values) <= MAX_LISTED_KEYS and isinstance(
        rows.schema[on[0]].dataType, AtomicType
    ):
        is_hot = _is_null_or_in(on[0], hot_values)
        if spread_by and not _cached_hot_keys(origin, spread_by):
            return _one_pass_join(rows, lookup, on, how, origin, is_hot, spread_by)
        hot_lookup = materialize(lookup.filter(is_hot))
        if _size_in_bytes(hot_lookup) <= MAX_BROADCAST_BYTES:
            hot_joined = rows.filter(is_hot).join(F.broadcast(hot_lookup), on, how)
            return _bounded_join(
                rows.filter(~is_hot), lookup, on, how, origin
            ).unionByName(hot_joined)
    return salted_join(rows, lookup, on, rows.columns, how)


def bounded_aggregate(
    rows: DataFrame, keys: list[str], origin: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)`` with bounded task sizes.

    Values of the first key that are hot in ``origin`` are aggregated map-side, which requires reading ``rows`` twice.
    """
    hot_values = _cached_hot_keys(origin, keys[0]) if _is_large(origin) else []
    if not hot_values or len(hot_values) > MAX_LISTED_KEYS:
        return bounded_group_by(rows, keys, origin).agg(*aggregates)
    is_hot = _is_null_or_in(keys[0], hot_values)
    cold_aggregates = (
        in_bounded_tasks(rows.filter(~is_hot), keys[:1], origin)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return cold_aggregates.unionByName(
        rows.filter(is_hot).groupBy(*keys).agg(*aggregates)
    )


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Compute ``rows.groupBy(key).count()`` with bounded task sizes. Hot keys are aggregated map-side."""
    return bounded_aggregate(rows.select(key), [key], rows, F.count("*").alias("count"))


def build_bloom_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters out most rows whose ``key`` is not in ``keys_df``, without a shuffle.

    Broadcasts a bitmap with one bit set per key hash, including null. There are no false negatives, but the
    false positive rate grows as the bitmap fills, so an exact join must follow.
    """
    bit_index = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(64 * SIEVE_WORDS))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap = F.broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return lambda rows: rows.join(bitmap, is_set, "left_semi")
