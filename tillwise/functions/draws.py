"""Deterministic pseudo-random values computed by hashing a row's key.

Unlike ``rand``, they do not depend on row order or partitioning, so a retried task produces the same values
and two tables that share a key can be sampled consistently without a join.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def shuffle_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash for sorting keys in pseudo-random order."""
    return F.xxhash64(F.lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform draw from [0, 1)."""
    return F.shiftrightunsigned(
        shuffle_key(seed, *key_cols), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def integer_between(draw: Column, low: Column | int, high: Column | int) -> Column:
    """Map a uniform draw to an integer between ``low`` and ``high``, inclusive."""
    return F.floor(draw * (high - low + 1)) + low


def weighted_choice(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a label, with probability proportional to its weight."""
    scaled_draw = draw * sum(weights.values())
    *upper_bounds, (last_label, _) = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *(F.when(scaled_draw < bound, label) for label, bound in upper_bounds),
        F.lit(last_label)
    )
