import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillwise.functions.dates import hour_start, seconds_between
from tillwise.functions.draws import uniform, weighted_choice
from tillwise.functions.money import percent, rounded_ratio


def half_away_from_zero(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(0)
    divisors = [-800, 200, 400, 1600] * 100 + rng.sample(range(1, 10**5), 100)
    cents = [(rng.randint(-(10**6), 10**6), divisor) for divisor in divisors]
    cents += [
        (1, 200),
        (-1, 200),
        (10**4, 2_000_100),
        (10**15 - 1, 2 * 10**17),
        (10**18 - 1, 10**4),
    ]
    pairs = [
        (Decimal(part).scaleb(-2), Decimal(whole).scaleb(-2)) for part, whole in cents
    ]
    df = spark.createDataFrame(pairs, "part decimal(28,2), whole decimal(28,2)")
    expected = [
        (
            half_away_from_zero(Fraction(part, whole), 2),
            half_away_from_zero(Fraction(100 * part, whole), 1),
        )
        for part, whole in cents
    ]
    assert (
        rows(df, rounded_ratio("part", "whole"), percent("part", "whole")) == expected
    )


def test_ratio_with_zero_denominator_is_null(spark):
    assert rows(spark.range(1), rounded_ratio(F.lit(Decimal("1.00")), "id")) == [
        (None,)
    ]


def test_timestamp_functions_ignore_dst_gap(spark):
    before_gap, in_gap = (
        F.lit(ts).cast("timestamp_ntz")
        for ts in ("2025-03-09 01:00:00", "2025-03-09 02:30:00.5")
    )
    actual = rows(
        spark.range(1), hour_start(in_gap), seconds_between(before_gap, in_gap)
    )
    assert actual == [(datetime(2025, 3, 9, 2), Decimal("5400.5"))]


def test_weighted_choice_distribution_matches_weights(spark):
    choice = weighted_choice(uniform(1, "id"), {"a": 1, "b": 3, "c": 6})
    counts = dict(rows(spark.range(100_000).groupBy(choice).count()))
    assert counts == pytest.approx({"a": 10_000, "b": 30_000, "c": 60_000}, rel=0.03)
