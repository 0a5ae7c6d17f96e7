"""Exact monetary arithmetic.

Amounts never use floating-point types, because floating-point sums depend on how the rows are partitioned.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used to store and report money."""
    return _to_column(amount).cast(MONEY)


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none.

    Sums integer cents, because a decimal sum at this precision is backed by a byte array and is much slower.
    """
    return to_money(F.sum((_to_column(amount) * 100).cast("long")) * CENT)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return to_money(or_zero(total(amount)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is 0.

    Spark's decimal division and ``avg`` already round their result, which can cause double-rounding errors.
    Integer division into half-units preserves the information needed to round correctly.
    """
    halves_per_unit = 2 * 10**places
    half_units = F.call_function(
        "div", _to_column(numerator) * halves_per_unit, F.nullif(denominator, F.lit(0))
    )
    return F.round(half_units.cast("decimal(19,0)") / halves_per_unit, places).cast(
        f"decimal(18,{places})"
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, or null if the denominator is 0."""
    return rounded_ratio(_to_column(numerator) * 100, denominator, places=1)


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    return percent(_to_column(current) - _to_column(previous), previous)


def fraction(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
