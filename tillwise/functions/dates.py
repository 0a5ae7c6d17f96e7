"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month. Group by this before formatting, as formatting every row is slow."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18,6)")


def days_since(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``, negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)


def has_churned(last_order_date: Column | str, as_of: date, churn_days: int) -> Column:
    """Return whether the last order is more than ``churn_days`` old. A null date yields false, not null."""
    return F.coalesce(days_since(last_order_date, as_of) > churn_days, F.lit(False))
