"""Deduplication and late-arrival detection for streaming feeds."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.batch_store import BatchStore, Table

# Lateness is computed from each row's event time and received_at, so it is independent of processing time.
MAX_DELAY = timedelta(hours=168)


def arrival_delay(event_time_col: str) -> Column:
    return F.col("received_at") - F.col(event_time_col)


def delivery_log(name: str, schema: str) -> Table:
    """Define a log table of previously seen rows, partitioned by event week."""
    return Table(name, f"{schema}, day int, week int", partition_by=("week",))


def day_number(time_col: str) -> Column:
    return F.unix_date(F.to_date(time_col))


def distinct_day_numbers(df: DataFrame, time_col: str) -> list[int]:
    """Return the distinct dates in ``time_col`` as days since the Unix epoch."""
    return [day for (day,) in df.select(day_number(time_col)).distinct().collect()]


def read_log_for_days(
    store: BatchStore, log: Table, days: list[int], margin_days: int = 0
) -> DataFrame:
    """Read log rows within ``margin_days`` of any of ``days``. Partition pruning skips all other weeks."""
    target_days = {
        day + offset for day in days for offset in range(-margin_days, margin_days + 1)
    }
    return store.read(log).filter(
        F.col("week").isin({day // 7 for day in target_days})
        & F.col("day").isin(target_days)
    )


def deduplicate_and_log(
    store: BatchStore,
    log: Table,
    df: DataFrame,
    key: str,
    time_col: str,
    days: list[int],
) -> DataFrame:
    """Append previously unseen rows to the log and return them. ``days`` must list the epoch days in ``df``.

    Duplicates are identical in every column, so they always share an event date. The data read per batch
    therefore does not grow with the stream's history, and duplicates are detected however late they arrive.
    """
    new_rows = df.distinct().join(read_log_for_days(store, log, days), key, "left_anti")
    return store.write(
        log,
        new_rows.withColumn("day", day_number(time_col)).withColumn(
            "week", F.floor(F.col("day") / 7)
        ),
    )
