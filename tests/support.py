"""Helpers for writing test datasets to disk and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.plain_sql import plain_sql
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import TABLES
from tillwise.sources.shop import export_name

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def crash_at_commit(version, just_after=False):
    """Simulate a crash just before the commit marker for ``version`` is written, or after it if ``just_after``."""
    write_marker = Folder.write_marker

    def write_marker_or_crash(folder, name, text=""):
        is_target_commit = name == f"{version:012d}.json"
        if just_after or not is_target_commit:
            write_marker(folder, name, text)
        if is_target_commit:
            raise Stopped

    return patch.object(Folder, "write_marker", write_marker_or_crash)


def write_table(path, table, records):
    schema = to_arrow_schema(TABLES[table])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        ),
        path,
    )


def write_shop(folder, **tables):
    """Write a Parquet export from lists of tuples. Omitted tables are written empty."""
    for table in TABLES:
        write_table(Path(folder) / export_name(table), table, tables.get(table, []))
    return str(folder)


def read_shop(folder):
    """Read an export written by ``write_shop`` into lists of tuples, keyed by table name."""
    return {
        table: _to_tuples(pq.read_table(Path(folder) / export_name(table)))
        for table in TABLES
    }


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def connect_duckdb(folder):
    """Return a DuckDB connection with the shop's Parquet files registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / export_name(table)
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def _sort_key(row):
    return [
        (value is None, str(round(value, 6) if isinstance(value, float) else value))
        for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    """Assert that the schema and rows match DuckDB's result, including row order if the query sorts its output."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(
        rows(df),
        expected.fetchall(),
        ordered=bool(re.search("^ORDER BY", sql, re.MULTILINE)),
    )


def assert_job_matches_sql(spark, job, folder, *args, **options):
    assert_matches_sql(job(spark, folder, *args, **options), folder, plain_sql(job))


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def max_partition_rows(df):
    """Return the row count of the DataFrame's largest partition."""
    return max(count for _, count in rows(df.groupBy(F.spark_partition_id()).count()))


def reference_auc(labels, scores):
    """Compute ROC AUC from pandas Series, using midranks for tied scores."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
