"""Check the audit queries that can be expressed in SQL against their reference statements, run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.support import assert_same_rows, rows
from tillwise.llm import queries

QUERIES_BY_STATEMENT = {
    "base_quality_measurements": queries.quality_verdicts,
    "exact_benchmark_overlap": queries.benchmark_overlap,
    "base_license_mentions": queries.license_mentions,
}


@pytest.mark.parametrize("name", QUERIES_BY_STATEMENT)
def test_query_matches_reference_sql(spark, small_corpus, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_corpus}/{table}.parquet").create_view(table)
    expected = connection.sql(
        Path(queries.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    )
    assert_same_rows(
        rows(QUERIES_BY_STATEMENT[name](spark, small_corpus), *expected.columns),
        expected.fetchall(),
    )
