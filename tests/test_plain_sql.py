"""Check every job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import pytest

import tillwise
from tests.shops import generate_edge_case_tables, with_duplicate_ids
from tests.support import assert_job_matches_sql, rows, write_shop
from tillwise.churn.features import churn_features
from tillwise.churn.forest import InsufficientClassesError
from tillwise.cli import JOB_PACKAGES, discover_jobs
from tillwise.plain_sql import plain_sql
from tillwise.reports.dashboard import kpi_summary

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if plain_sql(job)}


def test_every_sql_file_has_a_matching_job():
    folders = (Path(tillwise.__file__).parent / package for package in JOB_PACKAGES)
    assert {path.stem for folder in folders for path in folder.glob("*.sql")} == set(
        JOBS_WITH_SQL
    )


@pytest.fixture(scope="module")
def sessions(spark, small_shop, awkward_shop, empty_shop):
    """Create one session per shop so all three can be checked concurrently without temp view name collisions."""
    sessions_by_shop = {
        shop: spark.newSession() for shop in (small_shop, awkward_shop, empty_shop)
    }
    # Disable auto-broadcast for one shop to exercise cluster-scale plans, where no table is small enough to broadcast.
    sessions_by_shop[awkward_shop].conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    )
    return sessions_by_shop


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(sessions, empty_shop, subtests, name):
    with ThreadPoolExecutor() as pool:
        futures = {
            shop: pool.submit(
                assert_job_matches_sql, sessions[shop], JOBS_WITH_SQL[name], shop
            )
            for shop in sessions
        }
    for shop, future in futures.items():
        # An empty shop has no buyers to train on, so the full refresh must fail.
        should_raise = (name, shop) == ("refresh_from_csv_to_kpis", empty_shop)
        with subtests.test(Path(shop).name), (
            pytest.raises(InsufficientClassesError) if should_raise else nullcontext()
        ):
            future.result()


@pytest.fixture(scope="module")
def shop_with_repeated_ids(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("repeats"),
        **with_duplicate_ids(generate_edge_case_tables())
    )
