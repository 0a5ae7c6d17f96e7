import os
from pathlib import Path

import pytest

from tests.shops import generate_edge_case_tables, worked_example_tables
from tests.support import session_settings, write_shop
from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are shuffled as on a cluster."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("example"), **worked_example_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))
