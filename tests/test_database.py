"""These tests use an embedded, in-process database; no server is started."""

import traceback
from datetime import date

import pytest

from tests.support import rows
from tillwise.reports.dashboard import kpi_summary
from tillwise.sources.database import Database


def test_reads_credentials_from_environment(monkeypatch):
    monkeypatch.setenv("TILLWISE_DB_PASSWORD", "made-up")  # Dummy test password
    assert Database("jdbc:x").options()["password"] == "made-up"
    assert "jdbc:x" not in repr(Database("jdbc:x"))
