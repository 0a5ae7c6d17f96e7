"""Tests for how jobs register tables in the Spark catalog and read stored tables."""

import pytest
from tests.support import rows, session_settings
from tillwise.churn.features import churn_features
from tillwise.reports.dashboard import kpi_summary
from tillwise.sources.warehouse import PREFIX_SETTING, Warehouse


def test_destinations_with_same_folder_name_get_separate_catalog_tables(
    spark, tmp_path
):
    live, trial = (
        Warehouse(spark, str(tmp_path / stage / "twin")) for stage in ("live", "trial")
    )
    for warehouse, num_rows in ((live, 1), (trial, 2), (live, 3), (trial, 4)):
        warehouse.materialize_table(spark.range(num_rows), "reports.numbers")
    assert live.catalog_name("reports.numbers") == "twin_reports.numbers"
    assert [
        spark.table(target.catalog_name("reports.numbers")).count()
        for target in (live, trial)
    ] == [3, 4]


def test_configured_prefix_is_applied_and_rejected_for_second_destination(
    spark, tmp_path
):
    with session_settings(spark, {PREFIX_SETTING: "chosen"}):
        Warehouse(spark, str(tmp_path / "one")).materialize_table(
            spark.range(1), "reports.numbers"
        )
        with pytest.raises(ValueError, match="chosen_reports is taken"):
            Warehouse(spark, str(tmp_path / "other")).materialize_table(
                spark.range(2), "reports.numbers"
            )
    assert spark.table("chosen_reports.numbers").count() == 1
