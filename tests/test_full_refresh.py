from datetime import date

import pytest

from tests.shops import to_csv_lines, worked_example_tables
from tests.support import Stopped, assert_job_matches_sql, crash_at_commit, write_shop
from tillwise.churn.forest import ChurnSettings, InsufficientClassesError
from tillwise.plans import full_refresh
from tillwise.plans.csv_exchange import generate_sample_shop
from tillwise.plans.full_refresh import refresh_from_csv_to_kpis
from tillwise.sources.warehouse import Warehouse

SMALL_FOREST = ChurnSettings(num_trees=5, max_depth=4)


def test_interrupted_refresh_resumes_from_incomplete_stage(
    spark, awkward_shop, tmp_path, monkeypatch
):
    with pytest.raises(Stopped), crash_at_commit(3):
        refresh_from_csv_to_kpis(
            spark, awkward_shop, str(tmp_path), settings=SMALL_FOREST
        )
    assert (tmp_path / "analytics").exists() and not (tmp_path / "churn").exists()

    def fail_on_load(*_):
        raise Stopped

    monkeypatch.setattr(full_refresh, "load_csv_tables", fail_on_load)
    # Simulate an application restart: an in-memory catalog loses the interrupted run's entries.
    raw_db, analytics_db = (
        Warehouse(spark, str(tmp_path)).catalog_name(name)
        for name in ("raw", "analytics")
    )
    spark.sql(f"DROP VIEW {analytics_db}.stg_customers")
    spark.sql(f"DROP TABLE {raw_db}.orders")
    assert_job_matches_sql(
        spark,
        refresh_from_csv_to_kpis,
        awkward_shop,
        str(tmp_path),
        settings=SMALL_FOREST,
    )
    assert len(list((tmp_path / "dashboard").iterdir())) == 6
    assert (
        spark.newSession()
        .table(f"{analytics_db}.stg_customers")
        .filter("total_orders > 0")
        .count()
        > 0
    )

    # After a completed run, the next run starts from the load stage again.
    with pytest.raises(Stopped):
        refresh_from_csv_to_kpis(
            spark, awkward_shop, str(tmp_path), settings=SMALL_FOREST
        )


def test_churn_stage_failure_blocks_downstream_stages(spark, tmp_path):
    shop = write_shop(tmp_path, csv_lines=to_csv_lines(worked_example_tables()))
    with pytest.raises(InsufficientClassesError):
        refresh_from_csv_to_kpis(
            spark,
            shop,
            str(tmp_path / "results"),
            settings=ChurnSettings(as_of=date(2030, 1, 1)),
        )
    assert {path.name for path in (tmp_path / "results").iterdir()} == {
        "raw",
        "quality",
        "analytics",
        "refresh",
    }


def test_refresh_runs_end_to_end_on_generated_data(spark, tmp_path):
    csv_dir = str(tmp_path / "csv")
    warehouse = Warehouse(spark, str(tmp_path / "shop"))
    generate_sample_shop(spark, csv_dir)
    kpis = refresh_from_csv_to_kpis(spark, csv_dir, warehouse.root.path).first()
    assert kpis.total_orders == pytest.approx(3_000, rel=0.04)
    assert kpis.scored_customers == pytest.approx(950, abs=25)
    assert kpis.churn_rate == pytest.approx(45, abs=5)
    assert warehouse.read("churn.holdout_report").first().roc_auc > 0.72
