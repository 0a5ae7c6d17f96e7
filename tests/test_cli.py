import pytest

from tests.support import rows
from tillwise import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_options_are_passed_to_job(spark, worked_example, tmp_path):
    output = str(tmp_path / "result")
    options = ["--as-of", "2024-07-05", "--churn-days", "1", "--output", output]
    cli.main(["customer_churn_status", "--source", worked_example, *options])
    assert rows(
        spark.read.parquet(output).filter("churn_status = 'Active'"), "customer_id"
    ) == [(2,)]


def test_grouped_settings_are_exposed_as_options(worked_example, tmp_path, capsys):
    options = ["--destination", str(tmp_path), "--replay-batches", "2"]
    cli.main(["stream_monthly_revenue", "--source", worked_example, *options])
    assert "Electronics" in capsys.readouterr().out
    assert len(list(tmp_path.glob("*/commits/*.json"))) == 2


def test_job_that_writes_tables_requires_destination(worked_example, capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_csv_tables", "--source", worked_example])
    assert "required: --destination" in capsys.readouterr().err


def test_missing_source_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="source folder .* does not exist"):
        cli.main(["sales_overview", "--source", str(tmp_path / "nowhere")])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*arguments, "--help"])
    assert "--num-trees" in capsys.readouterr().out
