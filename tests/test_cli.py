import json
import re

import pytest

from faultlake import cli
from faultlake.schemas import SOURCE_FIELDS
from tests.builders import record, records, table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


def run_cli(base_dir, *args):
    cli.main([str(base_dir / "lake"), "--now", "2025-03-17T06:00:00", *map(str, args)])


@pytest.fixture(scope="module")
def loaded(spark, folder, small_dir):
    """Run the quick start commands on the first nine days of the dataset."""
    run_cli(folder, "seed", "applications", f"{small_dir}/application_feed.parquet")
    run_cli(folder, "seed", "scenarios", f"{small_dir}/scenario_feed.parquet")
    landing_df = spark.read.parquet(f"{small_dir}/run_records.parquet").filter(
        "received_at < '2025-03-26'"
    )
    landing_df.write.parquet(str(folder / "landing"))
    run_cli(folder, "load-new", folder / "landing", folder / "checkpoint")
    return folder


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_has_rows_after_quick_start(spark, loaded, tmp_path, name):
    run_cli(loaded, "--output", tmp_path / "result", "report", name)
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_rerunning_jobs_does_not_duplicate_runs(loaded, capsys):
    def count_gold_runs():
        query = "SELECT sum(total_tests) FROM gold_metrics WHERE metric_date < :day"
        run_cli(loaded, "sql", query, "--bind", "day", "2025-03-20")
        return int(re.search(r" (\d+)\|", capsys.readouterr().out)[1])

    initial_count = count_gold_runs()
    run_cli(loaded, "init")
    run_cli(loaded, "load", loaded / "landing")
    run_cli(loaded, "backfill", "2025-03-16", "2025-03-17")
    for command in ("catch-up", "repair-names", "compact"):
        run_cli(loaded, command)
    assert count_gold_runs() == initial_count > 0


def test_loads_files_with_only_source_fields(spark, tmp_path, capsys):
    records(spark, record(1), record(2)).select(*SOURCE_FIELDS).write.parquet(
        str(tmp_path / "upload")
    )
    run_cli(tmp_path, "load", tmp_path / "upload")
    run_cli(tmp_path, "sql", "SELECT total_tests FROM gold_metrics")
    assert " 2|" in capsys.readouterr().out


def test_reloading_source_only_files_does_not_duplicate_quarantined_records(
    spark, tmp_path, capsys
):
    records(spark, *[record(1, status="?")] * 2).select(*SOURCE_FIELDS).write.parquet(
        str(tmp_path / "upload")
    )
    for now in ("2025-03-17T06:00:00", "2025-04-01T06:00:00"):
        run_cli(tmp_path, "--now", now, "load", tmp_path / "upload")
    run_cli(tmp_path, "sql", "SELECT count(*) FROM quarantined_records")
    assert " 2|" in capsys.readouterr().out


def test_json_files_are_loaded_exported_and_reset(spark, tmp_path, capsys):
    table(spark, "application_feed", [(1, "checkout", 5)]).write.parquet(
        str(tmp_path / "feed")
    )
    partition_dir = tmp_path / "json/landing_date=2025-03-02"
    partition_dir.mkdir(parents=True)
    (partition_dir / "runs.json").write_text(json.dumps(record(1), default=str))

    run_cli(tmp_path, "seed", "applications", tmp_path / "feed")
    table(
        spark, "application_feed", [(2, "checkout", 77, None, "payments")]
    ).write.parquet(str(tmp_path / "changes"))
    run_cli(
        tmp_path,
        "seed",
        "applications",
        tmp_path / "changes",
        "--update",
        "rto_requirement_minutes",
    )
    run_cli(tmp_path, "sql", "SELECT rto_requirement_minutes FROM applications")
    assert " 77|" in capsys.readouterr().out
    run_cli(
        tmp_path, "seed", "applications", tmp_path / "changes", "--update", "owner_team"
    )
    run_cli(tmp_path, "sql", "SELECT owner_team FROM applications")
    assert "payments" in capsys.readouterr().out

    run_cli(tmp_path, "load-json", tmp_path / "json", "--day", "2025-03-02")
    run_cli(tmp_path, "sql", "SELECT app_name FROM silver_runs")
    assert "checkout" in capsys.readouterr().out
    run_cli(tmp_path, "export", tmp_path / "export")
    assert (tmp_path / "export/test_date=2025-03-01").is_dir()

    with pytest.raises(SystemExit):
        run_cli(tmp_path, "reset")
    run_cli(tmp_path, "reset", "--yes")
    assert "|      bronze|          1|         0|" in capsys.readouterr().out
