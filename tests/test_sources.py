import json
from datetime import date, datetime, timedelta

import pytest

from faultlake.jobs.daily import run_daily_load
from faultlake.schemas import SOURCE_FIELDS
from faultlake.sources import json_lines
from faultlake.sources.records import read_records, read_upload
from faultlake.sources.sql import run_query
from faultlake.tables.writes import insert
from tests.builders import (
    NOON,
    failure,
    record,
    records,
    run,
    runs,
    table,
    make_uuid,
    values,
)

DAY = date(2025, 3, 17)


def write_landing_file(landing_dir, landing_date, filename, *lines):
    (landing_dir / f"landing_date={landing_date}").mkdir(exist_ok=True)
    (landing_dir / f"landing_date={landing_date}" / filename).write_text(
        "\n".join(lines), encoding="utf-8"
    )


def test_type_mismatch_nulls_only_affected_field_and_corrupt_lines_are_preserved(
    spark, tmp_path
):
    # These lines are intentionally malformed.
    lines = [
        '{"app_id": "7", "scenario_id": 7, "status": 5}',
        " ",
        '[{"app_id": 1}]',
        '{"app_id": 1} x',
    ]
    write_landing_file(tmp_path, DAY, "a.json", *lines)
    parsed_df = json_lines.read_landing_folders(spark, str(tmp_path))
    assert values(
        parsed_df, "corrupt_line", "app_id", "scenario_id", "status", "landing_date"
    ) == [
        (None, None, 7, "5", DAY),
        ('[{"app_id": 1}]', None, None, None, DAY),
        ('{"app_id": 1} x', None, None, None, DAY),
    ]


def test_file_bom_is_stripped_and_line_bom_is_preserved(spark, tmp_path):
    bom_line = "\N{BYTE ORDER MARK}{}"
    write_landing_file(tmp_path, DAY, "a.json", bom_line)
    json_lines.write_landing_folders(
        table(spark, "run_lines", [(1, DAY, bom_line)]), str(tmp_path)
    )
    assert values(
        json_lines.read_landing_folders(spark, str(tmp_path)), "corrupt_line"
    ) == [None, bom_line]


def test_arrival_seq_follows_landing_date_filename_and_line_order(spark, tmp_path):
    write_landing_file(tmp_path, DAY + timedelta(days=1), "a.json", '{"test_id": "4"}')
    write_landing_file(
        tmp_path,
        DAY,
        "b.json",
        '{"test_id": "2"}',
        "runner restarted",
        '{"test_id": "3"}',
    )
    write_landing_file(tmp_path, DAY, "a.json", '{"test_id": "1"}')
    landed_df = json_lines.read_landed_records(spark, str(tmp_path))
    rows = values(landed_df, "arrival_seq", "test_id", "line_text")
    assert [test_id or text for _, test_id, text in rows] == [
        "1",
        "2",
        "runner restarted",
        "3",
        "4",
    ]
    second_day_df = json_lines.read_landed_records(
        spark, str(tmp_path), [DAY + timedelta(days=1)]
    )
    assert values(second_day_df, "arrival_seq", "test_id", "line_text") == rows[-1:]


def make_json_line(seq, **overrides):
    return json.dumps(
        {
            name: value
            for name, value in record(seq, **overrides).items()
            if name in SOURCE_FIELDS
        }
    )


def test_oversized_numbers_and_deeply_nested_extra_fields_are_not_corrupt(spark):
    nested_line = make_json_line(2)[:-1] + ', "extra": ' + "[" * 3000 + "]" * 3000 + "}"
    lines_df = table(
        spark,
        "run_lines",
        [(1, DAY, make_json_line(1, app_id=10**1200)), (2, DAY, nested_line)],
    )
    assert values(json_lines.classify_lines(lines_df), "line_id", "outcome") == [
        (1, "wrong_type"),
        (2, "valid"),
    ]


def test_read_records_unions_paths_without_deduplicating(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("monday", "tuesday")]
    for path in paths:
        records(spark, record(1)).write.parquet(path)
    assert values(read_records(spark, *paths), "test_id") == [
        make_uuid(1),
        make_uuid(1),
    ]


def test_missing_arrival_seq_is_assigned_by_path_and_row_order(spark, tmp_path):
    for name, record_ids in (("b", [1, 7]), ("a", [9, 3])):
        df = records(spark, *map(record, record_ids)).select(*SOURCE_FIELDS)
        df.coalesce(1).write.parquet(str(tmp_path / name))
    upload_df = read_upload(
        spark, str(tmp_path / "b"), str(tmp_path / "a"), received_at=NOON
    )
    assert values(upload_df, "arrival_seq", "test_id") == [
        (1, make_uuid(9)),
        (2, make_uuid(3)),
        (3, make_uuid(1)),
        (4, make_uuid(7)),
    ]


def test_export_writes_json_lines_and_is_idempotent(spark, tmp_path):
    failure_df = runs(
        spark,
        failure(1, "2025-03-09 02:30:00", error_message="", metadata_json='{"a": 1}'),
    )
    json_lines.export_runs(failure_df.unionByName(runs(spark, run(2))), str(tmp_path))
    json_lines.export_runs(failure_df, str(tmp_path))
    (file,) = (tmp_path / "test_date=2025-03-09").glob("*.json")
    assert json.loads(file.read_text()) == {
        "test_id": make_uuid(1),
        "app_id": 1,
        "scenario_id": 1,
        "start_time": "2025-03-09T02:30:00.000000",
        "end_time": "2025-03-09T02:31:00.000000",
        "duration_ms": 60_000,
        "status": "failed",
        "error_message": "",
        "metadata_json": '{"a": 1}',
    }
    assert values(json_lines.read_exported_runs(spark, str(tmp_path)), "test_id") == [
        make_uuid(1),
        make_uuid(2),
    ]


@pytest.mark.parametrize(
    "text, matches",
    [("isn't", 1), ("100%", 1), ("1_0", 0), ("' OR 1=1 --", 0), ("{runs}", 0)],
)
def test_query_parameters_are_bound_as_literals(spark, text, matches):
    tables = {
        "runs": runs(
            spark,
            failure(1, error_message="it isn't 100% up"),
            failure(2, error_message="1000"),
        )
    }
    result_df = run_query(
        spark,
        "SELECT * FROM runs WHERE contains(error_message, :text);",
        {"text": text},
        tables,
    )
    assert result_df.count() == matches
    assert not spark.catalog.tableExists("runs")


def test_query_supports_ctes_braces_and_timestamp_parameters(spark):
    sql = "WITH r AS (SELECT * FROM runs WHERE start_time = :at) SELECT '{}', test_id FROM r ORDER BY 2 DESC -- note"
    result_df = run_query(
        spark,
        sql,
        {"at": NOON},
        {"runs": runs(spark, run(1), run(2), run(3, datetime(2025, 1, 1)))},
    )
    assert result_df.collect() == [("{}", make_uuid(2)), ("{}", make_uuid(1))]
