from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultlake.operators import cleaning, validation
from faultlake.operators.enrichment import with_derived_columns
from faultlake.operators.quality import QualityReport, measure_quality
from tests.builders import record, records, make_uuid, values


@pytest.mark.parametrize(
    "changes, invalid, unloadable",
    [
        ({}, None, None),
        (
            {"end_time": "1999-01-01T00:00:00", "scenario_id": -5, "app_id": 12345},
            None,
            None,
        ),
        ({"end_time": None}, "missing_field", "missing_field"),
        ({"status": "unknown"}, "bad_status", "bad_status"),
        ({"status": "PASSED"}, "bad_status", "bad_status"),
        ({"duration_ms": -100}, "bad_duration", "bad_duration"),
        ({"app_id": 0}, "bad_app_id", "bad_app_id"),
        ({"start_time": ""}, "bad_time", "bad_time"),
        (
            {"status": "", "duration_ms": 0, "app_id": 0, "end_time": "?"},
            "bad_status",
            "bad_status",
        ),
        ({"test_id": ""}, None, "bad_test_id"),
        ({"duration_ms": 2**31}, None, "duration_overflow"),
        ({"duration_ms": 2**31 - 1, "metadata_json": '{"a": 1, "a": 2}'}, None, None),
        ({"metadata_json": "{broken"}, None, "bad_metadata"),
    ],
)
def test_reject_reason_is_first_failed_rule(spark, changes, invalid, unloadable):
    reasons_df = records(spark, record(1, **changes)).select(
        validation.invalid_reason(), validation.unloadable_reason()
    )
    assert reasons_df.first() == (invalid, unloadable)


def test_missing_column_is_treated_as_null(spark):
    input_df = records(spark, record(1))
    assert values(
        validation.invalid_records(input_df.drop("end_time")), "reject_reason"
    ) == ["missing_field"]
    assert values(
        cleaning.clean_runs(input_df.drop("error_message")), "error_message"
    ) == [None]


def test_deduplication_keeps_first_arrival_regardless_of_start_time(spark):
    duplicate = record(
        2,
        test_id=make_uuid(1).upper(),
        start_time="2025-02-01T00:00:00",
        error_message="only in the copy",
    )
    cleaned_df = cleaning.clean_runs(records(spark, duplicate, record(1)))
    assert values(cleaned_df, "test_id", "arrival_seq", "error_message") == [
        (make_uuid(1), 1, None)
    ]


def test_deduplication_keeps_first_valid_record(spark):
    input_df = records(
        spark,
        record(1, status="?"),
        record(2, test_id=make_uuid(1)),
        record(3, test_id=make_uuid(1)),
    )
    assert values(cleaning.clean_runs(input_df), "arrival_seq") == [2]
    cleaned_df, counts = cleaning.clean_and_count(input_df)
    assert cleaned_df.collect() == cleaning.clean_runs(input_df).collect()
    assert counts == cleaning.CleaningCounts(
        kept_rows=1, invalid_rows=1, duplicate_rows=1
    )


def test_null_arrival_seq_raises(spark):
    with pytest.raises(PySparkException, match="no arrival_seq"):
        cleaning.clean_runs(
            records(spark, {**record(1), "arrival_seq": None})
        ).collect()


def test_unknown_columns_pass_through(spark):
    input_df = records(spark, record(1)).withColumn("zone", F.lit("north"))
    assert values(cleaning.clean_runs(input_df), "zone") == ["north"]


def test_all_invalid_input_returns_empty_result_with_schema(spark):
    result_df = cleaning.clean_runs(records(spark, record(1, app_id=None)))
    assert result_df.collect() == []
    assert dict(result_df.dtypes)["start_time"] == "timestamp_ntz"


def test_derived_columns_use_wall_clock_start_time(spark):
    input_df = records(spark, record(1, start_time="2025-01-01T23:30:00-05:00"))
    enriched_df = with_derived_columns(cleaning.clean_runs(input_df))
    assert values(
        enriched_df, "start_time", "test_hour", "test_date", "duration_minutes"
    ) == [(datetime(2025, 1, 1, 23, 30), 23, date(2025, 1, 1), 1 / 12)]


def test_only_failures_longer_than_five_minutes_are_critical(spark):
    input_df = records(
        spark,
        record(1, status="failed", duration_ms=300_000),
        record(2, status="failed", duration_ms=300_001),
        record(3, status="passed", duration_ms=900_000),
    )
    assert values(
        with_derived_columns(cleaning.clean_runs(input_df)).filter(
            "is_critical_failure"
        ),
        "arrival_seq",
    ) == [2]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], QualityReport(0, 0, 0, 0, 0, 0, "failed")),
        (
            [record(1), record(2, duration_ms=None)],
            QualityReport(2, 0, 0, 0, 0, 0, "passed"),
        ),
        (
            [record(1, status=None, app_id=None, duration_ms=0)],
            QualityReport(1, 1, 1, 1, 1, 4, "warning"),
        ),
    ],
)
def test_measure_quality_reports_counts_and_status(spark, rows, expected):
    assert measure_quality(records(spark, *rows)) == expected
