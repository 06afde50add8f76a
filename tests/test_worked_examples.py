"""Test checks, audits and reports against hand-calculated results on small datasets, including boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from faultlake.plans import (
    administration,
    audits,
    cleaning,
    coverage,
    failures,
    timelines,
)
from tests.builders import (
    LATER_LOAD_TIME,
    NOON,
    failure,
    record,
    run,
    make_uuid,
    values,
    write_dataset,
)

SATURDAY = date(2025, 3, 1)
SUNDAY = date(2025, 3, 2)
MONDAY = date(2025, 3, 3)
LATER_DAY = LATER_LOAD_TIME.date()
HOUR = timedelta(hours=1)

DIMENSIONS = {
    "applications": [
        {
            "app_id": 1,
            "app_name": "checkout",
            "rto_requirement_minutes": 2,
            "is_critical": True,
            "owner_team": "shop",
        },
        {"app_id": 2, "app_name": "search", "rto_requirement_minutes": 30},
    ],
    "scenarios": [
        {"scenario_id": 1, "scenario_name": "disk full", "component_tested": "storage"},
        {"scenario_id": 2, "scenario_name": "no dns", "component_tested": "net"},
    ],
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a plan on the input and dimension tables and collects its rows, sorted nulls first."""

    def run_plan(plan, **tables):
        df = plan(spark, write_dataset(tmp_path, {**DIMENSIONS, **tables}))
        return values(df, *df.columns)

    return run_plan


def test_cleaning_stats(result):
    records = [
        record(1, status="?"),
        record(2),
        record(3, test_id=make_uuid(1), received_at=LATER_LOAD_TIME),
        record(4, test_id=make_uuid(2).upper(), received_at=LATER_LOAD_TIME),
        record(5, test_id=make_uuid(2), duration_ms=0, received_at=LATER_LOAD_TIME),
    ]
    assert result(cleaning.cleaning_stats, run_records=records) == [
        (SUNDAY, 2, 1, 0, 1),
        (LATER_DAY, 3, 1, 1, 1),
    ]


def test_quality_report(result):
    records = [
        record(1, app_id=None, status=None, duration_ms=0),
        record(2, status="PASSED"),
    ]
    assert result(
        cleaning.quality_report,
        run_records=[*records, record(3, batch_id=2, duration_ms=None)],
    ) == [
        (None, 3, 1, 1, 2, 1, 5, "warning"),
        (1, 2, 1, 1, 2, 1, 5, "warning"),
        (2, 1, 0, 0, 0, 0, 0, "passed"),
    ]


def test_unmapped_audit(result):
    rows = [
        run(1, app_id=9, scenario_id=9),
        run(2, app_id=9),
        run(3, created_at=LATER_LOAD_TIME),
    ]
    rows.append(run(4, created_at=None))
    assert result(audits.unmapped_audit, bronze_runs=rows) == [
        (SUNDAY, 2, 2, 1, True),
        (LATER_DAY, 1, 0, 0, False),
    ]


def test_end_time_audit(result):
    expected_end = NOON + timedelta(seconds=5)
    microsecond = timedelta(microseconds=1)
    rows = [
        run(n, end_time=end)
        for n, end in enumerate(
            [expected_end, expected_end + microsecond, NOON, NOON - microsecond]
        )
    ]
    assert result(audits.end_time_audit, bronze_runs=rows) == [
        (make_uuid(1), 1, expected_end + microsecond, expected_end, 1, False),
        (make_uuid(2), 1, NOON, expected_end, -5_000_000, False),
        (make_uuid(3), 1, NOON - microsecond, expected_end, -5_000_001, True),
    ]


def test_json_field_drift(result):
    payloads = [
        '{"app_id": "7", "app_id": 7}',
        '{"app_id": 8, "Rig": {"a": 1}}',
        '{"app_id": 7.0}',
        "[1]",
    ]
    lines = [
        {"line_id": n, "landing_date": SATURDAY + timedelta(n), "line_text": payload}
        for n, payload in enumerate(payloads)
    ]
    assert result(audits.json_field_drift, run_lines=[*lines, lines[0]]) == [
        ("Rig", "object", 1, SUNDAY, SUNDAY, False),
        ("app_id", "fraction", 1, MONDAY, MONDAY, True),
        ("app_id", "integer", 2, SATURDAY, SUNDAY, True),
    ]


def test_resend_conflicts(result):
    records = [
        record(1, start_time="2025-03-01 10:00:00+02:00"),
        record(2),
        record(3, test_id=make_uuid(2).upper(), app_id=2, error_message=""),
        record(4, test_id=make_uuid(2), status="?"),
    ]
    assert result(
        audits.resend_conflicts,
        run_records=records,
        bronze_runs=[run(1, "2025-03-01 10:00:00")],
    ) == [
        (1, make_uuid(1), "stored", []),
        (3, make_uuid(2), "incoming", ["app_id", "error_message"]),
    ]


def test_late_arrivals(result):
    rows = [run(n, NOON + timedelta(days)) for n, days in enumerate([0, -1, -1, -4, 2])]
    assert result(
        audits.late_arrivals, bronze_runs=[*rows, run(9, created_at=None)]
    ) == [(SUNDAY, 5, 3, 1, 5, 2)]


def test_stale_gold_audit(result):
    on_time_runs = [run(app_id, app_id=app_id) for app_id in (1, 2, 4)]
    late_runs = [
        failure(5, created_at=datetime(2025, 3, 3)),
        *(run(5 + app_id, app_id=app_id, created_at=None) for app_id in (2, 3)),
    ]
    assert result(audits.stale_gold_audit, bronze_runs=on_time_runs + late_runs) == [
        (1, SATURDAY, 1, 1, 2, 1, True, False, "verdict_changes"),
        (2, SATURDAY, 1, 1, 2, 2, True, True, "counts_change"),
        (3, SATURDAY, 0, 0, 1, 1, None, True, "missing_row"),
    ]


def test_critical_failures(result):
    rows = [
        failure(n, duration_ms=ms)
        for n, ms in enumerate([300_000, 360_000, 360_000, 600_000])
    ]
    rows += [
        run(4, duration_ms=900_000),
        failure(5, duration_ms=330_000, app_id=9, scenario_id=9),
    ]
    common_values = 1, "checkout", "shop", "disk full", NOON
    assert result(failures.critical_failures, bronze_runs=rows) == [
        (make_uuid(1), *common_values, 6.0, 2),
        (make_uuid(2), *common_values, 6.0, 3),
        (make_uuid(3), *common_values, 10.0, 1),
        (make_uuid(5), 9, None, None, None, NOON, 5.5, 1),
    ]


def test_failure_metadata(result):
    valid_json = '{"retry_count": 2, "failure_reason": "Lag", "rig": 1}'
    type_mismatch_json = '{"failure_reason": 5, "retry_count": 2147483648}'
    rows = [
        failure(1, metadata_json=valid_json),
        failure(2, metadata_json=type_mismatch_json),
        run(3, metadata_json=valid_json),
    ]
    assert result(failures.failure_metadata, bronze_runs=rows) == [
        (make_uuid(1), "Lag", 2, '{"failure_reason":"Lag","retry_count":2}'),
        (make_uuid(2), None, None, "{}"),
        (make_uuid(3), None, None, None),
    ]


def test_failure_reason_report(result):
    rows = [
        failure(1, metadata_json='{"failure_reason": "Lag", "retry_count": 3}'),
        failure(
            2,
            duration_ms=120_000,
            metadata_json='{"failure_reason": "lag", "retry_count": "1"}',
        ),
        *(
            failure(n, scenario_id=scenario_id)
            for n, scenario_id in ((3, 1), (4, 1), (5, 9))
        ),
    ]
    assert result(failures.failure_reason_report, bronze_runs=rows) == [
        (None, None, 1, 1.0, None, 1.0),
        ("storage", None, 2, 0.5, None, 1.0),
        ("storage", "lag", 2, 0.5, 3.0, 1.5),
    ]


def test_error_patterns(result):
    messages = [" Échec 12\n", "échec\t 7", "échec\t 7", " \r\n", None]
    rows = [
        failure(n, NOON + n * HOUR, app_id=1 + n % 2, error_message=message)
        for n, message in enumerate(messages)
    ]
    rows.append(run(9, error_message="échec 1"))
    assert result(failures.error_patterns, bronze_runs=rows) == [
        ("échec #", 3, 2, 2, NOON, NOON + 2 * HOUR)
    ]


def test_failure_duration_equal_to_rto_is_not_a_breach(result):
    rows = [
        failure(1, duration_ms=120_001),
        failure(2, NOON + HOUR, 120_000),
        run(3, duration_ms=10**6),
    ]
    assert result(failures.rto_breaches, bronze_runs=[*rows, failure(4, app_id=9)]) == [
        (1, "checkout", 2, 2, 1, 0.5, 1, NOON),
        (2, "search", 30, 0, 0, None, None, None),
    ]


def test_recovery_percentiles(result):
    rows = [
        *(failure(n, duration_ms=10 * n) for n in range(1, 11)),
        failure(11, "2025-03-03 00:00:00", 7),
        run(12),
    ]
    expected = [
        (1, date(2025, 2, 24), 10, 50, 90, 100, 100),
        (1, MONDAY, 1, 7, 7, 7, 7),
    ]
    assert result(failures.recovery_percentiles, bronze_runs=rows) == expected


def test_duration_outliers_excludes_exactly_five_mads_and_zero_mad_groups(result):
    passed_runs = [
        run(n, duration_ms=ms)
        for n, ms in enumerate([1, 98, 99, 100, 100, 101, 102, 110, 111])
    ]
    zero_mad_runs = [
        failure(20 + n, duration_ms=ms) for n, ms in enumerate([5, 5, 5, 9000])
    ]
    expected = [(make_uuid(8), 1, 1, "passed", 111, 100, 2, 5.5)]
    assert (
        result(failures.duration_outliers, bronze_runs=passed_runs + zero_mad_runs)
        == expected
    )


def test_team_rollup_distinguishes_null_team_from_subtotal(result):
    rows = [
        run(1),
        failure(2, duration_ms=360_000, scenario_id=2),
        run(3, app_id=2),
        run(4, app_id=9, scenario_id=9),
    ]
    assert result(coverage.team_rollup, bronze_runs=rows) == [
        ("all", None, None, 3, 4, 1, 1, 75, 6),
        ("team", None, None, 2, 2, 0, 0, 100, 0),
        ("team", "shop", None, 1, 2, 1, 1, 50, 6),
        ("team_component", None, None, 1, 1, 0, 0, 100, 0),
        ("team_component", None, "storage", 1, 1, 0, 0, 100, 0),
        ("team_component", "shop", "net", 1, 1, 1, 1, 0, 6),
        ("team_component", "shop", "storage", 1, 1, 0, 0, 100, 0),
    ]


def test_coverage_gaps(result):
    cutoff = datetime(2025, 3, 10)
    before_cutoff = cutoff - timedelta(microseconds=1)
    rows = [
        run(1, cutoff),
        run(2, before_cutoff, scenario_id=2),
        failure(3, cutoff, scenario_id=2),
    ]
    assert result(
        coverage.coverage_gaps,
        bronze_runs=[*rows, failure(4, app_id=2), run(5, app_id=9)],
    ) == [
        (1, 2, True, 2, cutoff, before_cutoff, "lapsed"),
        (2, 1, None, 1, NOON, None, "never_passed"),
        (2, 2, None, 0, None, None, "never_run"),
    ]


def test_hourly_profile(result):
    rows = [
        run(1),
        failure(2, duration_ms=300_000),
        failure(3, "2025-03-09 02:59:59", 300_001),
    ]
    hourly_rows = result(coverage.hourly_profile, bronze_runs=rows)
    assert (len(hourly_rows), hourly_rows[0]) == (168, (1, 0, 0, 0, 0, None))
    assert [row for row in hourly_rows if row[2]] == [
        (6, 12, 2, 1, 0, 0.5),
        (7, 2, 1, 1, 1, 1.0),
    ]


def test_rolling_uptime(result):
    assert result(
        timelines.rolling_uptime, bronze_runs=[run(1), failure(2, NOON + timedelta(6))]
    ) == [
        *(
            (1, SATURDAY + timedelta(day), int(day == 0), 1, 0, 1, 100, 0)
            for day in range(6)
        ),
        (1, SATURDAY + timedelta(6), 1, 2, 1, 2, 50, 50),
        *((1, SATURDAY + timedelta(day), 0, 1, 1, 1, 0, 100) for day in range(7, 13)),
    ]


def test_tied_weekly_regressions_have_same_rank(result):
    second_week_builders = {
        1: [failure],
        2: [failure],
        3: [run, run, failure],
        4: [run],
    }
    rows = [run(app_id, app_id=app_id) for app_id in range(1, 6)] + [
        failure(6, NOON + timedelta(9), app_id=5)
    ]
    for app_id, builders in second_week_builders.items():
        rows += [
            make_run(10 * app_id + n, NOON + timedelta(2), app_id=app_id)
            for n, make_run in enumerate(builders)
        ]
    assert result(timelines.weekly_regressions, bronze_runs=rows) == [
        (1, MONDAY, 1, 1, 0, 100, -100, 1),
        (2, MONDAY, 1, 1, 0, 100, -100, 1),
        (3, MONDAY, 3, 1, Decimal("66.67"), 100, Decimal("-33.33"), 3),
        (4, MONDAY, 1, 1, 100, 100, 0, None),
    ]


def test_layer_counts(result):
    rows = [run(1), run(2), run(3, app_id=9), run(4, app_id=2, created_at=None)]
    assert result(administration.layer_counts, bronze_runs=rows) == [
        ("bronze", 4),
        ("gold", 2),
        ("silver", 3),
    ]


def test_create_tables(result):
    tables = result(administration.create_tables, bronze_runs=[run(1)])
    assert [
        (role, len(columns), row_count, has_comment)
        for role, columns, row_count, has_comment in tables
    ] == [
        ("applications", 8, 2, True),
        ("bronze", 10, 1, True),
        ("gold", 11, 0, True),
        ("scenarios", 5, 2, False),
        ("silver", 12, 0, True),
    ]
    assert tables[3][1] == [
        "component_tested",
        "created_at",
        "scenario_description",
        "scenario_id",
        "scenario_name",
    ]
