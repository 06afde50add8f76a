"""Tests for gold metrics and the standard reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faultlake.analytics import reports
from faultlake.operators.cleaning import clean_runs
from faultlake.operators.metrics import daily_metrics, fleet_summary, gold_rows
from tests.builders import (
    applications,
    failure,
    record,
    records,
    run,
    runs,
    scenarios,
    make_uuid,
    values,
)

TODAY = date(2025, 3, 9)


@pytest.fixture(scope="module")
def bronze(spark):
    return runs(
        spark,
        run(1, "2025-03-01 00:00:00", duration_ms=1000),
        run(2, "2025-03-01 08:00:00", duration_ms=2001),
        failure(3, "2025-03-01 23:59:59", 300_000, scenario_id=2),
        failure(4, "2025-03-01 12:00:00", 300_001, scenario_id=2),
        run(5, "2025-03-01 09:00:00", duration_ms=500, app_id=2),
        failure(6, "2025-03-02 00:00:00", 7500, scenario_id=3),
        failure(7, "2025-03-08 10:00:00", 32_700, app_id=2, scenario_id=3),
        run(8, "2025-03-09 10:00:00", duration_ms=100, app_id=2),
    )


@pytest.fixture(scope="module")
def gold(bronze):
    return gold_rows(bronze)


def make_daily_metrics(spark, passed: int, total: int):
    return gold_rows(
        runs(spark, *((run if i < passed else failure)(i) for i in range(total)))
    )


def test_daily_metrics_with_one_pass_and_one_failure(spark):
    records_df = records(
        spark, record(1), record(2, status="failed", duration_ms=60_000)
    )
    metrics_df = daily_metrics(clean_runs(records_df))
    assert metrics_df.collect() == [
        (date(2025, 3, 1), 1, 2, 1, 1, 32_500.0, 60_000, 1.0, 50.0, False)
    ]


def test_avg_duration_does_not_overflow(spark):
    records_df = records(
        spark, record(1, duration_ms=2**63 - 1), record(2, duration_ms=2**63 - 1)
    )
    assert daily_metrics(clean_runs(records_df)).first().avg_duration_ms == 2.0**63


def test_gold_truncates_mean_and_rounds_half_even(gold):
    assert sorted(gold.collect()) == [
        (1, date(2025, 3, 1), 4, 2, 2, 50, 150_750, 5, False),
        (1, date(2025, 3, 2), 1, 0, 1, 0, 7500, Decimal("0.12"), False),
        (2, date(2025, 3, 1), 1, 1, 0, 100, 500, 0, True),
        (2, date(2025, 3, 8), 1, 0, 1, 0, 32_700, Decimal("0.55"), False),
        (2, date(2025, 3, 9), 1, 1, 0, 100, 100, 0, True),
    ]


@pytest.mark.parametrize(
    "passed, total, complies", [(99, 100, True), (296, 299, True), (98, 99, False)]
)
def test_compliance_is_evaluated_after_rounding(spark, passed, total, complies):
    assert make_daily_metrics(spark, passed, total).first().rto_compliant is complies


def test_uptime_target_is_configurable(bronze):
    assert gold_rows(bronze, target_uptime=50).filter("rto_compliant").count() == 3


def test_gold_rounds_half_even_and_reports_round_half_up(spark):
    metrics_df = make_daily_metrics(spark, 1, 32)
    assert metrics_df.first().uptime_percentage == Decimal("3.12")
    assert reports.weekly_trend(
        metrics_df, date(2025, 3, 1)
    ).first().overall_uptime_percentage == Decimal("3.13")


def test_uptime_report_sorts_by_date_desc_and_keeps_unknown_applications(spark, gold):
    report_df = reports.app_uptime_report(
        gold, applications(spark).filter("app_id = 1")
    )
    assert [
        (row.list_position, row.metric_date.day, row.app_name)
        for row in report_df.collect()
    ] == [
        (1, 9, None),
        (2, 8, None),
        (3, 2, "checkout"),
        (4, 1, "checkout"),
        (5, 1, None),
    ]


def test_compliance_summary_sorts_by_compliance_desc(spark, gold):
    assert reports.rto_compliance_summary(gold, applications(spark)).collect() == [
        ("search", 30, False, 3, 2, 1, Decimal("66.67")),
        ("checkout", 2, True, 5, 0, 2, 0),
    ]


def test_day_with_null_compliance_counts_only_in_denominator(spark, gold):
    with_nulls_df = gold.withColumn(
        "rto_compliant", F.when(F.col("rto_compliant"), True)
    )
    assert reports.rto_compliance_summary(with_nulls_df, applications(spark)).first()[
        -3:
    ] == (2, 0, Decimal("66.67"))


def test_scenario_report_sorts_by_run_count_desc(spark, bronze):
    assert reports.scenario_report(bronze, scenarios(spark)).collect() == [
        ("disk full", "storage", 4, Decimal("900.25"), Decimal("0.02"), 4, 0, 100),
        ("no dns", "net", 2, 20_100, Decimal("0.34"), 0, 2, 0),
        ("slow disk", "storage", 2, Decimal("300000.50"), 5, 0, 2, 0),
    ]


def test_lookback_window_covers_today_and_previous_seven_days(gold):
    trend = reports.weekly_trend(gold, TODAY).collect()
    assert [(row.metric_date.day, row.overall_uptime_percentage) for row in trend] == [
        (9, 100),
        (8, 0),
        (2, 0),
    ]
    assert reports.recent_compliance(gold, TODAY).count() == 3


def test_uptime_series_sorts_by_date_desc(gold):
    assert [row.metric_date.day for row in reports.uptime_series(gold).collect()] == [
        9,
        8,
        2,
        1,
        1,
    ]


def test_mean_mttr_includes_days_without_failures(gold):
    assert dict(reports.mttr_by_app(gold).collect()) == pytest.approx(
        {1: 2.56, 2: 0.55 / 3}
    )


def test_fleet_uptime_weights_applications_equally(gold):
    assert min(fleet_summary(gold).collect()) == (date(2025, 3, 1), 75.0, 1, 2)


def test_top_n_reports_return_latest_rows(spark, bronze, gold):
    latest_df = reports.recent_failures(bronze, scenarios(spark), count=2)
    assert [row[:4] for row in latest_df.collect()] == [
        (1, make_uuid(7), 2, "no dns"),
        (2, make_uuid(6), 1, "no dns"),
    ]
    assert values(reports.latest_metrics(gold, count=4), "list_position", "app_id") == [
        (1, 2),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
