"""Tests for physical plan properties that only affect performance at scale."""

import re
from datetime import date

import pytest

from faultlake.analytics.reports import weekly_trend
from faultlake.operators import cleaning as cleaning_operators
from faultlake.plans import (
    audits,
    cleaning,
    coverage,
    exchange,
    failures,
    reports,
    timelines,
)
from faultlake.tables.writes import insert


@pytest.fixture
def explained(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [reports.weekly_trend, reports.recent_compliance, exchange.parameter_query]
)
def test_date_filters_are_pushed_down_to_parquet_scan(
    spark, small_dir, explained, query
):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(start_time",
        explained(query(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query", [cleaning.daily_metrics, cleaning.cleaning_stats, reports.uptime_series]
)
def test_unused_wide_text_columns_are_pruned(spark, small_dir, explained, query):
    assert not re.search(
        "error_message|metadata_json", explained(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (audits.end_time_audit, 0),
        (failures.failure_metadata, 0),
        (audits.stale_gold_audit, 1),
        (cleaning.cleaning_stats, 2),
        (cleaning.daily_metrics, 2),
        (timelines.rolling_uptime, 2),
        (timelines.noncompliance_streaks, 2),
    ],
)
def test_shuffle_count(spark, small_dir, explained, query, expected):
    assert count_shuffles(explained(query(spark, small_dir))) == expected


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, small_dir, explained
):
    assert "partial_min_by" in explained(cleaning.daily_metrics(spark, small_dir))


@pytest.mark.parametrize("query", [reports.recent_failures, reports.latest_metrics])
def test_top_n_reports_avoid_global_sort(spark, small_dir, explained, query):
    assert "TakeOrderedAndProject" in explained(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [exchange.ingest_json_files, failures.failure_metadata, audits.json_field_drift],
)
def test_json_is_parsed_once_in_jvm_when_filtered(spark, small_dir, explained, query):
    plan = explained(query(spark, small_dir).dropna(how="all"))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("query", [coverage.team_rollup])
def test_dimension_joins_do_not_require_broadcast(
    spark, small_dir, explained, as_if_large, query
):
    plan = explained(query(spark, small_dir))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert all(
        "_key_hash" in line
        for line in re.findall(r"BroadcastExchange\n(Input.*)", plan)
    )


def test_coverage_gaps_broadcasts_scenarios_only_when_small(
    spark, small_dir, explained, request
):
    assert "BroadcastNestedLoopJoin" in explained(
        coverage.coverage_gaps(spark, small_dir)
    )
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in explained(coverage.coverage_gaps(spark, small_dir))


def test_runs_are_cleaned_and_counted_with_one_scan_and_one_shuffle(
    spark, small_dir, explained, monkeypatch
):
    plans = []
    materialize = cleaning_operators.rewritten
    monkeypatch.setattr(
        cleaning_operators,
        "rewritten",
        lambda df: plans.append(explained(df)) or materialize(df),
    )
    plans.append(explained(cleaning.transform_runs(spark, small_dir)))
    assert [(plan.count("run_records"), count_shuffles(plan)) for plan in plans] == [
        (1, 1),
        (0, 0),
    ]


@pytest.mark.parametrize("query", [cleaning.cleaning_stats, cleaning.quality_report])
def test_counts_are_computed_in_single_scan(spark, small_dir, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_schema_drift_audit_does_not_shuffle_line_text(spark, small_dir, explained):
    assert not re.search(
        r"Exchange\nInput.*line_text",
        explained(audits.json_field_drift(spark, small_dir)),
    )


def test_only_regressed_rows_are_joined_to_ranks(
    spark, small_dir, explained, as_if_large
):
    assert re.search(
        r"Union.*Join",
        explained(timelines.weekly_regressions(spark, small_dir)),
        re.DOTALL,
    )
