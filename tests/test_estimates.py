"""Compare the approximate reports with exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from faultlake.analytics import coverage, durations, failures
from faultlake.functions.times import DateRange
from faultlake.plans.common import read_stored_runs
from faultlake.plans.coverage import approx_distinct_coverage
from faultlake.plans.failures import approx_duration_percentiles


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_error_within_half_percent(result_df, input_df):
    durations_by_group = defaultdict(list)
    for row in input_df.collect():
        durations_by_group[row.app_id, row.status].append(row.duration_ms)
    rows = result_df.collect()
    assert len(rows) == len(durations_by_group)
    for app_id, status, count, *estimates in rows:
        sorted_durations = sorted(durations_by_group[app_id, status])
        assert count == len(sorted_durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_durations[min_rank - 1 : max_rank]


def test_duration_percentiles_are_within_rank_error_bound(spark, data_dir):
    assert_rank_error_within_half_percent(
        approx_duration_percentiles(spark, data_dir), read_stored_runs(spark, data_dir)
    )


def test_duration_percentiles_stay_accurate_across_many_partitions(spark):
    input_df = spark.range(200_000, numPartitions=64).selectExpr(
        "1L AS app_id", "'passed' AS status", "int(id) AS duration_ms"
    )
    assert_rank_error_within_half_percent(
        durations.approx_duration_percentiles(input_df), input_df
    )


def test_distinct_coverage_is_within_five_percent(spark, data_dir):
    runs = [
        (row.start_time.date(), row.app_id, row.scenario_id)
        for row in read_stored_runs(spark, data_dir).collect()
    ]
    rows = approx_distinct_coverage(spark, data_dir).collect()
    assert sorted(row.test_date for row in rows) == sorted({day for day, _, _ in runs})
    for test_date, day_tests, *estimates in rows:
        runs_to_date = [run for run in runs if run[0] <= test_date]
        trailing_week_pairs = {
            (app, scenario)
            for day, app, scenario in runs_to_date
            if day > test_date - timedelta(days=7)
        }
        exact_counts = [
            len({app for app, _ in trailing_week_pairs}),
            len(trailing_week_pairs),
            len({run[1:] for run in runs_to_date}),
        ]
        assert day_tests == sum(day == test_date for day, _, _ in runs_to_date)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_sketches_stay_small_and_merge_over_date_range(spark):
    input_df = spark.range(300_000).selectExpr(
        "id % 100000 AS app_id",
        "id % 3 AS scenario_id",
        "make_timestamp_ntz(2025, 3, int(id % 3) + 1, 0, 0, 0) AS start_time",
    )
    sketches_df = coverage.daily_coverage_sketches(input_df)
    assert sketches_df.agg(F.max(F.length("pairs"))).first()[0] < 20_000
    estimates = coverage.estimate_coverage(
        sketches_df, DateRange(first=date(2025, 3, 2))
    ).first()
    assert tuple(estimates) == pytest.approx((100_000, 200_000), rel=0.05)


def test_frequent_errors_finds_heavy_hitters(spark):
    row_id = F.col("id")
    message = (
        F.when(row_id % 100 == 0, "")
        .when(row_id < 1005, "just too rare")
        .when(row_id >= 70_000, "late and common")
        .otherwise(row_id.cast("string"))
    )
    input_df = spark.range(100_000, numPartitions=16).withColumns(
        {"status": F.lit("failed"), "error_message": message}
    )
    actual = sorted(failures.frequent_errors(input_df).collect())
    assert actual == [("", 1000, 100_000), ("late and common", 29_700, 100_000)]
