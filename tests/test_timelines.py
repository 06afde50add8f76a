"""Test reports that depend on run order and overlap against hand-written cases and brute-force results."""

from collections import defaultdict
from datetime import date, timedelta

from faultlake.analytics import incidents, overlaps, sequences, trends
from faultlake.operators.metrics import gold_rows
from faultlake.plans.common import read_stored_runs
from tests.builders import NOON, failure, run, runs, make_uuid, values

MINUTE = timedelta(minutes=1)
MICROS_PER_MINUTE = 60_000_000


def test_downtime_counts_overlaps_once_and_splits_at_midnight(spark):
    runs_df = runs(
        spark,
        failure(1, "2025-03-01 23:50:00", 20 * 60_000),
        failure(2, "2025-03-01 23:55:00", 60_000),
        failure(3, "2025-03-02 00:05:00", 10 * 60_000),
        failure(4, "2025-03-09 00:00:00", 24 * 60 * 60_000),
        run(5, "2025-03-05 00:00:00"),
    )
    assert values(overlaps.clock_downtime(runs_df), "down_date", "down_micros") == [
        (date(2025, 3, 1), 10 * MICROS_PER_MINUTE),
        (date(2025, 3, 2), 15 * MICROS_PER_MINUTE),
        (date(2025, 3, 9), 24 * 60 * MICROS_PER_MINUTE),
    ]


def test_peak_concurrency_matches_brute_force(spark, awkward_dir, as_if_large):
    runs_df = read_stored_runs(spark, awkward_dir)
    intervals = [
        (row.app_id, row.start_time, timedelta(milliseconds=row.duration_ms))
        for row in runs_df.collect()
    ]
    samples_by_app_day = defaultdict(list)
    for app_id, instant, _ in intervals:
        concurrency = sum(
            other_app_id == app_id and start <= instant < start + duration
            for other_app_id, start, duration in intervals
        )
        samples_by_app_day[app_id, instant.date()].append((-concurrency, instant))
    expected = [
        (
            *key,
            len(samples),
            sum(neg_concurrency < -1 for neg_concurrency, _ in samples),
            -min(samples)[0],
            min(samples)[1],
        )
        for key, samples in samples_by_app_day.items()
    ]
    assert sorted(overlaps.peak_concurrency(runs_df).collect()) == sorted(expected)


def test_runs_with_same_start_time_are_ordered_by_id(spark):
    runs_df = runs(spark, failure(4), run(3), failure(2), failure(1, NOON - MINUTE))
    assert sorted(sequences.recovery_episodes(runs_df).collect()) == [
        (make_uuid(1), 1, 1, NOON - MINUTE, 2, NOON, 1.0),
        (make_uuid(4), 1, 1, NOON, 1, None, None),
    ]
    assert sequences.flaky_tests(runs_df).collect() == [
        (1, 1, 4, 3, 2, 2 / 3, "failed")
    ]


def test_time_between_failures_is_null_for_single_failure(spark):
    runs_df = runs(
        spark,
        failure(1),
        failure(2),
        failure(3, NOON + 3 * MINUTE),
        failure(4, app_id=2),
    )
    assert sorted(sequences.time_between_failures(runs_df).collect()) == [
        (1, 3, 1.5, 1.5, 3.0),
        (2, 1, None, None, None),
    ]


def test_untested_days_do_not_break_a_streak(spark):
    builders_by_day = {1: failure, 5: failure, 6: run, 9: failure}
    gold_df = gold_rows(
        runs(
            spark,
            *(
                make_run(day, NOON.replace(day=day))
                for day, make_run in builders_by_day.items()
            ),
        )
    )
    assert sorted(trends.noncompliance_streaks(gold_df).collect()) == [
        (1, date(2025, 3, 1), date(2025, 3, 5), 2, 2, False),
        (1, date(2025, 3, 9), date(2025, 3, 9), 1, 1, True),
    ]


def test_incidents_link_failures_transitively_by_message_and_application(spark):
    linked_failures = [
        failure(
            step,
            NOON + 5 * step * MINUTE,
            app_id=step // 2,
            error_message=f"fault {(step + 1) // 2}",
        )
        for step in range(40)
    ]
    isolated_failures = [
        failure(50, NOON - 5 * MINUTE - timedelta(microseconds=1), app_id=0),
        failure(51, app_id=100, error_message=""),
        failure(52, app_id=101, error_message=""),
    ]
    incidents_df = incidents.failure_incidents(
        runs(spark, *linked_failures, *isolated_failures)
    )
    assert incidents_df.count() == 43
    assert set(
        values(incidents_df, "incident_id", "incident_runs", "incident_apps")
    ) == {
        (make_uuid(0), 40, 20),
        *((make_uuid(number), 1, 1) for number in (50, 51, 52)),
    }
