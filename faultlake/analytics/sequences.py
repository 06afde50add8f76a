"""Run sequence analysis: flaky tests, recovery episodes and time between failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import (
    APP_SCENARIO_KEYS,
    RUN_SORT_KEYS,
    is_failed,
    is_passed,
    status_from_failed_flag,
)
from faultlake.functions.times import MICROS_PER_MINUTE, micros_between
from faultlake.operators.ordering import (
    ROW_POSITION,
    compute_running_aggregates,
    previous_value,
    sum_before,
)
from faultlake.operators.quantiles import medians, value_counts
from faultlake.scratch import materialize


def flaky_tests(runs: DataFrame) -> DataFrame:
    """Compute the status flip rate per application and scenario to distinguish flaky tests from persistent faults."""
    failed = F.col("failed")
    with_previous = compute_running_aggregates(
        runs.withColumn("failed", is_failed()),
        APP_SCENARIO_KEYS,
        RUN_SORT_KEYS,
        ["failed"],
        before=previous_value(failed),
    )
    total = F.count("*")
    flip_count = F.count_if(failed != F.col("before"))
    return (
        with_previous.groupBy(*APP_SCENARIO_KEYS)
        .agg(
            total.alias("total_tests"),
            F.count_if(failed).alias("failed_tests"),
            flip_count.alias("flip_count"),
            F.try_divide(flip_count, total - 1).alias("flip_rate"),
            status_from_failed_flag(F.max_by(failed, ROW_POSITION)).alias(
                "last_status"
            ),
        )
        .filter(F.col("total_tests") > 1)
    )


def recovery_episodes(runs: DataFrame) -> DataFrame:
    """Group consecutive failures per application and scenario into episodes, closed by the next passed run, if any."""
    failed = F.col("failed")
    start_time = F.col("start_time")
    # The count of preceding passes is the episode key: it is the same for the failures and the pass that follows them.
    with_episode = compute_running_aggregates(
        runs.withColumns(
            {"failed": is_failed(), "failed_id": F.when(is_failed(), F.col("test_id"))}
        ),
        APP_SCENARIO_KEYS,
        RUN_SORT_KEYS,
        keep=["failed_id", "start_time", "failed"],
        episode=sum_before(is_passed().cast("int")),
        follows_failure=previous_value(failed),
    )
    opened_at = F.min(start_time)
    closed_at = F.max(F.when(~failed, start_time))
    return (
        with_episode.filter(failed | F.col("follows_failure"))
        .groupBy(*APP_SCENARIO_KEYS, "episode")
        .agg(
            F.min_by("failed_id", ROW_POSITION).alias("first_test_id"),
            opened_at.alias("opened_at"),
            F.count_if(failed).alias("failed_runs"),
            closed_at.alias("closed_at"),
            (micros_between(opened_at, closed_at) / MICROS_PER_MINUTE).alias(
                "minutes_to_pass"
            ),
        )
        .select(
            "first_test_id",
            *APP_SCENARIO_KEYS,
            "opened_at",
            "failed_runs",
            "closed_at",
            "minutes_to_pass",
        )
    )


def time_between_failures(runs: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum gap between consecutive failure start times per application."""
    start_time = F.col("start_time")
    with_previous = compute_running_aggregates(
        runs.filter(is_failed()),
        ["app_id"],
        RUN_SORT_KEYS,
        ["start_time"],
        before=previous_value(start_time),
    )
    # An application's first failure has a null gap.
    gap_counts = materialize(
        value_counts(
            with_previous, ["app_id"], micros_between(F.col("before"), start_time)
        )
    )
    gap, weight = F.col("value"), F.col("weight")
    gap_stats = gap_counts.groupBy("app_id").agg(
        F.sum(weight).alias("failed_tests"),
        F.try_divide(F.sum(gap * weight), F.sum(weight) - 1).alias("mean"),
        F.max(gap).alias("max"),
    )
    return gap_stats.join(
        medians(gap_counts.filter(gap.isNotNull()), ["app_id"], "median"),
        "app_id",
        "left",
    ).select(
        "app_id",
        "failed_tests",
        *(
            (F.col(name) / MICROS_PER_MINUTE).alias(f"{name}_gap_minutes")
            for name in ("mean", "median", "max")
        ),
    )
