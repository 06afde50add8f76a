"""Constants and column expressions for test runs: status, dates, uptime and compliance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlake.functions.numbers import round_half_even
from faultlake.functions.times import MILLIS_PER_MINUTE, add_millis

PASSED = "passed"
FAILED = "failed"
STATUSES = (PASSED, FAILED)

CRITICAL_FAILURE_MINUTES = 5
DEFAULT_UPTIME_TARGET = 99.0

# Keys for grouping runs by application and scenario, and for sorting each group chronologically.
APP_SCENARIO_KEYS = ("app_id", "scenario_id")
RUN_SORT_KEYS = ("start_time", "test_id")


def is_passed() -> Column:
    return F.col("status") == PASSED


def is_failed() -> Column:
    return F.col("status") == FAILED


def status_from_failed_flag(failed: Column) -> Column:
    return F.when(failed, FAILED).otherwise(PASSED)


def is_critical_failure(threshold_minutes: float = CRITICAL_FAILURE_MINUTES) -> Column:
    """Check whether a run failed and took strictly longer than `threshold_minutes` to recover."""
    return is_failed() & (F.col("duration_ms") > threshold_minutes * MILLIS_PER_MINUTE)


def duration_minutes() -> Column:
    return F.col("duration_ms") / MILLIS_PER_MINUTE


def start_date() -> Column:
    """Return the run's start date. A run is attributed to this date even if it crosses midnight."""
    return F.col("start_time").cast("date")


def load_date() -> Column:
    """Return the date a run was loaded, or null if unknown."""
    return F.col("created_at").cast("date")


def load_lag_days() -> Column:
    """Return the calendar days from a run's start to its load. A lag of 1 is normal for the nightly load."""
    return F.datediff(load_date(), start_date())


def is_on_time() -> Column:
    """Check whether a run was loaded in time for the nightly refresh after its start date."""
    return F.coalesce(load_lag_days() <= 1, F.lit(False))


def expected_end_time() -> Column:
    """Return the start time plus the duration, which may differ from the reported `end_time`."""
    return add_millis(F.col("start_time"), F.col("duration_ms"))


def rto_overrun_ms() -> Column:
    """Return the milliseconds over the application's recovery time objective (RTO); zero or negative if it was met."""
    return (
        F.col("duration_ms")
        - F.col("rto_requirement_minutes").cast("bigint") * MILLIS_PER_MINUTE
    )


def uptime_percentage(passed_count: Column, total_count: Column) -> Column:
    """Return the percentage of runs that passed (not a percentage of time), or null if there are no runs."""
    return round_half_even(F.try_divide(passed_count, total_count) * 100)


def is_compliant(uptime: Column, target: float = DEFAULT_UPTIME_TARGET) -> Column:
    """Check whether a rounded uptime meets the target, regardless of the application's RTO."""
    return uptime >= target
