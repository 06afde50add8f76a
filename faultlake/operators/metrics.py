"""Daily uptime, mean time to recovery (MTTR) and compliance per application."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from faultlake.functions.numbers import round_half_even
from faultlake.functions.runs import (
    DEFAULT_UPTIME_TARGET,
    is_compliant,
    is_failed,
    is_passed,
    start_date,
    uptime_percentage,
)
from faultlake.functions.times import MILLIS_PER_MINUTE

_COUNTS = ("total_tests", "passed_tests", "failed_tests")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for `total_tests`, `passed_tests` and `failed_tests`."""
    counts = F.count("*"), F.count_if(is_passed()), F.count_if(is_failed())
    return [count.alias(name) for name, count in zip(_COUNTS, counts)]


def daily_metrics(
    runs: DataFrame, target_uptime: float = DEFAULT_UPTIME_TARGET
) -> DataFrame:
    """Aggregate runs by start date and application. MTTR is the mean duration of failed runs, or 0 if none failed.

    Durations are summed exactly and divided once, so the result does not depend on how the runs are partitioned.
    """
    duration = F.col("duration_ms")
    if isinstance(runs.schema["duration_ms"].dataType, LongType):
        # Unvalidated 64-bit durations could overflow a 64-bit sum.
        duration = duration.cast("decimal(20,0)")
    mttr_ms = F.try_divide(
        F.sum(F.when(is_failed(), duration)).cast("double"), F.count_if(is_failed())
    )
    metrics = runs.groupBy(start_date().alias("test_date"), "app_id").agg(
        *outcome_counts(),
        (F.sum(duration).cast("double") / F.count("*")).alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.coalesce(round_half_even(mttr_ms / MILLIS_PER_MINUTE), F.lit(0.0)).alias(
            "mttr_minutes"
        ),
    )
    return with_uptime(metrics, target_uptime)


def with_uptime(
    counts: DataFrame, target_uptime: float = DEFAULT_UPTIME_TARGET
) -> DataFrame:
    """Add `uptime_percentage` and `rto_compliant` to a DataFrame aggregated with `outcome_counts`."""
    uptime = uptime_percentage(F.col("passed_tests"), F.col("total_tests"))
    return counts.withColumns(
        {
            "uptime_percentage": uptime,
            "rto_compliant": is_compliant(uptime, target_uptime),
        }
    )


def gold_rows(
    runs: DataFrame, target_uptime: float = DEFAULT_UPTIME_TARGET
) -> DataFrame:
    """Compute daily metrics for the gold table, truncating the mean duration and dropping the maximum."""
    return daily_metrics(runs, target_uptime).select(
        "app_id",
        F.col("test_date").alias("metric_date"),
        *_COUNTS,
        F.col("uptime_percentage").cast("decimal(5,2)"),
        F.col("avg_duration_ms").cast("int"),
        F.col("mttr_minutes").cast("decimal(10,2)"),
        "rto_compliant",
    )


def with_stored_counts(gold: DataFrame) -> DataFrame:
    """Cast the count columns to 32-bit integers to match the gold table schema."""
    return gold.withColumns({name: F.col(name).cast("int") for name in _COUNTS})


def fleet_counts(runs: DataFrame) -> DataFrame:
    """Count daily outcomes across all applications, for use when gold aggregates are unavailable."""
    return runs.groupBy(start_date().alias("metric_date")).agg(*outcome_counts())


def fleet_summary(gold: DataFrame) -> DataFrame:
    """Compute the unweighted mean uptime and the compliant and total application counts per day."""
    return gold.groupBy("metric_date").agg(
        (F.sum("uptime_percentage").cast("double") / F.count("*")).alias("avg_uptime"),
        F.count_if("rto_compliant").alias("compliant_apps"),
        F.count("*").alias("total_apps"),
    )
