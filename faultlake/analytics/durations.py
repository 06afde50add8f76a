"""Run duration percentiles and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed, start_date
from faultlake.functions.times import week_start
from faultlake.operators.joins import lookup_join
from faultlake.operators.quantiles import (
    medians,
    nearest_rank,
    value_counts,
    values_at_positions,
)
from faultlake.scratch import materialize


def recovery_percentiles(runs: DataFrame) -> DataFrame:
    """Compute exact weekly recovery time percentiles per scenario, without interpolation."""
    group_cols = ["scenario_id", "week_start"]
    failures = runs.filter(is_failed()).withColumn(
        "week_start", week_start(start_date())
    )
    percentiles = values_at_positions(
        value_counts(failures, group_cols, F.col("duration_ms")),
        group_cols,
        p50_ms=nearest_rank(50),
        p90_ms=nearest_rank(90),
        p99_ms=nearest_rank(99),
        max_ms=nearest_rank(100),
    )
    return percentiles.withColumnRenamed("group_size", "failed_tests")


def approx_duration_percentiles(
    runs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration percentiles per application and status, using a bounded-size sketch for each group."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "duration_ms", list(quantiles.values()), round(1 / rank_error)
    )
    return runs.groupBy("app_id", "status").agg(
        F.count("*").alias("run_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles))
    )


def duration_outliers(runs: DataFrame, threshold: float = 5) -> DataFrame:
    """Return runs with an abnormally long duration for their scenario and status.

    A run is an outlier if it exceeds the median by more than `threshold` times the median absolute deviation (MAD).
    Both statistics are robust to outliers. Groups with a MAD of zero are skipped.
    """
    group_cols = ["scenario_id", "status"]
    duration_counts = materialize(value_counts(runs, group_cols, F.col("duration_ms")))
    group_medians = materialize(medians(duration_counts, group_cols, "median_ms"))
    with_median = lookup_join(
        duration_counts, group_medians, group_cols, "inner", spread_by="value"
    )
    mad_group_cols = [*group_cols, "median_ms"]
    deviations = value_counts(
        with_median,
        mad_group_cols,
        F.abs(F.col("value") - F.col("median_ms")),
        F.col("weight"),
    )
    mad_ms = F.col("mad_ms")
    group_stats = materialize(
        medians(deviations, mad_group_cols, "mad_ms").filter(mad_ms > 0)
    )
    excess_ms = F.col("duration_ms") - F.col("median_ms")
    return (
        lookup_join(runs, group_stats, group_cols, "inner", spread_by="test_id")
        .filter(excess_ms > threshold * mad_ms)
        .select("test_id", "app_id", *group_cols, "duration_ms", "median_ms", "mad_ms")
        .withColumn("outlier_score", excess_ms / mad_ms)
    )
