"""Interval overlap analysis. Each run spans [start, start + duration), because `end_time` is unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import RUN_SORT_KEYS, expected_end_time, is_failed
from faultlake.functions.times import MICROS_PER_DAY, micros_between
from faultlake.operators.ordering import (
    compute_running_aggregates,
    max_before,
    sum_before,
)


def clock_downtime(runs: DataFrame) -> DataFrame:
    """Compute daily downtime per application, merging overlapping failures and splitting intervals at midnight."""
    failures = runs.filter(is_failed()).withColumn("recovered", expected_end_time())
    interval_end = F.col("recovered")
    intervals = compute_running_aggregates(
        failures,
        ["app_id"],
        RUN_SORT_KEYS,
        ["start_time", "recovered"],
        down_until=max_before(interval_end),
    )
    # Clip each interval to the part not covered by earlier failures, so overlaps count once.
    interval_start = F.greatest("start_time", "down_until")
    dates = F.explode(
        F.sequence(interval_start.cast("date"), interval_end.cast("date"))
    )
    day_start, day_end = (
        F.date_add("down_date", offset).cast("timestamp_ntz") for offset in (0, 1)
    )
    micros_on_date = micros_between(
        F.greatest(interval_start, day_start), F.least(interval_end, day_end)
    )
    down_micros = F.col("down_micros")
    return (
        intervals.filter(interval_start < interval_end)
        .withColumn("down_date", dates)
        .groupBy("app_id", "down_date")
        .agg(F.sum(micros_on_date).alias("down_micros"))
        .filter(down_micros > 0)
        .withColumn(
            "availability_percentage",
            100 * (MICROS_PER_DAY - down_micros) / MICROS_PER_DAY,
        )
    )


def peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute peak concurrent runs per application and day, measured at each run's start time."""
    events = F.array(
        F.struct(F.col("start_time").alias("instant"), F.lit(1).alias("change")),
        F.struct(expected_end_time().alias("instant"), F.lit(-1).alias("change")),
    )
    deltas = (
        runs.select("app_id", F.inline(events))
        .groupBy("app_id", "instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("change"),
        )
    )
    running_totals = compute_running_aggregates(
        deltas,
        ["app_id"],
        ["instant"],
        ["instant", "starts", "change"],
        active_before=sum_before(F.col("change")),
    )
    concurrency = F.col("load")
    starts = F.col("starts")
    by_concurrency = (
        running_totals.filter(starts > 0)
        .withColumn("load", F.col("active_before") + F.col("change"))
        .groupBy(
            "app_id", F.col("instant").cast("date").alias("test_date"), concurrency
        )
        .agg(F.sum(starts).alias("starts"), F.min("instant").alias("first_at"))
    )
    return by_concurrency.groupBy("app_id", "test_date").agg(
        F.sum(starts).alias("total_tests"),
        F.sum(F.when(concurrency > 1, starts).otherwise(0)).alias("overlapped_starts"),
        F.max(concurrency).alias("peak_active"),
        F.max_by("first_at", concurrency).alias("peak_at"),
    )
