"""Sessionize each application's failures into bursts as they arrive, so that one outage produces one notification.

The streaming state holds a few aggregates per time slot, so it stays small regardless of the number of failures in a
slot. Slots are then merged into bursts. A late failure can extend or merge bursts, so each micro-batch sessionizes its
slots again together with the stored bursts within the session gap. Only the partitions for those bursts' end dates are
overwritten.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.functions.runs import APP_SCENARIO_KEYS, is_failed, start_date
from faultlake.functions.times import DateRange, is_in_days, add_days_clamped
from faultlake.operators.sessions import aggregate_time_slots, with_session_start
from faultlake.scratch import cached
from faultlake.streaming.runner import foreach_batch
from faultlake.tables.catalog import Namespace, Table
from faultlake.tables.spec import (
    TableSpec,
    partition_by_day,
    build_unconstrained_fields,
)
from faultlake.tables.writes import upsert

_INTERVAL_FIELDS = {
    "first_start": "timestamp_ntz",
    "last_start": "timestamp_ntz",
    "failed_runs": "bigint",
}
_INTERVAL_KEY = ("app_id", "first_start", "last_start")

FAILURE_SLOTS = TableSpec(
    name="failure_slots",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            "scenario_id": "bigint",
            "test_date": "date",
            "slot": "bigint",
            **_INTERVAL_FIELDS,
            "total_duration_ms": "bigint",
        }
    ),
    key=(*APP_SCENARIO_KEYS, "test_date", "slot"),
    partitioning=partition_by_day("test_date"),
)

FAILURE_BURSTS = TableSpec(
    name="failure_bursts",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            **_INTERVAL_FIELDS,
            "scenario_count": "bigint",
            "total_duration_ms": "bigint",
        }
    ),
    key=("app_id", "last_start"),
    partitioning=partition_by_day("last_start", "last_date"),
    comment="Stretches of an application's failures without a long pause, open ones included",
)


def track_failure_bursts(
    runs: DataFrame, store: Namespace, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Group failures at most `gap` apart into bursts. Passed runs in between do not end a burst."""
    slots_table = store.table(FAILURE_SLOTS)
    bursts_table = store.table(FAILURE_BURSTS)

    def process_batch(updated_slots: DataFrame) -> None:
        with cached(updated_slots):
            upsert(slots_table, updated_slots)
            _recompute_bursts(updated_slots, slots_table, bursts_table, gap)

    failures = runs.filter(is_failed()).withColumn("test_date", start_date())
    aggregates = F.count("*").alias("failed_runs"), F.sum("duration_ms").alias(
        "total_duration_ms"
    )
    return foreach_batch(
        aggregate_time_slots(
            failures, [*APP_SCENARIO_KEYS, "test_date"], gap, *aggregates
        ),
        process_batch,
    )


def _recompute_bursts(
    updated_slots: DataFrame, slots_table: Table, bursts_table: Table, gap: timedelta
) -> None:
    min_date = updated_slots.agg(F.min("test_date")).first()[0]
    if min_date is None:
        return
    candidate_bursts = bursts_table.scan().filter(
        is_in_days(
            F.col("last_date"),
            DateRange(first=add_days_clamped(min_date, -gap.days - 1)),
        )
    )
    affected_bursts = _filter_near_spans(
        candidate_bursts.select(*_INTERVAL_KEY), _daily_spans(updated_slots), gap
    ).distinct()
    with cached(affected_bursts), cached(
        _daily_spans(affected_bursts.unionByName(updated_slots.select(*_INTERVAL_KEY)))
    ) as affected_spans:
        candidate_slots = slots_table.scan(
            slots_table.partitions_of(affected_spans)
        ).drop("test_date")
        with cached(
            _aggregate_bursts(
                _filter_near_spans(candidate_slots, affected_spans, timedelta(0)), gap
            )
        ) as new_bursts:
            replaced_keys = affected_bursts.unionByName(
                new_bursts.select(*_INTERVAL_KEY)
            )
            affected_dates = bursts_table.partitions_of(replaced_keys)
            unchanged_bursts = bursts_table.scan(affected_dates).join(
                replaced_keys, list(FAILURE_BURSTS.key), "left_anti"
            )
            bursts_table.replace(
                new_bursts.unionByName(unchanged_bursts.select(*new_bursts.columns)),
                affected_dates,
            )


def _explode_dates(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date"))).alias(
        "test_date"
    )


def _daily_spans(intervals: DataFrame) -> DataFrame:
    """Return, per application and day, the earliest start and latest end of the intervals overlapping that day."""
    daily_intervals = intervals.select(
        *_INTERVAL_KEY, _explode_dates(F.col("first_start"), F.col("last_start"))
    )
    bounds = F.min("first_start").alias("since"), F.max("last_start").alias("until")
    return daily_intervals.groupBy("app_id", "test_date").agg(*bounds)


def _filter_near_spans(
    intervals: DataFrame, spans: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return each interval once for every day on which it is within `tolerance` of its application's span."""
    padded_start = F.col("first_start") - F.lit(tolerance)
    padded_end = F.col("last_start") + F.lit(tolerance)
    joined = intervals.select("*", _explode_dates(padded_start, padded_end)).join(
        spans, ["app_id", "test_date"]
    )
    return joined.filter(
        (padded_start <= F.col("until")) & (padded_end >= F.col("since"))
    ).select(*intervals.columns)


def _aggregate_bursts(slots: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_session_start(slots, ["app_id"], gap)
        .groupBy("app_id", F.col("chain_start").alias("first_start"))
        .agg(
            F.max("last_start").alias("last_start"),
            F.sum("failed_runs").alias("failed_runs"),
            F.count_distinct("scenario_id").alias("scenario_count"),
            F.sum("total_duration_ms").alias("total_duration_ms"),
        )
    )
