"""Track failures that were not retested within a deadline.

A stream-stream join would require a watermark and therefore drop late runs. Instead, the job stores the first and last
start time of each application-scenario pair per time slot, with the slot length equal to the deadline. Every run except
the last in a slot has a retest in that slot. The last has one if the first run in the pair's next slot starts within
the deadline.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.functions.runs import APP_SCENARIO_KEYS, is_failed, start_date
from faultlake.functions.times import add_days_clamped
from faultlake.operators.sessions import aggregate_time_slots
from faultlake.streaming.runner import foreach_batch
from faultlake.tables.catalog import Namespace
from faultlake.tables.spec import (
    TableSpec,
    partition_by_day,
    build_unconstrained_fields,
)

TESTED_SLOTS = TableSpec(
    name="tested_slots",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            "scenario_id": "bigint",
            "test_date": "date",
            "slot": "bigint",
            "first_start": "timestamp_ntz",
            "last_start": "timestamp_ntz",
        }
    ),
    key=(*APP_SCENARIO_KEYS, "test_date", "slot"),
    partitioning=partition_by_day("test_date"),
)

MISSED_RETESTS = TableSpec(
    name="missed_retests",
    fields=build_unconstrained_fields(
        {
            "test_id": "string",
            "app_id": "bigint",
            "scenario_id": "bigint",
            "start_time": "timestamp_ntz",
            "due_by": "timestamp_ntz",
        }
    ),
    key=("test_id",),
    partitioning=partition_by_day("start_time", "test_date"),
    comment="Failures with no known retest by their deadline; a retest that arrives late withdraws the row",
)


def track_missed_retests(
    runs: DataFrame, store: Namespace, deadline: timedelta = timedelta(hours=2)
) -> DataStreamWriter:
    """Track failures with no retest: a later run of the same application and scenario starting within `deadline`."""
    slots_table = store.table(TESTED_SLOTS)
    missed_table = store.table(MISSED_RETESTS)
    deadline_days = math.ceil(deadline / timedelta(days=1))

    def process_batch(batch: DataFrame) -> None:
        batch_dates = slots_table.partitions_of(batch)
        combined_slots = aggregate_time_slots(
            batch, [*APP_SCENARIO_KEYS, "test_date"], deadline
        ).unionByName(slots_table.scan(batch_dates))
        bounds = F.min("first_start").alias("first_start"), F.max("last_start").alias(
            "last_start"
        )
        slots_table.replace(
            combined_slots.groupBy(*TESTED_SLOTS.key).agg(*bounds), batch_dates
        )

        # Include earlier partitions: a run just after midnight can be the retest of a failure from the previous day.
        affected_dates = _expand_dates(batch_dates, -deadline_days, 0)
        failures = batch.filter(is_failed()).select(
            "test_id", *APP_SCENARIO_KEYS, "start_time"
        )
        candidates = failures.unionByName(
            missed_table.scan(affected_dates).select(*failures.columns)
        )
        starts_without_retest = _starts_without_retest(
            slots_table.scan(_expand_dates(batch_dates, -deadline_days, deadline_days)),
            deadline,
        )
        missed_retests = candidates.join(
            starts_without_retest, [*APP_SCENARIO_KEYS, "start_time"], "left_semi"
        ).distinct()
        missed_table.replace(
            missed_retests.withColumn("due_by", F.col("start_time") + F.lit(deadline)),
            affected_dates,
        )

    return foreach_batch(
        runs.select(
            "test_id",
            *APP_SCENARIO_KEYS,
            "start_time",
            "status",
            start_date().alias("test_date")
        ),
        process_batch,
    )


def _expand_dates(dates: list[date], min_offset: int, max_offset: int) -> set[date]:
    return {
        add_days_clamped(day, offset)
        for day in dates
        for offset in range(min_offset, max_offset + 1)
    }


def _starts_without_retest(slots: DataFrame, deadline: timedelta) -> DataFrame:
    """Return the start times that have no subsequent run of the same application and scenario within `deadline`."""
    next_start = F.col("next_start")
    return (
        slots.withColumn(
            "next_start",
            F.lead("first_start").over(
                Window.partitionBy(*APP_SCENARIO_KEYS).orderBy("first_start")
            ),
        )
        .filter(
            next_start.isNull() | (next_start > F.col("last_start") + F.lit(deadline))
        )
        .select(*APP_SCENARIO_KEYS, F.col("last_start").alias("start_time"))
    )
