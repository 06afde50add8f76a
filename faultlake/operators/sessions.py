"""Gap-based sessionization: consecutive events share a session if they are at most a given gap apart.

Events are bucketed into time slots as wide as the gap, so all events in a slot belong to the same session. Sessions are
then computed over slots, whose number per key is bounded by the time range regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.times import time_bucket_index


def aggregate_time_slots(
    events: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and `slot`, computing `first_start`, `last_start` and any additional `aggregates`."""
    return events.groupBy(
        *keys, time_bucket_index(F.col("start_time"), gap).alias("slot")
    ).agg(
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        *aggregates
    )


def with_session_start(
    slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `chain_start`, the start time of each slot's session. Events exactly `gap` apart share a session."""
    window = Window.partitionBy(*keys).orderBy("first_start")
    previous_event_time = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("first_start") <= previous_event_time + F.lit(gap)
    boundaries_df = slots.withColumn(
        "chain_start", F.when(is_same_session, None).otherwise(F.col("first_start"))
    )
    return boundaries_df.withColumn("chain_start", F.max("chain_start").over(window))
