"""Correlate failures into incidents that can span applications.

Two failures are linked if they start close together and share an application or a non-empty error message. An incident
is a connected component of that graph. To avoid a pairwise self-join, failures are sessionized into chains: each
belongs to one application chain and at most one message chain, and the message chains connect the application chains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed
from faultlake.functions.times import time_bucket_index
from faultlake.operators.components import connected_components
from faultlake.operators.joins import lookup_join
from faultlake.operators.sessions import aggregate_time_slots, with_session_start
from faultlake.scratch import materialize


def failure_incidents(
    runs: DataFrame, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Assign each failure to an incident, identified by its smallest `test_id`. Links span at most `gap`."""
    failures = _assign_failure_chains(runs, gap)
    components = connected_components(_build_chain_edges(failures)).withColumnRenamed(
        "node", "app_chain"
    )
    labeled = lookup_join(
        failures, components, ["app_chain"], spread_by="test_id"
    ).withColumn("component", F.coalesce("component", "app_chain"))
    incidents = materialize(
        labeled.groupBy("component").agg(
            F.min("test_id").alias("incident_id"),
            F.count("*").alias("incident_runs"),
            F.count_distinct("app_id").alias("incident_apps"),
            F.min("start_time").alias("incident_start"),
        )
    )
    members = lookup_join(
        labeled.select("test_id", "component"),
        incidents,
        ["component"],
        "inner",
        spread_by="test_id",
    )
    return members.drop("component")


def _assign_failure_chains(runs: DataFrame, gap: timedelta) -> DataFrame:
    """Return failures with their `app_chain` and `message_chain`. Messages are joined on a hash of their full text."""
    message = F.col("error_message")
    failures = materialize(
        runs.filter(is_failed()).select(
            "test_id",
            "app_id",
            "start_time",
            time_bucket_index(F.col("start_time"), gap).alias("slot"),
            F.when(message != "", F.unhex(F.sha2(message, 256))).alias("message"),
        )
    )
    with_chains = failures
    for key, chain_col in (("app_id", "app_chain"), ("message", "message_chain")):
        chain_ids = _generate_chain_ids(failures, key, gap).withColumnRenamed(
            "chain", chain_col
        )
        with_chains = lookup_join(
            with_chains, chain_ids, [key, "slot"], spread_by="test_id"
        )
    return materialize(with_chains.drop("slot", "message"))


def _generate_chain_ids(failures: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Assign a chain id to each key and time slot. The ids are nondeterministic, so they are materialized first."""
    slots = with_session_start(
        aggregate_time_slots(failures.filter(F.col(key).isNotNull()), [key], gap),
        [key],
        gap,
    )
    chain_id = (
        F.min("slot_id").over(Window.partitionBy(key, "chain_start")).alias("chain")
    )
    return materialize(
        slots.withColumn("slot_id", F.monotonically_increasing_id()).select(
            key, "slot", chain_id
        )
    )


def _build_chain_edges(failures: DataFrame) -> DataFrame:
    """Build edges from each application chain to the one with the lowest id in the same message chain."""
    members = failures.dropna(subset="message_chain").select(
        "message_chain", F.col("app_chain").alias("source")
    )
    targets = materialize(
        members.groupBy("message_chain")
        .agg(F.min("source").alias("target"), F.max("source").alias("highest"))
        .filter(F.col("target") < F.col("highest"))
        .drop("highest")
    )
    return lookup_join(
        members.distinct(), targets, ["message_chain"], "inner", spread_by="source"
    )
