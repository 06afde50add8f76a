"""Track the application-scenario pairs that are currently failing.

Runs are ordered by start time, not arrival time. Handling a late run requires only the pair's latest passed run and
the failures after it, so the job keeps those runs as its state. They are stored as table rows rather than as one state
value per pair, because the number of consecutive failures is unbounded.

Micro-batch writes are append-only: each adds its own latest passes and subsequent failures to the state table, and a
new summary revision for each of its pairs. Periodic compaction removes superseded rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.functions.runs import (
    APP_SCENARIO_KEYS,
    PASSED,
    RUN_SORT_KEYS,
    is_failed,
    is_passed,
)
from faultlake.operators.dedup import keep_last
from faultlake.operators.joins import lookup_join
from faultlake.scratch import cached
from faultlake.streaming.runner import foreach_batch
from faultlake.tables.catalog import Namespace, Table
from faultlake.tables.spec import TableSpec, build_unconstrained_fields

DECIDING_RUNS = TableSpec(
    name="deciding_runs",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            "scenario_id": "bigint",
            "start_time": "timestamp_ntz",
            "test_id": "string",
            "status": "string",
            "error_message": "string",
        }
    ),
    key=("test_id",),
    sort_by=APP_SCENARIO_KEYS,
)

BOARD_REVISIONS = TableSpec(
    name="board_revisions",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            "scenario_id": "bigint",
            "open_failures": "bigint",
            "failing_since": "timestamp_ntz",
            "last_test_id": "string",
            "last_error": "string",
            "revision": "bigint",
        }
    ),
    key=(*APP_SCENARIO_KEYS, "revision"),
    sort_by=APP_SCENARIO_KEYS,
    comment="The open failures of application and scenario pairs; the highest revision of a pair counts",
)


def track_open_failures(
    runs: DataFrame, store: Namespace, compact_every: int = 100
) -> DataStreamWriter:
    """Maintain the summaries read by `open_failures`, compacting every `compact_every` micro-batches."""
    state_table = store.table(DECIDING_RUNS)
    revisions_table = store.table(BOARD_REVISIONS)

    def process_batch(batch: DataFrame) -> None:
        revision = (revisions_table.read().agg(F.max("revision")).first()[0] or 0) + 1
        with cached(batch):
            state_table.append(_select_deciding_runs(batch))
            batch_keys = batch.select(*APP_SCENARIO_KEYS).distinct()
            with cached(
                lookup_join(
                    state_table.read(),
                    batch_keys,
                    APP_SCENARIO_KEYS,
                    "left_semi",
                    spread_by="test_id",
                )
            ) as state_runs:
                updates = batch_keys.join(
                    _summarize_open_failures(
                        _failures_after(state_runs, _last_passes(state_runs))
                    ),
                    list(APP_SCENARIO_KEYS),
                    "left",
                )
                revisions_table.append(
                    updates.fillna(0, ["open_failures"]).withColumn(
                        "revision", F.lit(revision)
                    )
                )
        if revision % compact_every == 0:
            state_table.replace(_select_deciding_runs(state_table.read()))
            revisions_table.replace(_read_latest_revisions(revisions_table))

    return foreach_batch(runs.select(*DECIDING_RUNS.columns), process_batch)


def open_failures(store: Namespace) -> DataFrame:
    """Return one row for each application-scenario pair whose latest run failed."""
    return (
        _read_latest_revisions(store.table(BOARD_REVISIONS))
        .filter(F.col("open_failures") > 0)
        .drop("revision")
    )


def _read_latest_revisions(revisions_table: Table) -> DataFrame:
    return keep_last(revisions_table.read(), APP_SCENARIO_KEYS, "revision")


def _select_deciding_runs(runs: DataFrame) -> DataFrame:
    last_passes = _last_passes(runs)
    return _failures_after(runs, last_passes).unionByName(
        last_passes, allowMissingColumns=True
    )


def _last_passes(runs: DataFrame) -> DataFrame:
    last_passes = (
        runs.filter(is_passed())
        .groupBy(*APP_SCENARIO_KEYS)
        .agg(F.max(F.struct(*RUN_SORT_KEYS)).alias("last"))
    )
    return last_passes.select(
        *APP_SCENARIO_KEYS, "last.*", F.lit(PASSED).alias("status")
    )


def _failures_after(runs: DataFrame, last_passes: DataFrame) -> DataFrame:
    cutoffs = last_passes.select(
        *APP_SCENARIO_KEYS,
        F.col("start_time").alias("passed_at"),
        F.col("test_id").alias("passed_id")
    )
    last_pass_key = F.struct(
        F.col("passed_at").alias("start_time"), F.col("passed_id").alias("test_id")
    )
    return (
        lookup_join(
            runs.filter(is_failed()), cutoffs, APP_SCENARIO_KEYS, spread_by="test_id"
        )
        .filter(
            F.col("passed_at").isNull() | (F.struct(*RUN_SORT_KEYS) > last_pass_key)
        )
        .select(*runs.columns)
        .distinct()
    )


def _summarize_open_failures(failures: DataFrame) -> DataFrame:
    last_failure = F.max(F.struct(*RUN_SORT_KEYS, "error_message"))
    return failures.groupBy(*APP_SCENARIO_KEYS).agg(
        F.count("*").alias("open_failures"),
        F.min("start_time").alias("failing_since"),
        last_failure["test_id"].alias("last_test_id"),
        last_failure["error_message"].alias("last_error"),
    )
