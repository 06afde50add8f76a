"""Streaming ingestion jobs: incremental lakehouse loads, validation and exactly-once delivery downstream."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.jobs.daily import run_daily_load
from faultlake.operators.cleaning import clean_runs, typed_runs
from faultlake.schemas import LINE_FIELDS, SOURCE_FIELDS, TIME_FIELDS
from faultlake.scratch import cached
from faultlake.sources.json_lines import VALID, classify_lines
from faultlake.streaming.runner import foreach_batch
from faultlake.tables.catalog import Namespace
from faultlake.tables.lakehouse import Lakehouse
from faultlake.tables.spec import (
    TableSpec,
    partition_by_day,
    partition_by_month,
    build_unconstrained_fields,
)
from faultlake.tables.writes import insert_absent

VALID_LINES = TableSpec(
    name="valid_lines",
    fields=build_unconstrained_fields(
        {
            "line_id": "bigint",
            "landing_date": "date",
            **SOURCE_FIELDS,
            **dict.fromkeys(TIME_FIELDS, "timestamp_ntz"),
        }
    ),
    key=("landing_date", "line_id"),
    partitioning=partition_by_day("landing_date"),
    comment="The typed records of the landed lines that passed validation",
)

QUARANTINED_LINES = TableSpec(
    name="quarantined_lines",
    fields=build_unconstrained_fields({**LINE_FIELDS, "outcome": "string"}),
    key=("landing_date", "line_id"),
    partitioning=partition_by_day("landing_date"),
    comment="Landed lines that failed validation, with the first rule they broke",
)

FIRST_ARRIVALS = TableSpec(
    name="first_arrivals",
    fields=build_unconstrained_fields(
        {
            "test_id": "string",
            "arrival_seq": "bigint",
            "received_at": "timestamp_ntz",
            "app_id": "bigint",
            "scenario_id": "bigint",
            "start_time": "timestamp_ntz",
            "duration_ms": "bigint",
            "status": "string",
        }
    ),
    key=("test_id",),
    partitioning=partition_by_month("received_at", "received_month"),
    sort_by=("received_at",),
    bucketed=True,
    comment="Every valid run once, as it first arrived",
)


def load_incrementally(
    records: DataFrame, lake: Lakehouse, clock: Callable[[], datetime] = datetime.now
) -> DataStreamWriter:
    """Update the bronze, silver and gold layers by running the daily load on each micro-batch."""
    return foreach_batch(records, lambda batch: run_daily_load(batch, lake, clock()))


def validate_lines(lines: DataFrame, store: Namespace) -> DataStreamWriter:
    """Validate each JSON line and write it, once per `line_id`, to the valid lines table or the quarantine table."""
    valid_table = store.table(VALID_LINES)
    quarantine_table = store.table(QUARANTINED_LINES)

    def process_batch(batch: DataFrame) -> None:
        is_valid = F.col("outcome") == VALID
        with cached(classify_lines(batch.distinct())) as classified_lines:
            insert_absent(
                valid_table,
                typed_runs(classified_lines.filter(is_valid)).select(
                    *VALID_LINES.columns
                ),
            )
            insert_absent(
                quarantine_table,
                classified_lines.filter(~is_valid).select(*QUARANTINED_LINES.columns),
            )

    return foreach_batch(lines.select(*LINE_FIELDS), process_batch)


def count_line_outcomes(store: Namespace) -> DataFrame:
    """Count the lines processed by `validate_lines` per landing date and outcome."""
    valid_lines = (
        store.table(VALID_LINES)
        .read()
        .select("landing_date", F.lit(VALID).alias("outcome"))
    )
    invalid_lines = (
        store.table(QUARANTINED_LINES).read().select("landing_date", "outcome")
    )
    return (
        valid_lines.unionByName(invalid_lines)
        .groupBy("landing_date", "outcome")
        .agg(F.count("*").alias("line_count"))
    )


def forward_first_arrivals(records: DataFrame, store: Namespace) -> DataStreamWriter:
    """Append the first occurrence of each valid run, dropping duplicates no matter how late they arrive.

    The output table also serves as the deduplication state. Spark's streaming deduplication is unsuitable because it
    keeps an arbitrary row when duplicates arrive in the same micro-batch.
    """
    table = store.table(FIRST_ARRIVALS)
    return foreach_batch(
        records,
        lambda batch: insert_absent(
            table, clean_runs(batch).select(*FIRST_ARRIVALS.columns)
        ),
    )
