"""Validate, parse and deduplicate raw records into one typed row per run. Extra columns pass through unchanged."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from faultlake.functions.runs import is_failed, status_from_failed_flag
from faultlake.functions.times import parse_time
from faultlake.operators.dedup import keep_first
from faultlake.operators.validation import (
    invalid_reason,
    valid_records,
    with_source_fields,
)
from faultlake.schemas import TIME_FIELDS
from faultlake.scratch import rewritten


def typed_runs(records: DataFrame) -> DataFrame:
    """Parse timestamps and lower-case `test_id` so that different representations of a run compare equal."""
    timestamp_cols = {name: parse_time(F.col(name)) for name in TIME_FIELDS}
    return records.withColumns({"test_id": F.lower("test_id"), **timestamp_cols})


def first_arrivals(runs: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate valid runs by `test_id`, keeping the earliest arrival regardless of start time."""
    # String columns force a sort-based aggregate. Encoding status as a boolean avoids it when messages are not selected.
    deduplicated = keep_first(
        runs.withColumn("status", is_failed()), ["test_id"], "arrival_seq", **aggregates
    )
    return deduplicated.withColumn("status", status_from_failed_flag(F.col("status")))


def clean_runs(records: DataFrame) -> DataFrame:
    """Validate, then deduplicate, so that an invalid first record does not displace a later correction."""
    return (
        records.transform(valid_records).transform(typed_runs).transform(first_arrivals)
    )


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts that sum to the input count. Invalid records are never counted as duplicates."""

    kept_rows: int
    invalid_rows: int
    duplicate_rows: int


def _valid_id() -> Column:
    return F.when(invalid_reason().isNull(), F.lower("test_id"))


def clean_and_count(records: DataFrame) -> tuple[DataFrame, CleaningCounts]:
    """Write cleaned runs to shared scratch storage, counting kept, invalid and duplicate rows in the same pass."""
    # Invalid records get a null id, so they deduplicate to a single row that is counted and then filtered out.
    keyed_records = with_source_fields(records).withColumn("test_id", _valid_id())
    deduplicated = first_arrivals(typed_runs(keyed_records), _copies=F.count("*"))
    is_valid = F.col("test_id").isNotNull()
    record_count = F.col("_copies")
    observation = Observation()
    observed = deduplicated.observe(
        observation,
        F.count_if(is_valid).alias("kept_rows"),
        F.sum(F.when(~is_valid, record_count)).alias("invalid_rows"),
        F.sum(F.when(is_valid, record_count - 1)).alias("duplicate_rows"),
    )
    runs = rewritten(observed.filter(is_valid).drop("_copies"))
    return runs, CleaningCounts(
        **{name: count or 0 for name, count in observation.get.items()}
    )


def cleaning_counts_by_day(records: DataFrame) -> DataFrame:
    """Count input, invalid, duplicate and kept rows by received date. Deduplication applies across all dates."""
    day = F.col("received_at").cast("date")
    ids = with_source_fields(records).select(
        _valid_id().alias("valid_id"), day.alias("day"), "arrival_seq"
    )
    # Grouping sets compute both the daily record counts and each run's first arrival date in a single scan.
    grouped_counts = ids.groupingSets([["day"], ["valid_id"]], "day", "valid_id").agg(
        (F.grouping("valid_id") == 1).alias("is_day"),
        F.min_by("day", "arrival_seq").alias("received_date"),
        F.count("*").alias("records"),
        F.count("valid_id").alias("valid"),
    )
    input_count, valid_count = (
        F.sum(F.when(F.col("is_day"), F.col(name))) for name in ("records", "valid")
    )
    unique_count = F.count("valid_id")
    return grouped_counts.groupBy("received_date").agg(
        input_count.alias("input_rows"),
        (input_count - valid_count).alias("invalid_rows"),
        (valid_count - unique_count).alias("duplicate_rows"),
        unique_count.alias("kept_rows"),
    )
