"""Validation rules for incoming run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.json_values import is_json
from faultlake.functions.logic import any_of, first_true_name
from faultlake.functions.numbers import fits_int32
from faultlake.functions.runs import STATUSES
from faultlake.functions.text import is_uuid
from faultlake.functions.times import is_time
from faultlake.schemas import REQUIRED_FIELDS, SOURCE_FIELDS, TIME_FIELDS

UNSTORABLE_REASONS = ("bad_test_id", "duration_overflow", "bad_metadata")


def with_source_fields(records: DataFrame) -> DataFrame:
    """Add any missing source columns as typed nulls."""
    missing_fields = [name for name in SOURCE_FIELDS if name not in records.columns]
    return records.withColumns(
        {name: F.lit(None).cast(SOURCE_FIELDS[name]) for name in missing_fields}
    )


def invalid_reason() -> Column:
    """Return the first validation rule that a record fails, or null if it is valid.

    Values are not trimmed or case-folded, and the end time is not checked against the start time or duration.
    """
    return first_true_name(
        {
            "missing_field": any_of(F.col(name).isNull() for name in REQUIRED_FIELDS),
            "bad_status": ~F.col("status").isin(*STATUSES),
            "bad_duration": F.col("duration_ms") <= 0,
            "bad_app_id": F.col("app_id") <= 0,
            "bad_time": any_of(~is_time(F.col(name)) for name in TIME_FIELDS),
        }
    )


def unstorable_reason() -> Column:
    """Return the first reason a valid record cannot be stored in the run tables, or null if it can."""
    checks = (
        is_uuid(F.col("test_id")),
        fits_int32(F.col("duration_ms")),
        is_json(F.col("metadata_json")),
    )
    return first_true_name(
        {reason: ~check for reason, check in zip(UNSTORABLE_REASONS, checks)}
    )


def unloadable_reason() -> Column:
    """Return the first reason a record is invalid or cannot be stored, or null if it can be loaded."""
    return F.coalesce(invalid_reason(), unstorable_reason())


def valid_records(records: DataFrame) -> DataFrame:
    return with_source_fields(records).filter(invalid_reason().isNull())


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their original values and a `reject_reason` column."""
    validated_df = with_source_fields(records).withColumn(
        "reject_reason", invalid_reason()
    )
    return validated_df.filter(F.col("reject_reason").isNotNull())


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add `reject_reason`, which is null for loadable records. A reason already set by the reader takes precedence."""
    existing_reason_cols = (
        ["reject_reason"] if "reject_reason" in records.columns else []
    )
    return with_source_fields(records).withColumn(
        "reject_reason", F.coalesce(*existing_reason_cols, unloadable_reason())
    )
