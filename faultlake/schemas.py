"""Schemas for raw run records from the source system."""

from collections.abc import Mapping

# The nine source fields. Timestamps are strings and integers are bigint so that invalid values reach validation.
SOURCE_FIELDS = {
    "test_id": "string",
    "app_id": "bigint",
    "scenario_id": "bigint",
    "start_time": "string",
    "end_time": "string",
    "duration_ms": "bigint",
    "status": "string",
    "error_message": "string",
    "metadata_json": "string",
}
REQUIRED_FIELDS = (
    "test_id",
    "app_id",
    "scenario_id",
    "start_time",
    "end_time",
    "duration_ms",
    "status",
)
INTEGER_FIELDS = ("app_id", "scenario_id", "duration_ms")
TIME_FIELDS = ("start_time", "end_time")

# Metadata added at ingestion: a unique arrival sequence number, the batch ID and the time the batch was received.
ARRIVAL_FIELDS = {
    "arrival_seq": "bigint",
    "batch_id": "bigint",
    "received_at": "timestamp_ntz",
}

RECORD_FIELDS = {**ARRIVAL_FIELDS, **SOURCE_FIELDS}
LINE_FIELDS = {"line_id": "bigint", "landing_date": "date", "line_text": "string"}


def ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
