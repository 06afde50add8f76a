"""Lakehouse table definitions: two dimensions, three fact layers and a quarantine table."""

from pyspark.sql import functions as F

from faultlake.functions.json_values import is_json
from faultlake.functions.numbers import fits_int32
from faultlake.functions.runs import STATUSES
from faultlake.functions.text import has_max_length, is_uuid
from faultlake.functions.times import is_time
from faultlake.schemas import RECORD_FIELDS
from faultlake.tables.spec import (
    Field,
    GeneratedDefault,
    TableSpec,
    partition_by_day,
    partition_by_month,
    build_unconstrained_fields,
)

_NAME_LENGTH_CHECK = has_max_length(255)
_CREATED_AT = Field("created_at", "timestamp_ntz", default=GeneratedDefault.LOAD_TIME)

APPLICATIONS = TableSpec(
    name="applications",
    fields=(
        Field("app_id", "bigint", required=True, default=GeneratedDefault.NEXT_ID),
        Field("app_name", "string", required=True, fits=_NAME_LENGTH_CHECK),
        Field("rto_requirement_minutes", "int", required=True, fits=fits_int32),
        Field("is_critical", "boolean", default=False),
        Field("owner_team", "string", fits=_NAME_LENGTH_CHECK),
        Field("description", "string"),
        _CREATED_AT,
        Field("updated_at", "timestamp_ntz", default=GeneratedDefault.LOAD_TIME),
    ),
    key=("app_name",),
    comment="Applications under test, with their owners and recovery time objectives",
)

SCENARIOS = TableSpec(
    name="scenarios",
    fields=(
        Field("scenario_id", "bigint", required=True, default=GeneratedDefault.NEXT_ID),
        Field("scenario_name", "string", required=True, fits=_NAME_LENGTH_CHECK),
        Field("scenario_description", "string"),
        Field("component_tested", "string", required=True, fits=_NAME_LENGTH_CHECK),
        _CREATED_AT,
    ),
    key=("scenario_name",),
)

_TEST_ID = Field("test_id", "string", required=True, fits=is_uuid, canonical=F.lower)
_APP_ID = Field("app_id", "bigint", required=True, refers_to=APPLICATIONS)
_SCENARIO_ID = Field("scenario_id", "bigint", required=True, refers_to=SCENARIOS)
_OUTCOME_FIELDS = (
    Field("start_time", "timestamp_ntz", required=True, fits=is_time),
    Field("end_time", "timestamp_ntz", required=True, fits=is_time),
    Field("duration_ms", "int", required=True, fits=fits_int32),
    Field("status", "string", required=True, fits=has_max_length(50), allowed=STATUSES),
    Field("error_message", "string"),
    Field("metadata_json", "string", fits=is_json),
)

BRONZE = TableSpec(
    name="bronze_runs",
    fields=(_TEST_ID, _APP_ID, _SCENARIO_ID, *_OUTCOME_FIELDS, _CREATED_AT),
    key=("test_id",),
    # Bucketing makes daily files small. Monthly partitions allow compaction; sorting preserves data skipping by day.
    partitioning=partition_by_month("created_at", "load_month"),
    sort_by=("created_at", "start_time"),
    bucketed=True,
    comment="Every accepted run as the source reported it; rows are added and never changed",
)

SILVER = TableSpec(
    name="silver_runs",
    fields=(
        _TEST_ID,
        _APP_ID,
        Field("app_name", "string", fits=_NAME_LENGTH_CHECK),
        _SCENARIO_ID,
        Field("scenario_name", "string", fits=_NAME_LENGTH_CHECK),
        *_OUTCOME_FIELDS,
        _CREATED_AT,
        # The date the run was loaded into bronze. Row counts per load date reveal which dates are not fully staged.
        Field("load_date", "date", internal=True),
    ),
    key=("test_id",),
    partitioning=partition_by_day("start_time", "test_date"),
    sort_by=("app_id", "start_time"),
    comment="Runs with the application and scenario names that held when they were staged",
)

GOLD = TableSpec(
    name="gold_metrics",
    fields=(
        Field("metric_id", "bigint", required=True, default=GeneratedDefault.NEXT_ID),
        _APP_ID,
        Field("metric_date", "date", required=True),
        Field("total_tests", "int", fits=fits_int32),
        Field("passed_tests", "int", fits=fits_int32),
        Field("failed_tests", "int", fits=fits_int32),
        Field("uptime_percentage", "decimal(5,2)"),
        Field("avg_duration_ms", "int", fits=fits_int32),
        Field("mttr_minutes", "decimal(10,2)"),
        Field("rto_compliant", "boolean"),
        _CREATED_AT,
    ),
    key=("app_id", "metric_date"),
    partitioning=partition_by_day("metric_date"),
    sort_by=("app_id",),
    rebuildable=True,
    comment="Uptime, recovery time and compliance of each application on each tested day",
)

QUARANTINE = TableSpec(
    name="quarantined_records",
    fields=(
        *build_unconstrained_fields(
            {
                **RECORD_FIELDS,
                "reject_reason": "string",
                "origin": "string",
                "line_text": "string",
            }
        ),
        Field("record_key", "string", required=True, internal=True),
    ),
    key=("record_key",),
    partitioning=partition_by_month("received_at", "received_month"),
    bucketed=True,
    comment="Records that were turned away, whole and with the first rule they broke",
)
