"""Enrich runs with derived columns, dimension attributes and parsed failure details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.json_values import integer_value, object_fields, string_value
from faultlake.functions.logic import evaluate_once
from faultlake.functions.runs import (
    CRITICAL_FAILURE_MINUTES,
    duration_minutes,
    is_critical_failure,
    is_failed,
    start_date,
)
from faultlake.operators.joins import lookup_join


def with_derived_columns(
    runs: DataFrame, critical_minutes: float = CRITICAL_FAILURE_MINUTES
) -> DataFrame:
    """Add each run's start hour, start date, duration in minutes and critical failure flag."""
    return runs.withColumns(
        {
            "test_hour": F.hour("start_time"),
            "test_date": start_date(),
            "duration_minutes": duration_minutes(),
            "is_critical_failure": is_critical_failure(critical_minutes),
        }
    )


def with_application(
    runs: DataFrame, applications: DataFrame, *columns: str
) -> DataFrame:
    """Left join `columns` from the application dimension. Unmatched runs are kept with null values."""
    return lookup_join(
        runs, applications.select("app_id", *columns), ["app_id"], spread_by="test_id"
    )


def with_scenario(runs: DataFrame, scenarios: DataFrame, *columns: str) -> DataFrame:
    """Left join `columns` from the scenario dimension. Unmatched runs are kept with null values."""
    return lookup_join(
        runs,
        scenarios.select("scenario_id", *columns),
        ["scenario_id"],
        spread_by="test_id",
    )


def with_names(
    runs: DataFrame, applications: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Add the `app_name` and `scenario_name` columns used in the silver table."""
    return with_application(
        with_scenario(runs, scenarios, "scenario_name"), applications, "app_name"
    )


def with_failure_details(runs: DataFrame) -> DataFrame:
    """Add `failure_reason` and `retry_count` from each failed run's metadata. Values of the wrong JSON type become null."""
    details = object_fields(
        F.when(is_failed(), F.col("metadata_json")), ["failure_reason", "retry_count"]
    )
    return runs.withColumn("_details", evaluate_once(details)).select(
        *runs.columns,
        string_value(F.col("_details.failure_reason")).alias("failure_reason"),
        integer_value(F.col("_details.retry_count"), "int").alias("retry_count"),
    )
