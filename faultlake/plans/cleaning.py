"""Plans that clean raw run records and compute their metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from faultlake.jobs.quarantine import quarantine
from faultlake.operators import metrics
from faultlake.operators.cleaning import (
    clean_and_count,
    clean_runs,
    cleaning_counts_by_day,
)
from faultlake.operators.enrichment import with_derived_columns
from faultlake.operators.ordering import with_row_number
from faultlake.operators.quality import quality_by_batch
from faultlake.operators.validation import invalid_records
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import create_namespace, read_new_records
from faultlake.schemas import REQUIRED_FIELDS, SOURCE_FIELDS
from faultlake.tables.definitions import QUARANTINE

log = logging.getLogger(__name__)


def transform_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, typed runs with hour, date, minutes and critical-failure columns, and log the cleaning counts."""
    runs, counts = clean_and_count(
        read_new_records(spark, data_dir).select(*SOURCE_FIELDS, "arrival_seq")
    )
    log.info("%s", counts)
    return with_derived_columns(runs)


TRANSFORM_RUNS_SQL = f"""
SELECT test_id, app_id, scenario_id, start_time, end_time, duration_ms, status, error_message, metadata_json,
    arrival_seq, hour(start_time)::INT AS test_hour, start_time::DATE AS test_date,
    duration_ms / 60000 AS duration_minutes, status = 'failed' AND duration_ms > 300000 AS is_critical_failure
FROM {sql.CLEAN_RUNS}
"""


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime, MTTR and compliance per application directly from the raw records."""
    return metrics.daily_metrics(clean_runs(read_new_records(spark, data_dir)))


DAILY_METRICS_SQL = f"""
SELECT start_time::DATE AS test_date, app_id, count(*) AS total_tests, {sql.PASS_COUNT} AS passed_tests,
    {sql.FAILURE_COUNT} AS failed_tests, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
    {sql.MTTR} AS mttr_minutes, {sql.UPTIME} AS uptime_percentage, {sql.UPTIME} >= 99 AS rto_compliant
FROM {sql.CLEAN_RUNS}
GROUP BY test_date, app_id
"""


def clean_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned runs with row numbers ordered by start time."""
    runs = clean_runs(read_new_records(spark, data_dir))
    selected_df = runs.select(
        "test_id", "app_id", "scenario_id", "start_time", "duration_ms", "status"
    )
    return with_row_number(selected_df, ["start_time", "test_id"], "list_position")


CLEAN_RUNS_IN_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY start_time, test_id) AS list_position,
    test_id, app_id, scenario_id, start_time, duration_ms, status
FROM {sql.CLEAN_RUNS}
"""


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's incoming records into retained, invalid and duplicate counts."""
    return cleaning_counts_by_day(read_new_records(spark, data_dir))


CLEANING_STATS_SQL = f"""
SELECT r.received_at::DATE AS received_date, count(*) AS input_rows, count(*) - count(v.test_id) AS invalid_rows,
    count(v.test_id) - count(k.test_id) AS duplicate_rows, count(k.test_id) AS kept_rows
FROM run_records r LEFT JOIN {sql.VALID_RECORDS} v USING (arrival_seq) LEFT JOIN {sql.CLEAN_RUNS} k USING (arrival_seq)
GROUP BY received_date
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and read them back with the first validation rule that each failed."""
    table = create_namespace(spark).table(QUARANTINE)
    quarantine(table, invalid_records(read_new_records(spark, data_dir)))
    return table.read().select(
        "arrival_seq", "batch_id", "reject_reason", *REQUIRED_FIELDS
    )


REJECTED_RECORDS_SQL = f"""
SELECT arrival_seq, batch_id,
    CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)} THEN 'missing_field'
        WHEN status NOT IN ('passed', 'failed') THEN 'bad_status'
        WHEN duration_ms <= 0 THEN 'bad_duration'
        WHEN app_id <= 0 THEN 'bad_app_id'
        ELSE 'bad_time'
    END AS reject_reason,
    {", ".join(REQUIRED_FIELDS)}
FROM run_records ANTI JOIN {sql.VALID_RECORDS} USING (arrival_seq)
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data-quality counters and verdict for each batch and for the entire input."""
    return quality_by_batch(read_new_records(spark, data_dir))


QUALITY_REPORT_SQL = """
SELECT batch_id, count(*) AS row_count, count(*) - count(app_id) AS null_app_ids,
    count(*) - count(status) AS null_status,
    count(*) - count(*) FILTER (status IN ('passed', 'failed')) AS invalid_status_values,
    count(*) FILTER (duration_ms <= 0) AS invalid_duration,
    null_app_ids + null_status + invalid_status_values + invalid_duration AS total_anomalies,
    CASE WHEN row_count = 0 THEN 'failed' WHEN total_anomalies > 0 THEN 'warning' ELSE 'passed' END AS verdict
FROM run_records
GROUP BY ROLLUP (batch_id)
"""
