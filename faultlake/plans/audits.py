"""Plans that audit stored runs and incoming records."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import audits
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import read_new_records, read_dimensions, read_stored_runs
from faultlake.schemas import SOURCE_FIELDS
from faultlake.sources.dataset import read_table


def unmapped_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs per load date whose application or scenario is missing from its dimension table."""
    return audits.audit_unmapped_ids(
        read_stored_runs(spark, data_dir), *read_dimensions(spark, data_dir)
    )


UNMAPPED_AUDIT_SQL = """
SELECT b.created_at::DATE AS load_date, count(*) AS rows_staged, count(*) - count(app_name) AS unmapped_apps,
    count(*) - count(scenario_name) AS unmapped_scenarios, unmapped_apps + unmapped_scenarios > 0 AS has_warning
FROM bronze_runs b LEFT JOIN applications USING (app_id) LEFT JOIN scenarios USING (scenario_id)
WHERE b.created_at IS NOT NULL
GROUP BY load_date
"""


def end_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored runs whose end time does not equal their start time plus duration."""
    return audits.audit_end_times(read_stored_runs(spark, data_dir))


END_TIME_AUDIT_SQL = """
SELECT test_id, app_id, end_time, start_time + to_milliseconds(duration_ms) AS expected_end,
    epoch_us(end_time) - epoch_us(expected_end) AS drift_micros, end_time < start_time AS ends_before_start
FROM bronze_runs
WHERE drift_micros <> 0
"""


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types observed in landing files, with first and last seen dates."""
    return audits.audit_json_schema_drift(read_table(spark, data_dir, "run_lines"))


JSON_FIELD_DRIFT_SQL = f"""
SELECT field.key AS field_name,
    CASE field.type
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
        WHEN 'VARCHAR' THEN 'string' ELSE lower(field.type)
    END AS json_type,
    count(*) AS line_count, min(landing_date) AS first_date, max(landing_date) AS last_date,
    field_name IN {tuple(SOURCE_FIELDS)} AS is_declared
FROM (SELECT DISTINCT * FROM {sql.PARSED_LINES}) lines, json_each(lines.document) field
GROUP BY 1, 2
"""


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each discarded duplicate run and the fields that differ from the retained version."""
    return audits.audit_duplicate_conflicts(
        read_new_records(spark, data_dir), read_stored_runs(spark, data_dir)
    )


_DIFFERING_FIELDS = " || ".join(
    f"if(r.{name} IS DISTINCT FROM w.{name}, ['{name}'], [])" for name in SOURCE_FIELDS
)

RESEND_CONFLICTS_SQL = f"""
WITH winners AS (
    SELECT *, 'stored' AS winner_source FROM bronze_runs
    UNION ALL BY NAME
    SELECT *, 'incoming' AS winner_source FROM {sql.CLEAN_RUNS} ANTI JOIN bronze_runs USING (test_id)
)
SELECT r.arrival_seq, test_id, winner_source, {_DIFFERING_FIELDS} AS differing_fields
FROM {sql.VALID_RECORDS} r JOIN winners w USING (test_id)
WHERE r.arrival_seq IS DISTINCT FROM w.arrival_seq
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze ingestion lag per load date, and how many past application-days late-arriving runs affect."""
    return audits.audit_late_arrivals(read_stored_runs(spark, data_dir))


LATE_ARRIVALS_SQL = """
SELECT created_at::DATE AS load_date, count(*) AS run_count, count(*) FILTER (lag_days > 1) AS late_runs,
    count(*) FILTER (lag_days < 0) AS future_runs, max(lag_days)::INT AS max_lag_days,
    count(DISTINCT (app_id, start_time::DATE)) FILTER (lag_days > 1) AS reopened_app_days
FROM (SELECT *, created_at::DATE - start_time::DATE AS lag_days FROM bronze_runs WHERE created_at IS NOT NULL)
GROUP BY load_date
"""


def stale_gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find application-days left stale by a nightly refresh without backfill, and flag compliance changes."""
    return audits.audit_stale_gold(read_stored_runs(spark, data_dir))


STALE_GOLD_AUDIT_SQL = f"""
SELECT app_id, start_time::DATE AS metric_date, count(*) FILTER ({sql.ON_TIME}) AS seen_tests,
    count(*) FILTER ({sql.ON_TIME} AND status = 'passed') AS seen_passed, count(*) AS total_tests,
    {sql.PASS_COUNT} AS passed_tests, {sql.round_half_even("seen_passed / nullif(seen_tests, 0) * 100")} >= 99 AS seen_compliant,
    {sql.UPTIME} >= 99 AS rto_compliant,
    CASE WHEN seen_tests = 0 THEN 'missing_row' WHEN seen_compliant <> rto_compliant THEN 'verdict_changes'
        ELSE 'counts_change' END AS finding
FROM bronze_runs
GROUP BY app_id, metric_date
HAVING seen_tests < total_tests
"""
