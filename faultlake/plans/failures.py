"""Plans that analyze failures in the stored runs, including their causes and durations."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import durations, failures, incidents
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import read_dimensions, read_stored_runs
from faultlake.sources.dataset import read_table

_REASON = sql.json_string("metadata_json", "failure_reason")
_RETRIES = sql.json_integer("metadata_json", "retry_count", "INT")


def critical_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures longer than five minutes with their owner and scenario, ranked by duration per application."""
    return failures.critical_failures(
        read_stored_runs(spark, data_dir), *read_dimensions(spark, data_dir)
    )


CRITICAL_FAILURES_SQL = """
SELECT test_id, app_id, app_name, owner_team, scenario_name, start_time, duration_ms / 60000 AS duration_minutes,
    row_number() OVER (PARTITION BY app_id ORDER BY duration_ms DESC, test_id) AS rank_in_app
FROM bronze_runs LEFT JOIN applications USING (app_id) LEFT JOIN scenarios USING (scenario_id)
WHERE status = 'failed' AND duration_ms > 300000
"""


def failure_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's failure metadata as typed columns and normalized JSON."""
    return failures.failure_metadata(read_stored_runs(spark, data_dir))


FAILURE_METADATA_SQL = f"""
SELECT test_id, if(status = 'failed', {_REASON}, NULL) AS failure_reason,
    if(status = 'failed', {_RETRIES}, NULL) AS retry_count,
    CASE WHEN status = 'failed' THEN
        json_merge_patch('{{}}', json_object('failure_reason', failure_reason, 'retry_count', retry_count))::VARCHAR
    END AS packed_json
FROM bronze_runs
"""


def failure_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures by component and recorded reason, with average retries and recovery time."""
    return failures.failure_reason_report(
        read_stored_runs(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )


FAILURE_REASON_REPORT_SQL = f"""
SELECT component_tested, lower({_REASON}) AS failure_reason, count(*) AS failure_count,
    count(*) / sum(count(*)) OVER (PARTITION BY component_tested) AS component_share,
    avg({_RETRIES}) AS avg_retries, avg(duration_ms) / 60000 AS mttr_minutes
FROM bronze_runs LEFT JOIN scenarios USING (scenario_id)
WHERE status = 'failed'
GROUP BY 1, 2
"""


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize error messages into patterns and count the failures and affected applications for each."""
    return failures.error_patterns(read_stored_runs(spark, data_dir))


ERROR_PATTERNS_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(lower(error_message), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ')
        AS error_pattern,
    count(*) AS failure_count, count(DISTINCT app_id) AS app_count, count(DISTINCT error_message) AS message_count,
    min(start_time) AS first_seen, max(start_time) AS last_seen
FROM bronze_runs
WHERE status = 'failed' AND error_pattern <> ''
GROUP BY error_pattern
"""


def frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error messages that account for at least 1% of failures with a message."""
    return failures.frequent_errors(read_stored_runs(spark, data_dir))


FREQUENT_ERRORS_SQL = """
SELECT error_message, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM bronze_runs
WHERE status = 'failed' AND error_message IS NOT NULL
GROUP BY error_message
QUALIFY 100 * estimated_count >= total_messages
"""


def rto_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each application's actual recovery times with its recovery time objective (RTO)."""
    return failures.rto_breaches(
        read_stored_runs(spark, data_dir), read_table(spark, data_dir, "applications")
    )


RTO_BREACHES_SQL = """
SELECT app_id, app_name, rto_requirement_minutes, count(test_id) AS failed_tests,
    count(*) FILTER (overrun > 0) AS breach_count, breach_count / nullif(failed_tests, 0) AS breach_share,
    max(overrun) FILTER (overrun > 0) AS worst_overrun_ms, max(start_time) FILTER (overrun > 0) AS last_breach
FROM (
    SELECT *, duration_ms - 60000::BIGINT * rto_requirement_minutes AS overrun
    FROM applications LEFT JOIN (SELECT * FROM bronze_runs WHERE status = 'failed') USING (app_id)
)
GROUP BY 1, 2, 3
"""


def recovery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly recovery time percentiles per scenario."""
    return durations.recovery_percentiles(read_stored_runs(spark, data_dir))


RECOVERY_PERCENTILES_SQL = """
SELECT scenario_id, week_start, n AS failed_tests, ms[(50 * n + 99) // 100] AS p50_ms,
    ms[(90 * n + 99) // 100] AS p90_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM (
    SELECT scenario_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS n,
        list(duration_ms ORDER BY duration_ms) AS ms
    FROM bronze_runs
    WHERE status = 'failed'
    GROUP BY 1, 2
)
"""


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles per application and status over the full history."""
    return durations.approx_duration_percentiles(read_stored_runs(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with an abnormally long duration for their scenario and status, including passed runs."""
    return durations.duration_outliers(read_stored_runs(spark, data_dir))


DURATION_OUTLIERS_SQL = """
SELECT test_id, app_id, scenario_id, status, duration_ms, median_ms,
    median(abs(duration_ms - median_ms)) OVER (PARTITION BY scenario_id, status) AS mad_ms,
    (duration_ms - median_ms) / mad_ms AS outlier_score
FROM (SELECT *, median(duration_ms) OVER (PARTITION BY scenario_id, status) AS median_ms FROM bronze_runs)
QUALIFY mad_ms > 0 AND duration_ms - median_ms > 5 * mad_ms
"""


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign failures to incidents by linking those close in time that share an application or error message."""
    return incidents.failure_incidents(read_stored_runs(spark, data_dir))


FAILURE_INCIDENTS_SQL = """
WITH RECURSIVE failures AS (
    SELECT test_id, app_id, start_time, nullif(error_message, '') AS message FROM bronze_runs WHERE status = 'failed'
), links AS (
    SELECT a.test_id AS origin, b.test_id AS destination
    FROM failures a JOIN failures b
        ON b.start_time BETWEEN a.start_time - INTERVAL 5 MINUTE AND a.start_time + INTERVAL 5 MINUTE
    WHERE a.app_id = b.app_id OR a.message = b.message
), reached(test_id, origin) AS (
    SELECT test_id, test_id FROM failures
    UNION
    SELECT destination, reached.origin FROM reached JOIN links ON links.origin = test_id
    WHERE reached.origin < destination
)
SELECT test_id, incident_id, count(*) OVER incident AS incident_runs,
    count(DISTINCT app_id) OVER incident AS incident_apps, min(start_time) OVER incident AS incident_start
FROM failures JOIN (SELECT test_id, min(origin) AS incident_id FROM reached GROUP BY test_id) USING (test_id)
WINDOW incident AS (PARTITION BY incident_id)
"""
