"""Streaming plans. Each replays a table in batches, stopping and restarting the query between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.functions.runs import APP_SCENARIO_KEYS, load_date
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import (
    read_gold_metrics,
    create_lakehouse,
    create_namespace,
    read_new_records,
    read_dimensions,
    read_stored_runs,
)
from faultlake.schemas import INTEGER_FIELDS, REQUIRED_FIELDS
from faultlake.sources.dataset import read_table
from faultlake.streaming import bursts, ingest, monitors, open_failures, retests
from faultlake.streaming.runner import replay, split_in_order
from faultlake.tables.catalog import Namespace

_DELIVERIES = 2


def _record_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_in_order(
        read_new_records(spark, data_dir), F.col("arrival_seq"), _DELIVERIES
    )


def _run_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Split the stored runs into batches by load date to reproduce late-arriving data."""
    batches = split_in_order(
        read_stored_runs(spark, data_dir), F.unix_date(load_date()), _DELIVERIES
    )
    return [
        runs.select(*APP_SCENARIO_KEYS, "start_time", "status", *columns)
        for runs in batches
    ]


def _replayed(
    spark: SparkSession,
    batches: list[DataFrame],
    job: Callable[..., DataStreamWriter],
    *dimensions: DataFrame,
) -> Namespace:
    """Replay all batches through `job` and return the namespace containing its output tables."""
    namespace = create_namespace(spark)
    replay(spark, batches, lambda stream: job(stream, namespace, *dimensions))
    return namespace


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new records from a landing folder into a lakehouse and return its gold metrics."""
    lake = create_lakehouse(spark, data_dir)
    replay(
        spark,
        _record_deliveries(spark, data_dir),
        lambda records: ingest.load_incrementally(records, lake),
    )
    return read_gold_metrics(lake)


INCREMENTAL_GOLD_SQL = sql.build_gold_query(sql.LOADABLE_RUNS)


def stream_json_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate JSON lines on arrival and return daily counts of valid and quarantined lines."""
    batches = split_in_order(
        read_table(spark, data_dir, "run_lines"), F.col("line_id"), _DELIVERIES
    )
    return ingest.count_line_outcomes(_replayed(spark, batches, ingest.validate_lines))


_TYPED_FIELDS = ", ".join(
    f"{(sql.json_integer if name in INTEGER_FIELDS else sql.json_string)('document', name)} AS {name}"
    for name in REQUIRED_FIELDS
)

LINE_OUTCOMES_SQL = f"""
SELECT landing_date,
    CASE
        WHEN document IS NULL THEN 'corrupt'
        WHEN {" OR ".join(f"(document ->> '$.{name}') IS NULL" for name in REQUIRED_FIELDS)} THEN 'missing_field'
        WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)} THEN 'wrong_type'
        WHEN status NOT IN ('passed', 'failed') THEN 'bad_status'
        WHEN duration_ms <= 0 THEN 'bad_duration'
        WHEN app_id <= 0 THEN 'bad_app_id'
        WHEN {sql.parse_timestamp("start_time")} IS NULL OR {sql.parse_timestamp("end_time")} IS NULL THEN 'bad_time'
        ELSE 'valid'
    END AS outcome,
    count(DISTINCT line_id) AS line_count
FROM (SELECT *, {_TYPED_FIELDS} FROM {sql.PARSED_LINES})
GROUP BY 1, 2
"""


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records resent by the source, keeping the first arrival of each run."""
    namespace = _replayed(
        spark, _record_deliveries(spark, data_dir), ingest.forward_first_arrivals
    )
    return namespace.table(ingest.FIRST_ARRIVALS).read()


FIRST_ARRIVALS_SQL = f"""
SELECT test_id, arrival_seq, received_at, app_id, scenario_id, start_time, duration_ms, status FROM {sql.CLEAN_RUNS}
"""


def stream_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's live daily uptime after all runs have been processed."""
    namespace = _replayed(
        spark,
        _run_deliveries(spark, data_dir, "duration_ms"),
        monitors.publish_daily_uptime,
    )
    return namespace.table(monitors.LIVE_UPTIME).read()


LIVE_UPTIME_SQL = f"""
SELECT app_id, start_time::DATE AS metric_date, count(*) AS total_tests, {sql.PASS_COUNT} AS passed_tests,
    {sql.FAILURE_COUNT} AS failed_tests, {sql.CRITICAL_FAILURE_COUNT} AS critical_failures,
    ({sql.UPTIME})::DECIMAL(5,2) AS uptime_percentage, {sql.UPTIME} >= 99 AS rto_compliant
FROM bronze_runs
GROUP BY 1, 2
"""


def stream_rto_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for critical applications whose recovery time exceeded their RTO."""
    batches = _run_deliveries(spark, data_dir, "test_id", "duration_ms")
    namespace = _replayed(
        spark, batches, monitors.raise_rto_alerts, *read_dimensions(spark, data_dir)
    )
    return namespace.table(monitors.RTO_ALERTS).read()


RTO_ALERTS_SQL = """
SELECT test_id, app_id, app_name, owner_team, scenario_name, start_time, rto_requirement_minutes,
    duration_ms - 60000::BIGINT * rto_requirement_minutes AS overrun_ms
FROM bronze_runs JOIN applications USING (app_id) LEFT JOIN scenarios USING (scenario_id)
WHERE status = 'failed' AND is_critical AND overrun_ms > 0
"""


def stream_failure_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's failure rate over a one-hour sliding window."""
    scenarios = read_table(spark, data_dir, "scenarios")
    namespace = _replayed(
        spark,
        _run_deliveries(spark, data_dir),
        monitors.publish_failure_rates,
        scenarios,
    )
    return namespace.table(monitors.FAILURE_RATES).read()


FAILURE_RATES_SQL = f"""
SELECT component_tested, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(15 * steps_back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_tests, {sql.FAILURE_COUNT} AS failed_tests,
    failed_tests / total_tests AS failure_rate
FROM (SELECT *, unnest(range(4)) AS steps_back FROM bronze_runs) LEFT JOIN scenarios USING (scenario_id)
GROUP BY 1, 2
"""


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each application's failures into bursts so that an outage produces a single notification."""
    namespace = _replayed(
        spark,
        _run_deliveries(spark, data_dir, "duration_ms"),
        bursts.track_failure_bursts,
    )
    return namespace.table(bursts.FAILURE_BURSTS).read()


FAILURE_BURSTS_SQL = """
WITH failures AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY app_id ORDER BY start_time) + INTERVAL 30 MINUTE AS paused
    FROM bronze_runs
    WHERE status = 'failed'
)
SELECT app_id, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS failed_runs,
    count(DISTINCT scenario_id) AS scenario_count, sum(duration_ms)::BIGINT AS total_duration_ms
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY app_id ORDER BY start_time) AS burst FROM failures)
GROUP BY app_id, burst
"""


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application and scenario pairs that are still failing after all runs have been processed."""
    batches = _run_deliveries(spark, data_dir, "test_id", "error_message")
    return open_failures.open_failures(
        _replayed(spark, batches, open_failures.track_open_failures)
    )


OPEN_FAILURES_SQL = """
SELECT app_id, scenario_id, count(*) AS open_failures, min(start_time) AS failing_since,
    last(test_id ORDER BY start_time, test_id) AS last_test_id,
    last(error_message ORDER BY start_time, test_id) AS last_error
FROM (
    SELECT * FROM bronze_runs
    QUALIFY bool_and(status = 'failed') OVER (PARTITION BY app_id, scenario_id ORDER BY start_time DESC, test_id DESC)
)
GROUP BY app_id, scenario_id
"""


def stream_missed_retests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failures that were not retested within two hours."""
    namespace = _replayed(
        spark, _run_deliveries(spark, data_dir, "test_id"), retests.track_missed_retests
    )
    return namespace.table(retests.MISSED_RETESTS).read()


MISSED_RETESTS_SQL = """
SELECT test_id, app_id, scenario_id, start_time, start_time + INTERVAL 2 HOUR AS due_by
FROM bronze_runs f
WHERE status = 'failed' AND NOT EXISTS (
    SELECT 1 FROM bronze_runs r
    WHERE r.app_id = f.app_id AND r.scenario_id = f.scenario_id
        AND r.start_time > f.start_time AND r.start_time <= f.start_time + INTERVAL 2 HOUR
)
"""
