"""Plans that build the standard reports and dashboard feeds from the stored runs."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import reports
from faultlake.operators import metrics
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import (
    TODAY,
    WEEK_AGO,
    compute_gold_from_stored_runs,
    read_stored_runs,
)
from faultlake.sources.dataset import read_table


def app_uptime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's name, daily uptime and RTO compliance, most recent date first."""
    gold = metrics.with_stored_counts(compute_gold_from_stored_runs(spark, data_dir))
    return reports.app_uptime_report(gold, read_table(spark, data_dir, "applications"))


APP_UPTIME_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY metric_date DESC, app_id) AS list_position, app_id, app_name,
    gold.* EXCLUDE (app_id, avg_duration_ms, mttr_minutes)
FROM {sql.STORED_GOLD} gold LEFT JOIN applications USING (app_id)
"""


def rto_compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each application's tested days were RTO-compliant, highest compliance first."""
    applications = read_table(spark, data_dir, "applications")
    return reports.rto_compliance_summary(
        compute_gold_from_stored_runs(spark, data_dir), applications
    )


RTO_COMPLIANCE_SUMMARY_SQL = f"""
SELECT app_name, rto_requirement_minutes, is_critical, sum(total_tests)::BIGINT AS total_tests_all_time,
    count(*) FILTER (rto_compliant) AS compliant_days, count(*) - compliant_days AS non_compliant_days,
    {sql.ratio_half_up("100 * compliant_days", "count(*)")} AS compliance_percentage
FROM {sql.STORED_GOLD} LEFT JOIN applications USING (app_id)
GROUP BY 1, 2, 3
"""


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, mean duration and success rate per fault scenario, highest run count first."""
    return reports.scenario_report(
        read_stored_runs(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )


SCENARIO_REPORT_SQL = f"""
SELECT scenario_name, component_tested, count(*) AS test_count,
    {sql.ratio_half_up("sum(duration_ms)", "count(*)", "DECIMAL(12,2)")} AS avg_duration_ms,
    {sql.ratio_half_up("sum(duration_ms)", "60000 * count(*)", "DECIMAL(10,2)")} AS avg_duration_minutes,
    {sql.PASS_COUNT} AS passed_count, {sql.FAILURE_COUNT} AS failed_count,
    {sql.ratio_half_up("100 * passed_count", "count(*)")} AS success_rate
FROM bronze_runs LEFT JOIN scenarios USING (scenario_id)
GROUP BY 1, 2
"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily uptime pooled across all applications for the last week."""
    return reports.weekly_trend(
        metrics.fleet_counts(read_stored_runs(spark, data_dir)), TODAY
    )


WEEKLY_TREND_SQL = f"""
SELECT start_time::DATE AS metric_date, count(*) AS total_tests_per_day, {sql.PASS_COUNT} AS total_passed_per_day,
    {sql.FAILURE_COUNT} AS total_failed_per_day,
    {sql.ratio_half_up(f"100 * {sql.PASS_COUNT}", "count(*)")} AS overall_uptime_percentage
FROM bronze_runs
WHERE start_time >= '{WEEK_AGO}'
GROUP BY 1
"""


def uptime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's daily uptime time series for dashboards."""
    return reports.uptime_series(compute_gold_from_stored_runs(spark, data_dir))


UPTIME_SERIES_SQL = f"""
SELECT app_id, start_time::DATE AS metric_date, ({sql.UPTIME})::DECIMAL(5,2) AS uptime_percentage
FROM bronze_runs
GROUP BY 1, 2
"""


def recent_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's daily RTO compliance for the last week."""
    return reports.recent_compliance(
        compute_gold_from_stored_runs(spark, data_dir), TODAY
    )


RECENT_COMPLIANCE_SQL = f"""
SELECT app_id, start_time::DATE AS metric_date, {sql.UPTIME} >= 99 AS rto_compliant
FROM bronze_runs
WHERE start_time >= '{WEEK_AGO}'
GROUP BY 1, 2
"""


def mttr_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily mean time to recovery (MTTR) per application."""
    return reports.mttr_by_app(compute_gold_from_stored_runs(spark, data_dir))


MTTR_BY_APP_SQL = f"SELECT app_id, avg(mttr_minutes) AS avg_mttr FROM {sql.STORED_GOLD} GROUP BY app_id"


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest failed runs with their scenario name and error message."""
    return reports.recent_failures(
        read_stored_runs(spark, data_dir), read_table(spark, data_dir, "scenarios")
    )


RECENT_FAILURES_SQL = """
SELECT row_number() OVER (ORDER BY start_time DESC, test_id) AS list_position,
    test_id, app_id, scenario_name, start_time, duration_ms, error_message
FROM bronze_runs LEFT JOIN scenarios USING (scenario_id)
WHERE status = 'failed'
QUALIFY list_position <= 50
"""


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest rows of gold metrics."""
    return metrics.with_stored_counts(
        reports.latest_metrics(compute_gold_from_stored_runs(spark, data_dir))
    )


LATEST_METRICS_SQL = f"""
SELECT row_number() OVER (ORDER BY metric_date DESC, app_id) AS list_position, *
FROM {sql.STORED_GOLD}
QUALIFY list_position <= 10
"""


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean uptime across applications and the number of compliant applications per day."""
    return metrics.fleet_summary(compute_gold_from_stored_runs(spark, data_dir))


FLEET_SUMMARY_SQL = f"""
SELECT metric_date, avg(uptime_percentage) AS avg_uptime, count(*) FILTER (rto_compliant) AS compliant_apps,
    count(*) AS total_apps
FROM {sql.STORED_GOLD}
GROUP BY metric_date
"""
