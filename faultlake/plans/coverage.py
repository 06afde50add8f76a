"""Plans that report test coverage by team, scenario and time."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import coverage
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import (
    TODAY,
    WEEK_AGO,
    create_namespace,
    read_dimensions,
    read_stored_runs,
)


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up uptime and MTTR by team and component, with subtotals and a grand total."""
    return coverage.team_rollup(
        read_stored_runs(spark, data_dir), *read_dimensions(spark, data_dir)
    )


TEAM_ROLLUP_SQL = f"""
SELECT CASE grouping(owner_team, component_tested) WHEN 0 THEN 'team_component' WHEN 1 THEN 'team' ELSE 'all' END
        AS rollup_level,
    owner_team, component_tested, count(DISTINCT app_id) AS app_count, count(*) AS total_tests,
    {sql.FAILURE_COUNT} AS failed_tests, {sql.CRITICAL_FAILURE_COUNT} AS critical_failures,
    100 * {sql.PASS_COUNT} / count(*) AS uptime_percentage,
    coalesce(avg(duration_ms) FILTER (status = 'failed') / 60000, 0) AS mttr_minutes
FROM bronze_runs LEFT JOIN applications USING (app_id) LEFT JOIN scenarios USING (scenario_id)
GROUP BY ROLLUP (owner_team, component_tested)
HAVING count(*) > 0
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scenarios that each application has not passed recently or has never been tested against."""
    return coverage.coverage_gaps(
        read_stored_runs(spark, data_dir), *read_dimensions(spark, data_dir), TODAY
    )


COVERAGE_GAPS_SQL = f"""
SELECT app_id, scenario_id, is_critical, count(test_id) AS run_count, max(start_time) AS last_run,
    max(start_time) FILTER (status = 'passed') AS last_pass,
    CASE WHEN run_count = 0 THEN 'never_run' WHEN last_pass IS NULL THEN 'never_passed' ELSE 'lapsed' END AS gap_kind
FROM (SELECT app_id, is_critical, unnest((SELECT list(scenario_id) FROM scenarios)) AS scenario_id FROM applications)
    LEFT JOIN bronze_runs USING (app_id, scenario_id)
GROUP BY 1, 2, 3
HAVING last_pass IS NULL OR last_pass < '{WEEK_AGO}'
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run volume, failure rate and critical failures by weekday and hour."""
    return coverage.hourly_profile(read_stored_runs(spark, data_dir))


HOURLY_PROFILE_SQL = f"""
SELECT iso_weekday, test_hour, count(test_id) AS total_tests, {sql.FAILURE_COUNT} AS failed_tests,
    {sql.CRITICAL_FAILURE_COUNT} AS critical_failures, failed_tests / nullif(total_tests, 0) AS failure_rate
FROM (SELECT (range // 24 + 1)::INT AS iso_weekday, (range % 24)::INT AS test_hour FROM range(168))
    LEFT JOIN bronze_runs ON isodow(start_time) = iso_weekday AND hour(start_time) = test_hour
GROUP BY 1, 2
"""


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily coverage sketches and use them to estimate trailing-week and cumulative distinct counts."""
    sketches = create_namespace(spark).table(coverage.COVERAGE_SKETCHES)
    sketches.append(coverage.daily_coverage_sketches(read_stored_runs(spark, data_dir)))
    return coverage.trailing_coverage(sketches.read())
