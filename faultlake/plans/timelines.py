"""Time series plans over the stored runs: trends, sequences and overlaps."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.analytics import overlaps, sequences, trends
from faultlake.plans import sql_parts as sql
from faultlake.plans.common import compute_gold_from_stored_runs, read_stored_runs


def rolling_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's rolling seven-day uptime and error budget burn rate."""
    return trends.rolling_uptime(compute_gold_from_stored_runs(spark, data_dir))


ROLLING_UPTIME_SQL = f"""
SELECT app_id, start_time::DATE + age::INT AS metric_date, count(*) FILTER (age = 0) AS day_tests,
    count(*) AS window_tests, {sql.FAILURE_COUNT} AS window_failed, count(DISTINCT age)::INT AS tested_days,
    100 * {sql.PASS_COUNT} / count(*) AS uptime_percentage, 100 * {sql.FAILURE_COUNT} / count(*) AS budget_burn
FROM (SELECT *, unnest(range(7)) AS age FROM bronze_runs)
GROUP BY 1, 2
"""


def noncompliance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's streaks of consecutive non-compliant test days and flag those still open."""
    return trends.noncompliance_streaks(compute_gold_from_stored_runs(spark, data_dir))


NONCOMPLIANCE_STREAKS_SQL = f"""
WITH gold AS {sql.STORED_GOLD}
SELECT app_id, min(metric_date) AS first_date, max(metric_date) AS last_date, count(*) AS tested_days,
    sum(failed_tests)::BIGINT AS failed_tests, last_date = last_tested AS is_open
FROM (
    SELECT *, max(metric_date) OVER (PARTITION BY app_id) AS last_tested,
        max(metric_date) FILTER (rto_compliant) OVER (PARTITION BY app_id ORDER BY metric_date) AS last_complied
    FROM gold
)
WHERE NOT rto_compliant
GROUP BY app_id, last_complied, last_tested
"""


def weekly_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's week-over-week uptime change and rank the regressions within each week."""
    return trends.weekly_regressions(compute_gold_from_stored_runs(spark, data_dir))


WEEKLY_REGRESSIONS_SQL = f"""
WITH weeks AS (
    SELECT app_id, date_trunc('week', start_time)::DATE AS week_start, count(*) AS tests,
        {sql.ratio_half_up(f"100 * {sql.PASS_COUNT}", "count(*)")} AS uptime
    FROM bronze_runs
    GROUP BY 1, 2
)
SELECT w.app_id, w.week_start, w.tests AS total_tests, p.tests AS previous_tests, w.uptime AS uptime_percentage,
    p.uptime AS previous_uptime, (w.uptime - p.uptime)::DECIMAL(5,2) AS uptime_change,
    CASE WHEN uptime_change < 0 THEN rank() OVER (PARTITION BY w.week_start ORDER BY uptime_change) END AS drop_rank
FROM weeks w JOIN weeks p ON p.app_id = w.app_id AND p.week_start = w.week_start - 7
"""


def recovery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each recovery episode, from the first failure to the next pass, per application and scenario."""
    return sequences.recovery_episodes(read_stored_runs(spark, data_dir))


RECOVERY_EPISODES_SQL = """
SELECT first(test_id ORDER BY start_time, test_id) AS first_test_id, app_id, scenario_id, min(start_time) AS opened_at,
    count(*) AS failed_runs, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) / 60000000 AS minutes_to_pass
FROM (
    SELECT *, count(*) FILTER (status = 'passed') OVER later AS passes_left,
        min(start_time) FILTER (status = 'passed') OVER later AS closed_at
    FROM bronze_runs
    WINDOW later AS (PARTITION BY app_id, scenario_id ORDER BY start_time DESC, test_id DESC)
)
WHERE status = 'failed'
GROUP BY app_id, scenario_id, passes_left, closed_at
"""


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the status flips between passed and failed per application and scenario."""
    return sequences.flaky_tests(read_stored_runs(spark, data_dir))


FLAKY_TESTS_SQL = f"""
SELECT app_id, scenario_id, count(*) AS total_tests, {sql.FAILURE_COUNT} AS failed_tests,
    count(*) FILTER (status <> earlier) AS flip_count, flip_count / (total_tests - 1) AS flip_rate,
    last(status ORDER BY start_time, test_id) AS last_status
FROM (
    SELECT *, lag(status) OVER (PARTITION BY app_id, scenario_id ORDER BY start_time, test_id) AS earlier
    FROM bronze_runs
)
GROUP BY app_id, scenario_id
HAVING total_tests > 1
"""


def time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum time between failures per application."""
    return sequences.time_between_failures(read_stored_runs(spark, data_dir))


TIME_BETWEEN_FAILURES_SQL = """
SELECT app_id, count(*) AS failed_tests, avg(gap) AS mean_gap_minutes, median(gap) AS median_gap_minutes,
    max(gap) AS max_gap_minutes
FROM (
    SELECT app_id, (epoch_us(start_time) - lag(epoch_us(start_time)) OVER in_time) / 60000000 AS gap
    FROM bronze_runs
    WHERE status = 'failed'
    WINDOW in_time AS (PARTITION BY app_id ORDER BY start_time)
)
GROUP BY app_id
"""


def clock_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's daily downtime and time-based availability."""
    return overlaps.clock_downtime(read_stored_runs(spark, data_dir))


CLOCK_DOWNTIME_SQL = """
WITH pieces AS (
    SELECT app_id, midnight::DATE AS down_date, greatest(start_time, midnight) AS begins,
        least(recovered, midnight + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT app_id, start_time, start_time + to_milliseconds(duration_ms) AS recovered,
            unnest(range(start_time::DATE::TIMESTAMP, recovered, INTERVAL 1 DAY)) AS midnight
        FROM bronze_runs
        WHERE status = 'failed'
    )
), levels AS (
    SELECT app_id, down_date, sum(change) OVER in_time AS active,
        epoch_us(lead(instant) OVER in_time) - epoch_us(instant) AS micros
    FROM (SELECT app_id, down_date, unnest([begins, ends]) AS instant, unnest([1, -1]) AS change FROM pieces)
    WINDOW in_time AS (PARTITION BY app_id, down_date ORDER BY instant)
)
SELECT app_id, down_date, sum(micros)::BIGINT AS down_micros,
    100 * (86400000000 - down_micros) / 86400000000 AS availability_percentage
FROM levels
WHERE active > 0
GROUP BY 1, 2
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per application and day."""
    return overlaps.peak_concurrency(read_stored_runs(spark, data_dir))


PEAK_CONCURRENCY_SQL = """
SELECT app_id, instant::DATE AS test_date, count(*) AS total_tests, count(*) FILTER (active > 1) AS overlapped_starts,
    max(active)::BIGINT AS peak_active, first(instant ORDER BY active DESC, instant) AS peak_at
FROM (
    SELECT *, sum(change) OVER (PARTITION BY app_id ORDER BY instant) AS active
    FROM (
        SELECT app_id, unnest([start_time, start_time + to_milliseconds(duration_ms)]) AS instant,
            unnest([1, -1]) AS change
        FROM bronze_runs
    )
)
WHERE change = 1
GROUP BY 1, 2
"""
