"""Registry that maps each report name to a function that builds the report from lakehouse tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from faultlake.analytics import (
    audits,
    coverage,
    durations,
    failures,
    incidents,
    overlaps,
    reports,
    sequences,
    trends,
)
from faultlake.jobs import maintenance, quarantine
from faultlake.operators.metrics import fleet_summary
from faultlake.tables.lakehouse import Lakehouse

Report = Callable[[Lakehouse, date], DataFrame]

STANDARD_REPORTS: dict[str, Report] = {
    "app-uptime": lambda lake, _: reports.app_uptime_report(
        lake.gold.read(), lake.applications.read()
    ),
    "rto-compliance": lambda lake, _: reports.rto_compliance_summary(
        lake.gold.read(), lake.applications.read()
    ),
    "scenarios": lambda lake, _: reports.scenario_report(
        lake.bronze.read(), lake.scenarios.read()
    ),
    "weekly-trend": lambda lake, today: reports.weekly_trend(lake.gold.read(), today),
    "uptime-series": lambda lake, _: reports.uptime_series(lake.gold.read()),
    "recent-compliance": lambda lake, today: reports.recent_compliance(
        lake.gold.read(), today
    ),
    "mttr": lambda lake, _: reports.mttr_by_app(lake.gold.read()),
    "recent-failures": lambda lake, _: reports.recent_failures(lake.silver.read()),
    "latest-metrics": lambda lake, _: reports.latest_metrics(lake.gold.read()),
    "fleet": lambda lake, _: fleet_summary(lake.gold.read()),
}

ANALYSES: dict[str, Report] = {
    "rolling-uptime": lambda lake, _: trends.rolling_uptime(lake.gold.read()),
    "streaks": lambda lake, _: trends.noncompliance_streaks(lake.gold.read()),
    "regressions": lambda lake, _: trends.weekly_regressions(lake.gold.read()),
    "teams": lambda lake, _: coverage.team_rollup(
        lake.bronze.read(), *lake.dimensions()
    ),
    "coverage-gaps": lambda lake, today: coverage.coverage_gaps(
        lake.bronze.read(), *lake.dimensions(), today
    ),
    "hours": lambda lake, _: coverage.hourly_profile(lake.bronze.read()),
    "critical-failures": lambda lake, _: failures.critical_failures(
        lake.bronze.read(), *lake.dimensions()
    ),
    "rto-breaches": lambda lake, _: failures.rto_breaches(
        lake.bronze.read(), lake.applications.read()
    ),
    "reasons": lambda lake, _: failures.failure_reason_report(
        lake.bronze.read(), lake.scenarios.read()
    ),
    "error-patterns": lambda lake, _: failures.error_patterns(lake.bronze.read()),
    "incidents": lambda lake, _: incidents.failure_incidents(lake.bronze.read()),
    "recovery-percentiles": lambda lake, _: durations.recovery_percentiles(
        lake.bronze.read()
    ),
    "episodes": lambda lake, _: sequences.recovery_episodes(lake.bronze.read()),
    "flaky-tests": lambda lake, _: sequences.flaky_tests(lake.bronze.read()),
    "time-between-failures": lambda lake, _: sequences.time_between_failures(
        lake.bronze.read()
    ),
    "downtime": lambda lake, _: overlaps.clock_downtime(lake.bronze.read()),
    "concurrency": lambda lake, _: overlaps.peak_concurrency(lake.bronze.read()),
}

HEALTH_CHECKS: dict[str, Report] = {
    "tables": lambda lake, _: maintenance.describe_tables(lake),
    "layer-balance": lambda lake, _: maintenance.reconcile_layer_counts(lake),
    "unmapped": lambda lake, _: audits.audit_unmapped_ids(
        lake.bronze.read(), *lake.dimensions()
    ),
    "quarantine": lambda lake, _: quarantine.quarantine_report(lake),
    "late-arrivals": lambda lake, _: audits.audit_late_arrivals(lake.bronze.read()),
}

REPORTS = {**STANDARD_REPORTS, **ANALYSES, **HEALTH_CHECKS}
