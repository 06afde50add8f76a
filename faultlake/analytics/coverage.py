"""Test coverage by team, component and time, and coverage gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.runs import (
    APP_SCENARIO_KEYS,
    is_critical_failure,
    is_failed,
    is_passed,
    start_date,
)
from faultlake.functions.times import MILLIS_PER_MINUTE, Days, is_in_days, recent_days
from faultlake.operators.joins import fits_broadcast, lookup_join
from faultlake.tables.spec import TableSpec, build_unconstrained_fields

HOURS_PER_WEEK = 7 * 24

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
_SKETCH_PRECISION = 14

COVERAGE_SKETCHES = TableSpec(
    name="coverage_sketches",
    fields=build_unconstrained_fields(
        {
            "test_date": "date",
            "day_tests": "bigint",
            "apps": "binary",
            "pairs": "binary",
        }
    ),
    key=("test_date",),
    comment="Sketches of the applications and pairs tested on each day",
)


def team_rollup(
    runs: DataFrame, applications: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Roll up uptime and recovery time by owner team and component, with team subtotals and a grand total."""
    pair_totals = runs.groupBy(*APP_SCENARIO_KEYS).agg(
        F.count("*").alias("total"),
        F.count_if(is_failed()).alias("failed"),
        F.count_if(is_critical_failure()).alias("critical"),
        F.sum(F.when(is_failed(), F.col("duration_ms"))).alias("recovery_ms"),
    )
    components = scenarios.select("scenario_id", "component_tested")
    total, failed = F.sum("total"), F.sum("failed")
    rollup_level = (
        F.when(F.grouping("owner_team") == 1, "all")
        .when(F.grouping("component_tested") == 1, "team")
        .otherwise("team_component")
    )
    measures = {
        "app_count": F.count_distinct("app_id"),
        "total_tests": total,
        "failed_tests": failed,
        "critical_failures": F.sum("critical"),
        "uptime_percentage": 100 * (total - failed) / total,
        "mttr_minutes": F.coalesce(
            F.try_divide(F.sum("recovery_ms"), failed) / MILLIS_PER_MINUTE, F.lit(0.0)
        ),
    }
    return (
        lookup_join(pair_totals, components, ["scenario_id"], spread_by="app_id")
        .join(applications.select("app_id", "owner_team"), "app_id", "left")
        .rollup("owner_team", "component_tested")
        .agg(
            rollup_level.alias("rollup_level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rollup_level", "owner_team", "component_tested", *measures)
    )


def coverage_gaps(
    runs: DataFrame, applications: DataFrame, scenarios: DataFrame, today: date
) -> DataFrame:
    """Return application-scenario pairs that have not passed recently or have never been tested."""
    tested_pairs = runs.groupBy(*APP_SCENARIO_KEYS).agg(
        F.count("*").alias("run_count"),
        F.max("start_time").alias("last_run"),
        F.max(F.when(is_passed(), F.col("start_time"))).alias("last_pass"),
    )
    last_pass = F.col("last_pass")
    kind = (
        F.when(F.col("last_run").isNull(), "never_run")
        .when(last_pass.isNull(), "never_passed")
        .otherwise("lapsed")
    )
    return (
        _build_expected_pairs(applications, scenarios)
        .join(tested_pairs, list(APP_SCENARIO_KEYS), "left")
        .filter(~is_in_days(last_pass.cast("date"), recent_days(today)))
        .select(
            *APP_SCENARIO_KEYS,
            "is_critical",
            F.coalesce("run_count", F.lit(0)).alias("run_count"),
            "last_run",
            "last_pass",
            kind.alias("gap_kind"),
        )
    )


def _build_expected_pairs(applications: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Build all application-scenario pairs, since every application is expected to pass every scenario.

    The cross join is intentional. The scenario ids are broadcast if they are small enough, as they usually are.
    """
    scenario_ids = scenarios.select("scenario_id")
    join_side = (
        F.broadcast(scenario_ids) if fits_broadcast(scenario_ids) else scenario_ids
    )
    return applications.select("app_id", "is_critical").crossJoin(join_side)


def hourly_profile(runs: DataFrame) -> DataFrame:
    """Count runs and failures for each of the 168 hours of the week, including hours with no runs."""
    count_exprs = {
        "total_tests": F.count("*"),
        "failed_tests": F.count_if(is_failed()),
        "critical_failures": F.count_if(is_critical_failure()),
    }
    hourly_counts = runs.groupBy(
        (F.weekday("start_time") * 24 + F.hour("start_time")).alias("hour")
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    hour_of_week = F.col("hour")
    return (
        runs.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour")
        .join(hourly_counts, "hour", "left")
        .select(
            (F.floor(hour_of_week / 24) + 1).cast("int").alias("iso_weekday"),
            (hour_of_week % 24).cast("int").alias("test_hour"),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs),
            (F.col("failed_tests") / F.col("total_tests")).alias("failure_rate"),
        )
    )


def daily_coverage_sketches(runs: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of the tested applications and pairs, mergeable across any set of days."""
    return runs.groupBy(start_date().alias("test_date")).agg(
        F.count("*").alias("day_tests"),
        F.hll_sketch_agg("app_id", _SKETCH_PRECISION).alias("apps"),
        F.hll_sketch_agg(F.xxhash64(*APP_SCENARIO_KEYS), _SKETCH_PRECISION).alias(
            "pairs"
        ),
    )


def estimate_coverage(sketches: DataFrame, days: Days) -> DataFrame:
    """Estimate the number of distinct applications and application-scenario pairs tested during `days`."""
    selected = sketches.filter(is_in_days(F.col("test_date"), days))
    return selected.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("apps", "pairs")
        )
    )


def trailing_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 7-day and cumulative coverage for each day with runs."""
    # Unpartitioned windows are safe here: there is one row per calendar day, regardless of run volume.
    date_window = Window.orderBy(F.unix_date("test_date"))
    trailing_7d = date_window.rangeBetween(-6, 0)
    cumulative = date_window.rangeBetween(Window.unboundedPreceding, 0)
    estimates = {
        "apps_7d": ("apps", trailing_7d),
        "pairs_7d": ("pairs", trailing_7d),
        "pairs_to_date": ("pairs", cumulative),
    }
    return sketches.select(
        "test_date",
        "day_tests",
        *(
            F.hll_sketch_estimate(F.hll_union_agg(sketch_col).over(window)).alias(name)
            for name, (sketch_col, window) in estimates.items()
        ),
    )
