"""Standard reports and dashboard feeds.

`gold` is either the stored table or the output of `gold_rows` for any runs. Facts are aggregated before dimension
joins to avoid skew from hot keys, and Spark broadcasts a dimension only if it is within the session's threshold.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.numbers import percent_half_up, ratio_half_up
from faultlake.functions.runs import is_failed, is_passed
from faultlake.functions.times import MILLIS_PER_MINUTE, is_in_days, recent_days
from faultlake.operators.ordering import with_row_number, top_n


def app_uptime_report(gold: DataFrame, applications: DataFrame) -> DataFrame:
    """Report each application's name, daily uptime and compliance, most recent date first."""
    enriched = gold.join(
        applications.select("app_id", "app_name"), "app_id", "left"
    ).select(
        "app_id",
        "app_name",
        "metric_date",
        "total_tests",
        "passed_tests",
        "failed_tests",
        "uptime_percentage",
        "rto_compliant",
    )
    return with_row_number(enriched, [F.desc("metric_date"), "app_id"], "list_position")


def rto_compliance_summary(gold: DataFrame, applications: DataFrame) -> DataFrame:
    """Summarize all-time compliance per application, highest first. Unknown ids share one row with a null name."""
    app_cols = ["app_name", "rto_requirement_minutes", "is_critical"]
    agg_exprs = {
        "total_tests_all_time": F.sum("total_tests"),
        "compliant_days": F.count_if("rto_compliant"),
        "non_compliant_days": F.count_if(~F.col("rto_compliant")),
        "days": F.count("*"),
    }
    return (
        gold.groupBy("app_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(applications.select("app_id", *app_cols), "app_id", "left")
        .groupBy(*app_cols)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .withColumn(
            "compliance_percentage",
            percent_half_up(F.col("compliant_days"), F.col("days")),
        )
        .drop("days")
        .orderBy(F.desc("compliance_percentage"), "app_name")
    )


def scenario_report(runs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Report run count, mean duration (including passed runs) and success rate per scenario, highest count first."""
    agg_exprs = {
        "test_count": F.count("*"),
        "passed_count": F.count_if(is_passed()),
        "failed_count": F.count_if(is_failed()),
        "total_ms": F.sum("duration_ms"),
    }
    test_count = F.col("test_count")
    total_ms = F.col("total_ms")
    return (
        runs.groupBy("scenario_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(
            scenarios.select("scenario_id", "scenario_name", "component_tested"),
            "scenario_id",
            "left",
        )
        .groupBy("scenario_name", "component_tested")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
        .select(
            "scenario_name",
            "component_tested",
            "test_count",
            ratio_half_up(total_ms, test_count)
            .cast("decimal(12,2)")
            .alias("avg_duration_ms"),
            ratio_half_up(total_ms, test_count * MILLIS_PER_MINUTE)
            .cast("decimal(10,2)")
            .alias("avg_duration_minutes"),
            "passed_count",
            "failed_count",
            percent_half_up(F.col("passed_count"), test_count).alias("success_rate"),
        )
        .orderBy(F.desc("test_count"), "scenario_name")
    )


def weekly_trend(gold: DataFrame, today: date) -> DataFrame:
    """Compute uptime across all runs for each recent day, newest first. This is not a mean of application uptimes."""
    return (
        gold.filter(is_in_days(F.col("metric_date"), recent_days(today)))
        .groupBy("metric_date")
        .agg(
            F.sum("total_tests").alias("total_tests_per_day"),
            F.sum("passed_tests").alias("total_passed_per_day"),
            F.sum("failed_tests").alias("total_failed_per_day"),
            percent_half_up(F.sum("passed_tests"), F.sum("total_tests")).alias(
                "overall_uptime_percentage"
            ),
        )
        .orderBy(F.desc("metric_date"))
    )


def uptime_series(gold: DataFrame) -> DataFrame:
    """Return daily uptime per application, newest first."""
    return gold.select("app_id", "metric_date", "uptime_percentage").orderBy(
        F.desc("metric_date"), "app_id"
    )


def recent_compliance(gold: DataFrame, today: date) -> DataFrame:
    """Return each application's compliance flag for each recent day."""
    recent = gold.filter(is_in_days(F.col("metric_date"), recent_days(today)))
    return recent.select("app_id", "metric_date", "rto_compliant")


def mttr_by_app(gold: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each application's daily MTTR. Days without failures count as 0."""
    avg_mttr = F.try_divide(
        F.sum("mttr_minutes").cast("double"), F.count("mttr_minutes")
    )
    return gold.groupBy("app_id").agg(avg_mttr.alias("avg_mttr"))


def recent_failures(
    runs: DataFrame, scenarios: DataFrame | None = None, count: int = 50
) -> DataFrame:
    """Return the latest failed runs. Pass `scenarios` for bronze input; silver already includes scenario names."""
    latest = top_n(
        runs.filter(is_failed()),
        [F.desc("start_time"), "test_id"],
        count,
        "list_position",
    )
    if scenarios is not None:
        latest = latest.join(
            scenarios.select("scenario_id", "scenario_name"), "scenario_id", "left"
        )
    return latest.select(
        "list_position",
        "test_id",
        "app_id",
        "scenario_name",
        "start_time",
        "duration_ms",
        "error_message",
    ).orderBy("list_position")


def latest_metrics(gold: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest gold rows as a sanity check of the last load."""
    return top_n(gold, [F.desc("metric_date"), "app_id"], count, "list_position")
