"""Reports on failures, their causes and recovery time objective (RTO) breaches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import (
    CRITICAL_FAILURE_MINUTES,
    duration_minutes,
    is_critical_failure,
    is_failed,
    rto_overrun_ms,
)
from faultlake.functions.text import message_pattern
from faultlake.functions.times import MILLIS_PER_MINUTE
from faultlake.operators.enrichment import (
    with_application,
    with_failure_details,
    with_scenario,
)
from faultlake.operators.joins import join_null_safe
from faultlake.operators.ordering import compute_running_aggregates, sum_before


def critical_failures(
    runs: DataFrame,
    applications: DataFrame,
    scenarios: DataFrame,
    threshold_minutes: float = CRITICAL_FAILURE_MINUTES,
) -> DataFrame:
    """Return failures longer than `threshold_minutes`, ranked by descending duration within each application."""
    ranked = compute_running_aggregates(
        runs.filter(is_critical_failure(threshold_minutes)),
        group=["app_id"],
        order=[F.desc("duration_ms"), "test_id"],
        keep=["test_id", "scenario_id", "start_time", "duration_ms"],
        worse_failures=sum_before(F.lit(1)),
    )
    enriched = with_application(
        with_scenario(ranked, scenarios, "scenario_name"),
        applications,
        "app_name",
        "owner_team",
    )
    return enriched.select(
        "test_id",
        "app_id",
        "app_name",
        "owner_team",
        "scenario_name",
        "start_time",
        duration_minutes().alias("duration_minutes"),
        (F.col("worse_failures") + 1).alias("rank_in_app"),
    )


def rto_breaches(runs: DataFrame, applications: DataFrame) -> DataFrame:
    """Summarize breaches of each application's own RTO, which the daily compliance flag ignores."""
    # RTOs are whole minutes, so failures whose durations round up to the same minute share the same breach status.
    minute_buckets = (
        runs.filter(is_failed())
        .groupBy("app_id", F.ceil(duration_minutes()).alias("minute"))
        .agg(
            F.count("*").alias("failures"),
            F.max("duration_ms").alias("duration_ms"),
            F.max("start_time").alias("last"),
        )
    )
    app_cols = ["app_id", "app_name", "rto_requirement_minutes"]
    is_breach = rto_overrun_ms() > 0
    failure_count = F.coalesce(F.sum("failures"), F.lit(0))
    breach_count = F.sum(F.when(is_breach, F.col("failures")).otherwise(0))
    return (
        applications.select(*app_cols)
        .join(minute_buckets, "app_id", "left")
        .groupBy(*app_cols)
        .agg(
            failure_count.alias("failed_tests"),
            breach_count.alias("breach_count"),
            F.try_divide(breach_count, failure_count).alias("breach_share"),
            F.max(F.when(is_breach, rto_overrun_ms())).alias("worst_overrun_ms"),
            F.max(F.when(is_breach, F.col("last"))).alias("last_breach"),
        )
    )


def failure_metadata(runs: DataFrame) -> DataFrame:
    """Extract each failure's reason and retry count as typed columns and as JSON with a consistent schema."""
    serialized = F.when(
        is_failed(),
        F.to_json(
            F.struct("failure_reason", "retry_count"), {"ignoreNullFields": "true"}
        ),
    )
    return with_failure_details(runs).select(
        "test_id", "failure_reason", "retry_count", serialized.alias("packed_json")
    )


def failure_reason_report(runs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Aggregate failures, retries and recovery time by component and case-insensitive failure reason."""
    agg_exprs = {
        "failure_count": F.count("*"),
        "total_ms": F.sum("duration_ms"),
        "retries": F.sum("retry_count"),
        "with_retries": F.count("retry_count"),
    }
    by_reason = (
        with_failure_details(runs.filter(is_failed()))
        .groupBy("scenario_id", F.lower("failure_reason").alias("failure_reason"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(
            scenarios.select("scenario_id", "component_tested"), "scenario_id", "left"
        )
        .groupBy("component_tested", "failure_reason")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    by_component = (
        runs.filter(is_failed())
        .groupBy("scenario_id")
        .count()
        .join(
            scenarios.select("scenario_id", "component_tested"), "scenario_id", "left"
        )
        .groupBy("component_tested")
        .agg(F.sum("count").alias("component_failures"))
    )
    failure_count = F.col("failure_count")
    return join_null_safe(by_reason, by_component, ["component_tested"]).select(
        "component_tested",
        "failure_reason",
        "failure_count",
        (failure_count / F.col("component_failures")).alias("component_share"),
        F.try_divide("retries", "with_retries").alias("avg_retries"),
        (F.col("total_ms") / failure_count / MILLIS_PER_MINUTE).alias("mttr_minutes"),
    )


def error_patterns(runs: DataFrame) -> DataFrame:
    """Count failures and affected applications per error message pattern, normalizing numbers, case and whitespace."""
    message = F.col("error_message")
    return (
        runs.filter(is_failed() & message.rlike(r"[^ \t\r\n]"))
        .withColumn("error_pattern", message_pattern(message))
        .groupBy("error_pattern")
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("app_id").alias("app_count"),
            F.count_distinct(message).alias("message_count"),
            F.min("start_time").alias("first_seen"),
            F.max("start_time").alias("last_seen"),
        )
    )


def frequent_errors(runs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return exact counts for error messages that account for at least `min_share` of failures with a message.

    The first pass finds heavy-hitter candidates with a fixed number of counters, allowing false positives but no false
    negatives. The second pass counts the candidates exactly. Neither pass shuffles the long tail of rare messages.
    """
    message = F.col("error_message")
    messages = runs.filter(is_failed() & message.isNotNull()).withColumn(
        "key", F.xxhash64(message)
    )
    candidates = messages.freqItems(["key"], support=min_share / 2).first()[0]
    counts = messages.groupBy(
        F.when(F.col("key").isin(candidates), message).alias("error_message")
    ).count()
    # The collected list has at most 2 / min_share + 1 entries: one per candidate and one for all other messages.
    summary = counts.agg(
        F.collect_list(
            F.struct("error_message", F.col("count").alias("estimated_count"))
        ).alias("candidates"),
        F.sum("count").alias("total_messages"),
    )
    return summary.select(F.inline("candidates"), "total_messages").filter(
        message.isNotNull()
        & (F.col("estimated_count") / F.col("total_messages") >= min_share)
    )
