"""Monitoring jobs over a stream of stored runs: daily uptime, sliding-window failure rates and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultlake.functions.runs import (
    APP_SCENARIO_KEYS,
    is_critical_failure,
    is_failed,
    rto_overrun_ms,
    start_date,
)
from faultlake.operators.enrichment import with_application, with_scenario
from faultlake.operators.joins import lookup_join
from faultlake.operators.metrics import outcome_counts, with_uptime
from faultlake.streaming.runner import foreach_batch
from faultlake.tables.catalog import Namespace
from faultlake.tables.spec import (
    TableSpec,
    partition_by_day,
    build_unconstrained_fields,
)
from faultlake.tables.writes import insert_absent, upsert

LIVE_UPTIME = TableSpec(
    name="live_uptime",
    fields=build_unconstrained_fields(
        {
            "app_id": "bigint",
            "metric_date": "date",
            "total_tests": "bigint",
            "passed_tests": "bigint",
            "failed_tests": "bigint",
            "critical_failures": "bigint",
            "uptime_percentage": "decimal(5,2)",
            "rto_compliant": "boolean",
        }
    ),
    key=("app_id", "metric_date"),
    partitioning=partition_by_day("metric_date"),
    comment="Each application's uptime per day, as of the last micro-batch",
)

FAILURE_RATES = TableSpec(
    name="failure_rates",
    fields=build_unconstrained_fields(
        {
            "component_tested": "string",
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
            "total_tests": "bigint",
            "failed_tests": "bigint",
            "failure_rate": "double",
        }
    ),
    key=("component_tested", "window_start"),
    partitioning=partition_by_day("window_start", "window_date"),
    null_keys_match=True,
    comment="Each component's failure rate over a sliding window",
)

RTO_ALERTS = TableSpec(
    name="rto_alerts",
    fields=build_unconstrained_fields(
        {
            "test_id": "string",
            "app_id": "bigint",
            "app_name": "string",
            "owner_team": "string",
            "scenario_name": "string",
            "start_time": "timestamp_ntz",
            "rto_requirement_minutes": "int",
            "overrun_ms": "bigint",
        }
    ),
    key=("start_time", "test_id"),
    partitioning=partition_by_day("start_time", "test_date"),
    comment="Failures of critical applications that outlasted the recovery time objective",
)


def publish_daily_uptime(runs: DataFrame, store: Namespace) -> DataStreamWriter:
    """Aggregate uptime metrics per application and day, and upsert the rows updated by each micro-batch."""
    daily_counts = runs.groupBy("app_id", start_date().alias("metric_date")).agg(
        *outcome_counts(), F.count_if(is_critical_failure()).alias("critical_failures")
    )
    table = store.table(LIVE_UPTIME)
    return foreach_batch(
        with_uptime(daily_counts), lambda updates: upsert(table, updates)
    )


def publish_failure_rates(
    runs: DataFrame,
    store: Namespace,
    scenarios: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Publish failure rates per component and sliding window. Unknown scenarios are grouped under a null component."""
    failure_rates = (
        lookup_join(
            runs,
            scenarios.select("scenario_id", "component_tested"),
            ["scenario_id"],
            spread_by="start_time",
        )
        .groupBy("component_tested", F.window("start_time", length, slide))
        .agg(
            F.count("*").alias("total_tests"),
            F.count_if(is_failed()).alias("failed_tests"),
        )
        .select(
            "component_tested",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "total_tests",
            "failed_tests",
            (F.col("failed_tests") / F.col("total_tests")).alias("failure_rate"),
        )
    )
    table = store.table(FAILURE_RATES)
    return foreach_batch(failure_rates, lambda updates: upsert(table, updates))


def raise_rto_alerts(
    runs: DataFrame, store: Namespace, applications: DataFrame, scenarios: DataFrame
) -> DataStreamWriter:
    """Append one alert for each failed run that exceeds a critical application's recovery time objective (RTO)."""
    critical_apps = applications.filter("is_critical")
    table = store.table(RTO_ALERTS)

    def process_batch(failures: DataFrame) -> None:
        enriched_failures = with_application(
            failures, critical_apps, "app_name", "owner_team", "rto_requirement_minutes"
        )
        overruns = enriched_failures.withColumn("overrun_ms", rto_overrun_ms()).filter(
            F.col("overrun_ms") > 0
        )
        insert_absent(
            table,
            with_scenario(overruns, scenarios, "scenario_name").select(
                *RTO_ALERTS.columns
            ),
        )

    return foreach_batch(
        runs.filter(is_failed()).select(
            "test_id", *APP_SCENARIO_KEYS, "start_time", "duration_ms"
        ),
        process_batch,
    )
