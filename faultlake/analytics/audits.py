"""Data quality audits for records that loads accept, discard or receive late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.json_values import json_type, object_entries
from faultlake.functions.logic import all_true_names
from faultlake.functions.runs import (
    APP_SCENARIO_KEYS,
    expected_end_time,
    is_compliant,
    is_on_time,
    is_passed,
    load_date,
    load_lag_days,
    start_date,
    uptime_percentage,
)
from faultlake.functions.times import micros_between
from faultlake.operators.cleaning import typed_runs
from faultlake.operators.joins import lookup_join
from faultlake.operators.validation import valid_records
from faultlake.schemas import SOURCE_FIELDS
from faultlake.scratch import materialize

_COMPARED_FIELDS = [name for name in SOURCE_FIELDS if name != "test_id"]


def audit_unmapped_ids(
    runs: DataFrame, applications: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Count runs per load date whose application or scenario is missing from its dimension table."""
    run_counts = (
        runs.filter(load_date().isNotNull())
        .groupBy(load_date().alias("load_date"), *APP_SCENARIO_KEYS)
        .count()
    )
    known_scenarios = scenarios.select(
        "scenario_id", F.lit(True).alias("scenario_known")
    )
    known_apps = applications.select("app_id", F.lit(True).alias("app_known"))
    count = F.col("count")
    return (
        lookup_join(run_counts, known_scenarios, ["scenario_id"], spread_by="app_id")
        .join(known_apps, "app_id", "left")
        .groupBy("load_date")
        .agg(
            F.sum(count).alias("rows_staged"),
            F.sum(F.when(F.col("app_known"), 0).otherwise(count)).alias(
                "unmapped_apps"
            ),
            F.sum(F.when(F.col("scenario_known"), 0).otherwise(count)).alias(
                "unmapped_scenarios"
            ),
        )
        .withColumn(
            "has_warning", F.col("unmapped_apps") + F.col("unmapped_scenarios") > 0
        )
    )


def audit_end_times(runs: DataFrame) -> DataFrame:
    """Return runs whose end time differs from start time plus duration. Load validation does not check this."""
    end_time = F.col("end_time")
    return runs.filter(end_time != expected_end_time()).select(
        "test_id",
        "app_id",
        "end_time",
        expected_end_time().alias("expected_end"),
        micros_between(expected_end_time(), end_time).alias("drift_micros"),
        (end_time < F.col("start_time")).alias("ends_before_start"),
    )


def audit_json_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the fields and JSON types in the landing files and when they appear. Redelivered lines count once."""

    def to_field_type(entry: Column) -> Column:
        return F.struct(
            entry["name"].alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        )

    fields = F.transform(object_entries(F.col("line_text")), to_field_type).alias(
        "fields"
    )
    # Use `inline_outer` so Spark does not parse each line a second time to filter out empty arrays.
    return (
        lines.select("line_id", "landing_date", fields)
        .distinct()
        .select("landing_date", F.inline_outer("fields"))
        .filter(F.col("field_name").isNotNull())
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("landing_date").alias("first_date"),
            F.max("landing_date").alias("last_date"),
        )
        .withColumn("is_declared", F.col("field_name").isin(*SOURCE_FIELDS))
    )


def audit_duplicate_conflicts(records: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return valid records dropped by deduplication, with the fields that differ from the retained version."""
    incoming = typed_runs(valid_records(records)).select("arrival_seq", *SOURCE_FIELDS)
    # Most ids are new and unique, so find the few duplicates by id first and compare fields only for those.
    duplicates = materialize(_find_duplicate_ids(incoming, stored_runs))
    duplicate_ids = duplicates.select("test_id")
    versions = materialize(
        lookup_join(
            incoming, duplicate_ids, ["test_id"], "left_semi", spread_by="arrival_seq"
        )
    )

    differences = {
        name: ~F.col(name).eqNullSafe(F.col(f"winner_{name}"))
        for name in _COMPARED_FIELDS
    }
    return (
        lookup_join(
            versions,
            _get_retained_versions(duplicates, versions),
            ["test_id"],
            "inner",
            spread_by="arrival_seq",
        )
        .filter(~F.col("arrival_seq").eqNullSafe(F.col("winner_seq")))
        .select(
            "arrival_seq",
            "test_id",
            F.when(F.col("winner_seq").isNull(), "stored")
            .otherwise("incoming")
            .alias("winner_source"),
            all_true_names(differences).alias("differing_fields"),
        )
    )


def _find_duplicate_ids(incoming: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Return incoming ids that repeat or are already stored, with their first arrival and any `stored` version."""
    widened_runs = stored_runs.withColumn(
        "duration_ms", F.col("duration_ms").cast("bigint")
    )
    return (
        incoming.groupBy("test_id")
        .agg(F.min("arrival_seq").alias("first_seq"), F.count("*").alias("arrivals"))
        .join(
            widened_runs.select("test_id", F.struct(*_COMPARED_FIELDS).alias("stored")),
            "test_id",
            "left",
        )
        .filter((F.col("arrivals") > 1) | F.col("stored").isNotNull())
    )


def _get_retained_versions(duplicates: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the retained version of each duplicate id. `winner_seq` is null if the stored version is retained."""
    first_arrivals = versions.select(
        F.col("arrival_seq").alias("first_seq"),
        F.struct(*_COMPARED_FIELDS).alias("first"),
    )
    retained = F.coalesce("stored", "first")
    return duplicates.join(first_arrivals, "first_seq").select(
        "test_id",
        F.when(F.col("stored").isNull(), F.col("first_seq")).alias("winner_seq"),
        *(retained[name].alias(f"winner_{name}") for name in _COMPARED_FIELDS),
    )


def audit_late_arrivals(runs: DataFrame) -> DataFrame:
    """Report late-arriving runs per load date and the number of past application-days they affect."""
    lag, count = F.col("lag"), F.col("count")
    # For a given load date, the lag determines the start date, so each late group is one affected application-day.
    lag_groups = runs.filter(load_date().isNotNull()).groupBy(
        load_date().alias("load_date"),
        load_lag_days().alias("lag"),
        F.when(load_lag_days() > 1, F.col("app_id")).alias("late_app"),
    )
    return (
        lag_groups.count()
        .groupBy("load_date")
        .agg(
            F.sum(count).alias("run_count"),
            F.sum(F.when(lag > 1, count).otherwise(0)).alias("late_runs"),
            F.sum(F.when(lag < 0, count).otherwise(0)).alias("future_runs"),
            F.max(lag).alias("max_lag_days"),
            F.count("late_app").alias("reopened_app_days"),
        )
    )


def audit_stale_gold(runs: DataFrame) -> DataFrame:
    """Return application-days that would be stale or missing if gold were refreshed only once, the following night."""
    daily_counts = runs.groupBy("app_id", start_date().alias("metric_date")).agg(
        F.count_if(is_on_time()).alias("seen_tests"),
        F.count_if(is_on_time() & is_passed()).alias("seen_passed"),
        F.count("*").alias("total_tests"),
        F.count_if(is_passed()).alias("passed_tests"),
    )
    seen = F.col("seen_tests")
    total = F.col("total_tests")
    seen_compliant = is_compliant(uptime_percentage(F.col("seen_passed"), seen))
    compliant = is_compliant(uptime_percentage(F.col("passed_tests"), total))
    finding = (
        F.when(seen == 0, "missing_row")
        .when(seen_compliant != compliant, "verdict_changes")
        .otherwise("counts_change")
    )
    return daily_counts.filter(seen < total).withColumns(
        {
            "seen_compliant": seen_compliant,
            "rto_compliant": compliant,
            "finding": finding,
        }
    )
