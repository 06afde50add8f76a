"""The daily load from raw records to gold, plus historical import and backfill jobs.

No transaction spans the three layers, and no step relies on the counts reported by the previous one. Each compares
stored row counts to find the dates that are out of sync, so rerunning a load completes it wherever it was interrupted.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import load_date, start_date
from faultlake.functions.times import ALL_DAYS, Days, is_in_days
from faultlake.jobs.bronze import BronzeReport, load_records
from faultlake.jobs.gold import GoldReport, refresh_dates
from faultlake.jobs.silver import SilverReport, loaded_on, stage_runs
from faultlake.tables.lakehouse import Lakehouse, opened
from faultlake.tables.writes import insert_absent


@dataclass(frozen=True)
class LoadReport:
    """Per-layer load reports. A report is None if the job did not reach or does not write that layer."""

    bronze: BronzeReport | None = None
    silver: SilverReport | None = None
    gold: GoldReport | None = None


def run_daily_load(
    records_df: DataFrame,
    lake: Lakehouse | str,
    loaded_at: datetime,
    *,
    stop_after: Literal["bronze", "silver", "gold"] = "gold",
    refuse_unknown_ids: bool = False,
) -> LoadReport:
    """Load raw records into a lakehouse, given as a `Lakehouse` or a path.

    The load is idempotent, and gives the same runs and metrics whether records are loaded at once or in batches in
    arrival order. Late-arriving runs update the gold rows for their start date.
    """
    lake = opened(lake, records_df.sparkSession)
    bronze_report = load_records(
        lake, records_df, loaded_at, refuse_unknown_ids=refuse_unknown_ids
    )
    if stop_after == "bronze":
        return LoadReport(bronze_report)
    silver_report = catch_up_silver(
        lake, loaded_at, bronze_report.load_days, bronze_report.start_dates
    )
    if stop_after == "silver":
        return LoadReport(bronze_report, silver_report)
    return LoadReport(
        bronze_report,
        silver_report,
        catch_up_gold(lake, loaded_at, bronze_report.start_dates),
    )


def catch_up(lake: Lakehouse | str, loaded_at: datetime) -> LoadReport:
    """Complete all interrupted loads using only the stored tables."""
    lake = opened(lake)
    return LoadReport(
        silver=catch_up_silver(lake, loaded_at), gold=catch_up_gold(lake, loaded_at)
    )


def catch_up_silver(
    lake: Lakehouse,
    loaded_at: datetime,
    load_days: Days | None = None,
    start_dates: Days = ALL_DAYS,
) -> SilverReport:
    """Stage the load dates for which silver has fewer runs than bronze, checking only the given dates.

    If `load_days` is omitted, runs with a null load time are checked as an additional group.
    """
    bronze_df = lake.bronze.scan().filter(is_in_days(start_date(), start_dates))
    silver_df = lake.silver.scan().filter(is_in_days(F.col("test_date"), start_dates))
    if load_days is not None:
        bronze_df = loaded_on(bronze_df, load_days)
        silver_df = silver_df.filter(is_in_days(F.col("load_date"), load_days))
    bronze_df = bronze_df.withColumn("load_date", load_date())
    stale_days = _find_mismatched_days(
        _select_run_counts(bronze_df, "load_date"),
        _select_run_counts(silver_df, "load_date"),
    )
    if not stale_days:
        return SilverReport()
    runs_df = (
        bronze_df.filter(_is_loaded_on(stale_days))
        if None in stale_days
        else loaded_on(bronze_df, stale_days)
    )
    # In a normal daily load, silver has no rows for the load date yet, so the lookup of existing IDs can be skipped.
    staged_df = silver_df.filter(
        _is_loaded_on([day for day, staged_count in stale_days.items() if staged_count])
    )
    return stage_runs(lake.silver, runs_df, *lake.dimensions(), loaded_at, staged_df)


def _is_loaded_on(days: Collection[date | None]) -> Column:
    matches_date = is_in_days(F.col("load_date"), [day for day in days if day])
    return matches_date | F.col("load_date").isNull() if None in days else matches_date


def catch_up_gold(
    lake: Lakehouse, loaded_at: datetime, start_dates: Days = ALL_DAYS
) -> GoldReport:
    """Refresh the dates for which gold counts fewer runs than silver, checking only the given dates."""
    silver_df = lake.silver.scan().filter(is_in_days(F.col("test_date"), start_dates))
    gold_df = lake.gold.scan().filter(is_in_days(F.col("metric_date"), start_dates))
    stale_days = _find_mismatched_days(
        _select_run_counts(silver_df, "test_date"),
        _select_run_counts(gold_df, "metric_date", F.col("total_tests")),
    )
    return (
        refresh_dates(lake.gold, lake.silver.scan(), stale_days, loaded_at)
        if stale_days
        else GoldReport()
    )


def _select_run_counts(
    df: DataFrame, date_col: str, runs_per_row: Column | int = 1
) -> DataFrame:
    return df.select(F.col(date_col).alias("day"), F.lit(runs_per_row).alias("runs"))


def _find_mismatched_days(
    source_df: DataFrame, target_df: DataFrame
) -> dict[date, int]:
    """Return the target's run count for each date where it differs from the source's.

    Runs are only ever added to a layer, so comparing counts is sufficient.
    """
    combined_df = source_df.withColumn("arrived", F.lit(0)).union(
        target_df.select("day", F.lit(0), "runs")
    )
    daily_counts = (
        combined_df.groupBy("day").agg(F.sum("runs"), F.sum("arrived")).collect()
    )
    return {
        day: target_count
        for day, source_count, target_count in daily_counts
        if target_count != source_count
    }


def import_history(
    lake: Lakehouse,
    runs_df: DataFrame,
    loaded_at: datetime,
    *,
    refuse_unknown_ids: bool = False,
) -> LoadReport:
    """Import runs from another system into all three layers, preserving their original load times.

    Existing runs are skipped. Any bronze constraint violation fails the whole import.
    """
    insert_absent(
        lake.bronze,
        runs_df,
        loaded_at=loaded_at,
        allow_unknown_ids=not refuse_unknown_ids,
    )
    return backfill(lake, ALL_DAYS, loaded_at)


def backfill(lake: Lakehouse, start_dates: Days, loaded_at: datetime) -> LoadReport:
    """Stage missing runs and recompute the gold rows for `start_dates`, leaving other dates unchanged."""
    runs_df = lake.bronze.scan().filter(is_in_days(start_date(), start_dates))
    silver_report = stage_runs(lake.silver, runs_df, *lake.dimensions(), loaded_at)
    return LoadReport(
        silver=silver_report,
        gold=refresh_dates(lake.gold, lake.silver.scan(), start_dates, loaded_at),
    )
