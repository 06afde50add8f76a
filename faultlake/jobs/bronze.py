"""Bronze ingestion, with either per-record validation or atomic batches."""

import logging
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.logic import any_of
from faultlake.functions.runs import load_date, start_date
from faultlake.functions.times import as_timestamp_ntz
from faultlake.jobs.quarantine import quarantine
from faultlake.operators.cleaning import first_arrivals, typed_runs
from faultlake.operators.dedup import keep_first
from faultlake.operators.enrichment import with_names
from faultlake.operators.joins import lookup_join
from faultlake.operators.quality import QualityReport, quality_counters
from faultlake.operators.validation import (
    unstorable_reason,
    valid_records,
    with_reject_reason,
)
from faultlake.schemas import RECORD_FIELDS, SOURCE_FIELDS
from faultlake.scratch import cached, materialize
from faultlake.tables import writes
from faultlake.tables.catalog import Table
from faultlake.tables.definitions import QUARANTINE
from faultlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeReport:
    """Results of a bronze load.

    Each record is counted as invalid, duplicate (of another input record or a stored run) or inserted. `load_days` and
    `start_dates` locate the input's runs in bronze, including those written by earlier loads.
    """

    quality: QualityReport
    invalid_rows: int
    duplicate_rows: int
    inserted_rows: int
    load_days: frozenset[date] = field(repr=False)
    start_dates: frozenset[date] = field(repr=False)


def load_records(
    lake: Lakehouse,
    records_df: DataFrame,
    loaded_at: datetime | Column,
    *,
    refuse_unknown_ids: bool = False
) -> BronzeReport:
    """Quarantine invalid records, deduplicate the rest by earliest arrival and append new runs to bronze.

    Runs with unknown applications or scenarios are loaded by default. With `refuse_unknown_ids`, they fail the whole
    load before bronze is written. The input is read and validated once.
    """
    validated_df = with_reject_reason(records_df)
    is_rejected = F.col("reject_reason").isNotNull()
    with cached(
        validated_df.select(
            *(name for name in QUARANTINE.columns if name in validated_df.columns)
        )
    ) as validated_df:
        *quality_counts, invalid_count = validated_df.agg(
            *quality_counters(), F.count_if(is_rejected)
        ).first()
        if invalid_count:
            quarantine(lake.quarantine, validated_df.filter(is_rejected))
        valid_df = validated_df.filter(~is_rejected).select(*RECORD_FIELDS)

        with cached(_find_existing_ids(lake.bronze, valid_df)) as existing_df:
            existing_dates = existing_df.agg(
                *(expr.alias(name) for name, expr in _build_date_aggregations().items())
            ).first()
            deduped_df = first_arrivals(typed_runs(valid_df))
            new_df = deduped_df.join(existing_df, "test_id", "left_anti").withColumn(
                "created_at", as_timestamp_ntz(loaded_at)
            )
            if refuse_unknown_ids:
                writes.refuse_unknown_ids(lake.bronze, new_df)
            write_metrics = lake.bronze.append_and_measure(
                new_df, runs=F.count("*"), **_build_date_aggregations()
            )

    quality = QualityReport(*quality_counts)
    report = BronzeReport(
        quality=quality,
        invalid_rows=invalid_count,
        duplicate_rows=quality.row_count - invalid_count - write_metrics["runs"],
        inserted_rows=write_metrics["runs"],
        load_days=frozenset(
            map(date.fromisoformat, existing_dates["loaded"] + write_metrics["loaded"])
        ),
        start_dates=frozenset(
            map(
                date.fromisoformat, existing_dates["started"] + write_metrics["started"]
            )
        ),
    )
    log.log(
        logging.INFO if quality.verdict == "passed" else logging.WARNING, "%s", report
    )
    return report


def _find_existing_ids(bronze: Table, records_df: DataFrame) -> DataFrame:
    """Find the input IDs already in bronze. An ID can be redelivered with any timestamp, so all dates are searched."""
    ids_df = records_df.select(F.lower("test_id").alias("test_id"))
    return bronze.matching(ids_df).select("test_id", "created_at", "start_time")


def _build_date_aggregations() -> dict[str, Column]:
    date_cols = {"loaded": load_date(), "started": start_date()}
    return {
        name: F.collect_set(date_col.cast("string"))
        for name, date_col in date_cols.items()
    }


def append_atomic_batches(
    bronze: Table,
    records_df: DataFrame,
    applications_df: DataFrame,
    scenarios_df: DataFrame,
) -> DataFrame:
    """Append or reject each batch as a whole, and return one outcome row per batch.

    Each batch is cleaned independently. It is rejected if a remaining run has a value bronze cannot store, an unknown
    application or scenario, or an ID already in bronze or any earlier batch. All batches are validated in one pass.
    """
    cleaned_df = keep_first(
        typed_runs(valid_records(records_df)), ["batch_id", "test_id"], "arrival_seq"
    )
    candidates_df = with_names(cleaned_df, applications_df, scenarios_df).select(
        "batch_id",
        *SOURCE_FIELDS,
        F.col("received_at").alias("created_at"),
        unstorable_reason().isNotNull().alias("is_mistyped"),
        any_of(F.col(name).isNull() for name in ("app_name", "scenario_name")).alias(
            "is_orphan"
        ),
    )
    with cached(candidates_df):
        first_batch_df = candidates_df.groupBy("test_id").agg(
            F.min("batch_id").alias("batch_id")
        )
        new_ids_df = first_batch_df.join(
            _find_existing_ids(bronze, records_df), "test_id", "left_anti"
        )
        outcomes_df = materialize(
            _compute_batch_outcomes(records_df, candidates_df, new_ids_df)
        )
        accepted_df = outcomes_df.filter(F.col("outcome") == "appended").select(
            "batch_id"
        )
        inserted_count = bronze.append(
            lookup_join(
                candidates_df,
                accepted_df,
                ["batch_id"],
                "left_semi",
                spread_by="test_id",
            )
        )
    log.info("Appended %d runs of accepted uploads to bronze", inserted_count)
    return outcomes_df


def _compute_batch_outcomes(
    records_df: DataFrame, candidates_df: DataFrame, new_ids_df: DataFrame
) -> DataFrame:
    flags_df = (
        candidates_df.select(
            "batch_id", "is_mistyped", "is_orphan", F.lit(True).alias("is_kept")
        )
        .unionByName(
            new_ids_df.select("batch_id", F.lit(True).alias("is_new")),
            allowMissingColumns=True,
        )
        .unionByName(records_df.select("batch_id"), allowMissingColumns=True)
    )
    counts_df = flags_df.groupBy("batch_id").agg(
        F.count_if("is_kept").alias("kept_rows"),
        F.count_if("is_mistyped").alias("type_errors"),
        F.count_if("is_orphan").alias("orphans"),
        (F.count_if("is_kept") - F.count_if("is_new")).alias("conflicts"),
    )
    is_rejected = F.col("type_errors") + F.col("orphans") + F.col("conflicts") > 0
    return counts_df.withColumns(
        {
            "outcome": F.when(F.col("kept_rows") == 0, "empty")
            .when(is_rejected, "refused")
            .otherwise("appended"),
            "rows_inserted": F.when(is_rejected, 0).otherwise(F.col("kept_rows")),
        }
    )
