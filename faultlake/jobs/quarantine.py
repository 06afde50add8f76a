"""Quarantine storage and reporting for records rejected during a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.operators.validation import UNSTORABLE_REASONS
from faultlake.schemas import ARRIVAL_FIELDS, SOURCE_FIELDS
from faultlake.tables.catalog import Table
from faultlake.tables.lakehouse import Lakehouse
from faultlake.tables.writes import insert_absent


def quarantine(table: Table, rejected_df: DataFrame) -> int:
    """Idempotently insert rejected records with their `reject_reason`, and return the number of new rows.

    No single field of a rejected record is a reliable key. The key is a hash of the full payload plus the record's file
    `origin`, or its arrival fields if there is no `origin` column.
    """
    lineage_cols = ["origin"] if "origin" in rejected_df.columns else ARRIVAL_FIELDS
    key_cols = [
        name
        for name in (*lineage_cols, *SOURCE_FIELDS, "line_text")
        if name in rejected_df.columns
    ]
    record_key = F.sha2(
        F.to_json(F.array(*(F.col(name).cast("string") for name in key_cols))), 256
    )
    return insert_absent(
        table, rejected_df.distinct().withColumn("record_key", record_key)
    )


def quarantine_report(lake: Lakehouse) -> DataFrame:
    """Count quarantined, resolved and unresolved records by received date and reject reason.

    A record is resolved once its ID exists in bronze. Valid records that cannot be stored (`UNSTORABLE_REASONS`) are
    reported as `bad_type`.
    """
    reason = F.col("reject_reason")
    counts_by_id_df = (
        lake.quarantine.read()
        .groupBy(
            F.col("received_at").cast("date").alias("received_date"),
            F.when(reason.isin(*UNSTORABLE_REASONS), "bad_type")
            .otherwise(reason)
            .alias("reject_reason"),
            F.lower("test_id").alias("test_id"),
        )
        .agg(F.count("*").alias("records"), F.min("received_at").alias("oldest"))
    )
    loaded_df = lake.bronze.matching(counts_by_id_df.select("test_id")).select(
        "test_id", F.lit(True).alias("is_loaded")
    )
    is_unresolved = F.col("is_loaded").isNull()
    return (
        counts_by_id_df.join(loaded_df, "test_id", "left")
        .groupBy("received_date", "reject_reason")
        .agg(
            F.sum("records").alias("quarantined_rows"),
            F.sum(F.when(is_unresolved, 0).otherwise(F.col("records"))).alias(
                "resolved_rows"
            ),
            F.sum(F.when(is_unresolved, F.col("records")).otherwise(0)).alias(
                "open_rows"
            ),
            F.min(F.when(is_unresolved, F.col("oldest"))).alias("oldest_open"),
        )
    )
