"""Read run records from Parquet files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.functions.times import as_timestamp_ntz
from faultlake.operators.ordering import with_row_number
from faultlake.schemas import RECORD_FIELDS, SOURCE_FIELDS, ddl


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Read records from one or more paths without deduplicating them."""
    return spark.read.schema(ddl(RECORD_FIELDS)).parquet(*paths)


def read_upload(
    spark: SparkSession, *paths: str, received_at: datetime, batch_id: int = 1
) -> DataFrame:
    """Read files containing only the source fields as a single batch, sequenced by file path and row index.

    `origin` holds the file path and row number, so it is stable across reads and does not depend on other files.
    """
    source_records = spark.read.schema(ddl(SOURCE_FIELDS)).parquet(*paths)
    indexed_records = source_records.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.row_index")
    )
    metadata_columns = {
        "batch_id": F.lit(batch_id).cast("bigint"),
        "received_at": as_timestamp_ntz(received_at),
        "origin": F.concat_ws(":", "place.file_path", F.col("place.row_index") + 1),
    }
    return (
        with_row_number(indexed_records, ["place"], "arrival_seq")
        .withColumns(metadata_columns)
        .select(*RECORD_FIELDS, "origin")
    )
