"""Helpers for reading a landing folder as a stream and running streaming jobs on it."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from faultlake.scratch import new_scratch_path
from faultlake.session import ROCKSDB_STATE_SETTINGS, session_settings

StreamJob = Callable[[DataFrame], DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def foreach_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls `batch_fn` with the new or updated rows of each micro-batch."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        # Stateful streams disable adaptive query execution (AQE), but the batch processing needs it to handle skew.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            batch_fn(batch)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def split_in_order(df: DataFrame, sort_key: Column, num_splits: int) -> list[DataFrame]:
    """Split `df` into `num_splits` roughly equal parts by the numeric `sort_key`, with nulls last."""
    if num_splits == 1:
        return [df]
    boundaries = (
        df.agg(
            F.percentile_approx(
                sort_key, [i / num_splits for i in range(1, num_splits)], 100
            )
        ).first()[0]
        or []
    )
    split_index = sum(
        (F.when(sort_key <= boundary, 0).otherwise(1) for boundary in boundaries),
        F.lit(0),
    )
    return [df.filter(split_index == i) for i in range(num_splits)]


def replay(spark: SparkSession, batches: Iterable[DataFrame], job: StreamJob) -> None:
    """Replay stored rows through a streaming job, for example to backfill a new job.

    Each batch is written to a landing folder. The job then resumes from its checkpoint, processes it and stops.
    """
    folder = new_scratch_path(spark, "replay")
    for batch in batches:
        batch.write.mode("append").parquet(f"{folder}/landing")
        with session_settings(spark, ROCKSDB_STATE_SETTINGS):
            run_available_now(
                job(read_landing_stream(spark, f"{folder}/landing", batch.schema)),
                f"{folder}/checkpoint",
            )
