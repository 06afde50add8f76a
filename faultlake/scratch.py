"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from faultlake.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, or under the warehouse if that is not set.

    Every executor can reach either.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        sc.setCheckpointDir(
            configured_dir
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/faultlake-scratch"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def rewritten(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing to Parquet and reading it back, so that Spark has accurate size statistics.

    Use this instead of `materialize` in iterative algorithms. A checkpoint inherits its plan's size estimate, and
    estimates multiply with every join until computing them takes longer than running the query.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Without this setting, AQE neither coalesces small partitions nor splits skewed ones in a cached plan.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
