"""Reference dates, dataset readers and scratch output locations shared by the plans."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from faultlake.operators.metrics import gold_rows
from faultlake.scratch import new_scratch_path
from faultlake.sources.dataset import read_table
from faultlake.tables.catalog import Namespace
from faultlake.tables.lakehouse import Lakehouse

# The dataset's reporting date: the cutoff between stored runs and new records.
TODAY = date(2025, 3, 17)
WEEK_AGO = TODAY - timedelta(days=7)
TOMORROW = TODAY + timedelta(days=1)
AFTER_LAST_DELIVERY = date(2025, 4, 15)


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def read_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the application and scenario dimension tables."""
    return read_table(spark, data_dir, "applications"), read_table(
        spark, data_dir, "scenarios"
    )


def read_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_runs")


def read_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_records")


def compute_gold_from_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics on the fly. Predicate pushdown and column pruning apply to the underlying runs scan."""
    return gold_rows(read_stored_runs(spark, data_dir))


def create_namespace(spark: SparkSession) -> Namespace:
    return Namespace(spark, new_scratch_path(spark, "tables"))


def create_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with the dataset's dimensions loaded and empty fact tables."""
    lake = Lakehouse(spark, new_scratch_path(spark, "lakehouse"))
    for dimension in (lake.applications, lake.scenarios):
        dimension.append(read_table(spark, data_dir, dimension.spec.name))
    return lake


def read_gold_metrics(lake: Lakehouse) -> DataFrame:
    """Read the gold table without `metric_id` and `created_at`, which depend on how runs were batched into loads."""
    return lake.gold.read().drop("metric_id", "created_at")
