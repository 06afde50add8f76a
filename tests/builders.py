"""Test data builders. Each has sensible defaults, so a test only sets the fields it cares about."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from faultlake.schemas import ddl
from faultlake.sources.dataset import INPUT_TABLES

NOON = datetime(2025, 3, 1, 12)
LOAD_TIME = datetime(2025, 3, 2, 1)
LATER_LOAD_TIME = datetime(2025, 3, 20, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_uuid(number: int) -> str:
    return f"{number:08x}-abcd-4000-8000-00000000cafe"


def run(
    number: int,
    start: datetime | str = NOON,
    status: str = "passed",
    duration_ms: int = 5000,
    **changes,
) -> dict:
    """Build a `bronze_runs` row."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    return {
        "test_id": make_uuid(number),
        "app_id": 1,
        "scenario_id": 1,
        "start_time": start,
        "end_time": start + timedelta(milliseconds=duration_ms),
        "duration_ms": duration_ms,
        "status": status,
        "created_at": LOAD_TIME,
        **changes,
    }


def failure(
    number: int, start: datetime | str = NOON, duration_ms: int = 60_000, **changes
) -> dict:
    return run(number, start, "failed", duration_ms, **changes)


def record(arrival_seq: int, **changes) -> dict:
    """Build a valid `run_records` row. Its `test_id` is derived from `arrival_seq` unless overridden."""
    return {
        "arrival_seq": arrival_seq,
        "batch_id": 1,
        "received_at": LOAD_TIME,
        "test_id": make_uuid(arrival_seq),
        "app_id": 1,
        "scenario_id": 1,
        "start_time": "2025-03-01T10:00:00",
        "end_time": "2025-03-01T10:00:05",
        "duration_ms": 5000,
        "status": "passed",
        **changes,
    }


def _make_arrow_table(rows: Iterable[dict], fields: Mapping[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], **fields: str
) -> DataFrame:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows
    ]
    return spark.createDataFrame(_make_arrow_table(row_dicts, fields), ddl(fields))


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return make_df(spark, rows, **INPUT_TABLES[name])


def runs(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "bronze_runs", rows)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "run_records", rows)


def applications(spark: SparkSession) -> DataFrame:
    return table(
        spark,
        "applications",
        [(1, "checkout", 2, True, "shop"), (2, "search", 30, False, "find")],
    )


def scenarios(spark: SparkSession) -> DataFrame:
    rows = [
        (1, "disk full", None, "storage"),
        (2, "slow disk", None, "storage"),
        (3, "no dns", None, "net"),
    ]
    return table(spark, "scenarios", rows)


def write_dataset(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, fields in INPUT_TABLES.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, []), fields),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


def evaluate_expression(
    spark: SparkSession, expression, inputs: Iterable, data_type: str = "string"
) -> list:
    """Apply a Column-to-Column function to each input and return the results in input order."""
    input_df = make_df(
        spark, enumerate(inputs), position="int", value=data_type
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            input_df.select("position", expression(input_df["value"])).collect()
        )
    ]


def data_files(directory: Path) -> set[Path]:
    """Return the Parquet part files. Spark never reuses a file name, so an unchanged set means no rewrite."""
    return set(directory.rglob("part-*.parquet"))
