"""Ad-hoc SQL over named tables. Values are bound, never interpolated, so quotes and wildcards are treated as data."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Parameters = Mapping[str, object] | None

_INSERT = re.compile(r"(?:\s|--[^\n]*\n|/\*.*?\*/)*INSERT\b", re.IGNORECASE | re.DOTALL)


def run_query(
    spark: SparkSession,
    sql: str,
    parameters: Parameters,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a query that references `tables` by name, binding each `:name` marker from `parameters`.

    The table names are scoped to this query and do not affect the session's views.
    """
    return _execute_with_tables(
        spark, f"(\n{sql.strip().removesuffix(';')}\n)", parameters, tables
    )


def run_statement(
    spark: SparkSession,
    sql: str,
    parameters: Parameters,
    tables: Mapping[str, DataFrame],
) -> None:
    """Run a single DDL or DML statement on a catalog table. An `INSERT` can reference `tables` by name."""
    if tables and _INSERT.match(sql):
        _execute_with_tables(spark, sql, parameters, tables)
    else:
        spark.sql(sql, _bind_parameters(parameters))


def _execute_with_tables(
    spark: SparkSession,
    sql: str,
    parameters: Parameters,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} {escaped_sql}", _bind_parameters(parameters), **tables
    )


def _bind_parameters(parameters: Parameters) -> dict[str, object]:
    """Convert datetime parameters to `TIMESTAMP_NTZ` literals to match the columns they are compared with."""
    return {
        name: (
            F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
            if isinstance(value, datetime)
            else value
        )
        for name, value in (parameters or {}).items()
    }
