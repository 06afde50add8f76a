"""Lakehouse maintenance: table summaries, row count reconciliation and truncation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlake.functions.runs import start_date
from faultlake.scratch import materialize
from faultlake.tables.lakehouse import Lakehouse


def count_rows(
    tables: Mapping[str, DataFrame],
    label_col: str = "layer",
    count_col: str = "record_count",
) -> DataFrame:
    """Return one row per table with its name and row count."""
    count_dfs = (
        df.agg(F.lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def describe_tables(lake: Lakehouse) -> DataFrame:
    """Describe each of the five catalog tables: its columns, its row count and whether it has a comment."""
    description_dfs = []
    for role, table in lake.roles.items():
        table_df = table.scan()
        columns = sorted(set(table_df.columns) - set(table.spec.layout_columns))
        description_dfs.append(
            table_df.agg(
                F.lit(role).alias("table_role"),
                F.lit(columns).alias("column_names"),
                F.count("*").alias("row_count"),
                F.lit(bool(lake.spark.catalog.getTable(table.name).description)).alias(
                    "has_comment"
                ),
            )
        )
    return reduce(DataFrame.unionByName, description_dfs)


def reconcile_layer_counts(lake: Lakehouse) -> DataFrame:
    """Return each layer's counts by start date. Bronze, silver and gold run counts match once all loads complete."""
    is_missing_name = F.col("app_name").isNull() | F.col("scenario_name").isNull()
    count_dfs = [
        lake.bronze.scan()
        .groupBy(start_date().alias("test_date"))
        .agg(F.count("*").alias("bronze_rows")),
        lake.silver.scan()
        .groupBy("test_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(is_missing_name).alias("unnamed_rows"),
        ),
        lake.gold.scan()
        .groupBy(F.col("metric_date").alias("test_date"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("total_tests").alias("gold_tests"),
            F.sum("failed_tests").alias("gold_failed"),
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "test_date", "full"), count_dfs
    ).fillna(0)


def truncate_fact_tables(lake: Lakehouse) -> DataFrame:
    """Truncate gold, silver and bronze, keep both dimensions, and return each table's row count before and after."""

    def count_table_rows(count_col: str) -> DataFrame:
        return count_rows(
            {role: table.scan() for role, table in lake.roles.items()},
            "table_role",
            count_col,
        )

    before_df = materialize(count_table_rows("rows_before"))
    # Truncate downstream layers first, so an interruption never leaves a layer with runs missing from its source.
    for table in (lake.gold, lake.silver, lake.bronze):
        table.truncate()
    return materialize(before_df.join(count_table_rows("rows_after"), "table_role"))
