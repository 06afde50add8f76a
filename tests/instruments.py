"""Helpers for inspecting physical plans and injecting write failures."""

import re

from pyspark.sql import DataFrame

from faultlake.tables.catalog import Table, VersionedTable


def get_shuffled_tables(df: DataFrame) -> set[str]:
    """Return the catalog tables whose rows pass through an exchange in the physical plan."""
    tables, exchange_depths = set(), []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        exchange_depths = [
            depth for depth in exchange_depths if depth < len(line) - len(node)
        ]
        if node.startswith("Exchange"):
            exchange_depths.append(len(line) - len(node))
        elif exchange_depths and (
            scan := re.search(r"FileScan parquet spark_catalog\.\w+\.(\w+)", node)
        ):
            tables.add(scan[1])
    return tables


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute `df` and sum the shuffle records written by every exchange whose schema includes `column`."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def inject_partition_swap_failures(monkeypatch) -> list[str]:
    """Make each table's next partition swap fail after dropping the old partitions and before adding the new ones.

    Return a list that collects the names of the affected tables as the failures occur.
    """
    original_swap, failed_tables = Table._swap, []

    def failing_swap(table, df, partitions):
        if (
            isinstance(table, VersionedTable)
            or table.spec.name in failed_tables
            or not table.stored_partitions(partitions)
        ):
            return original_swap(table, df, partitions)
        failed_tables.append(table.spec.name)
        for name in table.stored_partitions(partitions) - {None}:
            table._drop(name)
        raise RuntimeError("the process is killed")

    monkeypatch.setattr(Table, "_swap", failing_swap)
    return failed_tables
