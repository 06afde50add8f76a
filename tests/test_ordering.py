import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultlake.operators import ordering
from tests.builders import values


@pytest.fixture
def rows(spark):
    """Return skewed data: groups 0 and null each span several partitions; most rows tie on the first sort key."""
    row_id = F.col("id")
    return spark.range(6000).select(
        row_id,
        F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 200).alias("group"),
        F.when(row_id % 10 < 7, 5).otherwise(row_id % 11).alias("tick"),
        (F.hash(row_id) % 100).alias("amount"),
    )


def test_row_numbers_follow_sort_order_without_gaps(rows, as_if_large):
    expected = sorted(rows.collect(), key=lambda row: (-row.tick, row.id))
    result = ordering.with_row_number(
        rows, [F.desc("tick"), "id"], "position", start=10
    ).collect()
    assert result == [(position, *row) for position, row in enumerate(expected, 10)]


def test_with_row_number_handles_empty_input(rows):
    assert (
        ordering.with_row_number(rows.filter("id < 0"), ["id"], "position").collect()
        == []
    )


def test_running_aggregates_match_window_functions(rows, as_if_large):
    amount = F.col("amount")
    order_by = [F.desc("tick"), "id"]
    result_df = ordering.compute_running_aggregates(
        rows,
        ["group"],
        order_by,
        ["id"],
        last=ordering.previous_value(amount),
        total=ordering.sum_before(amount),
        highest=ordering.max_before(amount),
    )
    window = Window.partitionBy("group").orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.withColumns(
        {
            "last": F.lag(amount).over(window),
            "total": F.coalesce(F.sum(amount).over(preceding_window), F.lit(0)),
            "highest": F.max(amount).over(preceding_window),
        }
    )
    columns = ["id", "group", "last", "total", "highest"]
    assert values(result_df, *columns) == values(expected_df, *columns)


def test_running_aggregates_distribute_single_group_across_partitions(
    rows, as_if_large
):
    df = rows.withColumn("group", F.lit(0))
    result_df = ordering.compute_running_aggregates(
        df, ["group"], ["amount", "id"], [], n=ordering.sum_before(F.lit(1))
    )
    partitions = result_df.groupBy(F.spark_partition_id()).agg(F.max("n")).collect()
    assert len(partitions) >= 4


def test_top_n_returns_first_rows_with_row_numbers(rows):
    assert values(
        ordering.top_n(rows, [F.desc("id")], 2, "position"), "position", "id"
    ) == [(1, 5999), (2, 5998)]
