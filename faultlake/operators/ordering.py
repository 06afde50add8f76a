"""Skew-tolerant row numbers, running totals and lagged values over groups of any size.

A standard window sends an entire group to one task. These operators use Spark's range partitioning to split the sorted
rows into roughly equal partitions, so a large group can span several. Each partition is processed independently, and a
small per-partition aggregate propagates the result to the next. The sorted rows are checkpointed because the aggregates
are valid only for the partitioning they were computed from.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultlake.operators.joins import join_null_safe
from faultlake.scratch import materialize
from faultlake.session import shuffle_partitions

# Monotonically increasing in sort order, but not consecutive.
ROW_POSITION = "_place"
_PARTITION_ID = "_slice"


def _materialize_sorted_partitions(
    df: DataFrame, order: Sequence[str | Column], columns: Sequence[str | Column]
) -> DataFrame:
    id_columns = [
        F.spark_partition_id().alias(_PARTITION_ID),
        F.monotonically_increasing_id().alias(ROW_POSITION),
    ]
    return materialize(df.orderBy(*order).select(*columns, *id_columns))


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by `order` and prepend a column of consecutive row numbers beginning at `start`."""
    sorted_df = _materialize_sorted_partitions(df, order, df.columns)
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID)
        .agg(F.min(ROW_POSITION), F.count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    # Encode the offsets as JSON so the plan has a single literal, even with thousands of partitions.
    offset = F.get(
        F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col(_PARTITION_ID)
    )
    return sorted_df.select(
        (F.col(ROW_POSITION) + offset).alias(output_col), *df.columns
    )


def top_n(
    df: DataFrame, order: Sequence[str | Column], n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(n).select(row_number.alias(output_col), *df.columns)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows that can be merged from per-partition results."""

    value: Column
    over_earlier: Callable[[str, WindowSpec], Column]
    of_slice: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_value(value: Column) -> RunningAggregate:
    """Define a one-row lag of `value`, which must be non-null. The result is null for a group's first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda name, window: F.lag(name).over(window),
        of_slice=lambda name: F.max_by(name, ROW_POSITION),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum of `value` over all preceding rows. The result is 0 for a group's first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda name, window: F.sum(name).over(_preceding_rows(window)),
        of_slice=F.sum,
        combine=lambda local_sum, prefix_sum: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(prefix_sum, F.lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum of `value` over all preceding rows. The result is null for a group's first row."""
    return RunningAggregate(
        value,
        over_earlier=lambda name, window: F.max(name).over(_preceding_rows(window)),
        of_slice=F.max,
        combine=F.greatest,
    )


def compute_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    keep: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return the `group` and `keep` columns, `ROW_POSITION`, and one column per entry in `aggregates`.

    `order` should be unique within each group, since rows with equal sort keys are never split across partitions.
    """
    values = [spec.value.alias(name) for name, spec in aggregates.items()]
    sorted_df = _materialize_sorted_partitions(
        df, [*group, *order], [*group, *keep, *values]
    )

    cross_partition_window = Window.partitionBy(*group).orderBy(_PARTITION_ID)
    prefix_aggregates = (
        sorted_df.groupBy(*group, _PARTITION_ID)
        .agg(*(spec.of_slice(name).alias(name) for name, spec in aggregates.items()))
        .select(
            *group,
            _PARTITION_ID,
            F.row_number().over(cross_partition_window).alias("_piece"),
            *(
                spec.over_earlier(name, cross_partition_window).alias(
                    f"_carried_{name}"
                )
                for name, spec in aggregates.items()
            ),
        )
        .filter(F.col("_piece") > 1)
    )

    local_window = Window.partitionBy(*group, _PARTITION_ID).orderBy(ROW_POSITION)
    result_columns = [
        spec.combine(
            spec.over_earlier(name, local_window), F.col(f"_carried_{name}")
        ).alias(name)
        for name, spec in aggregates.items()
    ]
    # The window requires a shuffle. Sending each partition to its own task keeps it balanced and sequential.
    repartitioned_df = sorted_df.repartitionById(
        shuffle_partitions(df.sparkSession), _PARTITION_ID
    )
    # At most one group spans each partition boundary, so `prefix_aggregates` has fewer rows than there are partitions.
    joined_df = join_null_safe(
        repartitioned_df,
        F.broadcast(prefix_aggregates),
        [*group, _PARTITION_ID],
        "left",
    )
    return joined_df.select(*group, *keep, ROW_POSITION, *result_columns)
