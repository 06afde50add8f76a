"""Exact order statistics per group, without collecting a group's values into a single partition.

Value frequencies are computed first and then summed into narrow logarithmic buckets. A group has at most a few thousand
buckets, whose cumulative counts locate each requested rank. Only the buckets containing those ranks are then sorted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlake.functions.logic import any_of
from faultlake.operators.joins import join_null_safe

_BUCKETS_PER_DOUBLING = 32

Position = Callable[[Column], Column]


def value_counts(
    df: DataFrame, group: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Count occurrences of each non-negative `value` per group, returning `value` and `weight` columns."""
    occurrences = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*group, value.alias("value")).agg(occurrences.alias("weight"))


def values_at_positions(
    counts: DataFrame, group: Sequence[str], **positions: Position
) -> DataFrame:
    """Return `group_size` and the value at each requested position for every group in the output of `value_counts`.

    Each position is a function that maps the group size to a 1-based rank in ascending order.
    """
    target_ranks = {
        name: position(F.col("group_size")) for name, position in positions.items()
    }
    bucketed_df = counts.withColumn(
        "band", F.floor(F.log2(F.col("value") + 1.0) * _BUCKETS_PER_DOUBLING)
    )

    bucket_window = Window.partitionBy(*group).orderBy("band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.col("below")
    bucket_size = F.col("band_size")
    target_buckets = (
        bucketed_df.groupBy(*group, "band")
        .agg(F.sum("weight").alias("band_size"))
        .withColumns(
            {
                "below": F.sum(bucket_size).over(bucket_window) - bucket_size,
                "group_size": F.sum(bucket_size).over(group_window),
            }
        )
        .filter(
            any_of(
                rank.between(count_below + 1, count_below + bucket_size)
                for rank in target_ranks.values()
            )
        )
    )

    cumulative_count = count_below + F.sum("weight").over(
        Window.partitionBy(*group, "band").orderBy("value")
    )
    return (
        join_null_safe(bucketed_df, target_buckets, [*group, "band"])
        .withColumn("reached", cumulative_count)
        .groupBy(*group, "group_size")
        .agg(
            *(
                F.min(F.when(F.col("reached") >= rank, F.col("value"))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def nearest_rank(percentile: int) -> Position:
    """Return the nearest-rank position function, ceiling(percentile * n / 100), which does not interpolate."""
    return lambda size: F.ceil(size * percentile / 100)


def medians(counts: DataFrame, group: Sequence[str], output_col: str) -> DataFrame:
    """Compute each group's median, averaging the two middle values when the group size is even."""
    middle_values = values_at_positions(
        counts, group, lower=nearest_rank(50), upper=lambda size: F.floor(size / 2) + 1
    )
    return middle_values.select(
        *group, ((F.col("lower").cast("double") + F.col("upper")) / 2).alias(output_col)
    )
