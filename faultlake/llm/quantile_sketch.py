"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, VLDB 2019), as DataFrames.

Each group's sketch is a set of (`bucket`, `weight`) rows, with geometrically growing buckets. Merging sums the weights,
so it is lossless: per-day or per-source sketches merge into exactly the sketch of the combined data, regardless of
order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel bucket for zero, lower than the bucket of the smallest positive double.
_ZERO_BUCKET = -100_000


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from a non-negative numeric column. Null values are ignored."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count(value_col).alias("weight"))
        .filter("weight > 0")
    )


def merge(sketches_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket weights."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's `total` weight and one nearest-rank estimate column per quantile, within `RELATIVE_ERROR`.

    Each window partition holds one sketch's buckets, about 230 per order of magnitude spanned by the values.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "reached": F.sum("weight").over(window.orderBy("bucket")),
            "total": F.sum("weight").over(window),
        }
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= q * F.col("total"), bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.max("total").alias("total"), *estimates)
