"""Deduplicate rows by key.

Both functions use aggregates, so partial aggregation reduces duplicates within each task before the shuffle, and a key
with millions of duplicates causes no skew. Rows of a key that tie on the ordering column must be identical.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key, plus any `aggregates` over all rows of that key."""
    return _deduplicate(df, keys, order_by, F.min_by, aggregates)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` for each key."""
    return _deduplicate(df, keys, order_by, F.max_by, {})


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    validated = df.withColumn(
        order_by, F.coalesce(order_by, F.raise_error(f"A row has no {order_by}"))
    )
    # One aggregate per column, rather than one over a struct, lets Spark prune unused columns.
    value_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    extra_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        validated.groupBy(*keys)
        .agg(*value_exprs, *extra_exprs)
        .select(*df.columns, *aggregates)
    )
