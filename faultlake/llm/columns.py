"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass it to `body`. Inlining it in a lambda would re-evaluate it for every element."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def window_starts(values: Column, length: int | Column, step: int = 1) -> Column:
    """Return the start indices of full sliding windows of `length` elements over an array, with stride `step`."""
    last_start = F.size(values) - length
    return F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(step))
    ).otherwise(F.array())


def pairwise(
    values: Column, distance: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each pair of array elements that are `distance` positions apart."""

    def combine_pairs(array: Column) -> Column:
        return F.transform(
            window_starts(array, distance + 1),
            lambda i: combine(array[i], array[i + distance]),
        )

    return let(values, combine_pairs)


def optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(expr))


def wrap_in_doc_struct(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Nest each row in a `doc` struct alongside `extra_cols` to avoid name collisions with the caller's columns."""
    return docs_df.select(F.struct("*").alias("doc"), *extra_cols)
