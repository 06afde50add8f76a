"""Helpers for combining conditions and avoiding repeated evaluation of expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def all_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap `expression` so downstream filters reuse its result instead of Spark inlining it into each predicate."""
    return F.explode(F.array(expression))
