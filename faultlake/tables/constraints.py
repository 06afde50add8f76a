"""Constraint checks. Parquet does not enforce constraints, so each check is a query for the violating rows.

Column checks are derived from the table spec and apply only to columns present in the input. As in SQL, a null is a
violation only in a `required` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.logic import any_of, all_true_names
from faultlake.operators.joins import lookup_join
from faultlake.tables.spec import Field, TableSpec


def _supplied_fields(rows: DataFrame, spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.name in rows.columns]


def _is_non_null_violation(name: str, is_valid: Column) -> Column:
    return F.col(name).isNotNull() & ~is_valid


def nulls(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each required column to a predicate that flags nulls."""
    return {
        field.name: F.col(field.name).isNull()
        for field in _supplied_fields(rows, spec)
        if field.required
    }


def misfits(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each column with a type constraint to a predicate that flags values invalid for that type."""
    fields = [field for field in _supplied_fields(rows, spec) if field.fits]
    return {
        field.name: _is_non_null_violation(field.name, field.fits(F.col(field.name)))
        for field in fields
    }


def disallowed(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each column with a list of allowed values to a predicate that flags values outside the list."""
    fields = [field for field in _supplied_fields(rows, spec) if field.allowed]
    return {
        field.name: _is_non_null_violation(
            field.name, F.col(field.name).isin(*field.allowed)
        )
        for field in fields
    }


def column_violations(rows: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Map each column constraint name, such as `null status`, to a predicate that flags violations."""
    checks = {"null": nulls, "mistyped": misfits, "disallowed": disallowed}
    return {
        f"{kind} {name}": expr
        for kind, check in checks.items()
        for name, expr in check(rows, spec).items()
    }


def violates_column_constraint(rows: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate that flags rows failing any of the three column checks. It never evaluates to null."""
    return any_of(column_violations(rows, spec).values())


def not_null_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in `null_columns`."""
    null_checks = nulls(rows, spec)
    return rows.filter(any_of(null_checks.values())).withColumn(
        "null_columns", all_true_names(null_checks)
    )


def domain_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows with a value outside its column's allowed values."""
    return rows.filter(any_of(disallowed(rows, spec).values()))


def type_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each row once per type constraint it violates, with the failing column in `column_name`."""
    invalid_columns = [
        F.when(is_invalid, name) for name, is_invalid in misfits(rows, spec).items()
    ]
    return rows.withColumn("column_name", F.explode(F.array(*invalid_columns))).filter(
        F.col("column_name").isNotNull()
    )


def unique_violations(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return single or composite key values that are duplicated in `rows` or already present in `existing_df`.

    The key must be unique in `existing_df`. Keys containing a null never conflict.
    """
    key_counts_df = (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("incoming_rows"))
    )
    return (
        key_counts_df.join(
            existing_df.select(*keys, F.lit(True).alias("already_stored")),
            list(keys),
            "left",
        )
        .withColumn("already_stored", F.col("already_stored").isNotNull())
        .filter((F.col("incoming_rows") > 1) | F.col("already_stored"))
    )


def foreign_key_violations(
    rows: DataFrame, dimension_df: DataFrame, column: str, row_id: str
) -> DataFrame:
    """Return rows whose non-null `column` is missing from `dimension_df`. `row_id` distinguishes rows sharing a key."""
    non_null_df = rows.filter(F.col(column).isNotNull())
    return lookup_join(
        non_null_df,
        dimension_df.select(column),
        [column],
        "left_anti",
        spread_by=row_id,
    )
