"""Validated writes: strict insert, insert-if-absent and upsert.

Each enforces the table's required columns, types, allowed values, unique keys and foreign keys before anything is
written. In new rows, columns omitted from the input get their defaults; explicit nulls are preserved.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlake.functions.logic import all_true_names
from faultlake.functions.times import parse_time, as_timestamp_ntz
from faultlake.operators.joins import (
    join_null_safe,
    lookup_join,
    with_match_flags,
    with_possible_match,
)
from faultlake.operators.ordering import with_row_number
from faultlake.scratch import cached, rewritten
from faultlake.tables import constraints
from faultlake.tables.catalog import Table
from faultlake.tables.spec import GeneratedDefault


class ConstraintViolation(ValueError):
    """Raised when a write fails validation. The entire batch is rejected and the table is unchanged.

    `offenders` holds the invalid rows, with their failed constraints in `violations`, and `problems` counts them by
    constraint. `acceptable` holds the valid rows, which can be retried.
    """

    def __init__(self, table: Table, flagged_df: DataFrame):
        flagged_df = rewritten(flagged_df)
        self.offenders = flagged_df.filter(F.size("violations") > 0)
        self.acceptable = flagged_df.filter(F.size("violations") == 0).drop(
            "violations"
        )
        self.problems = dict(
            sorted(
                self.offenders.select(F.explode("violations"))
                .groupBy("col")
                .count()
                .collect()
            )
        )
        summary = ", ".join(
            f"{constraint}: {count}" for constraint, count in self.problems.items()
        )
        super().__init__(f"Refused to write {table.spec.name} ({summary})")


@dataclass(frozen=True)
class UpsertCounts:
    inserted: int
    updated: int


def insert(
    table: Table,
    rows: DataFrame,
    *,
    loaded_at: datetime | None = None,
    id_order: Sequence[str] = (),
    allow_unknown_ids: bool = False,
) -> int:
    """Insert rows and return the count. Reject the batch if any row violates a constraint or has an existing key.

    Foreign keys are checked against tables in the same namespace, unless `allow_unknown_ids` is set. Generated ids
    continue from the current maximum and are assigned in `id_order`, which defaults to key order.
    """
    with _prepare_batch(table, rows, table.spec.key) as batch:
        batch.check(batch.new, allow_unknown_ids, {"stored keys": batch.matched_keys})
        return batch.append_new(loaded_at, id_order)


def insert_absent(
    table: Table,
    rows: DataFrame,
    *,
    loaded_at: datetime | None = None,
    id_order: Sequence[str] = (),
    allow_unknown_ids: bool = False,
) -> int:
    """Like `insert`, but skip rows whose key already exists."""
    with _prepare_batch(table, rows, table.spec.key) as batch:
        batch.check(batch.new, allow_unknown_ids)
        return batch.append_new(loaded_at, id_order)


def upsert(
    table: Table,
    rows: DataFrame,
    *,
    keys: Sequence[str] | None = None,
    update_columns: Sequence[str] | None = None,
    loaded_at: datetime | None = None,
    id_order: Sequence[str] = (),
    allow_unknown_ids: bool = False,
) -> UpsertCounts:
    """Update `update_columns` in existing rows that match on `keys`, and insert the unmatched input rows.

    By default, rows are matched on the table's key and every other supplied column is updated. Incoming nulls overwrite
    existing values. Required columns may be omitted if there are no new rows. Only the affected partitions are
    rewritten.
    """
    spec = table.spec
    keys = list(keys or spec.key)
    columns = [field.name for field in spec.fields]
    if update_columns is None:
        update_columns = [
            name for name in columns if name in rows.columns and name not in keys
        ]
    if not set(spec.partitioning.sources) <= set(keys):
        raise ValueError(
            f"The keys must include {spec.partitioning.sources}, so that no row changes its partition"
        )

    with _prepare_batch(table, rows, keys) as batch:
        if not batch.stored_partitions:
            batch.check(batch.new, allow_unknown_ids)
            return UpsertCounts(
                inserted=batch.append_new(loaded_at, id_order), updated=0
            )
        changes_df = _parse_timestamps(table, batch.rows).select(
            *keys, F.struct(*update_columns).alias("_change")
        )
        change = F.col("_change")
        merged_df = batch.join(batch.stored, changes_df, "left").withColumns(
            {
                name: F.when(change.isNotNull(), change[name]).otherwise(F.col(name))
                for name in update_columns
            }
        )
        updated_df = merged_df.filter(change.isNotNull()).select(*columns)
        batch.check(
            updated_df.unionByName(
                _parse_timestamps(table, batch.new), allowMissingColumns=True
            ),
            allow_unknown_ids,
        )

        result_df, inserted_count = merged_df.select(*columns), batch.new.count()
        if inserted_count:
            result_df = result_df.unionByName(
                _fill_missing_columns(table, batch.new, loaded_at, id_order).select(
                    *columns
                )
            )
        table.replace(result_df, batch.partitions)
    return UpsertCounts(inserted=inserted_count, updated=batch.size - inserted_count)


def refuse_unknown_ids(table: Table, rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if a foreign key value is missing from its dimension table."""
    if _has_any_rows(violations := _find_foreign_key_violations(table, rows)):
        raise ConstraintViolation(table, _flag_violations(table, rows, violations))


class _WriteBatch:
    """Incoming rows, profiled in one pass for row count, partitions, column violations and possible duplicate keys."""

    def __init__(self, table: Table, rows: DataFrame, keys: Sequence[str]):
        self.table = table
        self.rows = rows
        self.keys = list(keys)
        partitioning = table.spec.partitioning
        self._key_fixes_partition = set(partitioning.sources) <= set(keys)
        is_invalid = constraints.violates_column_constraint(rows, table.spec)
        partition = (
            partitioning.value().cast("string")
            if self._key_fixes_partition
            else F.lit(None)
        )
        partition_stats = (
            rows.groupBy(partition.alias("name"), _hash_keys(keys))
            .agg(F.count("*").alias("rows"), F.bool_or(is_invalid).alias("broken"))
            .groupBy("name")
            .agg(
                F.sum("rows").alias("size"),
                F.bool_or("broken").alias("is_broken"),
                F.max("rows").alias("most_alike"),
            )
            .collect()
        )
        self.size = sum(row.size for row in partition_stats)
        self.partitions = [row.name for row in partition_stats]
        self._is_broken = any(row.is_broken for row in partition_stats)
        self._keys_may_repeat = any(row.most_alike > 1 for row in partition_stats)
        self.stored_partitions = table.stored_partitions(
            self.partitions if self._key_fixes_partition else None
        )

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        if self.table.spec.null_keys_match:
            return join_null_safe(left, right, self.keys, how)
        return left.join(right, self.keys, how)

    @cached_property
    def stored(self) -> DataFrame:
        """The existing rows that could match the batch's keys."""
        if self._key_fixes_partition:
            return self.table.scan(self.partitions)
        if self.table.spec.null_keys_match:
            return self.table.scan()
        return self.table.matching(self.rows.select(self.keys))

    @cached_property
    def new(self) -> DataFrame:
        return (
            self.join(self.rows, self.stored.select(self.keys), "left_anti")
            if self.stored_partitions
            else self.rows
        )

    @property
    def matched_keys(self) -> DataFrame:
        return self.join(
            self.rows.select(self.keys), self.stored.select(self.keys), "left_semi"
        )

    def check(
        self,
        changed_df: DataFrame,
        allow_unknown_ids: bool,
        extra_violations: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Raise `ConstraintViolation` if any row is invalid. `changed_df` holds the rows to be inserted or updated.

        Each cross-row constraint is represented by a DataFrame of violating values, which is normally empty.
        """
        violations = {**self._taken_values(changed_df), **(extra_violations or {})}
        if not allow_unknown_ids:
            violations |= _find_foreign_key_violations(self.table, self.rows)
        if self._keys_may_repeat:
            violations["repeated keys"] = self._repeated_keys()
        if self._is_broken or (self.size and _has_any_rows(violations)):
            raise ConstraintViolation(
                self.table, _flag_violations(self.table, self.rows, violations)
            )

    def _repeated_keys(self) -> DataFrame:
        """Find duplicate keys by hash, then confirm them on the actual key values to rule out hash collisions."""
        hashed_df = self.rows.select(
            *self.keys, _hash_keys(self.keys).alias("_fingerprint")
        )
        flagged_df = with_possible_match(
            hashed_df, _find_duplicate_keys(hashed_df, ["_fingerprint"]), "_may_repeat"
        )
        return _find_duplicate_keys(flagged_df.filter("_may_repeat"), self.keys)

    def _taken_values(self, changed_df: DataFrame) -> dict[str, DataFrame]:
        """For each supplied unique key other than the join key, return the join keys of the rows that violate it."""
        violations = {}
        for unique_key in self.table.spec.unique_keys:
            is_supplied = set(unique_key) <= set(changed_df.columns) and not set(
                unique_key
            ).isdisjoint(self.rows.columns)
            if is_supplied and set(unique_key) != set(self.keys):
                incoming_df = rewritten(
                    changed_df.select(*dict.fromkeys([*self.keys, *unique_key]))
                )
                unchanged_df = self.join(
                    self.table.scan(), incoming_df.select(self.keys), "left_anti"
                )
                duplicates_df = rewritten(
                    constraints.unique_violations(
                        incoming_df, unchanged_df, unique_key
                    ).select(*unique_key)
                )
                conflicts_df = lookup_join(
                    incoming_df,
                    duplicates_df,
                    unique_key,
                    "left_semi",
                    spread_by=self.keys[0],
                )
                violations[f"taken {', '.join(unique_key)}"] = conflicts_df.select(
                    self.keys
                )
        return violations

    def append_new(self, loaded_at: datetime | None, id_order: Sequence[str]) -> int:
        omits_required = any(
            field.required and field.name not in self.rows.columns
            for field in self.table.spec.fields
        )
        if not self.size or (
            omits_required and self.stored_partitions and self.new.isEmpty()
        ):
            return 0
        return self.table.append(
            _fill_missing_columns(self.table, self.new, loaded_at, id_order)
        )


@contextmanager
def _prepare_batch(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> Iterator[_WriteBatch]:
    normalized = {
        f.name: f.canonical(F.col(f.name))
        for f in table.spec.fields
        if f.canonical and f.name in rows.columns
    }
    with cached(rows.withColumns(normalized) if normalized else rows) as cached_df:
        yield _WriteBatch(table, cached_df, keys)


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns to eight bytes, so that shuffle size does not depend on key length."""
    return F.xxhash64(*keys)


def _find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*columns)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(*columns)
    )


def _find_foreign_key_violations(table: Table, rows: DataFrame) -> dict[str, DataFrame]:
    return {
        f"unknown {field.name}": rows.select(field.name)
        .dropna()
        .distinct()
        .join(table.namespace.table(field.refers_to).read(), field.name, "left_anti")
        for field in table.spec.fields
        if field.refers_to and field.name in rows.columns
    }


def _has_any_rows(dfs_by_name: Mapping[str, DataFrame]) -> bool:
    indicator_dfs = [df.select(F.lit(True)) for df in dfs_by_name.values()]
    return bool(indicator_dfs) and reduce(DataFrame.union, indicator_dfs).count() > 0


def _flag_violations(
    table: Table, rows: DataFrame, violations: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `violations` column listing the constraints that each row violates."""
    flags = {name: f"_offends_{index}" for index, name in enumerate(violations)}
    flagged_df = with_match_flags(
        rows, {flags[name]: values_df for name, values_df in violations.items()}
    )
    predicates = constraints.column_violations(rows, table.spec) | {
        name: F.col(flag) for name, flag in flags.items()
    }
    return flagged_df.select(
        *rows.columns, all_true_names(predicates).alias("violations")
    )


def _parse_timestamps(table: Table, rows: DataFrame) -> DataFrame:
    """Parse timestamp columns that were supplied as strings."""
    string_columns = {name for name, data_type in rows.dtypes if data_type == "string"}
    ts_columns = [
        field.name
        for field in table.spec.fields
        if field.data_type == "timestamp_ntz" and field.name in string_columns
    ]
    return (
        rows.withColumns({name: parse_time(F.col(name)) for name in ts_columns})
        if ts_columns
        else rows
    )


def _fill_missing_columns(
    table: Table, rows: DataFrame, loaded_at: datetime | None, id_order: Sequence[str]
) -> DataFrame:
    """Add any missing table columns to new rows, using their default or generated values."""
    rows = _parse_timestamps(table, rows)
    defaults = {}
    for field in table.spec.fields:
        if field.name in rows.columns:
            continue
        if field.default is GeneratedDefault.NEXT_ID:
            max_id = (
                table.scan().agg(F.max(field.name)).first()[0]
                if table.has_partitions()
                else None
            )
            rows = with_row_number(
                rows, id_order or table.spec.key, field.name, start=(max_id or 0) + 1
            )
        elif field.default is GeneratedDefault.LOAD_TIME:
            defaults[field.name] = as_timestamp_ntz(loaded_at or datetime.now())
        elif field.required:
            raise ValueError(
                f"New rows of {table.spec.name} need the column {field.name}"
            )
        else:
            defaults[field.name] = F.lit(field.default).cast(field.data_type)
    return rows.withColumns(defaults)
