"""Declarative table specs: columns, constraints, defaults, keys and partitioning."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F


class GeneratedDefault(Enum):
    """Default values generated at write time."""

    LOAD_TIME = auto()
    NEXT_ID = auto()


@dataclass(frozen=True)
class Field:
    """A column definition.

    `fits` checks that a value is valid for the column's type, and `allowed` lists the permitted values. `refers_to`
    declares a foreign key to the same-named column of another table. `default` applies when a write omits the column.
    `canonical` normalizes values before they are compared or stored. An `internal` column is used by jobs and hidden
    from readers.
    """

    name: str
    data_type: str
    required: bool = False
    fits: Callable[[Column], Column] | None = None
    allowed: tuple[str, ...] = ()
    refers_to: "TableSpec | None" = None
    canonical: Callable[[Column], Column] | None = None
    default: object = None
    internal: bool = False


def build_unconstrained_fields(column_types: Mapping[str, str]) -> tuple[Field, ...]:
    """Build fields without constraints or defaults."""
    return tuple(Field(name, data_type) for name, data_type in column_types.items())


@dataclass(frozen=True)
class Partitioning:
    """A partition column whose `value` is derived from the `sources` columns."""

    column: str
    data_type: str
    sources: tuple[str, ...]
    value: Callable[[], Column]


def partition_by_day(source: str, column: str | None = None) -> Partitioning:
    """Partition by the calendar day of `source`. The partition `column` defaults to `source` itself."""
    return Partitioning(
        column or source, "date", (source,), lambda: F.col(source).cast("date")
    )


def partition_by_month(source: str, column: str) -> Partitioning:
    """Partition by the calendar month of `source`, using the first day of the month as the partition value."""
    return Partitioning(
        column, "date", (source,), lambda: F.trunc(F.col(source).cast("date"), "month")
    )


# Stores all rows in one partition with any number of files. `VersionedTable` assigns the version numbers.
SINGLE_PARTITION = Partitioning("version", "int", (), lambda: F.lit(0))


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and storage layout.

    As in SQL, a key containing a null never matches an existing key, unless `null_keys_match` is set. `sort_by` sorts
    rows within each file so that filters on those columns can skip row groups. If `bucketed` is set, each partition is
    hash-bucketed by key so that key lookups never shuffle the table. A `rebuildable` table can be recomputed from other
    tables, so its partitions are overwritten without first staging the new rows.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    partitioning: Partitioning = SINGLE_PARTITION
    null_keys_match: bool = False
    sort_by: tuple[str, ...] = ()
    bucketed: bool = False
    rebuildable: bool = False
    comment: str | None = None

    @property
    def columns(self) -> list[str]:
        """The columns exposed to readers."""
        return [field.name for field in self.fields if not field.internal]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The table's key and its generated surrogate key, if it has one."""
        return [
            self.key,
            *(
                (field.name,)
                for field in self.fields
                if field.default is GeneratedDefault.NEXT_ID
            ),
        ]

    @property
    def stored_types(self) -> dict[str, str]:
        """The data type of each stored column, in catalog order (partition column last)."""
        partitioning = self.partitioning
        column_types = {
            field.name: field.data_type
            for field in self.fields
            if field.name != partitioning.column
        }
        return {**column_types, partitioning.column: partitioning.data_type}

    @property
    def layout_columns(self) -> list[str]:
        """The stored columns hidden from readers."""
        return [name for name in self.stored_types if name not in self.columns]

    @property
    def bucket_columns(self) -> list[str]:
        return [name for name in self.key if name != self.partitioning.column]
