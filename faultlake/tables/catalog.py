"""Partitioned Parquet tables in the session's catalog. Each table expects one writer at a time."""

import hashlib
import re
import secrets
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultlake.schemas import ddl
from faultlake.scratch import rewritten
from faultlake.session import session_settings, shuffle_partitions
from faultlake.sources.sql import Parameters, run_query, run_statement
from faultlake.tables import folders
from faultlake.tables.spec import (
    SINGLE_PARTITION,
    TableSpec,
    build_unconstrained_fields,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DATA_FILE = re.compile(r"part-.*?(?:_(\d+))?[.-]c\d+\..*parquet")


def _write_settings() -> dict[str, str]:
    return {
        # File-open overhead dominates small writes, so parallelize them across all cores regardless of data size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # By default writes share a staging directory, so a write would also commit files left by a killed one.
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }


@dataclass(frozen=True)
class DataFile:
    partition: str | None
    bucket: int
    size: int


class Table:
    """Reads and unvalidated writes for one table; `faultlake.tables.writes` adds keys, constraints and defaults."""

    def __init__(self, namespace: "Namespace", spec: TableSpec, num_buckets: int):
        self.namespace = namespace
        self.spark = namespace.spark
        self.spec = spec
        self.buckets = num_buckets
        self.name = f"{namespace.name}.{spec.name}"
        self._folder = f"{namespace.location}/{spec.name}"
        self._has_pending_table = bool(
            folders.list_names(self.spark, f"{self._folder}_pending")
        )

    def read(self) -> DataFrame:
        """Read the table without its internal and derived partition columns."""
        return self.scan().select(*self.spec.columns)

    def scan(self, partitions: Collection | None = None) -> DataFrame:
        """Read all stored columns, optionally filtered to `partitions`. Scan again to see later writes."""
        rows = self.spark.table(self.name)
        if self._is_interrupted():
            pending_df, replaced_partitions = self._pending_replacement()
            rows = rows.filter(
                ~self._is_in(replaced_partitions).eqNullSafe(True)
            ).unionByName(pending_df)
        elif not self.has_partitions():
            # Otherwise Spark estimates the empty table as very large and shuffles the other side of any join.
            return rows.limit(0)
        return rows if partitions is None else rows.filter(self._is_in(partitions))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys`, which may contain duplicates. Never shuffles a bucketed table."""
        distinct_keys_df = keys.distinct()
        if self.buckets:
            distinct_keys_df = distinct_keys_df.repartition(
                self.buckets, *self.spec.bucket_columns
            )
        return self.scan().join(distinct_keys_df, keys.columns, "left_semi")

    def has_partitions(self) -> bool:
        """Return whether any partition exists. False for a table that has never been written to."""
        return bool(self.stored_partitions())

    def stored_partitions(
        self, candidates: Collection | None = None
    ) -> set[str | None]:
        """Return existing partition values as strings, using catalog metadata without running a Spark job."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        partitions = {_parse_partition_value(row.partition) for row in partition_rows}
        if self._is_interrupted():
            partitions.update(self._pending_replacement()[1])
        return (
            partitions
            if candidates is None
            else partitions & _stringify_partitions(candidates)
        )

    def data_files(self) -> list[DataFile]:
        partition_dirs = [
            name for name in folders.list_names(self.spark, self._folder) if "=" in name
        ]
        return [
            DataFile(
                _parse_partition_value(partition_dir), int(file_match[1] or 0), size
            )
            for partition_dir in partition_dirs
            for name, size in folders.get_file_sizes(
                self.spark, f"{self._folder}/{partition_dir}"
            ).items()
            if (file_match := _DATA_FILE.fullmatch(name))
        ]

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values of `rows`."""
        return [
            row[0]
            for row in rows.select(self.spec.partitioning.value()).distinct().collect()
        ]

    def append(self, rows: DataFrame) -> int:
        """Append rows and return the row count. Empty input writes no data files."""
        return self.append_and_measure(rows, written=F.count("*"))["written"]

    def append_and_measure(self, rows: DataFrame, **aggregates: Column) -> dict:
        """Append rows and return the `aggregates` observed during the write.

        Cast date metrics to strings: observed dates pass through Java's legacy calendar, which shifts some early dates.
        """
        return self._write(
            self._placed(self._after_recovery(rows)), aggregates, overwrite=False
        )

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        """Overwrite `partitions` with `rows`, which may be derived from this table.

        Spark overwrites a partition by deleting it and then moving the new one in. To avoid data loss from a crash
        between those steps, the new rows are first staged in a pending table. Readers use the staged rows while they
        exist, and the next write completes the overwrite.
        """
        rows = self._placed(self._after_recovery(rows))
        if self.spec.rebuildable or not self.stored_partitions(partitions):
            self._swap(rows, partitions)
            return
        column = self.spec.partitioning.column
        data_type = self.spec.partitioning.data_type
        values = F.explode(
            F.lit(list(_stringify_partitions(partitions))).cast(f"array<{data_type}>")
        ).alias(column)
        # A marker row records each partition to overwrite, including those with no replacement rows.
        markers_df = rows.sparkSession.range(1).select(
            values, F.lit(True).alias("is_marker")
        )
        self._pending().replace(
            self._typed(rows).unionByName(markers_df, allowMissingColumns=True)
        )
        self._swap_in_pending(partitions)

    def finish_replacement(self) -> None:
        """Complete an interrupted `replace`, if there is one."""
        if self._is_interrupted():
            self._swap_in_pending(self._pending_replacement()[1])

    def truncate(self) -> None:
        """Remove all rows. The table keeps its definition and stays readable."""
        self.finish_replacement()
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def _is_interrupted(self) -> bool:
        return self._has_pending_table and self._pending().has_partitions()

    def _pending(self) -> "VersionedTable":
        self._has_pending_table = True
        fields = build_unconstrained_fields(
            {**self.spec.stored_types, "is_marker": "boolean"}
        )
        return self.namespace.table(
            TableSpec(f"{self.spec.name}_pending", fields, self.spec.key)
        )

    def _pending_rows(self) -> DataFrame:
        return self._pending().read().filter("is_marker IS NULL").drop("is_marker")

    def _pending_replacement(self) -> tuple[DataFrame, list]:
        markers_df = (
            self._pending()
            .read()
            .filter("is_marker")
            .select(F.col(self.spec.partitioning.column).cast("string"))
        )
        return self._pending_rows(), [
            partition for (partition,) in markers_df.collect()
        ]

    def _swap_in_pending(self, partitions: Collection) -> None:
        self._swap(self._pending_rows(), partitions)
        self._pending().clear()

    def _after_recovery(self, rows: DataFrame) -> DataFrame:
        if self._is_interrupted():
            # Materialize the rows first: they may depend on the pending table, which recovery clears.
            rows = rewritten(rows)
            self.finish_replacement()
        return rows

    def _is_in(self, partitions: Collection) -> Column:
        column = self.spec.partitioning.column
        data_type = self.spec.partitioning.data_type
        values = ", ".join(
            f"CAST('{value}' AS {data_type})"
            for value in partitions
            if value is not None
        )
        null_clause = f"OR {column} IS NULL" if None in partitions else ""
        return F.expr(f"{column} IN ({values or 'NULL'}) {null_clause}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.spec.partitioning.column, self.spec.partitioning.value()
        )

    def _swap(self, rows: DataFrame, partitions: Collection) -> None:
        column = self.spec.partitioning.column
        written = self._write(
            rows, {"names": F.collect_set(F.col(column).cast("string"))}, overwrite=True
        )["names"]
        for stale_partition in {
            str(value) for value in partitions if value is not None
        } - set(written):
            self._drop(stale_partition)

    def _drop(self, value: str | int) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({self.spec.partitioning.column} = '{value}')"
        )

    def _write(
        self, rows: DataFrame, aggregates: dict[str, Column], overwrite: bool
    ) -> dict:
        # Observe after the last shuffle so that each row is counted once even if tasks are retried.
        observation = Observation()
        observed_df = self._arranged(rows).observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
        sorted_df = observed_df.sortWithinPartitions(
            self.spec.partitioning.column, *self.spec.sort_by
        )
        with session_settings(rows.sparkSession, _write_settings()):
            sorted_df.write.insertInto(self.name, overwrite=overwrite)
        if rows.sparkSession is not self.spark:
            # A streaming query writes through its own session, which leaves this session's file listing stale.
            self.spark.catalog.refreshTable(self.name)
        return observation.get

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype})"
                for name, dtype in self.spec.stored_types.items()
            )
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Cast to the table schema and shuffle so that small partitions get few files and large ones many writers."""
        spec = self.spec
        partitioning = self.spec.partitioning
        if self.buckets:
            return self._typed(rows).repartition(self.buckets, *spec.bucket_columns)
        return self._typed(rows).hint(
            "rebalance", *([partitioning.column] if partitioning.sources else spec.key)
        )


class VersionedTable(Table):
    """A table with no natural partition column, overwritten atomically as a whole.

    Each overwrite commits a new version partition with a single rename before dropping the previous version. Readers
    use the latest version, so a failure at any point in the write leaves a complete table.
    """

    def scan(self, partitions: Collection | None = None) -> DataFrame:
        # Include later versions so that the DataFrame does not silently become empty once this version is dropped.
        return super().scan().filter(F.col(SINGLE_PARTITION.column) >= self._version())

    def replace(self, rows: DataFrame, partitions: Collection = ()) -> None:
        self._swap(
            rows.withColumn(SINGLE_PARTITION.column, F.lit(self._version() + 1)),
            self.stored_partitions(),
        )

    def clear(self) -> None:
        """Drop all versions, first adding an empty one so that readers never see partially deleted data."""
        empty_version = self._version() + 1
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD PARTITION ({SINGLE_PARTITION.column} = {empty_version})"
        )
        for version in sorted(map(int, self.stored_partitions())):
            self._drop(version)

    def stored_partitions(
        self, candidates: Collection | None = None
    ) -> set[str | None]:
        return (
            super().stored_partitions() if candidates is None or candidates else set()
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SINGLE_PARTITION.column, F.lit(self._version()))

    def _version(self) -> int:
        return max(map(int, self.stored_partitions()), default=0)


class Namespace:
    """A catalog database, created if missing, whose tables are stored in directories under `location`.

    `id_buckets` is the bucket count for new bucketed tables and defaults to the number of shuffle partitions. It sets
    the number of tasks per id lookup and files per append, and cannot be changed later. Aim for one bucket per
    20 million rows that the largest table will ever hold, and at least one per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        id_buckets: int | None = None,
    ):
        self.spark, self._id_buckets = spark, id_buckets
        self.location = folders.create_directory(spark, location)
        self.name = (
            name
            or f"faultlake_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} is not a plain identifier")
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} COMMENT :location LOCATION :path",
            {"location": self.location, "path": f"{self.location}/_catalog"},
        )
        if spark.catalog.getDatabase(self.name).description != self.location:
            raise ValueError(
                f"The namespace {self.name} exists already, and not for {self.location}"
            )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it is missing. Existing data is preserved."""
        if spec.name not in self._tables:
            self._tables[spec.name] = self._open(spec)
        return self._tables[spec.name]

    def named_tables(self) -> dict[str, DataFrame]:
        """Return the open tables by name for SQL queries, including date partition columns for partition pruning."""
        dfs_by_name = {}
        for name, table in list(self._tables.items()):
            partitioning = table.spec.partitioning
            date_columns = (
                [partitioning.column] if partitioning.data_type == "date" else []
            )
            dfs_by_name[name] = table.scan().select(
                *dict.fromkeys([*table.spec.columns, *date_columns])
            )
        return dfs_by_name

    def sql(self, text: str, parameters: Parameters = None) -> DataFrame:
        """Run a query that uses unqualified table names and `:name` parameter markers."""
        with self._as_current_database():
            return run_query(self.spark, text, parameters, self.named_tables())

    def execute(self, text: str, parameters: Parameters = None) -> None:
        """Like `sql`, for a statement that creates or populates a user table. A failed statement changes nothing.

        SQL does not enforce constraints, so write the library's tables with `faultlake.tables.writes` instead.
        """
        with self._as_current_database(), session_settings(
            self.spark, _write_settings()
        ):
            run_statement(self.spark, text, parameters, self.named_tables())

    @contextmanager
    def _as_current_database(self) -> Iterator[None]:
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _open(self, spec: TableSpec) -> Table:
        name = f"{self.name}.{spec.name}"
        path = f"{self.location}/{spec.name}"
        folders.create_directory(self.spark, path)
        num_buckets = self._settled_buckets(path) if spec.bucketed else 0
        self.spark.sql(
            _build_create_statement(name, spec, num_buckets), {"comment": spec.comment}
        )
        # Spark can only truncate managed tables, and cannot create one over existing files. Setting the location after
        # creation lets a new catalog reuse the files of an earlier one.
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", {"path": path})
        self.spark.catalog.recoverPartitions(name)
        return (VersionedTable if spec.partitioning is SINGLE_PARTITION else Table)(
            self, spec, num_buckets
        )

    def _settled_buckets(self, path: str) -> int:
        """Return the table's original bucket count. It is persisted with the data files, which outlive the catalog."""
        if not folders.list_names(self.spark, f"{path}/_buckets"):
            folders.create_directory(
                self.spark,
                f"{path}/_buckets/{self._id_buckets or shuffle_partitions(self.spark)}",
            )
        num_buckets = int(folders.list_names(self.spark, f"{path}/_buckets")[0])
        if num_buckets < 1 or self._id_buckets not in (None, num_buckets):
            raise ValueError(
                f"{path} has {num_buckets} buckets; to change that, import its rows into a new location"
            )
        return num_buckets


def _parse_partition_value(partition_dir: str) -> str | None:
    value = partition_dir.partition("=")[2]
    return None if value == _NULL_PARTITION else value


def _stringify_partitions(partitions: Collection) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}


def _build_create_statement(name: str, spec: TableSpec, num_buckets: int) -> str:
    # Dynamic partition overwrite replaces only the partitions being written, regardless of the session config.
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(spec.stored_types)})",
        "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')",
        f"PARTITIONED BY ({spec.partitioning.column})",
    ]
    if num_buckets:
        sort_clause = f"SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
        clauses.append(
            f"CLUSTERED BY ({', '.join(spec.bucket_columns)}) {sort_clause} INTO {num_buckets} BUCKETS"
        )
    if spec.comment:
        clauses.append("COMMENT :comment")
    return "\n".join(clauses)
