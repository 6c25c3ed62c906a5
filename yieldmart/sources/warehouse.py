"""Versioned Parquet tables with atomic writes.

Spark's overwrite deletes a Parquet folder before writing it, and an append that fails during
commit leaves partial output. Neither is safe for a restartable run, so every write goes to a new
folder and becomes visible only once a small version manifest lists it::

    <location>/<layer>/<table>/write=<uuid>/[<partition>/]...parquet
    <location>/<layer>/<table>/_versions/0000000007.json

This module never deletes files, so a DataFrame remains a snapshot of the version it was read from.
``unused_folders`` lists what a retention job can delete. Each table supports one writer at a time.

A folder of plain ``<table>.parquet`` exports can also be opened as a warehouse.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from yieldmart.operators.keyed import surrogate_id_after, union_all
from yieldmart.sources.files import HadoopFileSystem, Journal
from yieldmart.sources.scratch import new_scratch_path
from yieldmart.tables import ARCHIVE_TABLES, FOREIGN_KEYS, Table, to_ddl

_WRITE_PREFIX = "write="


class _Write(NamedTuple):
    """A data folder: one partition of a write, or an entire unpartitioned write or export.

    ``parent`` is set if the data is stored outside the table's own folder. ``replaced`` lists the
    overwritten partitions to filter out when reading an export.
    """

    name: str
    parent: str | None = None
    label: str | None = None
    partition: str | None = None
    replaced: Sequence[str] = ()


class _TableVersion(NamedTuple):
    """A table snapshot. ``last_id`` is the highest id assigned so far, if known."""

    number: int
    columns: Mapping[str, str]
    writes: list[_Write]
    last_id: int | None = None


class Warehouse:
    """A collection of tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark, location)
        self.location = self._files.absolute(location)
        self._journals: dict[str, Journal] = {}
        self._last_reads: dict[tuple[str, ...], tuple[int, DataFrame]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def branch(self, tables: Iterable[Table]) -> Warehouse:
        """Create a scratch warehouse with zero-copy clones of ``tables``.

        Writes to the branch do not affect this warehouse.
        """
        branch = Warehouse.scratch(self.spark)
        for table in tables:
            version = self._existing(table)
            writes = [
                w._replace(parent=w.parent or self._folder(table))
                for w in version.writes
            ]
            branch._publish(table, version._replace(number=0), writes)
        return branch

    def create(self, tables: Iterable[Table], layers: Iterable[str] = ()) -> None:
        """Create any missing layers and tables. New tables start empty."""
        for layer in layers:
            self._files.make_folder(f"{self.location}/{layer}")
        for table in tables:
            if not self.exists(table):
                self.truncate(table)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written."""
        return self._stored(table) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version. The file listing is cached per version."""
        version = self._existing(table)
        cache_key = (table.name, *table.notes)
        cached_version, df = self._last_reads.get(cache_key, (None, None))
        if cached_version != version.number:
            df = self._scan(table, version)
            self._last_reads[cache_key] = version.number, df
        return df

    def read_partitions(self, table: Table, partitions: Sequence) -> DataFrame:
        """Read the given partitions, pruning the others before listing files."""
        version = self._existing(table)
        selected = {None, *map(str, partitions)}
        writes = [write for write in version.writes if write.partition in selected]
        df = self._scan(table, version._replace(writes=writes))
        return df.filter(F.expr(table.partitioning.sql).isin(list(partitions)))

    def append(self, table: Table, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, replacing any earlier append with the same ``label``."""
        version = self._current(table)
        retained_writes = [
            w for w in version.writes if label is None or w.label != label
        ]
        self._publish(
            table, version, [*retained_writes, *self._write(table, df, label)]
        )

    def insert(
        self, table: Table, df: DataFrame, row_index: Column | None = None
    ) -> None:
        """Insert ``df`` with new surrogate ids that increase across writes.

        Within a write, ids follow ``row_index`` (unique and zero-based) if given, or else row order.
        """
        version = self._current(table)
        self._insert(table, version, version.writes, df, row_index)

    def last_id(self, table: Table) -> int:
        """Return the id high-water mark, above which all ids are unused.

        Inserts record it in the manifest. After any other write it is recomputed from the table,
        its archive and the foreign keys that reference it, so an id is never reused for an
        unrelated row.
        """
        recorded_id = self._current(table).last_id
        if recorded_id is not None:
            return recorded_id
        references = [
            (fk.table, fk.column) for fk in FOREIGN_KEYS if fk.target.name == table.name
        ]
        if archive := ARCHIVE_TABLES.get(table.name):
            references.append((archive, "id"))
        id_dfs = [
            self.read(source_table).selectExpr(f"{column} as id")
            for source_table, column in [(table, "id"), *references]
            if self.folder_count(source_table)
        ]
        return (
            union_all(id_dfs).selectExpr("greatest(max(id), 0)").first()[0]
            if id_dfs
            else 0
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(table, self._current(table), self._write(table, df))

    def replace_partitions(
        self, table: Table, partitions: Sequence, df: DataFrame
    ) -> None:
        """Atomically drop the given partitions and append ``df``."""
        version = self._current(table)
        retained_writes = _exclude_partitions(version.writes, partitions)
        self._publish(
            table,
            version,
            [*retained_writes, *self._write(table, repartition_for_write(table, df))],
        )

    def replace_day(
        self,
        table: Table,
        day: date,
        df: DataFrame,
        preserved_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the ``day`` partition with ``df`` under new ids, keeping ``preserved_df``."""
        version = self._current(table)
        dated_df = df.withColumn(table.partitioning.column, lit(day))
        retained_writes = _exclude_partitions(version.writes, [day])
        if preserved_df is not None:
            retained_writes += self._write(table, preserved_df)
        self._insert(table, version, retained_writes, dated_df)

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table, keeping its schema."""
        self._publish(table, self._current(table), [])

    def compact(self, table: Table) -> None:
        """Compact each partition into a single folder of well-sized files.

        Partitions already in a single folder are skipped. A table with unpartitioned data, such
        as an export, is rewritten in full.
        """
        folder_counts = Counter(
            write.partition for write in self._current(table).writes
        )
        if None in folder_counts:
            self.replace(table, repartition_for_write(table, self.read(table)))
        elif fragmented := [
            partition for partition, count in folder_counts.items() if count > 1
        ]:
            self.replace_partitions(
                table, fragmented, self.read_partitions(table, fragmented)
            )

    def folder_count(self, table: Table) -> int:
        """Return the number of write folders in the table's current version."""
        return len(
            {write.name.partition("/")[0] for write in self._current(table).writes}
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the partitions that have been written and still contain rows."""
        return {
            write.partition for write in self._current(table).writes if write.partition
        }

    def stored_tables(self) -> list[Table]:
        """List every table written to this warehouse, with its stored schema."""
        tables = []
        for versions_path in self._files.matches(f"{self.location}/*/*/_versions"):
            *_, layer, name, _ = versions_path.split("/")
            tables.append(
                Table(name, layer, self._current(Table(name, layer, {})).columns)
            )
        return tables

    def unused_folders(self, table: Table) -> list[str]:
        """List unreferenced write and partition folders: superseded, failed or still in progress."""
        referenced = {
            f"{self._folder(table)}/{write.name}"
            for write in self._current(table).writes
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folders = []
        for path in self._files.matches(f"{self._folder(table)}/{_WRITE_PREFIX}*"):
            folders += (
                self._files.matches(f"{path}/*=*")
                if path in referenced_parents
                else [path]
            )
        return [folder for folder in folders if folder not in referenced]

    def journal(self, folder: str) -> Journal:
        """Return the journal stored in ``folder``, relative to the warehouse location."""
        return self._journals.setdefault(
            folder, Journal(self._files, f"{self.location}/{folder}")
        )

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _versions(self, table: Table) -> Journal:
        return self.journal(f"{table.layer}/{table.name}/_versions")

    def _stored(self, table: Table) -> _TableVersion | None:
        version_number, manifest = self._versions(table).newest()
        if manifest:
            writes = [_Write(**write) for write in manifest["writes"]]
            return _TableVersion(
                version_number, manifest["columns"], writes, manifest["last_id"]
            )
        export_name = f"{table.name}.parquet"
        if self._files.exists(f"{self.location}/{export_name}"):
            return _TableVersion(0, table.columns, [_Write(export_name, self.location)])
        return None

    def _current(self, table: Table) -> _TableVersion:
        return self._stored(table) or _TableVersion(0, table.columns, [])

    def _existing(self, table: Table) -> _TableVersion:
        if version := self._stored(table):
            return version
        raise FileNotFoundError(f"There is no table {table.name} in {self.location}")

    def _scan(self, table: Table, version: _TableVersion) -> DataFrame:
        columns = {**version.columns, **table.notes}
        if not version.writes:
            null_exprs = ", ".join(
                f"cast(null as {dtype}) as {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"select {null_exprs} limit 0")
        scan_groups = defaultdict(list)
        for write in version.writes:
            base_path = write.parent or self._folder(table)
            scan_groups[base_path, tuple(write.replaced)].append(write.name)
        dfs = []
        for (base_path, replaced), names in scan_groups.items():
            reader = self.spark.read.schema(to_ddl(columns)).option(
                "basePath", base_path
            )
            df = reader.parquet(*(f"{base_path}/{name}" for name in names)).selectExpr(
                *columns
            )
            if replaced:
                df = df.filter(
                    ~F.expr(table.partitioning.sql).cast("string").isin(*replaced)
                )
            dfs.append(df)
        return union_all(dfs)

    def _insert(
        self,
        table: Table,
        base_version: _TableVersion,
        retained_writes: list[_Write],
        df: DataFrame,
        row_index: Column | None = None,
    ) -> None:
        last_id = self.last_id(table)
        observation = Observation()
        id_col = (
            surrogate_id_after(last_id)
            if row_index is None
            else row_index + (last_id + 1)
        )
        with_ids_df = df.withColumn("id", id_col).observe(
            observation, F.expr("max(id) as id")
        )
        writes = self._write(table, with_ids_df)
        max_id = observation.get["id"]
        self._publish(
            table,
            base_version,
            [*retained_writes, *writes] if max_id else retained_writes,
            max_id or last_id,
        )

    def _write(
        self, table: Table, df: DataFrame, label: str | None = None
    ) -> list[_Write]:
        name = f"{_WRITE_PREFIX}w{uuid.uuid4().hex}"
        folder = f"{self._folder(table)}/{name}"
        df = _conform_to_schema(table, df)
        partitioning = table.partitioning
        if partitioning is None:
            df.write.parquet(folder)
            return [_Write(name, label=label)]
        df = df.withColumn(partitioning.column, F.expr(partitioning.sql))
        df.write.parquet(
            folder, partitionBy=[partitioning.column, *partitioning.within]
        )
        values = (
            path.rpartition("=")[2] for path in self._files.matches(f"{folder}/*=*")
        )
        return [
            _Write(f"{name}/{partitioning.column}={v}", label=label, partition=v)
            for v in values
        ]

    def _publish(
        self,
        table: Table,
        base_version: _TableVersion,
        writes: list[_Write],
        last_id: int | None = None,
    ) -> None:
        entries = [write._asdict() for write in writes]
        manifest = {
            "columns": base_version.columns,
            "writes": entries,
            "last_id": last_id,
        }
        self._versions(table).record(manifest, after=base_version.number)


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance ``df`` by the table's partition column, if any, to write well-sized files."""
    if table.partitioning is None:
        return df.hint("rebalance")
    partition_col = table.partitioning.column
    return df.withColumn(partition_col, F.expr(table.partitioning.sql)).hint(
        "rebalance", partition_col
    )


def _exclude_partitions(writes: list[_Write], partitions: Sequence) -> list[_Write]:
    excluded = set(map(str, partitions))
    return [
        (
            write
            if write.partition
            else write._replace(replaced=sorted({*write.replaced, *excluded}))
        )
        for write in writes
        if write.partition not in excluded
    ]


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's columns, failing on nulls in non-nullable columns."""
    select_exprs = []
    for name, dtype in {**table.columns, **table.notes}.items():
        expr = f"cast({name} as {dtype})"
        if name in table.columns and name not in table.nullable:
            expr = (
                f"coalesce({expr}, raise_error('{table.name}.{name} must not be null'))"
            )
        select_exprs.append(f"{expr} as {name}")
    return df.selectExpr(*select_exprs)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the warehouse or export folder at ``location``."""
    warehouse = Warehouse(spark, location)
    return [warehouse.read(table) for table in tables]


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read one table from the warehouse or export folder at ``location``."""
    return Warehouse(spark, location).read(table)
