"""A warehouse of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place is neither atomic nor safe for concurrent readers. Each write therefore
goes to a new folder, and a versioned JSON manifest lists the folders that make up each table::

    <root>/listings/0000000007.json
    <root>/dm/account_turnover_f/batch=<id>/on_date=2018-01-15/part-*.parquet

A job's changes become visible when its manifest is committed; an earlier failure changes nothing.
This module never deletes files: :meth:`Warehouse.obsolete_paths` lists what a retention job can
remove. Only one writer process is supported at a time, but its threads and streams may modify
different tables concurrently.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions.dates import is_in_days
from ledgermill.operators.merge import upsert
from ledgermill.operators.sizing import fits_broadcast, estimate_input_bytes
from ledgermill.schema import DETAIL, LOGS, MART, STAGE, Table
from ledgermill.session import new_folder_writer, run_concurrently
from ledgermill.sources.files import Folder


class ConcurrentModificationError(Exception):
    """Raised on a write conflict. Nothing was committed; reopen the warehouse and retry."""


@dataclass(frozen=True)
class _TableLocation:
    """A table's managed folders and, optionally, the path of attached external data."""

    folders: list[str] = field(default_factory=list)
    attached: str | None = None


@dataclass(frozen=True)
class _Manifest:
    """A versioned snapshot of the warehouse's table locations and stream progress."""

    version: int = 0
    resets: int = 0
    tables: dict[str, _TableLocation] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        data = json.loads(text)
        tables = {
            name: _TableLocation(**location)
            for name, location in data.pop("tables").items()
        }
        return cls(tables=tables, **data)

    def content(self, table: Table) -> _TableLocation:
        return self.tables.get(str(table), _TableLocation())


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _repartition_by_day(df: DataFrame, date_column: str, in_bulk: bool) -> DataFrame:
    """Repartition by date so that a low-volume date is written as a single file.

    Rebalancing also splits a skewed date across tasks, but it only considers byte size, so a single
    task would write every file of a small input. A large input skips the shuffle if ``in_bulk`` is
    set, because each task already has enough rows per date to write well-sized files.
    """
    spark = df.sparkSession
    if fits_broadcast(spark, estimate_input_bytes(df)):
        return df.repartition(spark.sparkContext.defaultParallelism, date_column)
    return df if in_bulk else df.hint("rebalance", col(date_column))


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates. The result is bounded by the date range, not row count."""
    return [day for (day,) in df.select(column).distinct().collect()]


class Warehouse:
    """The tables under ``root``, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._publishing = threading.Lock()
        self._listing = _Manifest()
        if manifests := self.root.names_in("listings"):
            self._listing = _Manifest.from_json(
                self.root.read_text(f"listings/{manifests[-1]}")
            )

    def reopen(self) -> Warehouse:
        """Return a new instance loaded only from persisted state, as after a process restart."""
        return Warehouse(self.spark, self.root.path)

    def table_names(self) -> list[str]:
        """Return the names of all existing tables, as ``layer.name``."""
        return sorted(self._listing.tables)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return str(table) in self._listing.tables

    def days(self, table: Table) -> list[date]:
        """Return the sorted dates of a partitioned table's partition folders."""
        return sorted(
            {
                _parse_partition_date(folder)
                for folder in self._listing.content(table).folders
            }
        )

    def folder_count(self, table: Table) -> int:
        """Return the number of managed folders that make up the table."""
        return len(self._listing.content(table).folders)

    def read(self, table: Table, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table, or only its partitions for ``days``. Raise if the table does not exist.

        The result is a snapshot and does not reflect later commits.
        """
        if not self.has(table):
            raise FileNotFoundError(f"there is no table {table} in {self.root.path}")
        return self.read_if_any(table, days)

    def read_if_any(
        self, table: Table, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        location = self._listing.content(table)
        folders, dfs = location.folders, []
        if location.attached:
            dfs.append(self.spark.read.schema(table.ddl).parquet(location.attached))
        if days is not None:
            requested_days = set(days)
            folders = [
                folder
                for folder in folders
                if _parse_partition_date(folder) in requested_days
            ]
            dfs = [df.filter(is_in_days(table.day, requested_days)) for df in dfs]
        if folders:
            base_path = f"{self.root.path}/{table.layer}/{table.name}"
            reader = self.spark.read.schema(f"{table.ddl}, batch string").option(
                "basePath", base_path
            )
            paths = [f"{base_path}/{folder}" for folder in folders]
            dfs.append(reader.parquet(*paths).selectExpr(*table.columns))
        if not dfs:
            null_columns = ", ".join(
                f"CAST(NULL AS {f.type}) AS {f.name}" for f in table.fields
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        return reduce(DataFrame.unionByName, dfs)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the stream's checkpoint location. A warehouse reset starts a new checkpoint."""
        return f"{self.root.path}/streams/{self._listing.resets}/{stream_name}"

    def last_batch(self, stream_name: str) -> int:
        """Return the ID of the stream's last committed micro-batch, or -1 if there is none."""
        return self._listing.stream_batches.get(stream_name, -1)

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded manifests and of data folders that no table references.

        They are safe to delete when no job is writing and no reader holds an older snapshot.
        """
        obsolete = [f"listings/{name}" for name in self.root.names_in("listings")[:-1]]
        current = self.reopen()
        for layer in (STAGE, DETAIL, MART, LOGS):
            for name in self.root.names_in(layer):
                obsolete += [
                    f"{layer}/{name}/{f}" for f in current._unused_folders(layer, name)
                ]
        return [f"{self.root.path}/{path}" for path in obsolete]

    def _unused_folders(self, layer: str, name: str) -> Iterator[str]:
        used_folders = set(
            self._listing.tables.get(f"{layer}.{name}", _TableLocation()).folders
        )
        used_batches = {folder.partition("/")[0] for folder in used_folders}
        for batch in self.root.names_in(f"{layer}/{name}"):
            if batch not in used_batches:
                yield batch
            elif batch not in used_folders:
                partitions = {
                    f"{batch}/{day}"
                    for day in self.root.names_in(f"{layer}/{name}/{batch}")
                }
                yield from sorted(partitions - used_folders)

    @contextmanager
    def changes(self) -> Iterator[ChangeSet]:
        """Collect changes to any tables, then write and commit them atomically on exit."""
        base = self._listing
        changes = ChangeSet(self, base)
        yield changes
        writes = [partial(self._write, *args) for args in changes.added]
        writes += [partial(self._write_parted, *args) for args in changes.parted]
        new_folders = [
            item
            for result in run_concurrently(self.spark, writes)
            for item in result.items()
        ]
        with self._publishing:
            current = self._listing
            if any(
                current.tables.get(name) != base.tables.get(name)
                for name in changes.kept
            ):
                raise ConcurrentModificationError(
                    f"one of {sorted(changes.kept)} has changed"
                )
            manifest = changes.applied_to(current, new_folders)
            try:
                text = json.dumps(asdict(manifest))
                self.root.create_text(f"listings/{manifest.version:010}.json", text)
            except FileExistsError as error:
                raise ConcurrentModificationError(
                    f"another process wrote to {self.root.path}"
                ) from error
            self._listing = manifest

    def _write(
        self, table: Table, df: DataFrame, in_bulk: bool
    ) -> dict[Table, list[str]]:
        """Write ``df`` to a new batch folder and return the table's new data folders."""
        batch = f"batch={uuid.uuid4().hex}"
        folder = f"{table.layer}/{table.name}/{batch}"
        path = f"{self.root.path}/{folder}"
        df = df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in table.fields)
        )
        if table.day is None:
            new_folder_writer(df).parquet(path)
            return {table: [batch]}
        repartitioned_df = _repartition_by_day(df, table.day, in_bulk)
        new_folder_writer(repartitioned_df).partitionBy(table.day).parquet(path)
        return {table: [f"{batch}/{day}" for day in self.root.names_in(folder)]}

    def _write_parted(
        self, tables: Sequence[Table], df: DataFrame, routing_column: str
    ) -> dict[Table, list[str]]:
        """Write ``df`` once, partitioned by table name, and move each partition to its table."""
        batch = f"batch={uuid.uuid4().hex}"
        folder = f"{STAGE}/unparted/{batch}"
        new_folder_writer(df).partitionBy(routing_column).parquet(
            f"{self.root.path}/{folder}"
        )
        partitions = self.root.names_in(folder)
        nonempty_tables = [
            table for table in tables if f"{routing_column}={table.name}" in partitions
        ]
        for table in nonempty_tables:
            self.root.move(
                f"{folder}/{routing_column}={table.name}",
                f"{table.layer}/{table.name}/{batch}",
            )
        return {table: [batch] if table in nonempty_tables else [] for table in tables}


class ChangeSet:
    """The pending changes of one :meth:`Warehouse.changes` transaction.

    Apart from appends, modify each table at most once per transaction.

    Attributes:
        kept: The retained data of each table changed by more than an append; None if dropped.
        added, parted: The pending single-table and multi-table writes.
    """

    def __init__(self, warehouse: Warehouse, base: _Manifest):
        self.kept: dict[str, _TableLocation | None] = {}
        self.added: list[tuple[Table, DataFrame, bool]] = []
        self.parted: list[tuple[Sequence[Table], DataFrame, str]] = []
        self._stream_batches: dict[str, int] = {}
        self._is_reset = False
        self._warehouse = warehouse
        self._base = base

    def reset(self, tables: Iterable[Table]) -> None:
        """Drop all tables, clear all stream progress, and create ``tables`` as empty tables."""
        self.kept = dict.fromkeys(self._base.tables) | {
            str(table): _TableLocation() for table in tables
        }
        self._is_reset = True

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data as the table's content without copying or modifying it."""
        self.kept[str(table)] = _TableLocation(attached=path)

    def drop(self, table: Table) -> None:
        """Drop the table if it exists."""
        self.kept[str(table)] = None

    def append(self, table: Table, df: DataFrame, in_bulk: bool = False) -> None:
        """Append rows, creating the table if it does not exist.

        Set ``in_bulk`` to skip the shuffle by date when each task already has many rows per date.
        """
        self.added.append((table, df, in_bulk))

    def append_parted(
        self, tables: Sequence[Table], df: DataFrame, routing_column: str
    ) -> None:
        """Append to several unpartitioned tables in one pass.

        ``routing_column`` holds the name of each row's target table.
        """
        self.parted.append((tables, df, routing_column))

    def create(self, table: Table, df: DataFrame) -> None:
        """Create the table from ``df``. Raise if it already exists."""
        if str(table) in self._base.tables:
            raise FileExistsError(f"table {table} already exists")
        self.replace(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.drop(table)
        self.append(table, df)

    def compact(self, table: Table) -> None:
        """Compact the small folders left by appends into a single batch folder."""
        self.replace(table, self._warehouse.read_if_any(table).hint("rebalance"))

    def drop_days(self, table: Table, days: Collection[date]) -> None:
        """Drop the partitions for ``days`` from a managed (not attached) table."""
        folders = self._base.content(table).folders
        self.kept[str(table)] = _TableLocation(
            [name for name in folders if _parse_partition_date(name) not in days]
        )

    def replace_days(
        self, table: Table, df: DataFrame, days: Iterable[date], in_bulk: bool = False
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving other partitions untouched.

        An attached table has no partition folders to retain, so it is copied into the warehouse
        the first time it is modified.
        """
        replaced_days = set(days)
        location = self._base.content(table)
        if location.attached:
            retained_df = self._warehouse.read(table).filter(
                f"NOT {is_in_days(table.day, replaced_days)}"
            )
            self.replace(table, retained_df.unionByName(df.select(table.columns)))
        else:
            self.drop_days(table, replaced_days)
            self.append(table, df, in_bulk)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        days: Iterable[date] | None = None,
    ) -> None:
        """Write ``merge_fn(stored, df)``, reading and rewriting only the affected partitions.

        Pass ``days`` if they are known, to avoid an extra scan of ``df``.
        """
        location = self._base.content(table)
        if table.day is None or location.attached or not location.folders:
            self.replace(table, merge_fn(self._warehouse.read_if_any(table), df))
        else:
            days = distinct_days(df, table.day) if days is None else list(days)
            self.replace_days(
                table, merge_fn(self._warehouse.read(table, days), df), days
            )

    def upsert(
        self, table: Table, df: DataFrame, days: Iterable[date] | None = None
    ) -> None:
        """Upsert ``df`` on the table's key: overwrite matching rows and insert the rest."""
        self.merge(table, df, partial(upsert, key=table.key), days)

    def mark_batch(self, stream_name: str, batch_id: int) -> None:
        """Record the stream's micro-batch ID in this commit so that a replay can be skipped."""
        self._stream_batches[stream_name] = batch_id

    def applied_to(
        self, manifest: _Manifest, new_folders: list[tuple[Table, list[str]]]
    ) -> _Manifest:
        """Build the next manifest version from these changes and the newly written folders."""
        tables = manifest.tables | self.kept
        for table, folders in new_folders:
            location = tables.get(str(table)) or _TableLocation()
            tables[str(table)] = _TableLocation(
                location.folders + folders, location.attached
            )
        return _Manifest(
            version=manifest.version + 1,
            resets=manifest.resets + self._is_reset,
            tables={
                name: location
                for name, location in tables.items()
                if location is not None
            },
            stream_batches=(
                {} if self._is_reset else manifest.stream_batches | self._stream_batches
            ),
        )
