"""Versioned Parquet tables with atomic multi-table commits.

A run writes new folders and never modifies existing ones. It then commits a small JSON manifest, the version file,
that lists the folders of every table. Readers use the latest manifest, so partial writes from a failed run are never
visible and earlier versions remain readable. A warehouse supports one writer at a time.

A keyed table is merge-on-read: a *base* folder and at most one *delta* folder, whose rows override those of the base.
Both are bucketed by the key, so neither reading the table nor looking up a batch in it shuffles the stored rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.runtime.buckets import BucketSpec, compute_num_buckets
from stayledger.runtime.files import Location
from stayledger.runtime.parquet import (
    TABLE_OPTIONS,
    WriteResult,
    observe_write,
    create_empty_df,
)
from stayledger.runtime.sizes import fits_broadcast
from stayledger.runtime.skew import find_hot_keys

# Small appended folders are compacted into one when their count exceeds this limit.
MAX_FOLDERS = 16
SMALL_FOLDER_ROWS = 1_000_000

_LAYOUT_FIELDS = ("key", "sorted_by", "bucketed_by")


@dataclass(frozen=True)
class Table:
    """A table definition. If set, ``key`` is a unique, non-null primary key and the table supports upserts.

    The table is bucketed by its key, or otherwise by ``bucketed_by`` if set. The files of a bucketed table are sorted
    by ``sorted_by`` to enable data skipping for filters on those columns.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()

    def buckets(self, num_buckets: int) -> BucketSpec | None:
        """Return the bucket spec for a folder with ``num_buckets`` buckets, or None if the table is not bucketed."""
        return (
            BucketSpec(num_buckets, columns)
            if (columns := self.key or self.bucketed_by)
            else None
        )

    def describe(self) -> dict[str, Any]:
        """Serialize the table definition for the manifest."""
        return {
            "schema": self.schema.jsonValue(),
            **{attr: getattr(self, attr) for attr in _LAYOUT_FIELDS},
        }

    @classmethod
    def described(cls, name: str, metadata: dict[str, Any]) -> Table:
        """Deserialize a table definition produced by :meth:`describe`."""
        return cls(
            name,
            StructType.fromJson(metadata["schema"]),
            *(tuple(metadata[attr]) for attr in _LAYOUT_FIELDS),
        )


class Folder(TypedDict):
    """Metadata for the output folder of one write. ``path`` is relative to the warehouse root."""

    path: str
    rows: int
    buckets: int


class Warehouse:
    """The tables under one root folder, which is created by the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of ``version``, by default the latest. Later commits do not affect it."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def read(self, table: Table | str) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the writes of a ``with`` block atomically on exit. Nothing is committed if the block raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def begin(self) -> Transaction:
        """Begin a transaction on the latest version."""
        return Transaction(self, self.latest_version())

    def latest_version(self) -> int:
        """Return the latest version number, which equals the number of commits."""
        latest_manifest = self._location("_versions/*.json").last_match()
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List the manifests older than the latest ``keep_versions`` and the folders no retained version references.

        Call this only when no writer is active, or its uncommitted folders will be listed as unused.
        """
        manifests = (
            name
            for name in self._location("_versions").names()
            if name.endswith(".json")
        )
        versions = [int(name.removesuffix(".json")) for name in manifests]
        expired_versions = versions[:-keep_versions]
        snapshots = map(self.snapshot, versions[-keep_versions:])
        paths = (
            folder["path"]
            for snapshot in snapshots
            for folders in snapshot.folders.values()
            for folder in folders
        )
        referenced_paths = {path.partition("/destination=")[0] for path in paths}
        tables = sorted(self.snapshot().tables.keys() & self._location("").names())
        stored_paths = (
            f"{table}/{name}"
            for table in tables
            for name in self._location(table).names()
        )
        orphaned_paths = (
            self._location(path)
            for path in stored_paths
            if path not in referenced_paths
        )
        return [
            str(location)
            for location in (*map(self.version_file, expired_versions), *orphaned_paths)
        ]

    def version_file(self, version: int) -> Location:
        """Return the path of the manifest for ``version``."""
        return self._location(f"_versions/{version:010d}.json")

    def _location(self, path: str) -> Location:
        return Location(self.spark, f"{self.root}/{path}")


class Snapshot:
    """A consistent view of all tables at one version, with the ``bookmarks`` that track job progress."""

    def __init__(self, warehouse: Warehouse, version: int):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        manifest = (
            json.loads(warehouse.version_file(version).read_text()) if version else {}
        )
        self.bookmarks: dict[str, Any] = manifest.get("bookmarks", {})
        self.folders: dict[str, list[Folder]] = manifest.get("folders", {})
        self.tables = {
            name: Table.described(name, metadata)
            for name, metadata in manifest.get("tables", {}).items()
        }
        self._opened: dict[str, DataFrame] = {}
        self._expected_rows: dict[str, int] = {}

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. Passing the definition of a table that was never written returns an empty DataFrame."""
        if isinstance(table, str):
            table = self.tables[table]
        return self._combine(table, self.folders.get(table.name, []))

    def read_for(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Read the stored rows needed for a join with ``batch_df``, broadcasting or shuffling only the batch's keys."""
        stored_df = self.read(table)
        keys_df = batch_df.select(*table.key)
        if not self.folders.get(table.name) or fits_broadcast(stored_df):
            return stored_df
        distribute = (
            F.broadcast
            if fits_broadcast(keys_df)
            else table.buckets(self._bucket_number(table)).deal
        )
        return stored_df.join(
            distribute(keys_df.distinct()), list(table.key), "left_semi"
        ).select(*stored_df.columns)

    def parts(self, table: Table) -> list[DataFrame]:
        """Return one DataFrame per folder of a bucketed table. Join them separately, as a union loses the bucketing."""
        return [
            self._open(table, folder) for folder in self.folders.get(table.name, [])
        ]

    def current_parts(self, table: Table) -> list[DataFrame]:
        """Return the :meth:`parts` of a keyed table without superseded rows, or one empty part if it has none."""
        parts: list[DataFrame] = []
        for part_df in self.parts(table):
            parts = [
                *(
                    df.join(part_df.select(*table.key), list(table.key), "left_anti")
                    for df in parts
                ),
                part_df,
            ]
        return parts or [self.read(table)]

    def buckets_of(self, table: Table) -> BucketSpec | None:
        """Return the table's current bucket spec, or None if it is not bucketed."""
        return table.buckets(self._bucket_number(table))

    def rows_written(self, table: Table) -> int:
        """Return the row count from folder metadata, without a scan. Includes superseded rows of a keyed table."""
        return sum(folder["rows"] for folder in self.folders.get(table.name, []))

    def path_of(self, folder: Folder) -> str:
        """Return the full path of ``folder``."""
        return f"{self.warehouse.root}/{folder['path']}"

    def _bucket_number(self, table: Table) -> int:
        folders = self.folders.get(table.name)
        return folders[0]["buckets"] if folders else self._new_bucket_number(table)

    def _new_bucket_number(self, table: Table) -> int:
        """Choose a bucket count. A table bucketed by another table's key reuses its count for shuffle-free joins."""
        for other in list(self.tables.values()):
            if (
                other.key
                and other.key == table.bucketed_by
                and (folders := self.folders.get(other.name))
            ):
                return folders[0]["buckets"]
        return compute_num_buckets(self.spark, self._expected_rows.get(table.name, 0))

    def _combine(self, table: Table, folders: Sequence[Folder]) -> DataFrame:
        def merge_by_key(base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
            return delta_df.unionByName(
                base_df.join(delta_df.select(*table.key), list(table.key), "left_anti")
            )

        if not folders:
            return create_empty_df(self.spark, table.schema)
        if table.key:
            return reduce(
                merge_by_key, (self._open(table, folder) for folder in folders)
            )
        return self.spark.read.schema(table.schema).parquet(*map(self.path_of, folders))

    def _open(self, table: Table, folder: Folder) -> DataFrame:
        if (path := self.path_of(folder)) not in self._opened:
            self._opened[path] = table.buckets(folder["buckets"]).read(
                self.spark, path, table.schema
            )
        return self._opened[path]


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, and different tables may be written concurrently.

    Each write returns only the rows it wrote, along with any aggregate ``metrics`` observed during the write.
    """

    def create(self, *tables: Table) -> None:
        """Create each of ``tables`` if it does not exist, leaving existing tables unchanged."""
        for table in tables:
            existing = self.tables.setdefault(table.name, table)
            if (existing.key, existing.schema.simpleString()) != (
                table.key,
                table.schema.simpleString(),
            ):
                raise ValueError(
                    f"table {table.name} is stored with other columns or another key"
                )
            self.folders.setdefault(table.name, [])

    def clear(self, *tables: Table) -> None:
        """Create or replace ``tables`` as empty tables."""
        for table in tables:
            self.tables[table.name], self.folders[table.name] = table, []

    def buckets_for(self, table: Table, batch_df: DataFrame) -> BucketSpec | None:
        """Return the bucket spec for processing the raw ``batch_df`` so that the upsert needs no further shuffle.

        An empty table's bucket count is sized for the batch. Returns None if a hot key would skew its bucket.
        """
        if not self.folders.get(table.name):
            self._expected_rows[table.name] = batch_df.count()
        return (
            None
            if find_hot_keys(batch_df.dropna(subset=table.key), table.key)
            else self.buckets_of(table)
        )

    def replace(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Overwrite the table with ``rows``."""
        self.clear(table)
        return self._add(table, rows, metrics)

    def append(self, table: Table, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append ``rows`` to a table that has no key."""
        if table.key:
            raise ValueError(f"table {table.name} has a key; upsert into it")
        return self._add(table, rows, metrics)

    def upsert(
        self, table: Table, rows: DataFrame, is_dealt: bool = False, **metrics: Column
    ) -> WriteResult:
        """Upsert ``rows``, which must be unique by key, fully replacing stored rows with matching keys.

        Set ``is_dealt`` to skip the shuffle if the rows were read from the table's buckets and keep that partitioning.
        """
        if not table.key:
            raise ValueError(f"table {table.name} has no key; append to it")
        return self._add(table, rows, metrics, is_dealt)

    def distribute(
        self, tables: Sequence[Table], rows: DataFrame, **metrics: Column
    ) -> WriteResult:
        """Append each row to the table named by its ``destination``, in one job. ``tables`` must be unbucketed.

        Rows with a null destination only contribute to ``metrics``. Returns the write result for the first table.
        """
        path = self._new_path(tables[0])
        destination = F.col("destination")

        def write(observed_df: DataFrame) -> DataFrame:
            writer = observed_df.filter(destination.isNotNull()).write.options(
                **TABLE_OPTIONS
            )
            writer.partitionBy("destination").parquet(f"{self.warehouse.root}/{path}")
            return observed_df

        self.create(*tables)
        row_counts = {
            table.name: F.count_if(destination == table.name) for table in tables
        }
        stats = observe_write(rows, write, **row_counts, **metrics).figures
        folders = [
            Folder(path=f"{path}/destination={name}", rows=stats.pop(name), buckets=0)
            for name in row_counts
        ]
        for table, folder in zip(tables, folders):
            self._attach(table, folder)
        first = folders[0]
        return WriteResult(
            self._combine(tables[0], [first] if first["rows"] else []),
            first["rows"],
            stats,
        )

    def compact(self, table: Table) -> None:
        """Compact the table into one folder, with the bucket count that a new table of its size would get."""
        self._expected_rows[table.name] = self.rows_written(table)
        needs_rebucketing = table.buckets(
            self._new_bucket_number(table)
        ) != self.buckets_of(table)
        if needs_rebucketing:
            self.replace(table, self.read(table))
        elif len(self.folders.get(table.name, [])) > 1:
            self._rewrite(table, 0)

    def commit(self) -> None:
        """Commit the next version. Raises ``FileExistsError`` if a concurrent writer has already committed it."""
        tables = {name: table.describe() for name, table in self.tables.items()}
        manifest = {
            "bookmarks": self.bookmarks,
            "folders": self.folders,
            "tables": tables,
        }
        self.warehouse.version_file(self.version + 1).publish_text(json.dumps(manifest))

    def _add(
        self,
        table: Table,
        rows: DataFrame,
        metrics: dict[str, Column],
        is_dealt: bool = False,
    ) -> WriteResult:
        self.create(table)
        conformed_df = rows.select(*table.schema.names).to(table.schema)
        folder, result = self._write(table, conformed_df, metrics, is_dealt)
        self._attach(table, folder)
        return result

    def _attach(self, table: Table, folder: Folder) -> None:
        if not folder["rows"]:
            return
        self.folders[table.name].append(folder)
        row_counts = [folder["rows"] for folder in self.folders[table.name]]
        compaction_start = max(
            (i + 1 for i, count in enumerate(row_counts) if count > SMALL_FOLDER_ROWS),
            default=0,
        )
        if table.key and len(row_counts) > 2:
            # Rewrite the base once the cumulative cost of rewriting the delta for each batch matches a full rewrite.
            base_rows, delta_rows, batch_rows = row_counts
            self._rewrite(
                table,
                (
                    0
                    if (delta_rows + batch_rows) ** 2 >= 2 * base_rows * batch_rows
                    else 1
                ),
            )
        elif len(row_counts) - compaction_start > MAX_FOLDERS:
            self._rewrite(table, compaction_start)

    def _rewrite(self, table: Table, start: int) -> None:
        """Compact the table's folders from index ``start`` onward into one. A keyed table's rows are not shuffled."""
        folders = self.folders[table.name]
        folders[start:] = [
            self._write(
                table,
                self._combine(table, folders[start:]),
                {},
                is_dealt=bool(table.key),
            )[0]
        ]

    def _write(
        self, table: Table, rows: DataFrame, metrics: dict[str, Column], is_dealt: bool
    ) -> tuple[Folder, WriteResult]:
        bucket_spec = table.buckets(self._bucket_number(table))
        folder = Folder(
            path=self._new_path(table),
            rows=0,
            buckets=bucket_spec.number if bucket_spec else 0,
        )

        def write(observed_df: DataFrame) -> DataFrame:
            if bucket_spec:
                return bucket_spec.write(
                    observed_df,
                    self.path_of(folder),
                    table.sorted_by or bucket_spec.columns,
                )
            observed_df.write.options(**TABLE_OPTIONS).parquet(self.path_of(folder))
            return self._combine(table, [folder])

        result = observe_write(
            bucket_spec.deal(rows) if bucket_spec and not is_dealt else rows,
            write,
            **metrics,
        )
        return folder | {"rows": result.row_count}, result

    def _new_path(self, table: Table) -> str:
        return f"{table.name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
