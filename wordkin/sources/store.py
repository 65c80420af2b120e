"""Parquet tables with transactional overwrite, append and upsert.

Parquet has no ``MERGE``, and overwriting a directory breaks concurrent readers. Each write therefore goes to a new
load directory, ``<store>/<table>/load=<id>/``, and a versioned manifest under ``<store>/_manifests`` lists the
directories of each table. All tables in a transaction commit atomically; an interrupted job leaves the previous
manifest in effect.

Upserts are merge-on-read: only the incoming rows are written, readers merge them by key, and small loads are
compacted as they accumulate. Concurrent jobs may share a store as long as they write to different tables. This module
never deletes files; ``Store.unused_folders`` lists cleanup candidates for a retention job.
"""

import bisect
import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from wordkin.operators.partitioning import broadcast_if_small
from wordkin.sources import files
from wordkin.sources.scratch import materialize

MAX_UNCOMPACTED_LOADS = 12


class ConcurrentLoadError(RuntimeError):
    """Raised when two jobs modify the same table concurrently. The later job commits nothing and is safe to retry."""


class MergeStrategy(Enum):
    """How an upserted row is merged with an existing row that has the same key."""

    REPLACE = auto()
    GREATEST = auto()
    SUM = auto()


@dataclass(frozen=True)
class Table:
    """A table definition. ``MergeStrategy.GREATEST`` compares the non-key columns in schema order.

    ``shard_by`` is a numeric SQL expression. Each load is partitioned by it, so filtered reads can prune partitions.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    merge: MergeStrategy = MergeStrategy.REPLACE
    partition_by: tuple[str, ...] = ()
    shard_by: str | None = None

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame, *more: Column) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema, then append the columns in ``more``."""
        fields = self.fields
        if missing := set(fields.names) - set(df.columns):
            raise ValueError(f"rows for {self.name} lack the columns {sorted(missing)}")
        casts = (
            expr(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()}) `{field.name}`"
            )
            for field in fields
        )
        return df.select(*casts, *more)


class Snapshot:
    """A view of all tables in a store, as defined by one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def names(self) -> set[str]:
        """Return the names of the tables and text exports that have been written."""
        return set(self.manifest["tables"])

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether ``batch_id`` or a later batch from ``source`` has been committed."""
        return self.manifest["applied"].get(source, -1) >= batch_id

    def read(self, table: Table, only: DataFrame | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written.

        ``only`` holds values of some key columns, or of ``shard``, and filters the scan before rows are merged.
        """
        folders = self.folders(table)
        row_filter = (
            _build_row_filter(table, only)
            if folders and only is not None
            else lambda df: df
        )
        if not table.key or len(folders) < 2:
            df = row_filter(self._scan(table, folders))
        else:
            key_cols = list(table.key)
            base = row_filter(self._scan(table, folders[:1]))
            changes = row_filter(self._scan(table, folders[1:]))
            unchanged = base.join(changes, key_cols, "left_anti")
            if table.merge is not MergeStrategy.REPLACE:
                changes = changes.unionByName(base.join(changes, key_cols, "left_semi"))
            df = unchanged.unionByName(
                _merge_by_key(table, changes), allowMissingColumns=True
            )
        if table.key:
            df = df.filter("deleted IS NULL")
        return df.select(table.fields.names)

    def touched_keys(self, table: Table, other: "Snapshot") -> DataFrame:
        """Return the keys, including duplicates, in files unique to either snapshot. No other rows can differ."""
        return self._scan(
            table, sorted(set(self.folders(table)) ^ set(other.folders(table)))
        ).select(*table.key)

    def text_folder(self, name: str) -> str:
        """Return the current directory of a text export."""
        return f"{self.root}/{name}/{self.manifest['tables'][name][0]}"

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data directories, relative to the table path and oldest first."""
        return self.manifest["tables"].get(table.name, [])

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = f"{table.schema}, deleted BOOLEAN, load STRING, shard BIGINT"
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        table_path = f"{self.root}/{table.name}"
        return (
            self.spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*(f"{table_path}/{f}" for f in folders))
        )


class Transaction(Snapshot):
    """Changes to multiple tables that commit atomically. Reads see the transaction's own uncommitted writes."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.manifest["tables"][table.name] = self._write(table, table.conform(df))

    def replace_text(self, name: str, lines: DataFrame) -> None:
        """Overwrite a text export with ``lines``, which must have a single string column."""
        folder = self._new_folder()
        lines.write.text(f"{self.root}/{name}/{folder}")
        self.manifest["tables"][name] = [folder]

    def replace_partitions(
        self, table: Table, df: DataFrame, emptied: Sequence[Sequence] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` (dynamic partition overwrite).

        ``emptied`` lists partitions, by their leading column values, to clear even if ``df`` has no rows for them.
        """
        new_folders = self._write(table, table.conform(df))
        replaced = (
            *(_get_partition_path(folder) for folder in new_folders),
            *(
                "".join(map("{}={}/".format, table.partition_by, values))
                for values in emptied
            ),
        )
        retained = [
            folder
            for folder in self.folders(table)
            if not _get_partition_path(folder).startswith(replaced)
        ]
        self.manifest["tables"][table.name] = retained + new_folders

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that has no key."""
        self._add(table, table.conform(df))

    def upsert(
        self, table: Table, df: DataFrame, delete_where: str | None = None
    ) -> Snapshot:
        """Upsert ``df`` and return a snapshot containing only the upserted rows.

        ``df`` must have one row per key. Rows matching ``delete_where`` become tombstones that delete their key.
        """
        if delete_where and table.merge is not MergeStrategy.REPLACE:
            raise ValueError(f"{table.name} merges its rows, so it cannot delete them")
        return self._add(
            table,
            table.conform(
                df, expr(f"if({delete_where or 'false'}, true, NULL) AS deleted")
            ),
        )

    def _add(self, table: Table, df: DataFrame) -> Snapshot:
        new_folders = self._write(table, df)
        folders = self.folders(table) + new_folders
        if len(folders) > MAX_UNCOMPACTED_LOADS and not table.partition_by:
            folders = self._compact(table, folders)
        self.manifest["tables"][table.name] = folders
        return Snapshot(
            self.spark, self.root, self.manifest | {"tables": {table.name: new_folders}}
        )

    def _compact(self, table: Table, folders: list[str]) -> list[str]:
        """Compact the newest loads into one. A large old load is rewritten only once newer ones add up to its size."""
        sizes = [
            files.get_total_bytes(self.spark, f"{self.root}/{table.name}/{folder}")
            for folder in folders
        ]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = self._scan(table, folders[start:])
        if table.key:
            df = _merge_by_key(table, df)
        if start == 0:
            df = df.filter("deleted IS NULL")
        return folders[:start] + self._write(table, df.drop("load", "shard"))

    def _new_folder(self) -> str:
        """Return a load directory name that sorts in write order and cannot collide with a failed job's output."""
        self.manifest["writes"] += 1
        return f"load={self.manifest['writes']:012d}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        table_path = f"{self.root}/{table.name}"
        folders = [self._new_folder()]
        partition_by = (
            [*table.partition_by, "shard"] if table.shard_by else table.partition_by
        )
        if table.shard_by:
            df = df.withColumn("shard", expr(table.shard_by)).hint("rebalance", "shard")
        if table.key:
            # Sort by key so that lookups can skip Parquet row groups and pages.
            df = df.sortWithinPartitions(*partition_by, *table.key)
        df.write.partitionBy(*partition_by).parquet(f"{table_path}/{folders[0]}")
        for _ in table.partition_by:
            folders = [
                f"{f}/{name}"
                for f in folders
                for name in files.list_subdirectories(self.spark, f"{table_path}/{f}")
            ]
        return folders


class Store:
    """A collection of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at ``version`` (default: latest), isolated from later commits."""
        return Snapshot(
            self.spark,
            self.root,
            self._manifest(self.latest_version() if version is None else version),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def load(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits without raising.

        If ``source`` is given, the commit also records ``batch_id`` as applied for that source.
        """
        base = self._manifest(self.latest_version())
        txn = Transaction(self.spark, self.root, copy.deepcopy(base))
        yield txn
        changed = {
            name: folders
            for name, folders in txn.manifest["tables"].items()
            if folders != base["tables"].get(name)
        }
        while True:
            version = self.latest_version()
            manifest = self._manifest(version)
            if conflicts := [
                name
                for name in changed
                if manifest["tables"].get(name) != base["tables"].get(name)
            ]:
                raise ConcurrentLoadError(
                    f"another job changed {', '.join(conflicts)} during this load"
                )
            manifest["tables"] |= changed
            manifest["applied"] |= {source: batch_id} if source else {}
            manifest["writes"] = max(manifest["writes"], txn.manifest["writes"])
            with suppress(FileExistsError):
                files.write_text_atomic(
                    self.spark, self._manifest_path(version + 1), json.dumps(manifest)
                )
                return

    def unused_folders(self) -> list[str]:
        """List load directories the latest manifest does not reference: superseded, orphaned or still being written."""
        tables = self.snapshot().manifest["tables"]
        referenced = {
            (name, folder.partition("/")[0])
            for name, folders in tables.items()
            for folder in folders
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in tables
            for folder in files.list_subdirectories(self.spark, f"{self.root}/{name}")
            if (name, folder) not in referenced
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "applied": {}, "writes": 0}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def latest_version(self) -> int:
        """Return the latest manifest version.

        Versions are contiguous, so an exponential search avoids listing the thousands of manifests a stream writes.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _build_row_filter(
    table: Table, only: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    only, shard_filter = materialize(only.distinct()), lit(True)
    if table.shard_by:
        shard = expr("shard" if "shard" in only.columns else table.shard_by)
        shard_filter = col("shard").isin(only.select(collect_set(shard)).first()[0])
    lookup_keys = broadcast_if_small(only)
    return lambda df: df.filter(shard_filter).join(
        lookup_keys, only.columns, "left_semi"
    )


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2] + "/"


def _merge_by_key(table: Table, df: DataFrame) -> DataFrame:
    value_cols = [name for name in table.fields.names if name not in table.key]
    row = struct(*value_cols, "deleted")
    merge_expr = {
        MergeStrategy.REPLACE: max_by(row, "load"),
        MergeStrategy.GREATEST: F.max(row),
        MergeStrategy.SUM: struct(
            *(F.sum(c).alias(c) for c in value_cols), F.max("deleted").alias("deleted")
        ),
    }[table.merge]
    return (
        df.groupBy(*table.key)
        .agg(merge_expr.alias("merged"))
        .select(*table.key, "merged.*")
    )
