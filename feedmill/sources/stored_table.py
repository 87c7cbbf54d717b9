"""Parquet tables that jobs update incrementally across runs or micro-batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.errors import MismatchedStateError
from feedmill.frames import collect_bounded, create_local_df
from feedmill.sources import storage

PARTITION_COLUMN = "part"
# Enough for a few hundred million consumers. A table's bucket count is fixed at creation.
DEFAULT_NUM_BUCKETS = 16

# Dynamic overwrite skips partitions with no rows, so emptied ones get a row with this flag set.
_PLACEHOLDER_COLUMN = "_is_filler"
_PLACEHOLDER_SCHEMA = f"{PARTITION_COLUMN} string, {_PLACEHOLDER_COLUMN} boolean"
_FINALIZED_MARKER = ".settled"


class _Commit(NamedTuple):
    label: str
    is_full: bool
    folder: str


class StoredTable:
    """A table stored as a series of commits, one folder each, ordered by label.

    A commit holds either a full snapshot or the changes since the previous commit. It becomes
    visible once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves the table
    unchanged, and recommitting a label is a no-op. Earlier commits are immutable; ``expired``
    lists those that are safe to delete.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def last_label(self) -> str | None:
        live_commits = self._live_commits()
        return live_commits[-1].label if live_commits else None

    def commit(self, label: str, rows: DataFrame, full: bool = True) -> None:
        last_label = self.last_label()
        if last_label is None or label > last_label:
            name = f"{'full' if full else 'changes'}-{label}"
            writer = rows.write.mode("overwrite").option(storage.MARK_SUCCESS_KEY, True)
            writer.parquet(storage.join(self.location, name))

    def commit_next(self, rows: DataFrame, full: bool = True) -> None:
        """Commit under the next label, for tables whose labels are sequence numbers."""
        self.commit(self.next_label(), rows, full)

    def next_label(self) -> str:
        return f"{int(self.last_label() or 0) + 1:06d}"

    def read(self, schema: str | None = None) -> DataFrame | None:
        """Return the latest full commit plus all later changes, or None if there are no commits."""
        folders = [commit.folder for commit in self._live_commits()]
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders) if folders else None

    def expired(self) -> list[str]:
        """Return the folders of commits superseded by a later full commit."""
        live_commits = self._live_commits()
        return [
            commit.folder
            for commit in self._attempts()
            if live_commits and commit.label < live_commits[0].label
        ]

    def _attempts(self) -> list[_Commit]:
        attempts = []
        for name in storage.list_names(self.spark, self.location):
            commit_type, _, label = name.partition("-")
            if commit_type in ("full", "changes"):
                folder = storage.join(self.location, name)
                attempts.append(_Commit(label, commit_type == "full", folder))
        return sorted(attempts)

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in reversed(self._attempts()):
            if storage.exists(self.spark, storage.join(commit.folder, "_SUCCESS")):
                live_commits.append(commit)
                if commit.is_full:
                    break
        return live_commits[::-1]


class PartitionedTable:
    """A plain Parquet table in the ``rows`` folder, partitioned by ``PARTITION_COLUMN`` (a string).

    New rows usually derive from the rows they replace, so they are staged before Spark overwrites
    their partitions. If a job is interrupted in between, ``resume`` retries the overwrite.
    """

    def __init__(self, spark: SparkSession, location: str):
        if storage.exists(spark, storage.join(location, "_index")):
            raise MismatchedStateError(
                f"{location} has an older format; start in a new location"
            )
        self.spark = spark
        self.location = location
        self._rows = storage.join(location, "rows")
        self._staging = storage.join(location, "_staged")

    def require_layout(self, layout: str) -> None:
        """Record the partitioning scheme on first use, and raise if it has changed since."""
        path = storage.join(self.location, "_layout")
        stored_layout = storage.read_file(self.spark, path)
        if stored_layout is None:
            storage.write_file_atomically(self.spark, path, layout)
        elif stored_layout != layout:
            raise MismatchedStateError(
                f"{self.location} is partitioned by {stored_layout}, not {layout}"
            )

    def parts(self) -> set[str]:
        """Return the partition values of all non-empty partitions."""
        df = self.read()
        return set() if df is None else _collect_partition_values(df, PARTITION_COLUMN)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame | None:
        """Read the given partitions (all by default). Return None before the first write."""
        if any(
            StoredTable(self.spark, folder).last_label()
            for folder in self._staged(settled=False)
        ):
            raise MismatchedStateError(
                f"a write to {self.location} is unfinished; resume its job"
            )
        names = storage.list_names(self.spark, self._rows)
        if not any(name.startswith(f"{PARTITION_COLUMN}=") for name in names):
            return None
        schema = (
            self.spark.read.parquet(self._rows)
            .drop(PARTITION_COLUMN)
            .schema.add(PARTITION_COLUMN, "string")
        )
        df = self.spark.read.schema(schema).parquet(self._rows)
        if partitions is not None:
            df = df.filter(
                F.col(PARTITION_COLUMN).isin(list(partitions))
                | F.isnull(PARTITION_COLUMN) & F.lit(None in partitions)
            )
        return df.filter(F.isnull(_PLACEHOLDER_COLUMN)).drop(_PLACEHOLDER_COLUMN)

    def replace(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Write ``rows``, overwriting ``partitions`` and any other partitions they belong to."""
        self.resume()
        placeholders_df = create_local_df(
            self.spark,
            [(partition, True) for partition in partitions],
            _PLACEHOLDER_SCHEMA,
        )
        staging_path = storage.join(self._staging, uuid.uuid4().hex)
        staging_folder = storage.OwnedFolder(self.spark, staging_path)
        rows = rows.unionByName(placeholders_df.coalesce(1), allowMissingColumns=True)
        StoredTable(self.spark, staging_path).commit_next(rows)
        marker = self._settle(staging_path)
        # Remove the marker last, so partially deleted staging data is never replayed.
        staging_folder.remove()
        marker.remove()

    def resume(self) -> None:
        """Complete any interrupted write. Writers must call this before reading."""
        for folder in self._staged(settled=False):
            self._settle(folder)

    def expired(self) -> list[str]:
        """Return the staged data folders left by interrupted jobs that are safe to delete."""
        return [
            storage.join(folder, name)
            for folder in self._staged(settled=True)
            for name in storage.list_names(self.spark, folder)
        ]

    def _staged(self, settled: bool) -> list[str]:
        names = storage.list_names(self.spark, self._staging)
        return [
            storage.join(self._staging, name)
            for name in sorted(names)
            if not name.endswith(_FINALIZED_MARKER)
            and (name + _FINALIZED_MARKER in names) == settled
        ]

    def _settle(self, staging_path: str) -> storage.OwnedFolder:
        """Apply a staged write if it is complete, and mark it as finalized either way."""
        staged_df = StoredTable(self.spark, staging_path).read()
        if staged_df is not None:
            data_df = staged_df.filter(F.isnull(_PLACEHOLDER_COLUMN))
            placeholders_df = staged_df.filter(_PLACEHOLDER_COLUMN)
            empty_partitions_df = placeholders_df.join(
                data_df.select(PARTITION_COLUMN).distinct(),
                PARTITION_COLUMN,
                "left_anti",
            )
            writer = (
                data_df.unionByName(empty_partitions_df)
                .hint("rebalance", PARTITION_COLUMN)
                .write.partitionBy(PARTITION_COLUMN)
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._rows)
        return storage.OwnedFolder(self.spark, staging_path + _FINALIZED_MARKER)


def _collect_partition_values(rows: DataFrame, part: str) -> set[str]:
    return {
        value
        for (value,) in collect_bounded(rows.selectExpr(part).distinct(), "partitions")
    }


def key_bucket_expr(key: str, num_buckets: int) -> str:
    """Return a SQL partition expression that hashes ``key`` into ``num_buckets`` buckets."""
    return f"string(pmod(xxhash64({key}), {num_buckets}))"


class KeyedTable:
    """A stored table with one row per key, partitioned by ``part``, a SQL expression on the key.

    ``resolve`` deduplicates rows to one per key. An upsert merges and rewrites only the partitions
    affected by the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        part: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.partitions = PartitionedTable(spark, location)
        self._part = part
        self._resolve = resolve

    def upsert(self, rows: DataFrame) -> None:
        """Upsert a micro-batch that has one row per key. Replaying a batch is idempotent."""
        self.partitions.require_layout(self._part)
        rows.persist()
        try:
            if affected_partitions := _collect_partition_values(rows, self._part):
                existing_df = self._rows_in(affected_partitions)
                merged_df = (
                    rows
                    if existing_df is None
                    else self._resolve(existing_df.unionByName(rows))
                )
                self.partitions.replace(
                    affected_partitions,
                    merged_df.withColumn(PARTITION_COLUMN, F.expr(self._part)),
                )
        finally:
            rows.unpersist()

    def read(self) -> DataFrame | None:
        df = self.partitions.read()
        return df and df.drop(PARTITION_COLUMN)

    def look_up(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the rows for these keys, scanning only their partitions. For writer use only."""
        df = self._rows_in(_collect_partition_values(keys_df, self._part))
        return df and df.join(keys_df.distinct(), keys_df.columns, "left_semi")

    def _rows_in(self, partitions: Collection[str]) -> DataFrame | None:
        self.partitions.resume()
        df = self.partitions.read(partitions)
        return df and df.drop(PARTITION_COLUMN)
