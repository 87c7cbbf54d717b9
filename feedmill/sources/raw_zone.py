"""Raw zone access, backed by either one folder per delivery or a single table of all rows."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.errors import EmptyPointerError, MissingDeliveryError
from feedmill.frames import collect_bounded, run_concurrently
from feedmill.functions.sql import array_of, literal
from feedmill.session import with_own_settings
from feedmill.sources import storage
from feedmill.sources.pointer import Pointer

POINTER_FILE = "notification.txt"
_GLOB_CHARACTERS = frozenset("*?[]{}\\")

_FOLDER_INDEX_COLUMN = "delivery_folder_no"
_WIDE_TABLE_CONF = {
    # One open writer per delivery lets a task avoid sorting and spilling full-width rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # With hundreds of columns, neither a full batch nor the generated code fits in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
_WIDE_TABLE_WRITE_OPTIONS = {
    # Zstandard produces smaller files than dictionary encoding and avoids a lookup per value.
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    # Deliveries are read in full, so computing statistics over every value would be wasted work.
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    # Limit memory use: each open writer buffers a row group plus one page per column.
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "2000",
}


@dataclass(frozen=True)
class Delivery:
    name: str
    rows: DataFrame


def filter_by_delivery(feed_df: DataFrame, delivery: str | None) -> DataFrame:
    """Return the rows of one delivery, using predicate pushdown or partition pruning."""
    return feed_df.filter(F.col("delivery") == F.lit(delivery))


def count_rows_by_delivery(feed_df: DataFrame) -> dict[str, int]:
    """Return the row count per delivery, oldest first. Delivery names sort chronologically."""
    return dict(
        sorted(collect_bounded(feed_df.groupBy("delivery").count(), "deliveries"))
    )


def list_delivery_names(feed_df: DataFrame) -> list[str]:
    return list(count_rows_by_delivery(feed_df))


class RawZone(ABC):
    """A collection of deliveries with a pointer to the current one."""

    location: str

    @abstractmethod
    def pointer(self) -> Pointer:
        """Return the current state of the pointer."""

    @abstractmethod
    def delivery(self, name: str) -> Delivery:
        """Return the named delivery, or raise MissingDeliveryError if it does not exist."""

    def current(self) -> Delivery:
        return self.delivery(self.pointer().require_current())


class FolderZone(RawZone):
    """A raw zone with a UTF-8 pointer file and Parquet deliveries at ``<location>/<name>/``."""

    def __init__(
        self, spark: SparkSession, location: str, pointer_file: str = POINTER_FILE
    ):
        self.spark = spark
        self.location = location
        self.pointer_path = storage.join(location, pointer_file)

    @classmethod
    def lay_out(
        cls,
        feed_df: DataFrame,
        pointer: Pointer,
        location: str,
        columns: Sequence[str] = ("*",),
    ) -> FolderZone:
        """Create a zone from feed rows, writing all deliveries in a single pass.

        ``columns`` are the SQL expressions to write. The pointer is written last, once all
        delivery folders are complete.
        """
        spark = feed_df.sparkSession
        names = list_delivery_names(feed_df)
        zone = cls(spark, location)
        folders = [zone._folder(name) for name in names]
        folder_index_expr = f"array_position({array_of(map(literal, names))}, delivery) AS {_FOLDER_INDEX_COLUMN}"
        staging_path = storage.join(location, f"_staged-{uuid.uuid4().hex}")
        staging_folder = storage.OwnedFolder(spark, staging_path)
        try:
            with with_own_settings(
                feed_df.selectExpr(*columns, folder_index_expr), _WIDE_TABLE_CONF
            ) as df:
                writer = df.write.options(**_WIDE_TABLE_WRITE_OPTIONS)
                writer.partitionBy(_FOLDER_INDEX_COLUMN).parquet(
                    staging_path, mode="append"
                )
            for index, folder in enumerate(folders, start=1):
                storage.rename(
                    spark,
                    storage.join(staging_path, f"{_FOLDER_INDEX_COLUMN}={index}"),
                    folder,
                )
                storage.write_new_file(spark, storage.join(folder, "_SUCCESS"), "")
        finally:
            staging_folder.remove()
        storage.write_new_file(spark, zone.pointer_path, pointer.to_text())
        return zone

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        deliveries: Iterable[Delivery],
        pointer: Pointer,
        location: str,
    ) -> FolderZone:
        """Write the deliveries concurrently, then the pointer once all folders are complete."""
        zone = cls(spark, location)
        run_concurrently(
            spark,
            lambda delivery: delivery.rows.write.parquet(zone._folder(delivery.name)),
            deliveries,
        )
        storage.write_new_file(zone.spark, zone.pointer_path, pointer.to_text())
        return zone

    def pointer(self) -> Pointer:
        if not storage.exists(self.spark, self.pointer_path):
            raise EmptyPointerError(f"there is no pointer file at {self.pointer_path}")
        content = self.spark.read.text(self.pointer_path, wholetext=True).first()
        return Pointer.from_text(content.value if content else "")

    def delivery(self, name: str) -> Delivery:
        folder = self._folder(name)
        if all(
            entry.startswith(("_", "."))
            for entry in storage.list_names(self.spark, folder)
        ):
            raise MissingDeliveryError(
                f"delivery {name!r} has no files in {self.location}"
            )
        return Delivery(name, self.spark.read.parquet(folder))

    def _folder(self, name: str) -> str:
        segments = set(name.rstrip("/").split("/"))
        if segments & {"", ".", ".."} or _GLOB_CHARACTERS & set(name):
            raise MissingDeliveryError(
                f"{name!r} doesn't name one folder within {self.location}"
            )
        return storage.join(self.location, name)


class TableZone(RawZone):
    """A raw zone stored as one table, with deliveries identified by the ``delivery`` column."""

    def __init__(self, feed_df: DataFrame, pointer: Pointer, location: str):
        self.feed = feed_df
        self.location = location
        self._pointer = pointer

    def as_of(self, timestamp: datetime) -> TableZone:
        """Return a point-in-time view of the zone, as seen by a job started at ``timestamp``."""
        landed_df = self.feed.filter(F.col("landed_at") <= F.lit(timestamp))
        return TableZone(landed_df, self._pointer.as_of(timestamp), self.location)

    def pointer(self) -> Pointer:
        return self._pointer

    def delivery(self, name: str) -> Delivery:
        delivery_df = filter_by_delivery(self.feed, name)
        if delivery_df.isEmpty():
            raise MissingDeliveryError(
                f"delivery {name!r} has no rows in {self.location}"
            )
        return Delivery(name, delivery_df)
