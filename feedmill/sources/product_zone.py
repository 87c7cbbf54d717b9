"""The product zone: one folder of delimited text per table, each overwritten as a full snapshot."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.errors import DefinitionError, MissingSnapshotError, OverlappingZonesError
from feedmill.frames import create_local_df
from feedmill.sources import storage
from feedmill.sources.delimited import LOSSLESS, STANDARD, Dialect, text_fields

# Records may contain line breaks, so files aren't splittable. Keep each small enough for one task.
MAX_RECORDS_PER_FILE = 250_000

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class ProductZone:
    """Published snapshots under one location.

    Each table is stored in ``<location>/table=<name>/``. Spark's dynamic partition overwrite
    commits the new files only after every task has succeeded, so a failed write leaves the old
    snapshot in place. This writes the data once but relies on cheap renames; ``LoaderZone`` writes
    it twice and works on any storage.
    """

    def __init__(self, spark: SparkSession, location: str, dialect: Dialect = STANDARD):
        self.spark = spark
        self.location = location
        self.dialect = dialect

    def folder(self, table: str) -> str:
        return storage.join(self.location, f"table={checked_name(table)}")

    def is_published(self, table: str) -> bool:
        return storage.exists(self.spark, storage.join(self.folder(table), "_SUCCESS"))

    def release(self) -> AbstractContextManager[ProductZone]:
        """Return a context for related replacements. In this zone, each commits independently."""
        return nullcontext(self)

    def side_folder(self, kind: str, name: str) -> str:
        """Return a path for non-snapshot data. Readers of the zone skip its ``_``-prefixed folder."""
        return storage.join(self.location, f"_{kind}", checked_name(name))

    def require_apart_from(self, raw_location: str) -> None:
        if storage.paths_overlap(self.spark, self.location, raw_location):
            raise OverlappingZonesError(
                f"{self.location} overlaps the raw zone {raw_location}"
            )

    def replace(self, table: str, df: DataFrame, *metrics: Column) -> dict[str, int]:
        """Overwrite the table's snapshot with ``df``, which may contain packed numeric arrays.

        Returns ``rows_written`` and the named aggregates in ``metrics``, all observed during the
        write to avoid a second scan.
        """
        count_obs = Observation()
        metrics_obs = Observation()
        if metrics:
            df = df.observe(metrics_obs, *metrics)
        records_df = df.selectExpr(f"{self.dialect.record(df.schema)} AS record")
        observed_df = records_df.observe(count_obs, F.count("*").alias(table))
        # Adding the partition column as a literal just before the write lets Spark skip the sort.
        self._write(observed_df.withColumn("table", F.lit(table)), [table])
        self._complete(count_obs.get)
        return {
            "rows_written": count_obs.get[table],
            **(metrics_obs.get if metrics else {}),
        }

    def replace_together(
        self, records_df: DataFrame, tables: Sequence[str]
    ) -> dict[str, int]:
        """Overwrite the tables, routing each ``record`` to its ``table``, and return row counts.

        ``records_df`` is computed once for all tables.
        """
        count_obs = Observation()
        count_exprs = (
            F.count_if(F.col("table") == table).alias(table) for table in tables
        )
        self._write(records_df.observe(count_obs, *count_exprs), tables)
        self._complete(count_obs.get)
        return count_obs.get

    def replace_parts(self, table: str, df: DataFrame, by: Sequence[str]) -> None:
        """Overwrite only the table's ``column=value`` partitions that are present in ``df``."""
        record_expr = self.dialect.record(
            field for field in df.schema if field.name not in by
        )
        _staged_writer(df.selectExpr(f"{record_expr} AS record", *by), by).save(
            self.folder(table)
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table's snapshot; raise MissingSnapshotError if it is missing or incomplete."""
        return self.dialect.read(self.spark, self._published_folder(table), schema)

    def read_parts(self, table: str, schema: StructType) -> DataFrame:
        """Read all partitions written by ``replace_parts``; the result is empty if none exist."""
        if not storage.exists(self.spark, self.folder(table)):
            return create_local_df(self.spark, [], schema.toDDL())
        return self.dialect.read(self.spark, self.folder(table), schema)

    def read_records(self, table: str, schema: StructType) -> DataFrame:
        """Read each record as ``line_text``, exactly as written, even if it spans several lines."""
        string_schema = StructType(text_fields(schema.names))
        fields_df = LOSSLESS.read(
            self.spark, self._published_folder(table), string_schema
        )
        return fields_df.selectExpr(
            f"{self.dialect.record(string_schema)} AS line_text"
        )

    def _published_folder(self, table: str) -> str:
        if not self.is_published(table):
            raise MissingSnapshotError(
                f"{self.folder(table)} holds no complete snapshot"
            )
        return self.folder(table)

    def _write(self, records_df: DataFrame, tables: Sequence[str]) -> None:
        for table in tables:
            checked_name(table)
        _staged_writer(records_df, ["table"]).save(self.location)

    def _complete(self, row_counts: Mapping[str, int]) -> None:
        """Truncate tables that received no records, and write ``_SUCCESS`` markers for the rest.

        Dynamic partition overwrite does neither.
        """
        for table, row_count in row_counts.items():
            folder = self.folder(table)
            if row_count == 0:
                text_writer(create_local_df(self.spark, [], "record string")).save(
                    folder
                )
            else:
                storage.write_new_file(self.spark, storage.join(folder, "_SUCCESS"), "")


def checked_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise DefinitionError(f"{name!r} can't be used as a folder name")
    return name


def text_writer(records_df: DataFrame) -> DataFrameWriter:
    writer = records_df.write.format("text").mode("overwrite")
    return writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)


def _staged_writer(records_df: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    return (
        text_writer(records_df)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
    )
