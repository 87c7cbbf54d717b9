"""A product zone with multi-table releases, in the layout that existing loaders expect."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.errors import DefinitionError
from feedmill.frames import run_concurrently
from feedmill.sources import storage
from feedmill.sources.delimited import STANDARD, Dialect
from feedmill.sources.product_zone import ProductZone, checked_name, text_writer

_RELEASES = "_releases"
_READY = "_READY"
_DONE = "_DONE"


class LoaderZone(ProductZone):
    """Stores each table as a plain folder of ``part-*.csv`` files with a ``_SUCCESS`` marker.

    ``folders`` is a path template relative to the location, where ``{table}`` is the table name
    and ``{TABLE}`` is the name in uppercase.

    A release first writes all its tables to a staging folder, so a failed write changes no table.
    It is then marked ready and the tables are overwritten from staging. A table has no
    ``_SUCCESS`` marker while it is being overwritten. If that step is interrupted, the next release
    completes it. No folders are renamed, so these guarantees also hold on object stores. Only one
    writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dialect: Dialect = STANDARD,
        folders: str = "{table}",
    ):
        super().__init__(spark, location, dialect)
        self._folders = folders
        self._release: _Release | None = None
        self._one_release = threading.Lock()
        if self.relative_folder("one") == self.relative_folder("another"):
            raise DefinitionError(f"{folders!r} must hold {{table}} or {{TABLE}}")

    def relative_folder(self, table: str) -> str:
        name = checked_name(table)
        path = self._folders.replace("{table}", name).replace("{TABLE}", name.upper())
        return _validate_path(path)

    def folder(self, table: str) -> str:
        return storage.join(self.location, self.relative_folder(table))

    @contextmanager
    def release(self) -> Iterator[LoaderZone]:
        """Yield a zone that stages replacements, committing all on exit or none if the block fails."""
        if self._release:
            yield self
            return
        with self._one_release:
            self.finish_interrupted()
            zone = copy(self)
            release = _Release(self, uuid.uuid4().hex)
            zone._release = release
            staging = storage.OwnedFolder(self.spark, release.folder)
            try:
                yield zone
            except Exception:
                staging.remove()
                raise
            release.mark_ready()
            release.promote()
            staging.remove()

    def finish_interrupted(self) -> None:
        """Complete any release that was interrupted while overwriting its tables."""
        for name in storage.list_names(
            self.spark, storage.join(self.location, _RELEASES)
        ):
            release = _Release(self, name)
            if release.is_unfinished():
                release.promote()

    def _write(self, records_df: DataFrame, tables: Sequence[str]) -> None:
        with self.release() as zone:
            zone._release.stage(
                records_df, {table: self.relative_folder(table) for table in tables}
            )

    def _complete(self, row_counts: Mapping[str, int]) -> None:
        """Do nothing, since the release writes the ``_SUCCESS`` markers."""


class _Release:
    def __init__(self, zone: LoaderZone, name: str):
        self._spark = zone.spark
        self._location = zone.location
        self.folder = storage.join(zone.location, _RELEASES, name)
        self._staged: dict[str, tuple[str, str]] = {}

    def stage(self, records_df: DataFrame, folders: Mapping[str, str]) -> None:
        name = uuid.uuid4().hex
        records_df.write.parquet(storage.join(self.folder, name))
        self._staged.update(
            {folder: (name, table) for table, folder in folders.items()}
        )

    def mark_ready(self) -> None:
        storage.write_file_atomically(
            self._spark, self._path(_READY), json.dumps(self._staged)
        )

    def is_unfinished(self) -> bool:
        return set(storage.list_names(self._spark, self.folder)) & {_READY, _DONE} == {
            _READY
        }

    def promote(self) -> None:
        """Overwrite the tables with the staged records. This operation is idempotent."""
        manifest = json.loads(storage.read_file(self._spark, self._path(_READY)))
        run_concurrently(
            self._spark, lambda path: self._overwrite(path, *manifest[path]), manifest
        )
        storage.write_new_file(self._spark, self._path(_DONE), "")

    def _overwrite(self, relative_folder: str, name: str, table: str) -> None:
        folder = storage.join(self._location, _validate_path(relative_folder))
        records_df = self._spark.read.schema("record string, table string").parquet(
            self._path(name)
        )
        writer = text_writer(
            records_df.filter(F.col("table") == table).select("record")
        )
        writer.option(storage.MARK_SUCCESS_KEY, False).save(folder)

        def rename_to_csv(filename: str) -> None:
            path = storage.join(folder, filename)
            storage.rename(self._spark, path, path.removesuffix(".txt") + ".csv")

        part_files = [
            filename
            for filename in storage.list_names(self._spark, folder)
            if filename.endswith(".txt")
        ]
        run_concurrently(self._spark, rename_to_csv, part_files)
        storage.write_new_file(self._spark, storage.join(folder, "_SUCCESS"), "")

    def _path(self, name: str) -> str:
        return storage.join(self.folder, name)


def _validate_path(path: str) -> str:
    return "/".join(map(checked_name, path.split("/")))
