"""Helpers for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Write option that controls whether Spark creates a ``_SUCCESS`` marker.
MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    if not is_folder(spark, folder):
        return []
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file via a rename, so an interruption never leaves ``path`` incomplete."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    write_new_file(spark, temp_path, text)
    rename(spark, temp_path, path)


def read_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by the current run, and therefore safe for that run to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _get_fs_and_path(spark, path)
    target = _get_fs_and_path(spark, new_path)[1]
    fs.mkdirs(target.getParent())
    if exists(spark, new_path) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether the two paths are the same or one is nested under the other."""
    first = _qualify_path(spark, first)
    second = _qualify_path(spark, second)
    return first.startswith(second) or second.startswith(first)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    if qualified_path.toUri().getScheme() == "file":
        return join(
            spark._jvm.java.io.File(qualified_path.toUri()).getCanonicalPath(), ""
        )
    return join(qualified_path.toString(), "")
