"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedmill.errors import FeedError
from feedmill.functions.sql import quoted
from feedmill.sources import storage

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise FeedError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="feedmill-")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return storage.join(
        shared_folder(spark), "feedmill", f"{purpose}-{uuid.uuid4().hex}"
    )


def save_table(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "overwrite"
) -> DataFrame:
    """Write ``rows`` as the Parquet table at ``path`` and return the stored table."""
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression="zstd")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns)) if partition_by else stored_df


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and truncate lineage, using storage that survives executor loss."""
    path = new_temp_path(rows.sparkSession, purpose)
    if stack := _cleanup_stack.get():
        stack.callback(storage.OwnedFolder(rows.sparkSession, path).remove)
    return save_table(rows, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created within the block on exit, even after an error.

    Write or collect results inside the block, since they may read those tables. Outputs are kept,
    as are tables created by enclosing scopes or by concurrent jobs in other threads.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
