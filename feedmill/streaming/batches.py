"""Base class for streaming jobs that run checkpointed micro-batches with idempotent handlers."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmill.errors import MismatchedStateError
from feedmill.frames import create_local_df
from feedmill.sources import storage

_STREAM_ID_FILE = "_stream_id"


class StreamJob(ABC):
    """A streaming job that maintains a stored result under ``location``.

    The checkpoint is stored there too, so a job recreated with the same location resumes. Spark
    replays the in-flight batch after an interruption, so every ``apply`` must be idempotent.

    Batch IDs are only meaningful within one checkpoint. The query ID is therefore stored with the
    result, and a job whose checkpoint was lost or replaced fails instead of modifying it.
    """

    output_mode = "append"

    def __init__(self, rows: DataFrame, location: str):
        """``rows`` is the stream, already projected, as a batch handler cannot prune the scan."""
        self.rows = rows
        self.location = location

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. "1 minute"), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._require_own_progress()
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_as_owner)
            .option("checkpointLocation", self.folder("_progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _progress_id(self) -> str | None:
        metadata = storage.read_file(self.spark, self.folder("_progress/metadata"))
        return metadata and json.loads(metadata)["id"]

    def _require_own_progress(self) -> None:
        result_query_id = storage.read_file(self.spark, self.folder(_STREAM_ID_FILE))
        checkpoint_query_id = self._progress_id()
        has_result = set(storage.list_names(self.spark, self.location)) - {"_progress"}
        has_batches = storage.list_names(self.spark, self.folder("_progress/offsets"))
        if (
            has_result
            and not has_batches
            or result_query_id not in (None, checkpoint_query_id)
        ):
            raise MismatchedStateError(
                f"the result in {self.location} wasn't made with the progress that is there now; "
                "restore its _progress folder, or start in a new location"
            )

    def _apply_as_owner(self, batch_df: DataFrame, batch_id: int) -> None:
        if not storage.exists(self.spark, self.folder(_STREAM_ID_FILE)):
            storage.write_file_atomically(
                self.spark, self.folder(_STREAM_ID_FILE), self._progress_id()
            )
        self.apply(batch_df, batch_id)

    def folder(self, name: str) -> str:
        return storage.join(self.location, name)

    def empty_batch(self) -> DataFrame:
        return create_local_df(self.spark, [], self.rows.schema.toNullable().toDDL())
