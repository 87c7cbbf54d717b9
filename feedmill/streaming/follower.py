"""Republish a snapshot whenever the pointer moves to a different delivery."""

from __future__ import annotations

from itertools import takewhile, zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Subject
from feedmill.errors import MissingDeliveryError
from feedmill.frames import collect_bounded, create_local_df
from feedmill.operators.publishing import publish
from feedmill.sources.pointer import Pointer, PointerLine
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import RawZone
from feedmill.sources.stored_table import StoredTable
from feedmill.streaming.batches import StreamJob

_OUTCOMES_SCHEMA = (
    "line_no bigint, outcome string, snapshot_delivery string, snapshot_rows bigint"
)
_LOG_SCHEMA = f"{_OUTCOMES_SCHEMA}, line_text string, appended_at timestamp"


class _Snapshot(NamedTuple):
    delivery: str | None = None
    rows: int = 0


class PointerFollower(StreamJob):
    """Processes pointer lines in order, including rollbacks, and logs the outcome of each.

    An out-of-order line is inserted at its correct position, and all subsequent lines are
    reprocessed. The log is committed after every publish, with a null outcome for pending lines.
    An interruption between publish and commit repeats that one publish, which is idempotent
    because the load time comes from the line's timestamp.
    """

    def __init__(
        self, lines_df: DataFrame, raw: RawZone, subject: Subject, location: str
    ):
        super().__init__(lines_df, location)
        self.product = ProductZone(self.spark, location)
        self.product.require_apart_from(raw.location)
        self._raw = raw
        self._subject = subject
        self._log = StoredTable(self.spark, self.folder("_handled_lines"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        log_df = self._read_log()
        lines = Pointer.from_table(
            log_df.select(*batch_df.columns).union(batch_df).distinct()
        ).lines
        logged_outcomes = {
            entry.line_no: (
                entry.outcome,
                _Snapshot(entry.snapshot_delivery, entry.snapshot_rows),
            )
            for entry in collect_bounded(
                log_df.filter("outcome IS NOT NULL"), "pointer lines"
            )
        }
        processed_line_nos = takewhile(
            logged_outcomes.__contains__, (line.line_no for line in lines)
        )
        outcomes = [logged_outcomes[line_no] for line_no in processed_line_nos]
        snapshot = outcomes[-1][1] if outcomes else _Snapshot()
        for line in lines[len(outcomes) :]:
            outcome, snapshot = self._handle(line, snapshot)
            outcomes.append((outcome, snapshot))
            if outcome == "published" or line is lines[-1]:
                self._commit(lines, outcomes)

    def _commit(
        self, lines: list[PointerLine], outcomes: list[tuple[str, _Snapshot]]
    ) -> None:
        line_outcomes = zip_longest(lines, outcomes, fillvalue=(None, _Snapshot()))
        entries = [
            (line.line_no, outcome, *snapshot, line.text, line.appended_at)
            for line, (outcome, snapshot) in line_outcomes
        ]
        self._log.commit_next(
            create_local_df(self.spark, entries, _LOG_SCHEMA).coalesce(1)
        )

    def _read_log(self) -> DataFrame:
        return self._log.read(_LOG_SCHEMA) or create_local_df(
            self.spark, [], _LOG_SCHEMA
        )

    def _handle(self, line: PointerLine, snapshot: _Snapshot) -> tuple[str, _Snapshot]:
        if line.delivery is None:
            return "blank", snapshot
        if line.delivery == snapshot.delivery:
            return "unchanged", snapshot
        try:
            delivery = self._raw.delivery(line.delivery)
        except MissingDeliveryError:
            return "missing", snapshot
        load_result = publish(
            delivery, self._subject, self.product, load_time=line.appended_at
        )
        return "published", _Snapshot(delivery.name, load_result.rows_written)

    def result(self) -> DataFrame:
        return (
            self._read_log()
            .filter("outcome IS NOT NULL")
            .drop("line_text", "appended_at")
        )
