"""Multi-table publishing that can resume after an interruption at any point."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row

from feedmill.dictionary import Subject
from feedmill.frames import collect_bounded, create_local_df
from feedmill.operators.projection import DEFAULT_RULES, Rules, validate_source_columns
from feedmill.operators.publishing import publish
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import RawZone
from feedmill.sources.stored_table import StoredTable

# An entry with a null subject marks the start of an attempt; all others mark a completed table.
_JOURNAL_SCHEMA = "attempt int, delivery string, load_time timestamp, subject string"


class ResumableRun:
    """A named publish run whose delivery and load time are pinned in a product zone journal."""

    def __init__(self, product: ProductZone, run_id: str):
        self.product = product
        self._journal = StoredTable(product.spark, product.side_folder("runs", run_id))

    def publish(
        self,
        raw_zone: RawZone,
        subjects: Sequence[Subject],
        load_time: datetime | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Start or resume the run, skipping completed tables.

        The current delivery pointer and ``load_time`` are used only on the first attempt.
        """
        self.product.require_apart_from(raw_zone.location)
        entries = self._entries()
        if entries:
            delivery = raw_zone.delivery(entries[0].delivery)
            load_time = entries[0].load_time
        else:
            delivery = raw_zone.current()
        load_time = (load_time or datetime.now()).astimezone(timezone.utc)
        validate_source_columns(delivery.rows, subjects, rules)

        attempt = 1 + max((entry.attempt for entry in entries), default=0)
        completed_subjects = {entry.subject for entry in entries}

        def write_journal_entry(step: int, subject_name: str | None) -> None:
            entry = (attempt, delivery.name, load_time, subject_name)
            entry_df = create_local_df(self.product.spark, [entry], _JOURNAL_SCHEMA)
            self._journal.commit(f"{attempt:06d}-{step:06d}", entry_df, full=False)

        write_journal_entry(0, None)
        for step, subject in enumerate(subjects, start=1):
            if subject.name not in completed_subjects:
                publish(delivery, subject, self.product, load_time, rules)
                write_journal_entry(step, subject.name)

    def finished_tables(self) -> DataFrame:
        """Return the journal entry for each completed table, including its ``attempt`` number."""
        completed_entries = [entry for entry in self._entries() if entry.subject]
        return create_local_df(self.product.spark, completed_entries, _JOURNAL_SCHEMA)

    def _entries(self) -> list[Row]:
        journal_df = self._journal.read()
        return (
            [] if journal_df is None else collect_bounded(journal_df, "journal entries")
        )
