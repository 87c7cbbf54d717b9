"""Summary statistics for published snapshots."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import functions as F

from feedmill.dictionary import Subject
from feedmill.errors import ReconciliationError
from feedmill.functions.sql import quoted
from feedmill.sources.product_zone import ProductZone


class SnapshotSummary(NamedTuple):
    row_count: int
    distinct_keys: int
    load_time: datetime | None


def summarize_snapshot(product: ProductZone, subject: Subject) -> SnapshotSummary:
    """Return the snapshot's row count, distinct key count and load time.

    Raises ``ReconciliationError`` on mixed load times, which indicate a failed overwrite.
    """
    if not product.is_published(subject.name):
        return SnapshotSummary(0, 0, None)
    snapshot_df = product.read(subject.name, subject.schema)
    row_count, distinct_keys, min_load_time, max_load_time = snapshot_df.agg(
        F.count("*"),
        F.count_distinct(quoted(subject.key)),
        F.min("cret_ts"),
        F.max("cret_ts"),
    ).first()
    if min_load_time != max_load_time:
        raise ReconciliationError(
            f"{subject.name} mixes the loads of {min_load_time} and {max_load_time}"
        )
    return SnapshotSummary(row_count, distinct_keys, max_load_time)
