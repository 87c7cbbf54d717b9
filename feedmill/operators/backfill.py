"""Backfill ``<subject>_by_delivery``, which stores each announced delivery in its own partition."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Subject
from feedmill.errors import MissingDeliveryError
from feedmill.functions.sql import timestamp_lookup
from feedmill.operators.projection import pack_subject
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import TableZone


def backfill(
    raw_zone: TableZone,
    subject: Subject,
    product_zone: ProductZone,
    deliveries: Iterable[str] | None = None,
) -> None:
    """Load the given deliveries (default: all announced), overwriting only their partitions.

    A delivery's load time is its first announcement truncated to seconds, so reruns are idempotent.
    """
    announced_at = raw_zone.pointer().announced_at
    delivery_names = list(announced_at if deliveries is None else deliveries)
    unannounced = sorted(set(delivery_names) - set(announced_at))
    if unannounced:
        raise MissingDeliveryError(f"the pointer never announced {unannounced}")
    load_times = {
        name: announced_at[name].replace(microsecond=0) for name in delivery_names
    }
    packed = pack_subject(
        raw_zone.feed.filter(F.col("delivery").isin(delivery_names)),
        subject,
        timestamp_lookup("delivery", load_times),
        leading=["delivery"],
    )
    product_zone.replace_parts(_table_name(subject), packed, by=["delivery"])


def read_backfill(subject: Subject, product_zone: ProductZone) -> DataFrame:
    df = product_zone.read_parts(
        _table_name(subject), subject.schema.add("delivery", "string")
    )
    return df.select("delivery", *subject.schema.names)


def _table_name(subject: Subject) -> str:
    return f"{subject.name}_by_delivery"
