"""Publish the raw zone's current delivery as subject table snapshots in the product zone."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feedmill.dictionary import Dictionary, Subject
from feedmill.errors import EmptyPointerError, MissingDeliveryError, UnknownTableError
from feedmill.frames import (
    collect_bounded,
    create_local_df,
    run_concurrently,
    union_all,
)
from feedmill.functions.columns import LANDING_COLUMNS
from feedmill.functions.packing import plan_packed_columns
from feedmill.functions.sql import literal, quoted
from feedmill.operators.projection import (
    DEFAULT_RULES,
    Rules,
    validate_source_columns,
    pack_subject,
)
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import Delivery, RawZone, TableZone

logger = logging.getLogger(__name__)

_REJECTION_REASONS = {
    UnknownTableError: "unknown_table",
    EmptyPointerError: "no_pointer",
    MissingDeliveryError: "no_delivery",
}


@dataclass(frozen=True)
class LoadResult:
    """Metrics from publishing one table. Null counts are populated only when requested."""

    subject: str
    delivery: str
    load_time: datetime
    input_columns: int
    output_columns: int
    seconds: float
    rows_written: int
    null_keys: int | None = None
    null_cells: int | None = None


def publish(
    delivery: Delivery,
    subject: Subject,
    product_zone: ProductZone,
    load_time: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    count_nulls: bool = False,
) -> LoadResult:
    """Overwrite the subject's snapshot from the delivery in one pruned scan and write, with no shuffle."""
    start_time = time.monotonic()
    load_time = load_time or datetime.now(timezone.utc)
    _warn_missing_columns(
        delivery.name, validate_source_columns(delivery.rows, [subject], rules)
    )
    packed_df = pack_subject(delivery.rows, subject, load_time, rules)
    metrics = product_zone.replace(
        subject.name, packed_df, *(_null_count_exprs(subject) if count_nulls else ())
    )
    result = LoadResult(
        subject=subject.name,
        delivery=delivery.name,
        load_time=load_time,
        input_columns=len(set(delivery.rows.columns) - set(LANDING_COLUMNS)),
        output_columns=len(subject.schema),
        seconds=time.monotonic() - start_time,
        **metrics,
    )
    logger.info(
        "published %(subject)s from %(delivery)s in %(seconds).1f s: %(rows_written)d rows, "
        "%(input_columns)d columns in, %(output_columns)d out",
        vars(result),
    )
    return result


def publish_current(
    raw_zone: RawZone,
    subjects: Sequence[Subject],
    product_zone: ProductZone,
    load_time: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    count_nulls: bool = False,
) -> list[LoadResult]:
    """Publish the subjects with a shared load time, reading the delivery pointer only once.

    All validation runs before the first write. Subjects share only the link key columns, so
    together their scans read the delivery about once.
    """
    load_time = load_time or datetime.now(timezone.utc)
    product_zone.require_apart_from(raw_zone.location)
    delivery = raw_zone.current()
    validate_source_columns(delivery.rows, subjects, rules)
    with product_zone.release() as release_zone:
        return run_concurrently(
            release_zone.spark,
            lambda subject: publish(
                delivery, subject, release_zone, load_time, rules, count_nulls
            ),
            subjects,
        )


def publish_table(
    raw_zone: RawZone,
    product_zone: ProductZone,
    table_name: str | None,
    dictionary: Dictionary,
    load_time: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LoadResult:
    """Publish one table from the current delivery. ``table_name`` must match exactly."""
    return publish_current(
        raw_zone, [dictionary.subject(table_name)], product_zone, load_time, rules
    )[0]


def process_publish_requests(
    requests_df: DataFrame,
    raw_zone: TableZone,
    product_zone: ProductZone,
    dictionary: Dictionary,
) -> DataFrame:
    """Run each publish request against the raw zone as of its request time, and return the outcomes.

    Requests for the same table run in order. Requests for different tables are independent, so
    they run concurrently.
    """

    def process_request(request: Row) -> tuple:
        requested_at = request.requested_at.astimezone(timezone.utc)
        raw_snapshot = raw_zone.as_of(requested_at)
        request_fields = (
            request.request_id,
            request.subject,
            raw_snapshot.pointer().current,
        )
        try:
            result = publish_table(
                raw_snapshot,
                product_zone,
                request.subject,
                dictionary,
                load_time=requested_at,
            )
        except tuple(_REJECTION_REASONS) as error:
            logger.warning("refused request %d: %s", request.request_id, error)
            return *request_fields, _REJECTION_REASONS[type(error)], 0, 0
        return *request_fields, "published", result.rows_written, result.output_columns

    queues: dict[str | None, list[Row]] = {}
    for request in sorted(
        collect_bounded(requests_df, "requests"), key=lambda row: row.request_id
    ):
        queues.setdefault(request.subject, []).append(request)
    queue_outcomes = run_concurrently(
        product_zone.spark,
        lambda queue: list(map(process_request, queue)),
        queues.values(),
    )
    outcomes_df = create_local_df(
        product_zone.spark,
        chain.from_iterable(queue_outcomes),
        "request_id bigint, subject string, delivery string, status string, "
        "rows_written bigint, columns_written int",
    )
    is_latest = "request_id = max(request_id) OVER (PARTITION BY subject, status)"
    return outcomes_df.withColumn(
        "is_final", F.expr(f"status = 'published' AND {is_latest}")
    )


def union_feeds(
    feeds: Mapping[str, DataFrame],
    subject: Subject,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union deliveries with different schemas into a packed subject table with a leading ``feed`` column.

    Each delivery is cast from its own source types first to avoid implicit coercion in the union.
    """
    for name, df in feeds.items():
        _warn_missing_columns(name, validate_source_columns(df, [subject], rules))
    return union_all(
        pack_subject(
            df, subject, load_time, rules, leading=[f"{literal(name)} AS feed"]
        )
        for name, df in feeds.items()
    )


def _warn_missing_columns(delivery_name: str, missing_sources: list[str]) -> None:
    if missing_sources:
        logger.warning(
            "%s lacks %s; their attributes are published as null",
            delivery_name,
            missing_sources,
        )


def _null_count_exprs(subject: Subject) -> list[Column]:
    def is_null_or_empty(column: str) -> str:
        return f"coalesce(string({column}), '') = ''"

    nulls_per_pack = (
        (
            f"size(filter({pack.sql}, number -> number IS NULL))"
            if pack.is_array
            else f"int({is_null_or_empty(pack.sql)})"
        )
        for pack in plan_packed_columns(subject.attributes)
    )
    return [
        F.expr(f"count_if({is_null_or_empty(quoted(subject.key))}) AS null_keys"),
        F.expr(f"coalesce(sum({' + '.join(nulls_per_pack)}), 0) AS null_cells"),
    ]
