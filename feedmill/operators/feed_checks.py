"""Data quality checks on a feed's schema, keys and consistency with the pointer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, Dictionary, join_attribute_metadata
from feedmill.frames import create_local_df, union_all
from feedmill.functions.columns import (
    ADDRESS_KEY,
    ADDRESS_LINK,
    CONSUMER_KEY,
    CONSUMER_LINK,
    FeedColumns,
    split_scan_columns,
)
from feedmill.functions.sql import array_of, timestamp_lookup, quoted
from feedmill.operators.cells import (
    CELLS_DIGEST,
    cell_slices,
    converted_text,
    explode_slices,
)
from feedmill.operators.consumers import select_keyed_records
from feedmill.operators.grouping import GROUP_SIZE, with_group_aggregates
from feedmill.operators.prefilter import BloomFilter
from feedmill.sources.pointer import Pointer
from feedmill.workspace import materialize

_MICROS_PER_DAY = 86_400_000_000
# Consumers with more records than this are salted, so no single task compares all their records.
_RECORDS_PER_PIECE = 1000


def compare_schema(delivery: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the status and null count of each column delivered or required by the dictionary."""
    columns = FeedColumns(delivery)
    link_columns = [CONSUMER_LINK, ADDRESS_LINK]
    subject_by_column = {
        attr.source.lower(): attr.subject for attr in dictionary.attributes
    }
    required = {*link_columns, *subject_by_column}
    publishable = {
        subject.name: not columns.missing(
            [*link_columns, *(attr.source for attr in subject.attributes)]
        )
        for subject in dictionary.subjects
    }
    ordinals = {name.lower(): i for i, name in enumerate(delivery.columns)}

    def build_report_row(name: str) -> tuple:
        physical_type = columns.types.get(name)
        subject = subject_by_column.get(name)
        status = (
            "extra"
            if name not in required
            else "present" if physical_type else "missing"
        )
        return (
            ordinals.get(name),
            name,
            status,
            subject,
            physical_type,
            publishable.get(subject),
        )

    report = create_local_df(
        delivery.sparkSession,
        map(build_report_row, sorted(required | set(ordinals))),
        "column_no int, column_name string, status string, subject string, physical_type string, "
        "subject_publishable boolean",
    )
    null_rows = "if(status = 'missing', NULL, coalesce(null_rows, 0)) AS null_rows"
    return report.join(_count_nulls(delivery), "column_no", "left").selectExpr(
        "column_name",
        "status",
        "subject",
        "physical_type",
        null_rows,
        "subject_publishable",
    )


def _count_nulls(delivery: DataFrame) -> DataFrame:
    """Return ``null_rows`` per ``column_no``, omitting columns without nulls."""
    null_checks = [f"{quoted(name)} IS NULL" for name in delivery.columns]
    slices = union_all(
        delivery.selectExpr(f"{offset} AS first_no", f"{array_of(batch)} AS nulls")
        for offset, batch in split_scan_columns(null_checks, other_columns=0)
    )
    return (
        slices.selectExpr("first_no", "posexplode(nulls) AS (place, is_null)")
        .filter("is_null")
        .groupBy(F.expr("first_no + place AS column_no"))
        .agg(F.count("*").alias("null_rows"))
    )


def compute_key_metrics(feed: DataFrame) -> DataFrame:
    """Compute duplicate row counts and key null, duplicate and skew metrics per delivery."""
    records = (
        feed.selectExpr("delivery", "record_id", CONSUMER_KEY, ADDRESS_KEY)
        .groupBy("delivery", "record_id", "consumer_key", "addr_lnk_key")
        .agg(F.count("*").alias("rows"))
    )
    unpivot_expr = (
        "stack(2, false, consumer_key, true, addr_lnk_key) AS (is_address, link)"
    )
    link_counts = (
        records.selectExpr("delivery", "rows", unpivot_expr)
        .groupBy("delivery", "is_address", "link")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("records"))
    )
    has_key = "NOT is_address AND link IS NOT NULL"
    has_address = "is_address AND link IS NOT NULL"
    agg_exprs = [
        "sum(if(is_address, rows, 0)) AS row_count",
        "sum(if(is_address, rows - records, 0)) AS repeated_rows",
        "sum(if(NOT is_address AND link IS NULL, records, 0)) AS null_keys",
        f"count_if({has_key}) AS distinct_keys",
        f"count_if({has_key} AND records > 1) AS repeated_keys",
        "sum(if(is_address AND link IS NULL, records, 0)) AS null_addresses",
        f"count_if({has_address}) AS distinct_addresses",
        f"min_by(link, struct(-records, link)) FILTER (WHERE {has_address}) AS top_address",
        f"max(if({has_address}, records, 0)) AS top_address_records",
    ]
    return link_counts.groupBy("delivery").agg(*map(F.expr, agg_exprs))


def find_key_conflicts(feed: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Find consumers with multiple records in a delivery and count their conflicting attributes.

    Duplicates are identified from the keys alone, so almost all other records are filtered out at
    the scan. Only slices whose digests differ within a group are then compared cell by cell. The
    only feed-dependent data that is broadcast is a Bloom filter of bounded size.
    """
    group_keys = ["delivery", "consumer_key"]
    records = (
        select_keyed_records(feed)
        .distinct()
        .withColumn("consumer", F.struct(*group_keys))
    )
    duplicates = materialize(
        with_group_aggregates(
            records,
            key="consumer",
            spread_by="record_id",
            records=GROUP_SIZE,
            kept_record_id=(F.max, "record_id"),
        )
        .filter("records > 1")
        .drop("consumer"),
        "repeated-keys",
    )

    compared_attrs = [Attribute(ADDRESS_LINK, ADDRESS_LINK, "string"), *attributes]
    prefiltered = BloomFilter(duplicates, ["record_id"]).keep_likely(feed)
    salt_counts = duplicates.selectExpr(
        "record_id", "kept_record_id", f"ceil(records / {_RECORDS_PER_PIECE}) AS pieces"
    )
    salted_key = (
        "struct(kept_record_id, first_no, pmod(xxhash64(record_id), pieces)) AS piece"
    )
    window = Window.partitionBy("piece")
    candidate_slices = (
        cell_slices(prefiltered, compared_attrs, ["record_id"])
        .join(salt_counts.hint("merge"), "record_id")
        .selectExpr("*", salted_key, f"{CELLS_DIGEST} AS digest")
        .withColumn(
            "differs", F.min("digest").over(window) < F.max("digest").over(window)
        )
        .filter("differs OR pieces > 1")
        .select("kept_record_id", "piece", "pieces", "first_no", "cells")
    )
    conflicts = (
        join_attribute_metadata(explode_slices(candidate_slices), compared_attrs)
        .withColumn("value", F.expr(f"coalesce({converted_text(compared_attrs)}, '')"))
        .groupBy("piece", "attribute_no", "kept_record_id", "pieces")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .filter("lowest < highest OR pieces > 1")
        .groupBy("kept_record_id", "attribute_no")
        .agg(F.expr("min(lowest) < max(highest) AS varies"))
        .groupBy("kept_record_id")
        .agg(
            F.expr("bool_or(varies AND attribute_no = 0) AS address_conflict"),
            F.expr(
                "int(count_if(varies AND attribute_no > 0)) AS conflicting_attributes"
            ),
        )
    )
    return (
        duplicates.filter("record_id = kept_record_id")
        .join(conflicts.hint("merge"), "kept_record_id", "left")
        .fillna({"address_conflict": False, "conflicting_attributes": 0})
        .select(
            *group_keys,
            "records",
            "kept_record_id",
            "address_conflict",
            "conflicting_attributes",
        )
    )


def find_non_uppercase_keys(feed: DataFrame) -> DataFrame:
    """Return link keys that are not uppercase, with their row counts and uppercase form.

    Keys are case-sensitive, so each of these splits a consumer or a household in two.
    """
    unpivot_expr = "stack(2, 'consumer', consumer_key, 'address', addr_lnk_key) AS (link_kind, link)"
    link_counts = materialize(
        feed.selectExpr(CONSUMER_KEY, ADDRESS_KEY)
        .selectExpr(unpivot_expr)
        .groupBy("link_kind", "link")
        .agg(F.count("*").alias("row_count")),
        "links",
    )
    non_uppercase = link_counts.withColumn("proper_link", F.upper("link")).filter(
        "link <> proper_link"
    )
    count_lookup = link_counts.toDF("link_kind", "proper_link", "proper_rows")
    return non_uppercase.join(
        count_lookup, ["link_kind", "proper_link"], "left"
    ).selectExpr(
        "link_kind",
        "link",
        "row_count",
        "proper_link",
        "coalesce(proper_rows, 0) AS proper_rows",
    )


def compute_landing_completeness(feed: DataFrame, pointer: Pointer) -> DataFrame:
    """Compute each announced delivery's cumulative share of landed rows by whole days waited.

    Only days on which new rows landed are returned. Day 0 covers rows landed by announcement time.
    """
    announced_at = timestamp_lookup("delivery", pointer.announced_at)
    days_late = (
        f"(unix_micros(landed_at) - unix_micros({announced_at})) / {_MICROS_PER_DAY}"
    )
    window = Window.partitionBy("delivery")
    row_count = F.sum("new_rows")
    landed_share = row_count.over(window.orderBy("days_waited")) / row_count.over(
        window
    )
    return (
        feed.filter(F.col("delivery").isin(list(pointer.announced_at)))
        .groupBy(
            "delivery", F.expr(f"int(greatest(ceil({days_late}), 0)) AS days_waited")
        )
        .agg(F.count("*").alias("new_rows"))
        .withColumn("landed_share", landed_share)
    )


def reconcile_deliveries(feed: DataFrame, pointer: Pointer) -> DataFrame:
    """Return one row per announced or landed delivery, with its reconciliation status."""
    announced_at = pointer.announced_at
    announced_names = [line.delivery for line in pointer.lines]
    announced = create_local_df(
        feed.sparkSession,
        [(name, announced_names.count(name), ts) for name, ts in announced_at.items()],
        "delivery string, announcements bigint, announced_at timestamp",
    )
    landed = feed.groupBy("delivery").agg(
        F.count("*").alias("row_count"),
        F.max("landed_at").alias("last_landed_at"),
        F.expr(
            f"count_if(landed_at > {timestamp_lookup('delivery', announced_at)}) AS late_rows"
        ),
    )
    delivery = F.col("delivery")
    current = F.lit(pointer.current)
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("announcements") == 0, "unannounced")
        .when(delivery == current, "current")
        .when(delivery > current, "withdrawn")
        .otherwise("superseded")
    )
    return (
        announced.join(landed, "delivery", "full")
        .fillna(0)
        .withColumn("status", status)
    )
