"""Row-level reconciliation of published tables against the current delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedmill.dictionary import Subject
from feedmill.frames import create_local_df, run_concurrently
from feedmill.functions.packing import pack_columns
from feedmill.functions.sql import quoted
from feedmill.functions.text import clean_text
from feedmill.operators.prefilter import BloomFilter
from feedmill.operators.projection import DEFAULT_RULES, Rules, pack_subject
from feedmill.sources.delimited import STANDARD
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import RawZone
from feedmill.workspace import materialize, save_table

_REPORT_SCHEMA = """subject string, cret_ts timestamp, stored_rows bigint, due_rows bigint,
    matched_rows bigint, missing_rows bigint, surplus_rows bigint, affected_keys bigint,
    status string"""


def audit_snapshots(
    raw: RawZone,
    subjects: Sequence[Subject],
    product: ProductZone,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile stored records with the current delivery and return one summary row per subject.

    The comparison ignores load times and counts duplicates. A table is ``absent`` if unpublished,
    ``stale`` if it has unexpected records, ``incomplete`` if it is only missing records, and
    ``current`` otherwise. Mismatches are written to ``_audit/<subject>`` in the product zone with
    their actual (``stored``) and expected (``due``) counts. Published tables are not modified.
    For nearly all matching records, only the digest is shuffled.
    """
    product.require_apart_from(raw.location)
    delivery_df = raw.current().rows

    def audit_subject(subject: Subject) -> tuple:
        expected_df = pack_subject(
            delivery_df, subject, datetime.now(timezone.utc), rules
        )
        records = _records(expected_df, is_stored=False)
        is_published = product.is_published(subject.name)
        if is_published:
            header_columns = map(
                quoted, subject.schema.names[: -len(subject.attributes)]
            )
            stored_df = product.read(subject.name, subject.schema)
            packed_df = stored_df.selectExpr(
                *header_columns, *pack_columns(subject.attributes)
            )
            records = records.union(_records(packed_df, is_stored=True))
        metrics = _compare_records(records, product.side_folder("audit", subject.name))
        *_, missing_count, surplus_count, _ = metrics
        status = (
            "stale" if surplus_count else "incomplete" if missing_count else "current"
        )
        return subject.name, *metrics, status if is_published else "absent"

    return create_local_df(
        product.spark,
        run_concurrently(product.spark, audit_subject, subjects),
        _REPORT_SCHEMA,
    )


def _records(packed_df: DataFrame, is_stored: bool) -> DataFrame:
    """Return each row's key, load time, ``is_stored`` flag, serialized ``record`` and digest.

    The ``record`` excludes the load time and treats blank strings as null.
    """
    cleaned_df = packed_df.withColumns(
        {
            field.name: F.expr(clean_text(quoted(field.name)))
            for field in packed_df.schema
            if isinstance(field.dataType, StringType)
        }
    )
    return cleaned_df.selectExpr(
        f"{quoted(packed_df.columns[0])} AS consumer_key",
        f"if({is_stored}, cret_ts, NULL) AS cret_ts",
        f"{is_stored} AS is_stored",
        f"{STANDARD.record(cleaned_df.drop('cret_ts').schema)} AS record",
    ).withColumn("digest", F.unhex(F.md5("record")))


def _compare_records(records: DataFrame, mismatches_path: str) -> tuple:
    records = materialize(records, "audited-records")
    count_exprs = F.count_if("is_stored").alias("stored"), F.count_if(
        ~F.col("is_stored")
    ).alias("due")
    load_time, stored_count, expected_count = records.agg(
        F.max("cret_ts"), *count_exprs
    ).first()
    mismatched_digests_df = materialize(
        records.groupBy("digest").agg(*count_exprs).filter("stored <> due"), "unequal"
    )
    # Duplicates share a digest and pass the Bloom filter together, so the recount is exact.
    candidates_df = BloomFilter(mismatched_digests_df, ["digest"]).keep_likely(records)
    mismatches_df = (
        candidates_df.groupBy("consumer_key", "record")
        .agg(*count_exprs)
        .filter("stored <> due")
    )
    missing_count, surplus_count, affected_key_count = (
        save_table(mismatches_df, mismatches_path)
        .selectExpr(
            "coalesce(sum(greatest(due - stored, 0)), 0)",
            "coalesce(sum(greatest(stored - due, 0)), 0)",
            "count(DISTINCT consumer_key)",
        )
        .first()
    )
    return (
        load_time,
        stored_count,
        expected_count,
        expected_count - missing_count,
        missing_count,
        surplus_count,
        affected_key_count,
    )
