"""Export, parse and reconcile delimited files, and compute deltas against prior exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.frames import union_all
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.operators.comparison import compute_snapshot_delta
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import get_latest_per_key
from feedmill.operators.parsing import parse_records
from feedmill.operators.projection import Rules
from feedmill.operators.publishing import publish_current, process_publish_requests
from feedmill.operators.rejoin import RejoinedSubjects
from feedmill.operators.snapshot_audit import audit_snapshots
from feedmill.plans.as_of import AS_OF
from feedmill.sources.delimited import LOSSLESS
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.tables import (
    AGES,
    INDIVIDUAL,
    INTERESTS,
    POPULATION,
    PURCHASES,
    SHARES,
    FeedTables,
)
from feedmill.workspace import save_table

PROFILE_ORDER = (POPULATION, PURCHASES, INTERESTS, SHARES, AGES, INDIVIDUAL)
# A load time that the standard dialect would truncate to milliseconds.
PRECISE_AS_OF = AS_OF.replace(microsecond=123456)


def export_delimited_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the individual and shares tables, and return their raw delimited records."""
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = [tables.dictionary.subject(name) for name in (INDIVIDUAL, SHARES)]
    publish_current(tables.raw_zone, subjects, tables.product, load_time)
    return union_all(
        tables.product.read_records(subject.name, subject.schema).select(
            F.lit(subject.name).alias("subject"), "line_text"
        )
        for subject in subjects
    )


def export_lossless_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = PRECISE_AS_OF,
) -> DataFrame:
    """Round-trip the individual table, preserving padding, empty strings and microseconds."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    product = ProductZone(spark, tables.output("lossless"), LOSSLESS)
    publish_current(
        tables.raw_zone, [subject], product, load_time, Rules(trim_text=False)
    )
    return product.read(subject.name, subject.schema)


def read_published_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the individual snapshot in ``prior_export``, and quarantine its malformed records."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    parsed_df = parse_records(tables.read("prior_export"), subject.schema)
    malformed_df = parsed_df.filter("is_malformed").select("line_no", "line_text")
    save_table(malformed_df, tables.product.side_folder("quarantine", "prior_export"))
    return parsed_df.drop("line_text")


def export_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes that bring ``prior_export`` up to date."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    exported_df = (
        parse_records(tables.read("prior_export"), subject.schema)
        .withColumnRenamed(subject.key, "consumer_key")
        .filter("consumer_key IS NOT NULL")
    )
    value_exprs = [ADDRESS_KEY, *FeedColumns(tables.feed).converted(subject.attributes)]
    current_df = consumers(tables.current_rows, value_exprs).drop("record_id")
    previous_df = get_latest_per_key(
        exported_df.select("line_no", *current_df.columns),
        ["consumer_key"],
        ["line_no"],
    )
    delta_df = compute_snapshot_delta(previous_df, current_df, "consumer_key")
    tables.product.replace("indiv_delta", delta_df)
    return tables.product.read("indiv_delta", delta_df.schema)


def rejoin_subject_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish all six tables and join them back into one profile per unambiguous consumer key."""
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = [tables.dictionary.subject(name) for name in PROFILE_ORDER]
    publish_current(tables.raw_zone, subjects, tables.product, load_time)
    rejoined = RejoinedSubjects(tables.product, subjects)
    save_table(rejoined.ambiguous_keys(), tables.output("ambiguous_keys"))
    return rejoined.folded_profiles()


def reconcile_published_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process ``publish_requests``, then reconcile each table against the current delivery."""
    tables = FeedTables(spark, data_dir, output_dir)
    requests_df = tables.read("publish_requests")
    process_publish_requests(
        requests_df, tables.raw_zone, tables.product, tables.dictionary
    )
    return audit_snapshots(tables.raw_zone, tables.dictionary.subjects, tables.product)
