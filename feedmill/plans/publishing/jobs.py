"""Jobs that publish subject tables and return either the published data or a run report.

The widest tables are returned with their numeric columns collapsed into a single
``numeric_values`` column. The output files always have one field per attribute.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmill.dictionary import Subject
from feedmill.frames import create_local_df
from feedmill.functions.folding import collapse_numeric_columns, concat_quoted_strings
from feedmill.functions.sql import quoted
from feedmill.operators.backfill import backfill, read_backfill
from feedmill.operators.gate import publish_newest_passing
from feedmill.operators.projection import DEFAULT_RULES, CastPolicy, Rules
from feedmill.operators.publishing import (
    union_feeds,
    publish,
    publish_current,
    publish_table,
    process_publish_requests,
)
from feedmill.operators.quarantine import publish_clean_rows, summarize_quarantine
from feedmill.plans.as_of import AS_OF
from feedmill.sources.delimited import numeric_fields_as_strings
from feedmill.sources.loader_zone import LoaderZone
from feedmill.sources.raw_zone import Delivery, FolderZone
from feedmill.sources.tables import (
    AGES,
    INDIVIDUAL,
    INTERESTS,
    POPULATION,
    PURCHASES,
    SHARES,
    FeedTables,
)
from feedmill.workspace import new_temp_path

AFFLUENCE_GROUPS = (
    "income_amount",
    "income_source",
    "investing",
    "travel",
    "card_count",
)
# The prefixes of the feed's two large families of coded columns.
COLUMN_FAMILIES = ("ibe", "miacs")


def publish_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the population statistics of each consumer's area from the current delivery."""
    return _publish_folded(
        FeedTables(spark, data_dir, output_dir), POPULATION, load_time
    )


def publish_household_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish each consumer's household purchase flags from the current delivery."""
    return _publish_folded(
        FeedTables(spark, data_dir, output_dir), PURCHASES, load_time
    )


def publish_household_interests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish each consumer's household interest flags from the current delivery."""
    return _publish_folded(
        FeedTables(spark, data_dir, output_dir), INTERESTS, load_time
    )


def publish_household_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the household statistics of each consumer's area from the current delivery."""
    return _publish_folded(FeedTables(spark, data_dir, output_dir), SHARES, load_time)


def publish_age_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish age attributes for each consumer's household and area from the current delivery."""
    return _publish_folded(FeedTables(spark, data_dir, output_dir), AGES, load_time)


def publish_individual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish each consumer's name, address and demographics from the current delivery."""
    tables = FeedTables(spark, data_dir, output_dir)
    return _publish_typed(tables, tables.dictionary.subject(INDIVIDUAL), load_time)


def publish_from_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
    table: str = INDIVIDUAL,
) -> DataFrame:
    """Publish a table end to end, from a pointer file and delivery folders to a plain folder.

    The raw zone is created first, with only the columns that the table needs.
    """
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(table)
    source_columns = {
        *DEFAULT_RULES.links,
        *(attribute.source for attribute in subject.attributes),
    }
    feed_df = tables.feed.select("delivery", *sorted(source_columns))
    raw_zone = FolderZone.lay_out(feed_df, tables.pointer, new_temp_path(spark, "raw"))
    product_zone = LoaderZone(spark, tables.product.location)
    publish_table(raw_zone, product_zone, table, tables.dictionary, load_time)
    return product_zone.read(table, subject.schema)


def publish_corrected_individual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the individual table with corrected types, preserving postal codes as strings."""
    tables = FeedTables(spark, data_dir, output_dir)
    return _publish_typed(
        tables, tables.dictionary.subject(INDIVIDUAL).corrected(), load_time
    )


def publish_custom_subject(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish a custom affluence table defined only by a list of attribute groups."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = Subject(
        "affluence_dtl", tuple(tables.dictionary.in_groups(*AFFLUENCE_GROUPS))
    )
    return _publish_typed(tables, subject, load_time)


def publish_typed_individual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the individual table from a delivery of native integers, doubles and booleans."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    publish(
        Delivery("typed_feed", tables.typed_feed), subject, tables.product, load_time
    )
    return tables.product.read(subject.name, subject.schema)


def publish_legacy_individual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the individual table from the typed feed with legacy casts that wrap on overflow."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    rules = Rules(cast_policy=CastPolicy.LEGACY)
    publish(
        Delivery("typed_feed", tables.typed_feed),
        subject,
        tables.product,
        load_time,
        rules,
    )
    return tables.product.read(subject.name, subject.schema)


def publish_typed_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish the household shares table from a delivery whose shares are doubles."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(SHARES)
    publish(
        Delivery("typed_feed", tables.typed_feed), subject, tables.product, load_time
    )
    return _read_folded(tables, subject)


def publish_across_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish one interests table from two deliveries that differ in columns, order and types."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INTERESTS)
    feeds = {
        "consumer_feed": tables.raw_zone.current().rows,
        "typed_feed": tables.typed_feed,
    }
    combined_df = union_feeds(
        feeds, subject, load_time, Rules(allow_missing_sources=True)
    )
    table = f"{subject.name}_combined"
    tables.product.replace(table, combined_df)
    published_df = tables.product.read(
        table, numeric_fields_as_strings([combined_df.schema[0], *subject.schema])
    )
    return collapse_numeric_columns(published_df, subject.numbers)


def publish_by_name(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each single-table request in ``publish_requests`` and report its outcome."""
    tables = FeedTables(spark, data_dir, output_dir)
    requests_df = tables.read("publish_requests")
    return process_publish_requests(
        requests_df, tables.raw_zone, tables.product, tables.dictionary
    )


def publish_all_with_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish every table from one delivery with one load time, and return load metrics."""
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = tables.dictionary.subjects
    loads = publish_current(
        tables.raw_zone, subjects, tables.product, load_time, count_nulls=True
    )
    rows_read = tables.current_rows.count()
    return create_local_df(
        spark,
        [
            (
                load.subject,
                load.delivery,
                load.load_time,
                load.input_columns,
                load.output_columns,
            )
            + (rows_read, load.rows_written, load.null_keys, load.null_cells)
            for load in loads
        ],
        "subject string, delivery string, cret_ts timestamp, "
        "input_columns int, output_columns int, rows_read bigint, rows_written bigint, "
        "null_keys bigint, null_cells bigint",
    )


def publish_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
) -> DataFrame:
    """Publish rows that cast losslessly to the corrected types, and summarize quarantined rows."""
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = [subject.corrected() for subject in tables.dictionary.subjects]
    quarantine = publish_clean_rows(
        tables.raw_zone, subjects, tables.product, load_time
    )
    return summarize_quarantine(quarantine)


def publish_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = AS_OF,
    allowed_loss: float = 0.01,
) -> DataFrame:
    """Publish each table from the latest delivery that passes completeness and cast loss checks."""
    tables = FeedTables(spark, data_dir, output_dir)
    subjects = tables.dictionary.subjects
    return publish_newest_passing(
        tables.feed, subjects, tables.product, load_time, allowed_loss
    )


def backfill_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill household shares for every announced delivery, then refresh the current one."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(SHARES).corrected()
    current_delivery = tables.pointer.require_current()
    backfill(tables.raw_zone, subject, tables.product)
    backfill(tables.raw_zone, subject, tables.product, [current_delivery])
    return collapse_numeric_columns(
        read_backfill(subject, tables.product), subject.numbers
    )


def scan_current_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as delivery folders with a pointer file, and read the current delivery."""
    tables = FeedTables(spark, data_dir)
    raw_zone = FolderZone.lay_out(
        tables.feed, tables.pointer, new_temp_path(spark, "raw")
    )
    delivery_df = raw_zone.current().rows
    sorted_columns = sorted(delivery_df.columns)
    return delivery_df.selectExpr(
        *(
            quoted(name)
            for name in delivery_df.columns
            if not name.startswith(COLUMN_FAMILIES)
        ),
        *(
            f"{concat_quoted_strings(name for name in sorted_columns if name.startswith(prefix))} AS {prefix}_values"
            for prefix in COLUMN_FAMILIES
        ),
    )


def _publish_typed(
    tables: FeedTables, subject: Subject, load_time: datetime
) -> DataFrame:
    publish_current(tables.raw_zone, [subject], tables.product, load_time)
    return tables.product.read(subject.name, subject.schema)


def _publish_folded(tables: FeedTables, name: str, load_time: datetime) -> DataFrame:
    subject = tables.dictionary.subject(name)
    publish_current(tables.raw_zone, [subject], tables.product, load_time)
    return _read_folded(tables, subject)


def _read_folded(tables: FeedTables, subject: Subject) -> DataFrame:
    published_df = tables.product.read(
        subject.name, numeric_fields_as_strings(subject.schema)
    )
    return collapse_numeric_columns(published_df, subject.numbers)
