"""Built-in streaming jobs. Each processes all available data, stops, and returns its stored result.

When rerun with the same ``output_dir``, a job processes only files that landed since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.folding import collapse_numeric_columns
from feedmill.sources.stored_table import DEFAULT_NUM_BUCKETS
from feedmill.sources.tables import INDIVIDUAL, INTERESTS, SHARES, FeedTables
from feedmill.streaming.follower import PointerFollower
from feedmill.streaming.landing import (
    AddressChanges,
    ContinuousPublisher,
    LandingMonitor,
    LatestAttributes,
)


def stream_publish_individual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish individual records as they land, exactly once despite resent files and restarts."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    feed_df = tables.feed_stream(subject.attributes)
    return ContinuousPublisher(
        feed_df, subject, tables.output("individual_stream")
    ).catch_up()


def stream_follow_pointer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the individual snapshot whenever the pointer moves, and log every pointer line."""
    tables = FeedTables(spark, data_dir, output_dir)
    subject = tables.dictionary.subject(INDIVIDUAL)
    location = tables.output("followed_snapshot")
    return PointerFollower(
        tables.pointer_stream(), tables.raw_zone, subject, location
    ).catch_up()


def stream_upsert_interests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert each consumer's latest interest flags. Late rows never overwrite newer ones."""
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    feed_df = tables.feed_stream(interests)
    job = LatestAttributes(
        feed_df, interests, tables.output("latest_interests"), buckets
    )
    return collapse_numeric_columns(job.catch_up(), interests)


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows, null keys, late rows and lossy household shares per six-hour landing window."""
    tables = FeedTables(spark, data_dir, output_dir)
    shares = tables.dictionary.subject(SHARES).attributes
    location = tables.output("landing_monitor")
    job = LandingMonitor(
        tables.feed_stream(shares), tables.pointer, shares, "6 hours", location
    )
    return job.catch_up()


def stream_address_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain a change-of-address feed, corrected when older rows arrive late."""
    tables = FeedTables(spark, data_dir, output_dir)
    return AddressChanges(
        tables.feed_stream(), tables.output("movers"), buckets
    ).catch_up()
