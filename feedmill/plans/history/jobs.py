"""Maintain consumer history and compare deliveries, including consumers no longer in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import history, maintenance
from feedmill.operators.comparison import DeliveryComparison
from feedmill.sources.stored_table import DEFAULT_NUM_BUCKETS, PartitionedTable
from feedmill.sources.tables import INDIVIDUAL, FeedTables

PERSONAL_GROUPS = ("person_name", "gender_birth", "person_codes")


def upsert_individual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert new deliveries into the individual table, retaining consumers absent from them."""
    tables = FeedTables(spark, data_dir, output_dir)
    attributes = tables.dictionary.subject(INDIVIDUAL).attributes
    table = PartitionedTable(spark, tables.output("individuals"))
    null_key_path = tables.output("keyless")
    return maintenance.merge_deliveries(
        tables.feed, attributes, table, null_key_path, buckets
    )


def individual_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Apply new deliveries to the SCD Type 2 history of individual profiles."""
    tables = FeedTables(spark, data_dir, output_dir)
    attributes = tables.dictionary.subject(INDIVIDUAL).attributes
    table = PartitionedTable(spark, tables.output("individual_history"))
    return maintenance.update_scd2_history(tables.feed, attributes, table, buckets)


def best_known_individual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's latest non-null value per personal attribute across all deliveries."""
    tables = FeedTables(spark, data_dir)
    return history.get_latest_non_null_values(
        tables.feed, tables.dictionary.in_groups(*PERSONAL_GROUPS)
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List consumers added, removed or changed since the previous delivery, and in which tables."""
    return _compare_with_previous_delivery(FeedTables(spark, data_dir)).by_consumer()


def attribute_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per attribute, the retained consumers whose value was added, removed or changed."""
    return _compare_with_previous_delivery(FeedTables(spark, data_dir)).by_attribute()


def mover_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count address changes between deliveries by origin and destination state."""
    tables = FeedTables(spark, data_dir)
    return history.count_moves_by_state(tables.feed, tables.dictionary)


def consumer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer retention for cohorts defined by first delivery date."""
    return history.compute_cohort_retention(FeedTables(spark, data_dir).feed)


def _compare_with_previous_delivery(tables: FeedTables) -> DeliveryComparison:
    current_delivery = tables.pointer.require_current()
    return DeliveryComparison.with_previous(
        tables.feed, current_delivery, tables.dictionary.attributes
    )
