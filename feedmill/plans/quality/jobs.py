"""Data quality jobs for issues publishing misses: bad keys, cast losses, unit changes and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.frames import union_all
from feedmill.functions.types import is_decimal
from feedmill.operators import (
    conversion_audits,
    estimates,
    feed_checks,
    profiles,
    value_checks,
)
from feedmill.plans.as_of import AS_OF
from feedmill.sources.tables import INTERESTS, FeedTables
from feedmill.workspace import save_table

# Share columns that should sum to 1, as (statistics table, first column, last column).
SHARE_DISTRIBUTIONS = {
    "sex": (1, 1, 2),
    "adult_age": (1, 32, 38),
    "marital_status": (12, 1, 4),
    "attainment": (15, 2, 8),
    "industry": (24, 1, 17),
}
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def check_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both feeds against the data dictionary: missing and extra columns, types and nulls."""
    tables = FeedTables(spark, data_dir)
    feeds = {"consumer_feed": tables.feed, "typed_feed": tables.typed_feed}
    return union_all(
        feed_checks.compare_schema(feed_df, tables.dictionary).select(
            F.lit(name).alias("feed"), "*"
        )
        for name, feed_df in feeds.items()
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and skewed keys per delivery, since publishing never checks them."""
    return feed_checks.compute_key_metrics(FeedTables(spark, data_dir).feed)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate consumer keys within a delivery, and measure how much their records differ."""
    tables = FeedTables(spark, data_dir)
    return feed_checks.find_key_conflicts(tables.feed, tables.dictionary.attributes)


def reconcile_pointer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pointer and raw zone: missing, unannounced, withdrawn and late deliveries."""
    tables = FeedTables(spark, data_dir)
    return feed_checks.reconcile_deliveries(tables.feed, tables.pointer)


def check_link_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-uppercase link keys, which make one consumer or household appear as two."""
    return feed_checks.find_non_uppercase_keys(FeedTables(spark, data_dir).feed)


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's cumulative completeness by day since it was announced."""
    tables = FeedTables(spark, data_dir)
    return feed_checks.compute_landing_completeness(tables.feed, tables.pointer)


def check_postal_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumers whose city or state doesn't match their postal code, and suggest a fix."""
    tables = FeedTables(spark, data_dir)
    return value_checks.find_postal_mismatches(tables.current_rows, tables.dictionary)


def check_share_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that shares sum to 1, and flag deliveries that switch from fractions to percentages."""
    distributions = {
        name: [f"miacs_{table:02d}_{column:03d}" for column in range(first, last + 1)]
        for name, (table, first, last) in SHARE_DISTRIBUTIONS.items()
    }
    return value_checks.check_share_units(
        FeedTables(spark, data_dir).feed, distributions
    )


def check_birth_dates(
    spark: SparkSession, data_dir: str, today: date = AS_OF.date()
) -> DataFrame:
    """Build birth dates from the current delivery, and flag invalid dates and wrong age codes."""
    tables = FeedTables(spark, data_dir)
    return value_checks.validate_birth_dates(
        tables.current_rows, tables.dictionary, today
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that become null when cast, per delivery and numeric attribute."""
    tables = FeedTables(spark, data_dir)
    losses_df = conversion_audits.conversion_losses(
        tables.feed, tables.dictionary.numbers
    )
    return losses_df.drop("subject")


def lost_value_report(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """List the current delivery's top values lost in casting per attribute, for the supplier."""
    tables = FeedTables(spark, data_dir)
    return conversion_audits.commonest_losses(
        tables.current_rows, tables.dictionary.numbers, top
    )


def type_fit_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the narrowest type that holds 99% of each numeric attribute's delivered values."""
    tables = FeedTables(spark, data_dir)
    return conversion_audits.suggest_types(tables.feed, tables.dictionary.numbers)


def legacy_cast_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the typed feed that legacy casts would wrap or clamp."""
    tables = FeedTables(spark, data_dir)
    return conversion_audits.legacy_differences(
        tables.typed_feed, tables.dictionary.attributes
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every attribute of the current delivery: fill rate, cardinality, range and length."""
    tables = FeedTables(spark, data_dir)
    return profiles.profile_attributes(
        tables.current_rows, tables.dictionary.attributes
    )


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coded attribute's values, to document code lists and detect unexpected codes."""
    tables = FeedTables(spark, data_dir)
    coded_attributes = [
        attribute
        for attribute in tables.dictionary.attributes
        if attribute.name.endswith("_cd")
    ]
    return profiles.compute_code_frequencies(tables.current_rows, coded_attributes)


def redundant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes that are empty or duplicate another, which suggests mapping errors."""
    tables = FeedTables(spark, data_dir)
    return profiles.find_redundant_attributes(
        tables.current_rows, tables.dictionary.attributes
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each attribute's values and fill rate between consecutive deliveries."""
    tables = FeedTables(spark, data_dir)
    return profiles.compute_drift(tables.feed, tables.dictionary.attributes)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every attribute in every delivery."""
    tables = FeedTables(spark, data_dir)
    return estimates.estimate_cardinalities(tables.feed, tables.dictionary.attributes)


def approx_attribute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every share, amount and count per delivery, with corrected types."""
    tables = FeedTables(spark, data_dir)
    corrected = (attribute.corrected() for attribute in tables.dictionary.attributes)
    measures = [
        attribute
        for attribute in corrected
        if attribute.type == "int" or is_decimal(attribute.type)
    ]
    return estimates.estimate_quantiles(tables.feed, measures, QUANTILES)


def approx_audience_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a household sketch per interest and delivery, and estimate reach from the sketches."""
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    sketches_df = estimates.build_reach_sketches(tables.feed, interests)
    return estimates.estimate_reach(
        save_table(sketches_df, tables.output("reach_sketches"))
    )


def approx_crowded_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find addresses with a disproportionate share of the feed's rows, such as mail depots."""
    return estimates.find_frequent_addresses(
        FeedTables(spark, data_dir).feed, min_share
    )
