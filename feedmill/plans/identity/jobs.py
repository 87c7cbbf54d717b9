"""Resolve people with multiple consumer keys to avoid double counting and duplicate mailings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.attributes import AREA_INCOME
from feedmill.functions.folding import collapse_numeric_columns
from feedmill.operators.identity import build_address_networks, resolve_identities
from feedmill.operators.matching import match_customers, compute_match_rates
from feedmill.operators.near_duplicates import find_near_duplicate_consumers
from feedmill.sources.tables import INTERESTS, FeedTables
from feedmill.workspace import save_table


def fuzzy_duplicate_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current consumers with similar names and the same address and birth month."""
    tables = FeedTables(spark, data_dir)
    return find_near_duplicate_consumers(tables.current_rows, tables.dictionary)


def identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the key-to-person mapping, resolved across reissued keys, name changes and moves."""
    tables = FeedTables(spark, data_dir, output_dir)
    return save_table(
        resolve_identities(tables.feed, tables.dictionary), tables.output("person_keys")
    )


def shared_address_networks(
    spark: SparkSession, data_dir: str, max_residents: int = 10
) -> DataFrame:
    """Group consumers into extended households by shared current or past private addresses."""
    return build_address_networks(FeedTables(spark, data_dir).feed, max_residents)


def match_and_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the customers in ``typed_feed`` by name and address, and append income and interests.

    The match rate for each match level is written to the ``match_rates`` output.
    """
    tables = FeedTables(spark, data_dir, output_dir)
    dictionary = tables.dictionary
    income = dictionary.pick(AREA_INCOME)
    interests = dictionary.subject(INTERESTS).attributes
    matched_df = match_customers(
        tables.typed_feed, tables.current_rows, dictionary, income, interests
    )
    enriched_df = save_table(matched_df, tables.output("enriched_customers"))
    save_table(compute_match_rates(enriched_df), tables.output("match_rates"))
    values_if_matched = F.expr(
        "if(match_level IN ('individual', 'household'), numeric_values, NULL)"
    )
    return collapse_numeric_columns(enriched_df, interests).withColumn(
        "numeric_values", values_if_matched
    )
