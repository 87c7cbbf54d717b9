"""Preview each table as it would be read from its snapshot, with one typed column per attribute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.projection import build_subject
from feedmill.plans.as_of import AS_OF
from feedmill.sources.tables import (
    AGES,
    INDIVIDUAL,
    INTERESTS,
    POPULATION,
    PURCHASES,
    SHARES,
    FeedTables,
)


def table_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the population table: population statistics for each consumer's area."""
    return _preview(FeedTables(spark, data_dir), POPULATION)


def table_household_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the purchases table: each consumer's household purchases over 24 months."""
    return _preview(FeedTables(spark, data_dir), PURCHASES)


def table_household_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the interests table: interest flags for each consumer's household."""
    return _preview(FeedTables(spark, data_dir), INTERESTS)


def table_household_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the shares table: household statistics for each consumer's area."""
    return _preview(FeedTables(spark, data_dir), SHARES)


def table_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the age table: the ages present in each consumer's household and area."""
    return _preview(FeedTables(spark, data_dir), AGES)


def table_individual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the individual table: each consumer's name, address and demographics."""
    return _preview(FeedTables(spark, data_dir), INDIVIDUAL)


def _preview(tables: FeedTables, name: str) -> DataFrame:
    subject_df = build_subject(
        tables.current_rows, tables.dictionary.subject(name), AS_OF
    )
    return subject_df.replace("", None)
