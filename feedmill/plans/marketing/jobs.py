"""Household rollups, market analysis and mailing audiences for the current delivery."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from feedmill import attributes as names
from feedmill.dictionary import Attribute
from feedmill.functions.columns import FeedColumns
from feedmill.functions.folding import collapse_numeric_columns
from feedmill.operators import flags, geography, households
from feedmill.operators.consumers import consumers, get_latest_flags
from feedmill.operators.itemsets import find_frequent_itemsets
from feedmill.operators.lookalikes import find_nearest_seeds
from feedmill.operators.raking import rake
from feedmill.operators.sampling import sample_households
from feedmill.sources.tables import INTERESTS, POPULATION, PURCHASES, FeedTables
from feedmill.workspace import save_table

# Presence flags as (observed column prefix, inferred column prefix, age band lower bounds).
# Each band has one numbered column per gender.
PRESENCE_FAMILIES = (
    ("ibe8601", "ibe7601", (0, 3, 6, 11, 16)),
    ("ibe8600", "ibe7600", (18, 25, 35, 45, 55, 65, 75)),
)
PRESENCE_GENDERS = ("M", "F", "U")


def household_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate person-level interests to one row per household and publish the result."""
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    rollup_df = households.roll_up_flags(
        tables.current_rows, tables.dictionary, interests
    )
    tables.product.replace("household_interests", rollup_df)
    return collapse_numeric_columns(
        tables.product.read("household_interests", rollup_df.schema), interests
    )


def household_mailing_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interest_group: str = "travel",
    min_income: int = 30_000,
) -> DataFrame:
    """Export one addressee per mail-buyer household, filtered by interest and area income."""
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.in_groups(interest_group)
    mailing_list_df = households.build_mailing_list(
        tables.current_rows, tables.dictionary, interests, min_income
    )
    tables.product.replace("mailing_list", mailing_list_df)
    return tables.product.read("mailing_list", mailing_list_df.schema)


def age_gender_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households per state by observed and inferred presence of each age band and gender."""
    tables = FeedTables(spark, data_dir)

    def make_flag(prefix: str, number: int) -> Attribute:
        source_column = f"{prefix}_{number:02d}"
        return Attribute(source_column, source_column, "tinyint")

    bands = [
        households.PresenceBand(
            age,
            gender,
            make_flag(observed_prefix, number),
            make_flag(inferred_prefix, number),
        )
        for observed_prefix, inferred_prefix, ages in PRESENCE_FAMILIES
        for number, (age, gender) in enumerate(product(ages, PRESENCE_GENDERS), start=1)
    ]
    return households.count_presence_by_state(
        tables.current_rows, tables.dictionary, bands
    )


def flags_long_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the sparse purchase and interest flags, and save those that are set."""
    tables = FeedTables(spark, data_dir, output_dir)
    sparse_flags = (
        tables.dictionary.subject(PURCHASES).flags
        + tables.dictionary.subject(INTERESTS).flags
    )
    unpivoted_df = flags.unpivot_flags(tables.current_rows, sparse_flags)
    return save_table(unpivoted_df, tables.output("set_flags"), "subject")


def interest_index_by_state(
    spark: SparkSession, data_dir: str, top: int = 10, min_holders: int = 5
) -> DataFrame:
    """Rank the interests that are most over-represented in each state."""
    tables = FeedTables(spark, data_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    state = tables.dictionary[names.STATE]
    return flags.rank_overrepresented_flags(
        tables.current_rows, interests, state, top, min_holders
    )


def interest_purchase_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinity between each interest and each purchase category."""
    tables = FeedTables(spark, data_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    purchases = tables.dictionary.subject(PURCHASES).flags
    return flags.compute_affinities(tables.current_rows, interests, purchases)


def frequent_purchase_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 200),
    min_households: int = 5,
) -> DataFrame:
    """Find all frequent itemsets of purchase categories across households."""
    tables = FeedTables(spark, data_dir)
    purchases = tables.dictionary.subject(PURCHASES).flags
    itemsets_df = find_frequent_itemsets(
        tables.current_rows, purchases, min_support, min_households
    )
    return itemsets_df.withColumnRenamed("flag_set", "purchase_set")


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market size by state, city and postal code, with subtotals."""
    tables = FeedTables(spark, data_dir)
    return geography.compute_market_sizes(tables.current_rows, tables.dictionary)


def response_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mail response and cumulative gains by area income decile."""
    tables = FeedTables(spark, data_dir)
    return geography.compute_response_by_decile(tables.current_rows, tables.dictionary)


def neighbourhood_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a dimension of distinct population profiles and return the consumer-to-profile links."""
    tables = FeedTables(spark, data_dir, output_dir)
    population_attributes = tables.dictionary.subject(POPULATION).attributes
    profiles_df, links_df = geography.build_profile_dimension(
        tables.current_rows, population_attributes
    )
    save_table(profiles_df, tables.output("neighbourhoods"))
    return save_table(links_df, tables.output("neighbourhood_links"))


def stratified_mail_sample(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 10), seed: int = 1
) -> DataFrame:
    """Flag a reproducible random sample of households, stratified by state, for a test mailing."""
    tables = FeedTables(spark, data_dir)
    return sample_households(
        tables.current_rows, tables.dictionary[names.STATE], share, seed
    )


def rake_responder_weights(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Rake mail responder weights to the state, gender and education marginals of all consumers."""
    tables = FeedTables(spark, data_dir)
    dimensions = [names.STATE, names.GENDER, names.EDUCATION]
    value_exprs = FeedColumns(tables.feed).converted(
        tables.dictionary.pick(*dimensions)
    )
    consumers_df = consumers(
        tables.current_rows, [*value_exprs, f"{_is_responder(tables)} AS in_subset"]
    )
    return rake(consumers_df, dimensions, passes)


def lookalike_responders(
    spark: SparkSession, data_dir: str, trees: int = 8, branch_size: int = 16
) -> DataFrame:
    """Match consumers not known to respond to their approximate nearest responder by interests."""
    tables = FeedTables(spark, data_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    consumers_df = get_latest_flags(
        tables.current_rows, interests, [f"{_is_responder(tables)} AS is_seed"]
    )
    return find_nearest_seeds(
        consumers_df.filter("size(flags) > 0"), trees, branch_size
    )


def _is_responder(tables: FeedTables) -> str:
    return f"{FeedColumns(tables.feed).cell(tables.dictionary[names.MAIL_RESPONDER]).value} <=> 'Y'"
