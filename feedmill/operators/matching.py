"""Match customers without supplier link keys to the feed by name and address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.functions.columns import FeedColumns
from feedmill.functions.packing import (
    convert_packed,
    plan_packed_columns,
    unpack_columns,
)
from feedmill.functions.sql import array_of, literal
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize

# Ordered from least to most specific. Each successive match level drops the last field.
MATCH_FIELDS = (
    names.STATE,
    names.CITY,
    names.ADDRESS_LINE_1,
    names.LAST_NAME,
    names.FIRST_NAME,
)
MATCH_LEVELS = ("individual", "household", "address")
UNMATCHED = "none"


def match_customers(
    customers_df: DataFrame,
    delivery_df: DataFrame,
    dictionary: Dictionary,
    address_attributes: Sequence[Attribute],
    household_attributes: Sequence[Attribute],
) -> DataFrame:
    """Return one row per customer ``record_id`` with the best-matching consumer's attributes.

    ``match_level`` is the most specific level with a case-insensitive match; null fields never
    match. ``candidates`` counts the consumers at that level, and ``consumer_key`` is their smallest
    key. An address-only match doesn't identify a household, so it gets only ``address_attributes``.
    Candidates are aggregated before the join to avoid fan-out at addresses such as mail depots.
    """
    columns = FeedColumns(delivery_df)
    attribute_exprs = [
        *convert_packed(columns, address_attributes),
        *convert_packed(columns, household_attributes),
    ]
    consumers_df = consumers(
        delivery_df, [_match_fields_expr(delivery_df, dictionary), *attribute_exprs]
    ).drop("record_id")
    consumers_df = materialize(consumers_df, "consumers")
    match_index_df = (
        _explode_match_keys(consumers_df)
        .filter("NOT exists(match_key, part -> part IS NULL)")
        .groupBy("match_key")
        .agg(
            F.count("*").alias("candidates"),
            F.min("consumer_key").alias("consumer_key"),
        )
    )

    customer_keys_df = _explode_match_keys(
        customers_df.selectExpr(
            "record_id", _match_fields_expr(customers_df, dictionary)
        )
    )
    match_expr = "if(candidates > 0, struct(level, candidates, consumer_key), NULL)"
    matches_df = (
        lookup(
            customer_keys_df,
            materialize(match_index_df, "match-keys"),
            "match_key",
            "record_id",
            how="left",
        )
        .groupBy("record_id")
        .agg(F.expr(f"min({match_expr}) AS best"))
        .select("record_id", "best.*")
    )
    enriched_df = lookup(
        materialize(matches_df, "matches"),
        consumers_df,
        "consumer_key",
        "record_id",
        "left",
    )
    packed_df = enriched_df.selectExpr(
        "record_id",
        f"{array_of(map(literal, [UNMATCHED, *MATCH_LEVELS]))}[coalesce(level + 1, 0)] AS match_level",
        "coalesce(candidates, 0L) AS candidates",
        "consumer_key",
        *(pack.sql for pack in plan_packed_columns(address_attributes)),
        *(
            f"if(level < {MATCH_LEVELS.index('address')}, {pack.sql}, NULL) AS {pack.sql}"
            for pack in plan_packed_columns(household_attributes)
        ),
    )
    return unpack_columns(
        packed_df,
        [
            *plan_packed_columns(address_attributes),
            *plan_packed_columns(household_attributes),
        ],
    )


def compute_match_rates(matched_df: DataFrame) -> DataFrame:
    """Return the count and fraction of customers for each ``match_level`` present."""
    counts_df = matched_df.groupBy("match_level").agg(F.count("*").alias("customers"))
    total_customers = F.sum("customers").over(Window.partitionBy())
    return counts_df.withColumn("match_rate", F.col("customers") / total_customers)


def _match_fields_expr(df: DataFrame, dictionary: Dictionary) -> str:
    cells = map(FeedColumns(df).cell, dictionary.pick(*MATCH_FIELDS))
    return f"{array_of(f'lower({cell.value})' for cell in cells)} AS description"


def _explode_match_keys(df: DataFrame) -> DataFrame:
    key_lengths = (len(MATCH_FIELDS) - level for level in range(len(MATCH_LEVELS)))
    keys_expr = array_of(f"slice(description, 1, {length})" for length in key_lengths)
    return df.selectExpr("*", f"posexplode({keys_expr}) AS (level, match_key)").drop(
        "description"
    )
