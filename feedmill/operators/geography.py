"""Geographic consumer analyses: market size, response by area income, and area profiles."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.functions.sql import quoted
from feedmill.operators.consumers import consumers, get_latest_cells
from feedmill.operators.grouping import (
    GROUP_SIZE,
    with_group_aggregates,
    with_running_total,
)
from feedmill.workspace import materialize


def compute_market_sizes(delivery: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Roll up consumers, households, mail buyers and mean area income by state/city/postal code."""
    levels = [names.STATE, names.CITY, names.POSTAL_CODE]
    geo_attrs = [attr.corrected() for attr in dictionary.pick(*levels)]
    measures = dictionary.pick(names.MAIL_BUYER, names.AREA_INCOME)
    # Pre-aggregate to one row per household before the rollup replicates rows for each level.
    per_household = (
        consumers(
            delivery,
            [ADDRESS_KEY, *FeedColumns(delivery).converted([*geo_attrs, *measures])],
        )
        .groupBy(*levels, "addr_lnk_key")
        .agg(
            F.count("*").alias("consumers"),
            F.count_if(F.col(names.MAIL_BUYER) == "Y").alias("mail_buyers"),
            F.sum(names.AREA_INCOME).alias("income"),
            F.count(names.AREA_INCOME).alias("incomes"),
        )
    )
    totals = per_household.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("geo_level"),
        F.sum("consumers").alias("consumers"),
        F.count_distinct("addr_lnk_key").alias("households"),
        F.sum("mail_buyers").alias("mail_buyers"),
        F.try_divide(F.sum("income"), F.sum("incomes")).alias("mean_income"),
    )
    return totals.select("geo_level", *totals.drop("geo_level").columns)


def compute_response_by_decile(
    delivery: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Compute mail response per area income decile, highest income first. Ties share a decile."""
    measures = dictionary.pick(names.AREA_INCOME, names.MAIL_RESPONDER)
    income = F.col(names.AREA_INCOME)
    response = F.col(names.MAIL_RESPONDER)
    income_counts = materialize(
        consumers(delivery, FeedColumns(delivery).converted(measures))
        .filter(income.isNotNull() & response.isin("Y", "N"))
        .groupBy(income)
        .agg(
            F.count("*").alias("consumers"),
            F.count_if(response == "Y").alias("responders"),
        ),
        "incomes",
    )
    ranked = with_running_total(
        income_counts,
        keys=[],
        bucket=-F.shiftright(income, 16),
        order=[income.desc()],
        weight=F.col("consumers"),
    )
    deciles = ranked.groupBy(
        F.expr("int(1 + 10 * weight_before div weight_total) AS decile")
    ).agg(
        F.sum("consumers").alias("consumers"),
        F.min(income).alias("min_income"),
        F.max(income).alias("max_income"),
        F.sum("responders").alias("responders"),
    )
    all_deciles = Window.partitionBy()
    responders = F.sum("responders")
    gain = F.try_divide(
        responders.over(all_deciles.orderBy("decile")), responders.over(all_deciles)
    )
    return deciles.withColumns(
        {"response_rate": F.expr("responders / consumers"), "cumulative_gain": gain}
    )


class ProfileDimension(NamedTuple):
    profiles: DataFrame
    """``profile_key`` and the attributes, one row per distinct combination of their values."""
    links: DataFrame
    """One row per consumer, with ``profile_key``, ``profile_size`` and ``filled_attributes``."""


def build_profile_dimension(
    delivery: DataFrame, attributes: Sequence[Attribute]
) -> ProfileDimension:
    """Normalize attributes shared by many consumers into a dimension table and a link table.

    A profile's key is its smallest consumer key. Consumers are grouped by the SHA-256 of their
    values, so building the link table never shuffles the wide profile.
    """
    consumer_profiles = materialize(
        get_latest_cells(delivery, attributes, lambda cell: cell.value_text).selectExpr(
            "consumer_key",
            "cells AS profile",
            "unhex(sha2(to_json(cells), 256)) AS digest",
            "size(array_compact(cells)) AS filled_attributes",
        ),
        "profiles",
    )
    profiles = (
        consumer_profiles.groupBy("digest")
        .agg(
            F.min("consumer_key").alias("profile_key"),
            F.any_value("profile").alias("profile"),
        )
        .selectExpr(
            "profile_key",
            *(
                f"cast(profile[{i}] AS {attr.type}) AS {quoted(attr.column)}"
                for i, attr in enumerate(attributes)
            ),
        )
    )
    links = with_group_aggregates(
        consumer_profiles.drop("profile"),
        key="digest",
        spread_by="consumer_key",
        profile_key=(F.min, "consumer_key"),
        profile_size=GROUP_SIZE,
    ).select("consumer_key", "profile_key", "profile_size", "filled_attributes")
    return ProfileDimension(profiles, links)
