"""Household rollups. All use partial aggregation, as an address (e.g. a mail depot) may be a hot key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.functions.bitsets import has_flag, bitset_union_agg
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.functions.sql import array_of, literal, quoted, struct_of
from feedmill.operators.consumers import consumers

# The head of household has the lowest rank (nulls last); ties are broken by the smallest key.
_HOUSEHOLD_HEAD_ORDER = (
    f"struct({names.HOUSEHOLD_RANK} IS NULL, {names.HOUSEHOLD_RANK}, consumer_key)"
)

_MAILING_LABEL_FIELDS = (
    names.FIRST_NAME,
    names.LAST_NAME,
    names.ADDRESS_LINE_1,
    names.ADDRESS_LINE_2,
    names.CITY,
    names.STATE,
    names.POSTAL_CODE,
)


class PresenceBand(NamedTuple):
    """The observed and inferred household presence flags for an age band and gender."""

    age_from: int
    gender: str
    observed: Attribute
    inferred: Attribute


def roll_up_flags(
    delivery: DataFrame, dictionary: Dictionary, flags: Sequence[Attribute]
) -> DataFrame:
    """Return each household's size, head and flags (1 if any member has 1, else 0 if any has 0)."""
    columns = FeedColumns(delivery)
    select_exprs = [
        ADDRESS_KEY,
        *columns.converted([dictionary[names.HOUSEHOLD_RANK]]),
        f"{columns.set_flags(flags, value=1)} AS ones",
        f"{columns.set_flags(flags, value=0)} AS zeros",
    ]
    households = _group_by_household(consumers(delivery, select_exprs)).agg(
        F.count("*").alias("members"),
        F.expr(f"min_by(consumer_key, {_HOUSEHOLD_HEAD_ORDER}) AS head_key"),
        F.expr(f"{bitset_union_agg('ones', len(flags))} AS ones"),
        F.expr(f"{bitset_union_agg('zeros', len(flags))} AS zeros"),
    )
    return households.selectExpr(
        "hshld_lnk_key",
        "members",
        "head_key",
        *(
            f"CASE WHEN {has_flag('ones', i)} THEN 1Y WHEN {has_flag('zeros', i)} THEN 0Y "
            f"END AS {quoted(flag.column)}"
            for i, flag in enumerate(flags)
        ),
    )


def build_mailing_list(
    delivery: DataFrame,
    dictionary: Dictionary,
    interests: Sequence[Attribute],
    min_income: int,
) -> DataFrame:
    """Select one addressable mail buyer per household who meets the interest and income criteria."""
    columns = FeedColumns(delivery)
    label_attrs = [attr.corrected() for attr in dictionary.pick(*_MAILING_LABEL_FIELDS)]
    criteria_attrs = dictionary.pick(
        names.MAIL_BUYER, names.AREA_INCOME, names.HOUSEHOLD_RANK
    )
    select_exprs = [
        ADDRESS_KEY,
        *columns.converted([*label_attrs, *criteria_attrs]),
        f"size({columns.set_flags(interests)}) > 0 AS is_interested",
    ]
    audience = consumers(delivery, select_exprs).filter(
        (F.col(names.MAIL_BUYER) == "Y")
        & F.col("is_interested")
        & (F.col(names.AREA_INCOME) >= min_income)
        & F.col(names.ADDRESS_LINE_1).isNotNull()
    )
    addressee = struct_of(["consumer_key", *_MAILING_LABEL_FIELDS])
    return (
        _group_by_household(audience)
        .agg(
            F.expr(f"min_by({addressee}, {_HOUSEHOLD_HEAD_ORDER}) AS addressee"),
            F.count("*").alias("qualifying_members"),
        )
        .select("hshld_lnk_key", "addressee.*", "qualifying_members")
    )


def count_presence_by_state(
    delivery: DataFrame, dictionary: Dictionary, bands: Sequence[PresenceBand]
) -> DataFrame:
    """Count households with observed presence and with inferred presence, by state and band."""
    columns = FeedColumns(delivery)
    flags = [flag for band in bands for flag in (band.observed, band.inferred)]
    select_exprs = [
        ADDRESS_KEY,
        *columns.converted([dictionary[names.STATE]]),
        f"{columns.set_flags(flags)} AS flags",
    ]

    def build_count_expr(flag_index: int) -> str:
        return (
            f"count_if(addr_lnk_key IS NOT NULL AND {has_flag('present', flag_index)})"
        )

    band_counts = array_of(
        f"struct({band.age_from} AS age_from, {literal(band.gender)} AS gender, "
        f"{build_count_expr(2 * i)} AS observed_households, "
        f"{build_count_expr(2 * i + 1)} AS inferred_households)"
        for i, band in enumerate(bands)
    )
    return (
        consumers(delivery, select_exprs)
        .groupBy(names.STATE, "addr_lnk_key")
        .agg(F.expr(f"{bitset_union_agg('flags', len(flags))} AS present"))
        .groupBy(names.STATE)
        .agg(F.expr(f"{band_counts} AS bands"))
        .select(names.STATE, F.inline("bands"))
    )


def _group_by_household(df: DataFrame):
    with_address = df.filter("addr_lnk_key IS NOT NULL")
    return with_address.groupBy(F.col("addr_lnk_key").alias("hshld_lnk_key"))
