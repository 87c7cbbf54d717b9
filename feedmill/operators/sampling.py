"""Deterministic stratified sampling of households with exact sample sizes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.functions.columns import FeedColumns
from feedmill.operators.consumers import get_latest_household_records
from feedmill.operators.grouping import with_running_total
from feedmill.workspace import materialize

# Rank each stratum in 2**12 hash ranges to spread large strata across tasks and avoid skew.
_BUCKET_BITS = 12


def sample_households(
    delivery_df: DataFrame, stratum: Attribute, fraction: Fraction, seed: int
) -> DataFrame:
    """Return all households, setting ``is_sampled`` for ``fraction`` of each stratum, rounded up.

    Households are selected in order of a seeded hash of their key, so the sample is unaffected by
    row order or task retries.
    """
    households_df = materialize(
        get_latest_household_records(
            delivery_df, FeedColumns(delivery_df).converted([stratum])
        ),
        "strata",
    )
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), "hshld_lnk_key")
    ranked_df = with_running_total(
        households_df,
        keys=[stratum.column],
        bucket=F.shiftright(key_hash, 64 - _BUCKET_BITS),
        order=[key_hash, "hshld_lnk_key"],
        weight=F.lit(1),
    )
    row_index = F.col("weight_before")
    stratum_size = F.col("weight_total")
    return ranked_df.select(
        "hshld_lnk_key",
        stratum.column,
        stratum_size.alias("stratum_size"),
        (row_index * fraction.denominator < stratum_size * fraction.numerator).alias(
            "is_sampled"
        ),
    )
