"""Analyses of sparse boolean flags: unpivoting, regional indexes and co-occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, join_attribute_metadata
from feedmill.functions.columns import FeedColumns, attribute_name_at
from feedmill.functions.matrices import compute_flag_cooccurrence
from feedmill.functions.sql import quoted
from feedmill.operators.consumers import get_latest_flags
from feedmill.workspace import materialize

# Sentinel flag added to every consumer, so one aggregation counts both flags and consumers.
_ALL_CONSUMERS = -1


def unpivot_flags(delivery: DataFrame, flags: Sequence[Attribute]) -> DataFrame:
    """Return one row per consumer and set flag, with the consumer's flag count in that group."""
    exploded = get_latest_flags(delivery, flags).selectExpr(
        "consumer_key", "explode(flags) attribute_no"
    )
    # The rows are already partitioned by consumer, so this window needs no extra shuffle.
    flags_in_group = F.count("*").over(
        Window.partitionBy("consumer_key", "attribute_group")
    )
    return (
        join_attribute_metadata(exploded, flags)
        .select("consumer_key", "output_name", "subject", "attribute_group")
        .withColumn("flags_in_group", flags_in_group.cast("int"))
    )


def rank_overrepresented_flags(
    delivery: DataFrame,
    flags: Sequence[Attribute],
    region: Attribute,
    top_n: int,
    min_holders: int,
) -> DataFrame:
    """Return the highest-indexing flags per ``region`` value, where 100 is the overall rate."""
    region_col = quoted(region.column)
    regional_counts = materialize(
        get_latest_flags(delivery, flags, FeedColumns(delivery).converted([region]))
        .selectExpr(
            region_col,
            f"explode(array_append(flags, {_ALL_CONSUMERS})) AS attribute_no",
        )
        .groupBy(region_col, "attribute_no")
        .agg(F.count("*").alias("holders")),
        "flag-holders",
    )
    totals = regional_counts.groupBy("attribute_no").agg(
        F.sum("holders").alias("all_holders")
    )

    # Each window partition and the broadcast table hold one row per flag. Within a region the index
    # is proportional to this single ratio, so ordering by it preserves exact ties.
    region_window = Window.partitionBy(region_col)
    rank_window = region_window.orderBy(
        F.expr("holders / all_holders").desc(), "attribute_no"
    )
    region_share = F.max(
        F.expr(f"if(attribute_no = {_ALL_CONSUMERS}, holders / all_holders, NULL)")
    )
    ranked = (
        regional_counts.filter(f"{region_col} IS NOT NULL")
        .join(F.broadcast(totals), "attribute_no")
        .withColumn("region_share", region_share.over(region_window))
        .filter(f"attribute_no <> {_ALL_CONSUMERS} AND holders >= {min_holders}")
        .withColumn("index_rank", F.row_number().over(rank_window))
        .filter(F.col("index_rank") <= top_n)
    )
    index_expr = "100 * (holders / all_holders) / region_share AS interest_index"
    enriched = join_attribute_metadata(ranked, flags)
    return enriched.selectExpr(
        region_col, "output_name", "holders", index_expr, "index_rank"
    )


def compute_affinities(
    delivery: DataFrame, interests: Sequence[Attribute], purchases: Sequence[Attribute]
) -> DataFrame:
    """Compute confidence and lift for every co-occurring interest and purchase pair."""
    flags = [*interests, *purchases]
    consumer_flags = get_latest_flags(delivery, flags)
    return (
        compute_flag_cooccurrence(
            consumer_flags, range(len(interests)), range(len(interests), len(flags))
        )
        .filter("with_both > 0")
        .selectExpr(
            f"{attribute_name_at('left_no', flags)} AS interest_name",
            f"{attribute_name_at('right_no', flags)} AS purchase_name",
            "with_both",
            "with_left AS with_interest",
            "with_right AS with_purchase",
            "with_both / with_left AS confidence",
            "(with_both / with_left) / (with_right / total) AS lift",
        )
    )
