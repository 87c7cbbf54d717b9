"""Level-wise frequent itemset mining over flags."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import collect_bounded, union_all
from feedmill.functions.columns import HOUSEHOLD_KEY, attribute_name_at
from feedmill.functions.sql import array_of
from feedmill.operators.consumers import get_latest_flags
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize


def find_frequent_itemsets(
    delivery: DataFrame,
    flags: Sequence[Attribute],
    min_support: Fraction,
    min_households: int,
) -> DataFrame:
    """Find all flag sets meeting both support thresholds, using each household's latest record."""
    baskets = materialize(
        get_latest_flags(delivery, flags, key=HOUSEHOLD_KEY)
        .groupBy(F.col("flags").alias("basket"))
        .agg(F.count("*").alias("weight")),
        "baskets",
    )
    total_households = baskets.agg(F.sum("weight")).first()[0] or 0
    threshold = max(min_households, math.ceil(min_support * total_households))
    return frequent_sets(baskets, threshold).selectExpr(
        f"array_join(transform(items, item -> {attribute_name_at('item', flags)}), ',') AS flag_set",
        "size(items) AS set_size",
        "weight AS households",
        f"weight / {total_households} AS support",
    )


def frequent_sets(baskets: DataFrame, threshold: int) -> DataFrame:
    """Return ``items`` and ``weight`` for all itemsets with weighted support >= ``threshold``.

    ``baskets`` has an ascending array ``basket`` and a ``weight``. Each task counts itemsets in its
    own partition and only the counts are shuffled. FP-growth would instead shuffle all baskets
    containing an item to a single task.
    """
    item_counts = (
        baskets.selectExpr("explode(basket) AS item", "weight")
        .groupBy("item")
        .sum("weight")
    )
    frequent_items = collect_bounded(
        item_counts.filter(F.col("sum(weight)") >= threshold), "frequent items"
    )
    frequent_items_expr = (
        f"cast({array_of(item for item, _ in frequent_items)} AS array<int>)"
    )
    occurrences = baskets.selectExpr(
        "array() AS items",
        f"array_intersect(basket, {frequent_items_expr}) AS rest",
        "weight",
    )
    levels: list[DataFrame] = []
    weight = F.sum("weight").alias("weight")
    while True:
        # Apriori pruning: a frequent itemset's prefix is also frequent, so extend only those.
        candidates = occurrences.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "concat(items, array(item)) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            "weight",
        )
        counts = candidates.groupBy("items").agg(weight)
        level = materialize(
            counts.filter(F.col("weight") >= threshold), "frequent-sets"
        )
        levels.append(level)
        # A frequent (k + 1)-itemset needs k + 1 frequent k-itemsets, so stop if there are fewer.
        if len(level.take(len(levels) + 1)) <= len(levels):
            return union_all(levels)
        # After this aggregation ``rest`` is unique per itemset, so it can be used to salt the join.
        aggregated = (
            candidates.filter("size(rest) > 0").groupBy("items", "rest").agg(weight)
        )
        frequent_occurrences = lookup(
            aggregated, level, "items", spread_by="rest", how="left_semi"
        )
        occurrences = materialize(frequent_occurrences, "occurrences")
