"""Low-cost routine statistics, computed from summaries whose size is independent of the row count.

Low-cardinality types use a histogram, which is their smallest such summary and is also exact. Text
and wide numeric types, whose cardinality grows with the feed, use a sketch. Histograms are first
aggregated by raw value, so shuffle size grows with the number of distinct raw representations the
supplier sends, including invalid ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, join_attribute_metadata
from feedmill.frames import create_local_df, union_all
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.functions.sql import array_of, literal, quoted
from feedmill.functions.types import is_low_cardinality
from feedmill.operators.cells import raw_value_counts
from feedmill.operators.profiles import REPORT_DECIMAL_TYPE

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_cardinalities(
    feed: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return the non-null count and approximate distinct count per delivery and attribute."""

    def summarize_histograms(low_cardinality: Sequence[Attribute]) -> DataFrame:
        return (
            raw_value_counts(feed, low_cardinality, ["delivery"])
            .groupBy("delivery", "output_name")
            .agg(
                F.expr("sum(if(value IS NULL, 0, rows)) AS non_null"),
                F.count_distinct("value").alias("distinct_estimate"),
            )
        )

    def build_sketch_expr(column: str) -> str:
        hll_sketch = f"hll_sketch_agg(cast({column} AS string), {SKETCH_BITS})"
        return f"least(hll_sketch_estimate({hll_sketch}), count({column})) AS distinct_estimate"

    return _summarize_attributes(
        feed, attributes, summarize_histograms, build_sketch_expr
    )


def estimate_quantiles(
    feed: DataFrame,
    numeric_attributes: Sequence[Attribute],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the non-null count and a column per named quantile, by delivery and numeric attribute."""

    def summarize_histograms(low_cardinality: Sequence[Attribute]) -> DataFrame:
        attribute_window = Window.partitionBy("delivery", "output_name")
        quantiles_expr = array_of(
            f"min(if(so_far >= {fraction} * non_null, number, NULL))"
            for fraction in quantiles.values()
        )
        return (
            raw_value_counts(feed, low_cardinality, ["delivery"])
            .groupBy(
                "delivery",
                "output_name",
                F.expr(f"cast(value AS {REPORT_DECIMAL_TYPE}) number"),
            )
            .agg(F.expr("sum(if(value IS NULL, 0, rows)) AS rows"))
            .withColumn("non_null", F.sum("rows").over(attribute_window))
            .withColumn(
                "so_far", F.sum("rows").over(attribute_window.orderBy("number"))
            )
            .groupBy("delivery", "output_name", "non_null")
            .agg(F.expr(f"{quantiles_expr} AS quantiles"))
        )

    def build_sketch_expr(column: str) -> str:
        quantiles_expr = f"approx_percentile({column}, {array_of(quantiles.values())}, {QUANTILE_ACCURACY})"
        return f"cast({quantiles_expr} AS array<{REPORT_DECIMAL_TYPE}>) AS quantiles"

    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(quantiles)
    }
    summaries = _summarize_attributes(
        feed, numeric_attributes, summarize_histograms, build_sketch_expr
    )
    return summaries.withColumns(quantile_cols).drop("quantiles")


def _summarize_attributes(
    feed: DataFrame,
    attributes: Sequence[Attribute],
    summarize_histograms: Callable[[Sequence[Attribute]], DataFrame],
    build_sketch_expr: Callable[[str], str],
) -> DataFrame:
    """Summarize low-cardinality attributes with histograms and the rest with a sketch aggregate."""
    high_cardinality = [
        attr for attr in attributes if not is_low_cardinality(attr.type)
    ]
    results = [
        summarize_histograms(
            [attr for attr in attributes if is_low_cardinality(attr.type)]
        )
    ]
    if high_cardinality:
        summaries = array_of(
            f"struct({literal(attr.name)} AS output_name, "
            f"count({quoted(attr.column)}) AS non_null, {build_sketch_expr(quoted(attr.column))})"
            for attr in high_cardinality
        )
        results.append(
            feed.selectExpr("delivery", *FeedColumns(feed).converted(high_cardinality))
            .groupBy("delivery")
            .agg(F.expr(f"{summaries} AS summaries"))
            .selectExpr("delivery", "inline(summaries)")
        )
    return union_all(results)


def build_reach_sketches(feed: DataFrame, interests: Sequence[Attribute]) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the households with each interest, per delivery."""
    has_interest = FeedColumns(feed).map_cells(
        interests, lambda cell: f"{cell.value} = 1"
    )
    sketches = array_of(
        f"hll_sketch_agg(if(has_interest[{index}], household, NULL), {SKETCH_BITS})"
        for index in range(len(interests))
    )
    interest_sketches = (
        feed.selectExpr("delivery", ADDRESS_KEY, f"{has_interest} AS has_interest")
        .withColumn(
            "household",
            F.expr("if(addr_lnk_key IS NULL, NULL, xxhash64(addr_lnk_key))"),
        )
        .groupBy("delivery")
        .agg(F.expr(f"{sketches} AS sketches"))
        .selectExpr("delivery", "posexplode(sketches) AS (attribute_no, sketch)")
    )
    return join_attribute_metadata(interest_sketches, interests).select(
        "delivery", "output_name", "sketch"
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative household reach using only the sketches."""
    cumulative_window = Window.partitionBy("output_name").orderBy("delivery")
    return sketches.select(
        "delivery",
        "output_name",
        F.hll_sketch_estimate("sketch").alias("reach_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "cumulative_estimate"
        ),
    )


def find_frequent_addresses(feed: DataFrame, min_share: float) -> DataFrame:
    """Return the addresses that account for at least ``min_share`` of the rows with an address.

    A frequent-items pass yields at most ``2 / min_share`` candidates with no false negatives.
    Only the candidates are then counted, so the other addresses are never shuffled.
    """
    addresses = feed.selectExpr(ADDRESS_KEY).filter("addr_lnk_key IS NOT NULL")
    frequent_items = addresses.stat.freqItems(["addr_lnk_key"], min_share / 2).first()[
        0
    ]
    candidates = create_local_df(
        feed.sparkSession, zip(frequent_items), "candidate string"
    )
    return (
        addresses.join(
            F.broadcast(candidates), F.expr("addr_lnk_key = candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("addr_lnk_key"))
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", F.sum("row_estimate").over(Window.partitionBy()))
        .filter(
            f"addr_lnk_key IS NOT NULL AND row_estimate >= {min_share} * total_rows"
        )
    )
