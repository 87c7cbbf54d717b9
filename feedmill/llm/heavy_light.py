"""Size-aware overlap join for finding sets that share at least two tokens.

Small (light) sets enumerate their two-token subsets and use them as join keys. Large (heavy) sets
would have too many subsets, so they probe an inverted index and count matching tokens. The size
threshold between the two minimises the estimated cost. See Deng, Tao and Li, "Overlap set
similarity joins with theoretical guarantees", 2018.

Sets of similar size with the same longest posting list are grouped into a bundle, and the index
stores bundles instead of sets. A set in a posting list can only belong to a bundle keyed on that
list or a longer one. This keeps the posting lists of hot tokens short, and reduces a large cluster
of near-duplicates to a few entries instead of all its pairs.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.frames import collect_bounded
from feedmill.operators.grouping import GROUP_SIZE, with_group_aggregates
from feedmill.workspace import materialize

# Wider sets are always heavy, which bounds the subsets per row and the size of the cost table.
MAX_LIGHT_WIDTH = 1024

_SUBSETS = """flatten(transform(tokens, (first, place) ->
    transform(slice(tokens, place + 2, size(tokens)), second -> xxhash64(first, second))))"""


def bundle_sets(sets: DataFrame) -> DataFrame:
    """Assign each ``node``, which has a ``size`` and distinct ``tokens``, to a ``bundle``.

    Drops tokens that occur in only one set, then sets with fewer than two remaining tokens. Each
    row also gets its bundle's statistics: ``n_sets``, ``least_size``, ``greatest_size`` and
    ``width``, the maximum token count of any member.
    """
    postings = sets.select("node", "size", F.explode("tokens").alias("token"))
    most_frequent_token = F.max_by("token", F.struct("list_length", "token"))
    members = (
        with_group_aggregates(postings, "token", "node", list_length=GROUP_SIZE)
        .filter("list_length > 1")
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.xxhash64(most_frequent_token, F.floor(F.log2("size"))).alias("bundle"),
        )
        .filter("size(tokens) > 1")
    )
    members_with_stats = with_group_aggregates(
        materialize(members, "members"),
        "bundle",
        "node",
        n_sets=GROUP_SIZE,
        least_size=(F.min, "size"),
        greatest_size=(F.max, "size"),
        width=(F.max, "size(tokens)"),
    )
    return materialize(members_with_stats, "bundles")


def choose_heavy_light_boundary(bundled: DataFrame) -> int:
    """Return the width threshold that minimises the estimated number of intermediate rows.

    Bundles up to this width enumerate subsets; wider ones scan posting lists.
    """
    is_eligible = F.col("width") <= MAX_LIGHT_WIDTH
    list_length = F.sum("bundles").over(Window.partitionBy("token"))
    scan_savings = (
        bundled.select("bundle", "width", F.explode("tokens").alias("token"))
        .groupBy("token", "width")
        .agg(F.count_distinct("bundle").alias("bundles"))
        .select("width", (F.col("bundles") * list_length).alias("saving"))
    )
    subset_costs = bundled.selectExpr(
        "width", "-(size(tokens) * (size(tokens) - 1L) DIV 2)"
    )
    net_savings = (
        scan_savings.union(subset_costs)
        .filter(is_eligible)
        .groupBy("width")
        .agg(F.sum("saving"))
    )
    widths, savings = zip(
        (0, 0), *sorted(collect_bounded(net_savings, "widths", MAX_LIGHT_WIDTH))
    )
    cumulative_savings = list(accumulate(savings))
    return widths[cumulative_savings.index(max(cumulative_savings))]


def find_candidate_bundle_pairs(
    bundled: DataFrame, boundary: int, size_ratio: float
) -> DataFrame:
    """Return bundle pairs that may contain two sets sharing two tokens and passing the size filter.

    The size filter requires the smaller set to be at least ``size_ratio`` times the size of the
    larger. ``host`` is the bundle with more sets and ``guest`` is the other; a bundle may pair with
    itself. Both columns are structs of ``n_sets``, ``bundle`` and ``greatest_size``.
    """
    is_light = F.col("width") <= boundary
    subset_index = _build_inverted_index(bundled.filter(is_light), _SUBSETS)
    light_pairs = _probe_inverted_index(subset_index, subset_index, size_ratio)

    token_index = _build_inverted_index(bundled, "tokens")
    heavy_pairs = (
        _probe_inverted_index(token_index.filter(~is_light), token_index, size_ratio)
        .groupBy("a", "b")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    pairs = light_pairs.union(heavy_pairs)
    return pairs.selectExpr("least(a, b) AS guest", "greatest(a, b) AS host").distinct()


def _build_inverted_index(bundled: DataFrame, keys_expr: str) -> DataFrame:
    return (
        bundled.withColumn("key", F.explode(F.expr(keys_expr)))
        .groupBy("key", "bundle", "n_sets", "width", "least_size", "greatest_size")
        .agg(F.count("*").alias("holders"))
    )


def _probe_inverted_index(
    probes: DataFrame, index: DataFrame, size_ratio: float
) -> DataFrame:
    # Force a sort-merge join: Spark estimates sizes before the explode and might broadcast a side.
    return (
        probes.alias("x")
        .join(index.alias("y").hint("merge"), "key")
        .filter("x.bundle <> y.bundle OR x.holders > 1")
        .filter(F.col("x.greatest_size") >= F.floor(F.col("y.least_size") * size_ratio))
        .filter(F.col("y.greatest_size") >= F.floor(F.col("x.least_size") * size_ratio))
        .selectExpr(
            "struct(x.n_sets, x.bundle, x.greatest_size) AS a",
            "struct(y.n_sets, y.bundle, y.greatest_size) AS b",
        )
    )
