"""Approximate nearest neighbor search matching each consumer to a seed with similar flags.

The index is a forest of prefix trees (Bawa, Condie and Ganesan, "LSH Forest", 2005). Each tree
sorts a set's flags in its own random order, so more similar sets tend to share a longer prefix.
A branch is oversized if its seed count exceeds a limit; roots always count as oversized. Each
query stops at the deepest oversized branch on its path, and its candidates are the seeds of all
child branches within the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.bitsets import build_bitset, intersection_size
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize

# Approximate number of queries that share one shuffled replica of a seed pool.
QUERIES_PER_REPLICA = 1000


def find_nearest_seeds(
    consumers: DataFrame, trees: int = 8, max_leaf_size: int = 16
) -> DataFrame:
    """Return the best seed found for each non-seed consumer, with their exact Jaccard similarity.

    ``consumers`` has ``consumer_key``, ``is_seed`` and a non-empty ascending array ``flags``. Each
    distinct flag set is queried once. Its candidates per tree are bounded by ``max_leaf_size``
    times the total number of flags. Increasing ``trees`` or ``max_leaf_size`` improves accuracy at
    a higher compute cost.
    """
    consumers = materialize(
        consumers.select("consumer_key", "is_seed", "flags"), "lookalikes"
    )
    flag_count = 1 + (consumers.agg(F.max(F.array_max("flags"))).first()[0] or 0)
    consumers = consumers.withColumn("bits", F.expr(build_bitset("flags", flag_count)))
    deduped = consumers.groupBy("is_seed", "flags", "bits").agg(
        F.min("consumer_key").alias("key")
    )
    flag_sets = materialize(
        deduped.withColumn("set_no", F.monotonically_increasing_id()), "flag-sets"
    )

    branch_sizes = (
        _explode_branches(flag_sets.filter("is_seed"), trees)
        .groupBy("branch", "depth")
        .count()
    )
    is_oversized = (F.col("count") > max_leaf_size) | (F.col("depth") == 0)
    oversized = materialize(
        branch_sizes.filter(is_oversized).select("branch"), "crowded-branches"
    )
    assignments = materialize(
        _find_deepest_oversized_branches(flag_sets, oversized, trees), "path-ends"
    )
    pools = materialize(_build_seed_pools(assignments.filter("is_seed")), "seed-pools")

    set_size = F.size("flags").alias("size")
    overlap = intersection_size("bits", "seed.bits", flag_count)
    scored_seeds = f"""transform(seeds, seed -> struct(
        ({overlap}) / (size + seed.size - ({overlap})) AS similarity, seed.key AS seed_key))"""
    best_matches = (
        _join_seed_pools(
            assignments.filter("NOT is_seed").select(
                "set_no", "bits", "last_crowded", set_size
            ),
            pools,
        )
        # Drop the wide seed pools first, because the aggregation sorts its input.
        .selectExpr("bits", f"array_max({scored_seeds}) AS best")
        .groupBy("bits")
        .agg(F.max("best").alias("best"))
        .filter("best.similarity > 0")
    )
    non_seeds = consumers.filter("NOT is_seed")
    return lookup(
        non_seeds, materialize(best_matches, "best"), "bits", "consumer_key", "left"
    ).selectExpr(
        "consumer_key",
        "size(flags) AS interests",
        "best.seed_key",
        "coalesce(best.similarity, 0D) AS similarity",
    )


_PATH_EXPR = "sort_array(transform(flags, flag -> xxhash64(tree, flag))) AS path"
_BRANCH_EXPR = "xxhash64(tree, slice(path, 1, depth)) AS branch"


def _explode_branches(flag_sets: DataFrame, trees: int) -> DataFrame:
    """Return one narrow row per ``branch`` on each flag set's paths, including the roots."""
    return (
        flag_sets.selectExpr(
            "set_no", "flags", f"explode(sequence(1, {trees})) AS tree"
        )
        .selectExpr("set_no", "tree", _PATH_EXPR)
        .selectExpr("*", "explode(sequence(0, size(path))) AS depth")
        .selectExpr("set_no", "tree", "depth", _BRANCH_EXPR)
    )


def _find_deepest_oversized_branches(
    flag_sets: DataFrame, oversized: DataFrame, trees: int
) -> DataFrame:
    """Add each set's deepest oversized branch per tree, as ``last_crowded`` and ``last_depth``."""
    deepest_branches = (
        lookup(
            _explode_branches(flag_sets, trees), oversized, "branch", spread_by="set_no"
        )
        .groupBy("set_no", "tree")
        .agg(
            F.max_by("branch", "depth").alias("last_crowded"),
            F.max("depth").alias("last_depth"),
        )
    )
    return flag_sets.join(deepest_branches.hint("merge"), "set_no")


def _build_seed_pools(assignments: DataFrame) -> DataFrame:
    """Collect candidate ``seeds`` for each oversized branch from its non-oversized children.

    If all its children are oversized too, fall back to the nearest descendant that has a pool.
    """
    seeds = F.collect_list(
        F.struct("bits", F.size("flags").alias("size"), "key")
    ).alias("seeds")
    pools = assignments.groupBy(F.col("last_crowded").alias("pool")).agg(seeds)
    nearest = (
        assignments.selectExpr("tree", "last_crowded", "last_depth", _PATH_EXPR)
        .selectExpr("*", "explode(sequence(0, last_depth)) AS depth")
        .groupBy(F.expr(_BRANCH_EXPR))
        .agg(F.expr("min(struct(last_depth, last_crowded)).last_crowded AS pool"))
    )
    return nearest.join(pools.hint("merge"), "pool").selectExpr(
        "branch AS last_crowded", "seeds"
    )


def _join_seed_pools(queries: DataFrame, pools: DataFrame) -> DataFrame:
    """Join each query to the candidate ``seeds`` of its branch.

    Pool rows are much wider than query rows, so each pool is replicated only in proportion to its
    branch's query count.
    """
    num_replicas = F.ceil(F.count("*") / QUERIES_PER_REPLICA).alias("copies")
    replica_counts = materialize(
        queries.groupBy("last_crowded").agg(num_replicas), "pool-demand"
    )
    replicated_pools = pools.join(
        replica_counts.hint("merge"), "last_crowded"
    ).selectExpr(
        "last_crowded", "seeds", "explode(sequence(0L, copies - 1)) AS copy_no"
    )
    return (
        lookup(queries, replica_counts, "last_crowded", spread_by="set_no")
        .withColumn("copy_no", F.expr("pmod(xxhash64(set_no), copies)"))
        .join(replicated_pools.hint("merge"), ["last_crowded", "copy_no"])
    )
