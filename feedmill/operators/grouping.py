"""Skew-resistant deduplication, aggregations, joins and running totals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.functions.sql import struct_of

NUM_SALT_BUCKETS = 4096

# An aggregate function that can merge its own partial results, and its input SQL expression.
AggregateSpec = tuple[Callable[[Column], Column], str]
GROUP_SIZE: AggregateSpec = (F.sum, "1")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key.

    Map-side partial aggregation means each task shuffles at most one row per key.
    """
    payload = struct_of(column for column in rows.columns if column not in keys)
    latest = F.expr(f"max_by({payload}, {struct_of(order)}) AS latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add group aggregates (min, max or sum) to every row without shuffling a group to one task.

    Groups are salted by a hash of ``spread_by``. Only the partial aggregates are merged in a single
    task, and the result is joined back on the salted key. ``key`` must not be null; wrap it in a
    struct if it is nullable. ``rows`` is read twice.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_func(F.expr(expr)).alias(name) for name, (agg_func, expr) in aggs.items())
    )
    group_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(F.col(name)).over(group_window)
            for name, (agg_func, _) in aggs.items()
        }
    )
    # Force a sort-merge join: Spark underestimates the size of a narrow projection of a very wide
    # table and would broadcast it.
    return salted.join(final_aggs.hint("merge"), [key, "salt"]).drop("salt")


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized table with one row per ``key``, tolerating skew in ``rows``.

    The table is broadcast if its files are within the session's broadcast threshold. Otherwise
    ``rows`` is salted by a hash of ``spread_by``, and each lookup row is replicated for every salt
    value its key has; ``rows`` is then read twice.
    """
    if _fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), key, how)
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated = salted.select(key, "salt").distinct().join(lookup_table, key)
    return salted.join(replicated.hint("merge"), [key, "salt"], how).drop("salt")


def _fits_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``weight_before`` (the sum over the group's preceding rows) and ``weight_total``.

    ``order`` must be unique within a group, and ``bucket`` must split it into a bounded number of
    ascending ranges. A task then sorts one bucket, or a group's bucket sums, never a whole group.
    """
    bucketed = rows.withColumn("place", F.struct(*keys, bucket.alias("bucket")))
    group_window = Window.partitionBy(*(f"place.{key}" for key in keys))
    offset_window = group_window.orderBy("place.bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy("place")
        .agg(F.sum(weight).alias("in_bucket"))
        .select(
            "place",
            F.coalesce(F.sum("in_bucket").over(offset_window), F.lit(0)).alias(
                "offset"
            ),
            F.sum("in_bucket").over(group_window).alias("weight_total"),
        )
    )
    running_window = (
        Window.partitionBy("place")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, "place")
        .withColumn(
            "weight_before",
            F.col("offset") + F.sum(weight).over(running_window) - weight,
        )
        .drop("place", "offset")
    )
