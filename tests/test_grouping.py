from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmill.errors import TooManyRowsError
from feedmill.frames import collect_bounded
from feedmill.operators.grouping import (
    get_latest_per_key,
    with_group_aggregates,
    with_running_total,
)
from tests.support import rows, settings


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 101) END AS key"
    return spark.range(5000).selectExpr(
        "id", key_expr, "if(id % 3 = 0, NULL, id) AS value"
    )


def test_latest_per_key_returns_entire_row(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected_df = skewed.withColumn("place", row_number).filter("place = 1")
    latest_df = get_latest_per_key(skewed.union(skewed), ["key"], ["id"])
    assert rows(latest_df) == rows(expected_df, *latest_df.columns)


def test_salted_aggregates_match_window_aggregates(skewed):
    keyed_df = skewed.withColumn("key", F.struct("key"))
    window = Window.partitionBy("key")
    expected_df = keyed_df.select(
        "id", F.min("value").over(window), F.count("*").over(window)
    )
    actual_df = with_group_aggregates(
        keyed_df, "key", "id", low=(F.min, "value"), size=(F.sum, "1")
    )
    assert rows(actual_df, "id", "low", "size") == rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_bucketed_running_totals_match_window_sums(skewed, keys):
    window = Window.partitionBy(*keys)
    weight = F.col("id") % 5
    weight_before = F.sum(weight).over(window.orderBy("id")) - weight
    expected_df = skewed.select("id", weight_before, F.sum(weight).over(window))
    actual_df = with_running_total(skewed, keys, F.expr("id div 64"), ["id"], weight)
    assert rows(actual_df, "id", "weight_before", "weight_total") == rows(expected_df)


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    hot_key_df = skewed.filter("key = 'hot'")
    no_broadcast_or_coalescing = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_broadcast_or_coalescing):
        for result_df in (
            with_group_aggregates(hot_key_df, "key", "id", size=(F.sum, "1")),
            with_running_total(
                hot_key_df, ["key"], F.expr("id div 8"), ["id"], F.lit(1)
            ),
        ):
            partition_sizes = Counter(
                row[-1]
                for row in result_df.select("*", F.spark_partition_id()).collect()
            )
            assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_collect_bounded_raises_instead_of_truncating(skewed):
    assert len(collect_bounded(skewed, "rows", bound=5000)) == 5000
    with pytest.raises(TooManyRowsError):
        collect_bounded(skewed, "rows", bound=4999)
