"""Test operators on skewed inputs, using query plans that do not rely on tables being small."""

import re
from math import comb

import pytest
from pyspark.sql import functions as F

from feedmill.operators import components, itemsets
from feedmill.operators.lookalikes import find_nearest_seeds
from feedmill.operators.matching import match_customers
from feedmill.operators.near_duplicates import find_similar_names
from feedmill.operators.prefilter import BloomFilter
from feedmill.operators.profiles import compute_code_frequencies
from feedmill.operators.value_checks import find_postal_mismatches
from feedmill.workspace import materialize
from tests.support import (
    disable_broadcast_and_coalescing,
    largest_task_share,
    physical_plan,
    rows,
    settings,
)


def spy_on_stored_tables(monkeypatch, module, measure_fn) -> list:
    """Record the result of ``measure_fn`` for each DataFrame as the module materializes it."""
    measurements = []

    def materialize_spy(df, purpose):
        measurements.append(measure_fn(df))
        return materialize(df, purpose)

    monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    return measurements


def spy_on_lookups(monkeypatch, module) -> list[float]:
    """Record the largest task's share of rows for each of the module's lookups over 500 rows."""
    task_shares, original_lookup = [], module.lookup

    def lookup_spy(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        if joined_df.count() > 500:
            task_shares.append(largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(module, "lookup", lookup_spy)
    return task_shares


def generate_feed(spark, dictionary, size: int, **values: str):
    attribute_exprs = (
        f"string({sql}) AS {dictionary[name].source}" for name, sql in values.items()
    )
    metadata_exprs = "id AS record_id", "'d1' AS delivery", "'k' || id AS consumer_link"
    return spark.range(size).selectExpr(*metadata_exprs, *attribute_exprs)


def test_connected_components_avoid_skew_on_high_degree_vertex(spark, monkeypatch):
    task_shares = spy_on_lookups(monkeypatch, components)
    with disable_broadcast_and_coalescing(spark):
        components_df = components.connected_components(
            spark.range(3000).selectExpr("-1L a", "id b")
        )
        assert rows(components_df.groupBy("component").count(), "count") == [(3001,)]
    assert task_shares and max(task_shares) < 0.2


def test_frequent_itemsets_avoid_skew_on_item_in_every_basket(spark, monkeypatch):
    task_shares = spy_on_lookups(monkeypatch, itemsets)
    basket_expr = "array(0, int(1 + id % 50), int(100 + id DIV 50)) AS basket"
    with disable_broadcast_and_coalescing(spark):
        itemsets_df = itemsets.frequent_sets(
            spark.range(2500).selectExpr(basket_expr, "1L AS weight"), 50
        )
        assert itemsets_df.count() == 1 + 100 + 100
    assert task_shares and max(task_shares) < 0.2


def test_postal_mismatches_avoid_skew_on_hot_postal_code(spark, dictionary):
    city_expr = "if(id % 3 = 0, 'Ona', 'Vosk')"
    feed_df = generate_feed(
        spark, dictionary, 6000, postl_cd="'01'", st_cd="'XK'", city_nm=city_expr
    )
    with disable_broadcast_and_coalescing(spark):
        assert largest_task_share(find_postal_mismatches(feed_df, dictionary)) < 0.2


def test_code_frequencies_avoid_skew_on_tied_rare_codes(spark, dictionary):
    feed_df = generate_feed(
        spark, dictionary, 6000, gendr_cd="if(id < 1000, 'F', 'stray' || id)"
    )
    with disable_broadcast_and_coalescing(spark):
        ranked_df = compute_code_frequencies(feed_df, dictionary.pick("gendr_cd"))
        assert largest_task_share(ranked_df) < 0.2
        assert rows(ranked_df.groupBy("frequency_rank").count()) == [(1, 1), (2, 5000)]


def test_customers_at_hot_address_match_at_each_level_without_skew(spark, dictionary):
    common_exprs = {
        "st_cd": "'XK'",
        "city_nm": "'Vosk'",
        "use_num": "7",
        "gendr_cd": "'F'",
    }
    delivery_names = {"frst_nm": "id", "last_nm": "if(id < 1000, 'Ash', NULL)"}
    delivery_df = generate_feed(
        spark,
        dictionary,
        3000,
        **common_exprs,
        **delivery_names,
        addr_ln_1="'1 Depot Way'",
    )
    customer_names = {
        "frst_nm": "if(id % 4 = 0, 12, NULL)",
        "last_nm": "if(id % 4 < 2, 'ASH', NULL)",
    }
    address_expr = "if(id % 4 < 3, ' 1 DEPOT way', NULL)"
    customers_df = generate_feed(
        spark,
        dictionary,
        4000,
        **common_exprs,
        **customer_names,
        addr_ln_1=address_expr,
    )
    appended_attributes = dictionary.pick("use_num"), dictionary.pick("gendr_cd")
    with disable_broadcast_and_coalescing(spark):
        matched_df = match_customers(
            customers_df.union(customers_df),
            delivery_df,
            dictionary,
            *appended_attributes,
        )
        assert largest_task_share(matched_df) < 0.2
        assert rows(matched_df.filter("record_id < 4")) == [
            (0, "individual", 1, "k12", 7, "F"),
            (1, "household", 1000, "k0", 7, "F"),
            (2, "address", 3000, "k0", 7, None),
            (3, "none", 0, None, None, None),
        ]


def test_similar_names_avoid_skew_on_placeholder_name(spark):
    name_expr = "if(id < 280, 'the resident', 'the residents') AS name"
    people_df = spark.range(300).selectExpr(
        "string(id) AS key", "'depot' AS block", name_expr
    )
    with disable_broadcast_and_coalescing(spark):
        pairs_df = find_similar_names(people_df, part_size=1)
        assert largest_task_share(pairs_df) < 0.2
        assert rows(pairs_df.groupBy("edit_distance").count()) == [
            (0, comb(280, 2) + comb(20, 2)),
            (1, 280 * 20),
        ]


def test_lookalikes_do_not_broadcast_exploded_rows(spark, monkeypatch):
    plans = spy_on_stored_tables(
        monkeypatch, "feedmill.operators.lookalikes", physical_plan
    )
    flags_expr = "sort_array(array_distinct(transform(sequence(0, 5), n -> pmod(hash(id, n), 100))))"
    people_df = spark.range(200_000).selectExpr(
        "string(id) AS consumer_key", "id % 4 = 0 AS is_seed", f"{flags_expr} AS flags"
    )
    nearest_seeds_df = find_nearest_seeds(people_df, trees=2)
    assert nearest_seeds_df.filter("similarity > 0").count() > 149_000
    for plan in [*plans, physical_plan(nearest_seeds_df)]:
        for broadcast_subplan in re.findall(
            "BroadcastExchange.*?FileScan", plan, re.DOTALL
        ):
            assert "Generate" not in broadcast_subplan


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = materialize(spark.range(0, 100_000, 25), "wanted")
    filtered_df = BloomFilter(keys_df, ["id"]).keep_likely(spark.range(100_000))
    assert filtered_df.filter(F.col("id") % 25 == 0).count() == 4000
    assert filtered_df.count() < 5000
    assert "Exchange hashpartitioning" not in physical_plan(filtered_df)


def test_lookalikes_reuse_shuffled_seed_pool_across_searches(spark, monkeypatch):
    def count_shuffled_pool_rows(df):
        df.collect()
        stack = [df._jdf.queryExecution().executedPlan()]
        row_count = 0
        while stack:
            node = stack.pop()
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange" and "seeds#" in node.output().toString():
                row_count += node.metrics().apply("shuffleRecordsWritten").value()
        return row_count

    shuffle_row_counts = spy_on_stored_tables(
        monkeypatch, "feedmill.operators.lookalikes", count_shuffled_pool_rows
    )
    flags_expr = "sort_array(array_distinct(transform(sequence(0, 5), n -> pmod(hash(id, n), 100))))"
    people_df = spark.range(3000).selectExpr(
        "string(id) AS consumer_key", "id < 16 AS is_seed", f"{flags_expr} AS flags"
    )
    with disable_broadcast_and_coalescing(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        similarities = dict(
            rows(find_nearest_seeds(people_df, trees=2), "consumer_key", "similarity")
        )
    # Each tree has one seed pool, shuffled once to join with its search count, then as three replicas.
    assert max(shuffle_row_counts) == 2 * (1 + 3)

    flags_by_key = {row.consumer_key: set(row.flags) for row in people_df.collect()}
    seeds = [flags_by_key.pop(str(key)) for key in range(16)]
    assert similarities == {
        key: max(len(flags & seed) / len(flags | seed) for seed in seeds)
        for key, flags in flags_by_key.items()
    }
