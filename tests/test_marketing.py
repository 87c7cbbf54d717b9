import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.frames import create_local_df
from feedmill.functions.matrices import compute_flag_cooccurrence
from feedmill.operators import geography, households
from feedmill.operators.itemsets import frequent_sets
from feedmill.operators.lookalikes import find_nearest_seeds
from feedmill.operators.raking import rake
from feedmill.operators.sampling import sample_households
from feedmill.plans.marketing import jobs
from tests.support import SMALL_DICTIONARY, current_consumers, make_feed, rows


def test_household_flag_rollup_prefers_one_then_zero(spark, dictionary):
    flags = dictionary.subject("hshld_int_dtl").attributes
    first_col, sign_bit_col, last_col = (flags[index].column for index in (0, 63, 108))
    members = [
        {"key": "a", "address": "h", first_col: "0", sign_bit_col: "1", last_col: "7"},
        {
            "key": "c",
            "address": "h",
            first_col: "7",
            sign_bit_col: "0",
            names.HOUSEHOLD_RANK: "2",
        },
        {"key": "b", "address": "h", names.HOUSEHOLD_RANK: "2"},
        {"key": "left", "address": "h", last_col: "1"},
        {"key": "left"},
    ]
    rollup_df = households.roll_up_flags(
        make_feed(spark, members, dictionary), dictionary, flags
    )
    assert rows(
        rollup_df, "members", "head_key", first_col, sign_bit_col, last_col
    ) == [(3, "b", 0, 1, None)]


def test_tied_incomes_share_decile_and_gain_is_null_without_responders(
    spark, dictionary
):
    incomes = ["2147483647"] * 3 + ["65536", "-5", None]
    records = [
        {"key": f"k{index}", names.AREA_INCOME: income, names.MAIL_RESPONDER: "N"}
        for index, income in enumerate(incomes)
    ]
    deciles_df = geography.compute_response_by_decile(
        make_feed(spark, records, dictionary), dictionary
    )
    assert rows(deciles_df, "decile", "consumers", "cumulative_gain") == [
        (1, 3, None),
        (7, 1, None),
        (9, 1, None),
    ]


def test_joining_links_to_profile_dimension_restores_all_values(spark):
    records = [
        {"key": "b", "name": "x", "zip": "01"},
        {"key": "a", "name": " x", "zip": "1"},
        {"key": "c", "name": "X", "zip": "1"},
        {"key": "d", "name": "null"},
        {"key": "e", "zip": "bad"},
    ]
    attributes = SMALL_DICTIONARY.pick("name", "zip")
    profiles_df, links_df = geography.build_profile_dimension(
        make_feed(spark, records), attributes
    )
    assert rows(links_df.join(profiles_df, "profile_key")) == [
        ("a", "a", 2, 2, "x", 1),
        ("a", "b", 2, 2, "x", 1),
        ("c", "c", 1, 2, "X", 1),
        ("d", "d", 1, 1, "null", None),
        ("e", "e", 1, 0, None, None),
    ]


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark):
    stratum_sizes = {"big": 301, "ten": 10, "one": 1, None: 11}
    records = [
        {"address": f"{name}{n}", "name": name}
        for name, size in stratum_sizes.items()
        for n in range(size)
    ]

    def draw_sample(records, seed):
        stratum = SMALL_DICTIONARY["name"]
        sample_df = sample_households(
            make_feed(spark, records), stratum, Fraction(1, 10), seed
        )
        return rows(sample_df.filter("is_sampled"), "name", "hshld_lnk_key")

    sample = draw_sample(records, seed=1)
    assert Counter(name for name, _ in sample) == {
        "big": 31,
        "ten": 1,
        "one": 1,
        None: 2,
    }
    assert (
        draw_sample(records[::-1] + records[:50], seed=1)
        == sample
        != draw_sample(records, seed=2)
    )


def test_mail_sample_selects_ten_percent_of_each_state(spark, data_dir):
    strata = jobs.stratified_mail_sample(spark, data_dir).groupBy(
        "st_cd", "stratum_size"
    )
    for _, size, row_count, sampled_count in strata.agg(
        F.count("*"), F.count_if("is_sampled")
    ).collect():
        assert (row_count, sampled_count) == (size, math.ceil(size / 10))


def test_raking_matches_row_level_reference_implementation(spark):
    rng = random.Random(1)
    consumers = [
        (
            f"k{index}",
            rng.random() < 0.4,
            rng.choice(["a", "A", None]),
            rng.randrange(3),
        )
        for index in range(60)
    ] + [("unrepresented", False, "z", 9)]
    weights = {consumer: 1.0 for consumer in consumers if consumer[1]}
    for column in [2, 3] * 20:
        target_totals = Counter(consumer[column] for consumer in consumers)
        weighted_totals = Counter()
        for consumer, weight in weights.items():
            weighted_totals[consumer[column]] += weight
        for consumer in weights:
            weights[consumer] *= (
                target_totals[consumer[column]] / weighted_totals[consumer[column]]
            )

    consumers_df = create_local_df(
        spark, consumers, "consumer_key string, in_subset boolean, x string, y int"
    )
    actual = dict(rake(consumers_df, ["x", "y"], 20).collect())
    assert actual == pytest.approx(
        {consumer[0]: weight for consumer, weight in weights.items()}
    )


def make_random_baskets(count):
    rng = random.Random(2)
    return [sorted(rng.sample(range(9), rng.randrange(7))) for _ in range(count)]


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = [(basket, 1) for basket in make_random_baskets(80)] + [
        ([1, 3, 4, 6, 7, 20], 6)
    ]
    support_counts = Counter()
    for basket, weight in baskets:
        for size in range(1, len(basket) + 1):
            support_counts.update(dict.fromkeys(combinations(basket, size), weight))
    actual_df = frequent_sets(
        create_local_df(spark, baskets, "basket array<int>, weight bigint"), 6
    )
    assert rows(actual_df) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 6
    )


def test_cooccurrence_matches_brute_force_counts(spark):
    baskets = make_random_baskets(200)

    def count_support(*items):
        return sum(set(items) <= set(basket) for basket in baskets)

    baskets_df = create_local_df(spark, zip(baskets), "flags array<int>")
    assert rows(compute_flag_cooccurrence(baskets_df, range(4), range(4, 9))) == [
        (
            left,
            right,
            count_support(left, right),
            count_support(left),
            count_support(right),
            200,
        )
        for left in range(4)
        for right in range(4, 9)
    ]


def test_nearest_seeds_matches_identical_sets_but_not_disjoint_sets(spark):
    flag_sets = [
        list(flags) for size in (1, 2, 3) for flags in combinations(range(8), size)
    ]
    consumers = [
        (f"{is_seed}{flags}", is_seed, flags)
        for flags in flag_sets
        for is_seed in (True, False)
    ]
    schema = "consumer_key string, is_seed boolean, flags array<int>"
    actual_df = find_nearest_seeds(
        create_local_df(spark, [*consumers, ("alone", False, [99])], schema), 2, 1
    )
    expected = [
        (f"False{flags}", len(flags), f"True{flags}", 1.0) for flags in flag_sets
    ]
    assert rows(actual_df) == sorted([*expected, ("alone", 1, None, 0.0)])


def test_lookalikes_approximate_exhaustive_search(spark, large_data_dir, dictionary):
    consumers = current_consumers(large_data_dir)
    flags = consumers.flags(dictionary.subject("hshld_int_dtl").attributes)
    set_sizes = flags.sum(axis=1)
    is_seed = consumers.text(dictionary[names.MAIL_RESPONDER]) == "Y"
    seeds, candidates = (
        np.flatnonzero((set_sizes > 0) & mask) for mask in (is_seed, ~is_seed)
    )
    intersection_sizes = flags[candidates] @ flags[seeds].T
    jaccard = intersection_sizes / (
        set_sizes[candidates, None] + set_sizes[seeds] - intersection_sizes
    )

    actual = rows(jobs.lookalike_responders(spark, large_data_dir))
    assert [row[:2] for row in actual] == list(
        zip(consumers.keys[candidates], set_sizes[candidates])
    )
    seed_index = {key: index for index, key in enumerate(consumers.keys[seeds])}
    for exact_similarities, (_, _, seed_key, reported_similarity) in zip(
        jaccard, actual
    ):
        assert reported_similarity == pytest.approx(
            exact_similarities[seed_index[seed_key]] if seed_key else 0
        )
    assert sum(row[3] for row in actual) >= 0.9 * jaccard.max(axis=1).sum()
