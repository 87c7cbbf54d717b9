import re
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest

from feedmill.dictionary import Attribute
from feedmill.operators import estimates, feed_checks, profiles, value_checks
from feedmill.plans.expected import with_shared_tables
from feedmill.plans.quality import jobs
from feedmill.workspace import materialize
from tests.support import (
    SMALL_DICTIONARY,
    START,
    make_feed,
    make_pointer,
    physical_plan,
    rows,
    run_sql,
)

NAME, ZIP, SHARE, FLAG = SMALL_DICTIONARY.pick("name", "zip", "share_pct", "a flag")


def test_duplicate_attributes_must_match_on_every_row(spark):
    records = [
        {"a_flag": "1", "zip": "0", "name": "1"},
        {"a_flag": "00", "zip": "1", "name": "0"},
    ]
    feed_df = make_feed(spark, [*records, {"share_pct": "N/A"}])
    assert rows(
        profiles.find_redundant_attributes(feed_df, SMALL_DICTIONARY.attributes).drop(
            "subject"
        )
    ) == [
        ("name", "copy", "a flag", 2),
        ("same_flag", "copy", "a flag", 2),
        ("share_pct", "empty", None, 0),
    ]


def test_non_uppercase_keys_match_within_same_key_type(spark):
    records = [
        {"key": "c1", "address": "c1"},
        {"key": " C1"},
        {"key": "C1"},
        {"key": "12"},
        {},
    ]
    assert rows(feed_checks.find_non_uppercase_keys(make_feed(spark, records))) == [
        ("address", "c1", 1, "C1", 0),
        ("consumer", "c1", 1, "C1", 2),
    ]


def test_landing_delay_rounds_up_to_whole_days(spark):
    delays = [
        timedelta(0),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
        timedelta(days=9),
    ]
    records = [{"landed_at": START + delay} for delay in delays] + [
        {"delivery": "unannounced"}
    ]
    assert rows(
        feed_checks.compute_landing_completeness(
            make_feed(spark, records), make_pointer("d1")
        )
    ) == [
        ("d1", 0, 2, 0.5),
        ("d1", 1, 1, 0.75),
        ("d1", 8, 1, 1.0),
    ]


def test_postal_mismatches_require_majority_location(spark, dictionary):
    addresses = [
        "01 XK Vosk",
        "01 xk VOSK",
        "01 XK Vosk",
        "01 QA Vosk",
        "01  ",
        "1 XK Ona",
        "1 QA Bo",
    ]
    columns = ["postl_cd", "st_cd", "city_nm"]
    records = [
        {"key": f"k{i}", **dict(zip(columns, address.split(" ")))}
        for i, address in enumerate(addresses)
    ]
    mismatches_df = value_checks.find_postal_mismatches(
        make_feed(spark, records, dictionary), dictionary
    )
    assert rows(mismatches_df) == [
        ("k3", "01", "QA", "Vosk", "XK", "VOSK", 0.75),
        ("k4", "01", None, None, "XK", "VOSK", 0.75),
    ]


def test_profile_counts_values_after_casting(spark):
    records = [
        {"zip": "1", "name": " 垊😀"},
        {"zip": " 01"},
        {"zip": "4"},
        {"zip": "x"},
    ]
    assert rows(
        profiles.profile_attributes(make_feed(spark, records), [NAME, ZIP])
    ) == [
        ("name", "person", 1, 3, 1, None, None, None, 2),
        ("zip", "person", 3, 1, 2, Decimal(1), Decimal(4), 2.0, None),
    ]


def test_profile_uses_published_values_for_numeric_source_columns(spark):
    delivery_df = spark.sql(
        "SELECT explode(array(1.9D, 300D, double('NaN'))) AS src_zip"
    )
    assert rows(
        profiles.profile_attributes(delivery_df, [ZIP]), "non_null", "max_value"
    ) == [(1, 1)]


def test_drift_is_zero_for_equal_and_one_for_disjoint_values(spark):
    previous_records = [{"zip": "1", "name": "a"}, {"name": "a"}, {"name": "a"}]
    current_records = [{"zip": "01", "name": "A"}, {"zip": "x"}, {}] * 7
    feed_df = make_feed(
        spark,
        previous_records + [{"delivery": "d2", **record} for record in current_records],
    )
    assert rows(profiles.compute_drift(feed_df, [NAME, ZIP])) == [
        ("d2", "name", "d1", pytest.approx(1), 2 / 3, 0),
        ("d2", "zip", "d1", 0, 2 / 3, 2 / 3),
    ]


def test_tied_codes_share_a_rank(spark):
    codes = ["a", "a", None, " ", "A"]
    feed_df = make_feed(
        spark, [{"key": f"k{i}", "name": code} for i, code in enumerate(codes)]
    )
    assert rows(
        profiles.compute_code_frequencies(feed_df, [NAME]).drop("output_name")
    ) == [
        (None, 2, 0.4, 1),
        ("A", 1, 0.2, 3),
        ("a", 2, 0.4, 1),
    ]


def test_key_metrics_count_each_record_once(spark):
    duplicate = {"record_id": 1, "key": "k", "address": "b"}
    other_records = [
        {"key": " k", "address": "B"},
        {"key": "K"},
        {"key": " "},
        {"delivery": "d2"},
    ]
    assert rows(
        feed_checks.compute_key_metrics(
            make_feed(spark, [duplicate, duplicate, *other_records])
        )
    ) == [
        ("d1", 5, 1, 1, 2, 1, 2, 2, "B", 1),
        ("d2", 1, 0, 1, 0, 0, 1, 0, None, 0),
    ]


def test_key_conflicts_compare_values_after_casting(spark):
    feed_df = make_feed(
        spark,
        [
            {"key": "agrees", "zip": "1", "share_pct": "x"},
            {"key": "agrees", "zip": " 01", "name": " "},
            {"key": "torn", "a_flag": "1", "address": "a"},
            {"key": "torn", "name": "Ona"},
            {"key": "torn"},
            *[{"key": "copied", "record_id": 9}] * 2,
        ],
    )
    assert rows(
        feed_checks.find_key_conflicts(feed_df, SMALL_DICTIONARY.attributes)
    ) == [
        ("d1", "agrees", 2, 2, False, 0),
        ("d1", "torn", 3, 5, True, 3),
    ]


def test_missing_key_column_makes_every_subject_unpublishable(spark):
    feed_df = make_feed(spark, [{"name": ""}, {}]).withColumnRenamed(
        "src_name", "SRC_NAME"
    )
    findings = rows(
        feed_checks.compare_schema(feed_df.drop("address_link"), SMALL_DICTIONARY)
    )
    assert ("address_link", "missing", None, None, None, None) in findings
    assert ("src_name", "present", "person", "string", 1, False) in findings
    assert ("record_id", "extra", None, "bigint", 0, None) in findings


def test_deliveries_are_unannounced_when_pointer_is_blank(spark):
    report_df = feed_checks.reconcile_deliveries(
        make_feed(spark, [{}]), make_pointer(" ")
    )
    assert rows(report_df, "delivery", "late_rows", "status") == [
        ("d1", 0, "unannounced")
    ]


def test_share_sum_bounds_are_inclusive(spark):
    pairs = [("0.5", "0.445"), ("55", "50"), ("0.5", "0.444"), ("1", None)]
    feed_df = make_feed(
        spark, [{"share_pct": first, "zip": second} for first, second in pairs]
    )
    report_df = value_checks.check_share_units(
        feed_df, {"pair": ["src_share", "src_zip"]}
    )
    assert rows(report_df) == [("d1", "pair", 1, 1, 1, 1, "unknown")]


def test_birth_dates_must_be_valid_and_in_range(spark, dictionary):
    cases = {
        "2000-2-29": ("valid", 24),
        "2000-6-1": ("valid", 24),
        "2000-6-2": ("valid", 23),
        "1900-1-1": ("valid", 124),
        "2024-6-1": ("valid", 0),
        **dict.fromkeys(
            ["1900-2-29", "2024-6-2", "85-1-1", "32767-13-0"], ("invalid", None)
        ),
        "1990--1": ("partial", None),
        "x--": ("missing", None),
    }
    columns = ["brth_yr_indiv_num", "brth_mth_indiv_num", "brth_day_indiv_num"]
    records = [
        {"key": date_str, **dict(zip(columns, date_str.split("-")))}
        for date_str in cases
    ]
    feed_df = make_feed(spark, records, dictionary)
    results = value_checks.validate_birth_dates(
        feed_df, dictionary, date(2024, 6, 1)
    ).collect()
    assert {row.consumer_key: (row.status, row.age_years) for row in results} == cases


def test_finds_frequent_address_in_high_cardinality_feed(spark):
    address_expr = (
        "CASE WHEN id % 50 = 0 THEN ' depot' WHEN id % 50 > 9 THEN string(id) END"
    )
    feed_df = spark.range(50_000, numPartitions=7).selectExpr(
        f"{address_expr} AS address_link"
    )
    assert rows(estimates.find_frequent_addresses(feed_df, 0.02)) == [
        ("depot", 1000, 41_000)
    ]


def test_sketch_estimates_are_within_tolerance_at_high_cardinality(spark):
    feed_df = spark.range(200_000).selectExpr(
        "'d1' AS delivery", "string(id % 100000) AS amount"
    )
    attributes = [Attribute("amount", "amount", "int")]
    counts = estimates.estimate_cardinalities(feed_df, attributes).first()
    assert (counts.non_null, counts.distinct_estimate) == (
        200_000,
        pytest.approx(1e5, rel=0.03),
    )
    median = (
        estimates.estimate_quantiles(feed_df, attributes, {"median": 0.5})
        .first()
        .median
    )
    assert float(median) == pytest.approx(50_000, abs=500)


def compute_exact_metrics(data_dir, agg_exprs, condition="true"):
    query = f"""SELECT delivery, output_name, {agg_exprs}
        FROM landed JOIN cells USING (record_id) WHERE {condition} GROUP BY delivery, output_name"""
    results = run_sql(data_dir, with_shared_tables(query)).to_pylist()
    return {
        (row["delivery"], row["output_name"]): list(row.values())[2:] for row in results
    }


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    exact_metrics = compute_exact_metrics(
        data_dir, "count(value), count(DISTINCT value)"
    )
    for delivery, name, non_null, estimate in rows(
        jobs.approx_column_cardinality(spark, data_dir)
    ):
        exact_non_null, exact_distinct = exact_metrics.pop((delivery, name))
        assert non_null == exact_non_null and is_within_tolerance(
            estimate, exact_distinct
        )
    assert not exact_metrics


def test_quantile_estimates_are_within_rank_tolerance(spark, data_dir):
    exact_metrics = compute_exact_metrics(
        data_dir,
        "list_sort(list(TRY_CAST(corrected_value AS DOUBLE)) FILTER (corrected_value IS NOT NULL))",
        "corrected_type = 'int' OR corrected_type LIKE 'decimal%'",
    )
    for delivery, name, non_null, *quantiles in rows(
        jobs.approx_attribute_quantiles(spark, data_dir)
    ):
        values = exact_metrics.pop((delivery, name))[0] or []
        assert non_null == len(values)
        if not values:
            assert quantiles == [None] * 5
            continue
        for probability, estimate in zip(
            jobs.QUANTILES.values(), map(float, quantiles), strict=True
        ):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / non_null - 0.01
                <= probability
                <= upper_rank / non_null + 0.01
            )
    assert not exact_metrics


def test_household_reach_estimates_are_within_tolerance(spark, data_dir):
    households_expr = (
        "list(address_key) FILTER (value = '1' AND address_key IS NOT NULL)"
    )
    exact_metrics = compute_exact_metrics(
        data_dir, households_expr, "subject = 'hshld_int_dtl'"
    )
    seen_households = {}
    for delivery, name, reach, cumulative in rows(
        jobs.approx_audience_reach(spark, data_dir)
    ):
        households = set(exact_metrics.pop((delivery, name))[0] or [])
        seen_households[name] = seen_households.get(name, set()) | households
        assert is_within_tolerance(reach, len(households)) and is_within_tolerance(
            cumulative, len(seen_households[name])
        )
    assert not exact_metrics


def test_key_conflicts_do_not_broadcast_record_level_tables(spark, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(feed_checks, "materialize", materialize_spy)
    feed_df = materialize(
        make_feed(spark, [{"key": "k", "zip": "1"}, {"key": "k"}]), "feed"
    )
    conflicts_df = feed_checks.find_key_conflicts(feed_df, SMALL_DICTIONARY.attributes)
    plans.append(physical_plan(conflicts_df))
    assert rows(conflicts_df) == [("d1", "k", 2, 2, False, 1)]
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)#", "".join(plans))
    assert not {"consumer", "record_id", "kept_record_id", "piece"} & set(
        broadcast_keys
    )


def test_detects_conflicts_across_chunks_of_hot_key(spark, monkeypatch):
    monkeypatch.setattr(feed_checks, "_RECORDS_PER_PIECE", 1)
    records = [
        {"zip": "1", "name": "a"},
        {"zip": " 01", "name": "a"},
        {"zip": "1", "address": "x"},
    ]
    feed_df = make_feed(
        spark, [{"key": f"k{i}", **record} for i in range(30) for record in records]
    )
    conflicts_df = feed_checks.find_key_conflicts(feed_df, SMALL_DICTIONARY.attributes)
    actual = rows(conflicts_df, "records", "address_conflict", "conflicting_attributes")
    assert actual == [(3, True, 1)] * 30
