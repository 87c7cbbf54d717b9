from decimal import Decimal

import pytest

from feedmill.errors import MissingColumnsError
from feedmill.frames import create_local_df
from feedmill.functions.folding import collapse_numeric_columns
from feedmill.operators.projection import CastPolicy, Rules, build_subject
from feedmill.plans.catalog import JOBS
from feedmill.plans.expected import load_expected_sql
from tests.support import (
    AREA,
    PERSON,
    START,
    assert_same_result,
    make_feed,
    rows,
    run_sql,
)


def test_adds_header_columns_and_casts_and_renames_attributes(spark):
    feed_df = make_feed(
        spark, [{"key": " k ", "address": "a", "share_pct": "0.125", "a_flag": "+1"}]
    )
    assert rows(build_subject(feed_df, AREA, START)) == [
        ("k", START, "VENDOR", "VENDOR", "a", "a", "Y", Decimal("0.13"), 1, 1)
    ]


def test_preserves_duplicate_rows_and_null_keys(spark):
    feed_df = make_feed(spark, [{"key": "k", "record_id": 1}] * 2 + [{}])
    assert rows(build_subject(feed_df, PERSON, START), "person_key") == [
        (None,),
        ("k",),
        ("k",),
    ]


def test_empty_delivery_preserves_schema(spark):
    subject_df = build_subject(make_feed(spark, []), AREA, START)
    assert subject_df.schema.toNullable() == AREA.schema
    assert subject_df.isEmpty()


def test_supports_custom_ids_and_channels_and_case_insensitive_source_columns(spark):
    delivery_df = create_local_df(
        spark,
        [(7, "Ona", 12, "a", "h")],
        "SRC_ZIP int, Src_Name string, PERSON_ID bigint, PLACE string, HOME string",
    )
    rules = Rules("person_id", "place", "home", channel="MAIL", channel_source="LIST")
    assert rows(build_subject(delivery_df, PERSON, START, rules)) == [
        ("12", START, "MAIL", "LIST", "a", "h", "Y", "Ona", 7)
    ]


def test_rejects_missing_source_columns_unless_allowed(spark):
    feed_df = make_feed(spark, [{"name": "Ona"}]).drop("src_zip")
    lenient_rules = Rules(allow_missing_sources=True)
    with pytest.raises(MissingColumnsError, match="src_zip"):
        build_subject(feed_df, PERSON, START)
    assert rows(
        build_subject(feed_df, PERSON, START, lenient_rules), "name", "zip"
    ) == [("Ona", None)]
    with pytest.raises(MissingColumnsError, match="consumer_link"):
        build_subject(feed_df.drop("consumer_link"), PERSON, START, lenient_rules)


def test_cast_policy_controls_overflow_handling(spark):
    delivery_df = (
        make_feed(spark, [{}]).drop("src_zip").selectExpr("*", "90210 AS src_zip")
    )

    def cast_postal_code(policy):
        return (
            build_subject(delivery_df, PERSON, START, Rules(cast_policy=policy))
            .first()
            .zip
        )

    assert cast_postal_code(CastPolicy.SAFE) is None
    assert cast_postal_code(CastPolicy.LEGACY) == 98
    with pytest.raises(Exception, match="zip is no tinyint"):
        cast_postal_code(CastPolicy.STRICT)


@pytest.mark.parametrize(
    ("preview", "publish", "subject"),
    [
        ("table_population", "publish_population", "poptn_dtl"),
        (
            "table_household_purchases",
            "publish_household_purchases",
            "hshld_purchs_dtl",
        ),
        ("table_household_interests", "publish_household_interests", "hshld_int_dtl"),
        ("table_household_shares", "publish_household_shares", "hshld_pct_dtl"),
        ("table_age", "publish_age_detail", "age_dtl"),
    ],
)
def test_preview_matches_published_output(
    spark, data_dir, dictionary, preview, publish, subject
):
    preview_df = JOBS[preview](spark, data_dir)
    assert preview_df.schema.toNullable() == dictionary.subject(subject).schema
    collapsed_df = collapse_numeric_columns(
        preview_df, dictionary.subject(subject).numbers
    )
    assert_same_result(
        collapsed_df, run_sql(data_dir, load_expected_sql(JOBS[publish]))
    )
