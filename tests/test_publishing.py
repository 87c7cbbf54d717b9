import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.errors import (
    MissingColumnsError,
    MissingDeliveryError,
    MissingSnapshotError,
    ReconciliationError,
    UnknownTableError,
)
from feedmill.frames import create_local_df
from feedmill.functions.packing import plan_packed_columns, unpack_columns
from feedmill.functions.sql import timestamp_literal
from feedmill.operators.backfill import backfill, read_backfill
from feedmill.operators.projection import CastPolicy, Rules
from feedmill.operators.publishing import (
    union_feeds,
    publish,
    publish_current,
    publish_table,
    process_publish_requests,
)
from feedmill.operators.rejoin import RejoinedSubjects
from feedmill.operators.resumable import ResumableRun
from feedmill.operators.snapshots import summarize_snapshot
from feedmill.plans.catalog import JOBS
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import Delivery, TableZone
from feedmill.sources.tables import FeedTables
from tests.support import (
    AREA,
    PERSON,
    SMALL_DICTIONARY,
    START,
    make_feed,
    make_pointer,
    rows,
    settings,
    read_output_text,
)

ALL_SUBJECTS = [AREA, PERSON]


@pytest.fixture
def product(spark, tmp_path):
    return ProductZone(spark, str(tmp_path / "product"))


def make_raw_zone(feed_df, *delivery_names):
    return TableZone(feed_df, make_pointer(*(delivery_names or ["d1"])), "/raw")


def read_snapshot_rows(product, subject, *columns):
    return rows(product.read(subject.name, subject.schema), *(columns or [subject.key]))


def list_part_files(folder):
    return sorted(Path(folder).rglob("part-*"))


def test_tables_share_load_time_defaulting_to_now(spark, product):
    start_time = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    publish_current(make_raw_zone(make_feed(spark, [{}, {}])), ALL_SUBJECTS, product)
    ((load_time,),) = {
        *read_snapshot_rows(product, AREA, "cret_ts"),
        *read_snapshot_rows(product, PERSON, "cret_ts"),
    }
    assert start_time <= load_time <= datetime.now(timezone.utc)


def test_load_metrics_match_written_output(spark, product):
    feed_df = make_feed(
        spark, [{"key": "k", "name": "Ona", "zip": "999"}, {"key": " ", "name": ""}]
    )
    (metrics,) = publish_current(
        make_raw_zone(feed_df), [PERSON], product, START, count_nulls=True
    )
    assert (metrics.input_columns, metrics.output_columns) == (6, 9)
    assert (metrics.rows_written, metrics.null_keys, metrics.null_cells) == (2, 1, 3)


def test_validation_fails_before_writing_output(spark, product):
    feed_df = make_feed(spark, [{}])
    with pytest.raises(UnknownTableError):
        publish_table(make_raw_zone(feed_df), product, "Person", SMALL_DICTIONARY)
    with pytest.raises(MissingDeliveryError):
        publish_current(make_raw_zone(feed_df, "d1", "d9"), ALL_SUBJECTS, product)
    with pytest.raises(MissingColumnsError):
        publish_current(make_raw_zone(feed_df.drop("src_zip")), ALL_SUBJECTS, product)
    assert not Path(product.location).exists()


def test_each_table_reflects_latest_successful_request(spark, product):
    feed_df = make_feed(spark, [{"key": "old"}, {"key": "new", "delivery": "d2"}])
    timestamps = [START + timedelta(days=days) for days in range(4)]
    request_specs = [
        ("area", 0),
        ("person", 1),
        ("area", 1),
        ("person", 2),
        ("person", 3),
    ]
    requests_df = create_local_df(
        spark,
        [
            (request_id, table, timestamps[days])
            for request_id, (table, days) in enumerate(request_specs)
        ][::-1],
        "request_id bigint, subject string, requested_at timestamp",
    )
    report_df = process_publish_requests(
        requests_df, make_raw_zone(feed_df, "d1", "d2", "d3"), product, SMALL_DICTIONARY
    )
    assert rows(report_df, "request_id", "status", "is_final") == [
        (0, "no_pointer", False),
        (1, "published", False),
        (2, "published", True),
        (3, "published", True),
        (4, "no_delivery", False),
    ]
    assert read_snapshot_rows(product, PERSON, "person_key", "cret_ts") == [
        ("new", timestamps[2])
    ]
    assert read_snapshot_rows(product, AREA, "area_key", "cret_ts") == [
        ("old", timestamps[1])
    ]


def test_union_feeds_handles_different_schemas_and_logs_missing_columns(spark, caplog):
    text_df = make_feed(spark, [{"name": "Ona", "zip": "1.9"}])
    native_df = text_df.selectExpr("1.9D AS src_zip", "address_link", "consumer_link")
    lenient_rules = Rules(allow_missing_sources=True)
    packed_df = union_feeds(
        {"text": text_df, "native": native_df}, PERSON, START, lenient_rules
    )
    unpacked_df = unpack_columns(packed_df, plan_packed_columns(PERSON.attributes))
    assert rows(unpacked_df, "feed", "name", "zip") == [
        ("native", None, 1),
        ("text", "Ona", None),
    ]
    assert "native lacks ['src_name']" in caplog.text


def test_resumed_run_uses_original_delivery_and_load_time(spark, product):
    feed_df = make_feed(
        spark, [{"key": "old", "zip": "999"}, {"key": "new", "delivery": "d2"}]
    )
    strict_rules = Rules(cast_policy=CastPolicy.STRICT)
    with pytest.raises(Exception, match="zip is no tinyint"):
        ResumableRun(product, "march").publish(
            make_raw_zone(feed_df, "d1"), ALL_SUBJECTS, START, strict_rules
        )
    finished_files = list_part_files(product.folder("area"))
    assert summarize_snapshot(product, PERSON) == (0, 0, None)

    resumed_run = ResumableRun(product, "march")
    resumed_run.publish(make_raw_zone(feed_df, "d1", "d2"), ALL_SUBJECTS)
    assert read_snapshot_rows(product, PERSON, "person_key", "cret_ts") == [
        ("old", START)
    ]
    assert list_part_files(product.folder("area")) == finished_files
    assert rows(resumed_run.finished_tables(), "subject", "attempt") == [
        ("area", 1),
        ("person", 2),
    ]


def test_backfill_rerun_overwrites_only_selected_delivery_partition(spark, product):
    feed_df = make_feed(
        spark, [{"delivery": name, "name": "Ona"} for name in ("01", "02", "03")]
    )
    backfill(make_raw_zone(feed_df, "01", "02", "09"), PERSON, product)
    first_partition_dir = Path(product.folder("person_by_delivery"), "delivery=01")
    original_files = list_part_files(first_partition_dir)
    backfill(
        make_raw_zone(feed_df.withColumn("src_name", F.lit("Bo")), "01", "02"),
        PERSON,
        product,
        ["02"],
    )
    assert rows(read_backfill(PERSON, product), "delivery", "name") == [
        ("01", "Ona"),
        ("02", "Bo"),
    ]
    assert list_part_files(first_partition_dir) == original_files != []
    with pytest.raises(MissingDeliveryError):
        backfill(make_raw_zone(feed_df, "01"), PERSON, product, ["03"])


def test_rejoin_drops_only_null_and_ambiguous_keys(spark, product):
    feed_df = make_feed(
        spark,
        [
            {"key": "twice", "address": "a", "name": "Ona", "a_flag": "1"},
            {"key": "twice", "address": "a", "name": " Ona", "a_flag": "01"},
            {"key": "torn", "name": "Ona"},
            {"key": "torn"},
            {"key": "moved", "address": "a"},
            {"key": "moved", "address": "b"},
            {"key": ""},
        ],
    )
    publish_current(make_raw_zone(feed_df), ALL_SUBJECTS, product)
    rejoined = RejoinedSubjects(product, ALL_SUBJECTS)
    profiles_df = rejoined.profiles()
    ambiguous_keys_df = rejoined.ambiguous_keys()
    assert rows(profiles_df) == [("twice", "a", None, 1, 1, "Ona", None)]
    assert profiles_df.schema["share_pct"].dataType == AREA.schema["share_pct"].dataType
    assert rows(ambiguous_keys_df) == [
        ("moved", "area"),
        ("moved", "person"),
        ("torn", "person"),
    ]


@pytest.mark.parametrize(
    ("feed", "table"),
    [
        ("typed_feed", "indiv_dtl"),
        ("typed_feed", "hshld_pct_dtl"),
        ("consumer_feed", "indiv_dtl"),
    ]
    + [
        ("consumer_feed", name) for name in ("age_dtl", "hshld_purchs_dtl", "poptn_dtl")
    ],
)
def test_legacy_snapshots_match_non_ansi_casts_written_as_csv(
    spark, data_root, dictionary, product, tmp_path, feed, table
):
    delivery_df = spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet")
    subject = dictionary.subject(table)
    header_exprs = [
        "consumer_link",
        timestamp_literal(START),
        "'VENDOR' a",
        "'VENDOR' b",
        "address_link c",
    ]
    cast_exprs = [
        f"cast({attr.source} AS {attr.type}) {attr.column}"
        for attr in subject.attributes
    ]
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        expected_df = delivery_df.selectExpr(
            *header_exprs, "address_link", "'Y'", *cast_exprs
        )
        expected_df.write.csv(f"{tmp_path}/plain", sep="|")
    publish(
        Delivery(feed, delivery_df),
        subject,
        product,
        START,
        Rules(cast_policy=CastPolicy.LEGACY),
    )
    published = read_output_text(product.folder(table))
    expected = read_output_text(tmp_path / "plain")
    assert published.split("\n") == expected.split("\n")


def test_legacy_and_safe_cast_differences_match_report(spark, data_dir):
    def count_postal_codes(job_name):
        return Counter(
            row.postl_cd for row in JOBS[job_name](spark, data_dir).collect()
        )

    record_counts = Counter(
        row.record_id for row in FeedTables(spark, data_dir).typed_feed.collect()
    )
    reported_diffs = Counter()
    for diff in JOBS["legacy_cast_differences"](spark, data_dir).collect():
        reported_diffs[diff.legacy_value] += record_counts[diff.record_id] * (
            diff.output_name == "postl_cd"
        )
    actual_diffs = count_postal_codes("publish_legacy_individual") - count_postal_codes(
        "publish_typed_individual"
    )
    assert actual_diffs == reported_diffs != Counter()


def test_rejoin_rejects_missing_incomplete_and_mixed_load_snapshots(spark, product):
    raw_zone = make_raw_zone(make_feed(spark, [{"key": "k"}]))
    publish_current(raw_zone, [AREA], product, START)
    with pytest.raises(MissingSnapshotError):
        RejoinedSubjects(product, ALL_SUBJECTS)
    publish_current(raw_zone, [PERSON], product, START + timedelta(days=1))
    with pytest.raises(ReconciliationError, match="mix the loads"):
        RejoinedSubjects(product, ALL_SUBJECTS)
    Path(product.folder("person"), "_SUCCESS").unlink()
    with pytest.raises(MissingSnapshotError):
        RejoinedSubjects(product, ALL_SUBJECTS)
