from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedmill.errors import EmptyPointerError, MissingDeliveryError
from feedmill.sources.pointer import Pointer
from feedmill.sources.raw_zone import POINTER_FILE, FolderZone, TableZone
from tests.support import START, make_feed, make_pointer, rows


@pytest.mark.parametrize(
    ("text", "current"),
    [
        ("d1\nd2\n", "d2"),
        ("d1\r\nd2\r\n", "d2"),
        ("d2\nd1", "d1"),
        (" d2\t\n\n  \n", "d2"),
        ("\N{BYTE ORDER MARK}d1", "d1"),
        ("", None),
        ("\n \n", None),
    ],
)
def test_current_delivery_is_last_non_blank_pointer_line(text, current):
    assert Pointer.from_text(text).current == current


def test_announced_at_uses_first_pointer_entry_per_delivery():
    announced_at = make_pointer("d1", "", "d2", " d1").announced_at
    assert announced_at == {
        "d1": START + timedelta(days=1),
        "d2": START + timedelta(days=3),
    }


@pytest.fixture(scope="module")
def raw_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("zone") / "raw"
    feed_df = make_feed(spark, [{"name": ""}, {"name": None}, {"delivery": "d2"}])
    FolderZone.lay_out(feed_df, make_pointer("d1", "d2", "d1"), str(folder))
    return folder


def test_reads_only_current_delivery_folder(spark, raw_folder):
    delivery = FolderZone(spark, raw_folder.as_uri()).current()
    assert delivery.name == "d1"
    assert delivery.rows.schema == make_feed(spark, []).schema
    assert rows(delivery.rows, "src_name") == [(None,), ("",)]
    assert all("/d1/" in file for file in delivery.rows.inputFiles())


@pytest.mark.parametrize("text", ["", "\r\n"])
def test_rejects_empty_pointer_file(spark, raw_folder, text):
    (raw_folder / "other.txt").write_text(text)
    with pytest.raises(EmptyPointerError):
        FolderZone(spark, str(raw_folder), "other.txt").current()


def test_rejects_missing_pointer_file(spark, raw_folder):
    with pytest.raises(EmptyPointerError):
        FolderZone(spark, str(raw_folder), "absent.txt").current()


@pytest.mark.parametrize(
    "name", ["d3", "D1", "..", ".", "/", "../raw/d1", "d*", POINTER_FILE]
)
def test_rejects_delivery_name_without_matching_folder(spark, raw_folder, name):
    with pytest.raises(MissingDeliveryError):
        FolderZone(spark, str(raw_folder)).delivery(name)


def test_table_zone_supports_point_in_time_reads(spark):
    late_record = {"landed_at": START + timedelta(days=5)}
    feed_df = make_feed(spark, [{}, late_record, {"delivery": "d2", **late_record}])
    zone = TableZone(feed_df, make_pointer("d1", "d2"), "/raw")
    assert rows(zone.current().rows, "record_id") == [(3,)]
    assert rows(zone.as_of(START + timedelta(days=1)).current().rows, "record_id") == [
        (1,)
    ]
    with pytest.raises(EmptyPointerError):
        zone.as_of(START).current()
    with pytest.raises(MissingDeliveryError):
        zone.as_of(START + timedelta(days=2)).current()


def test_lay_out_scans_feed_once_and_preserves_session_config(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(key):
        rows_read.add(1)
        return key

    delivery_names = ["d1", "d 2", "2024/d3", "d=4%"]
    feed_df = make_feed(
        spark, [{"delivery": name, "key": name} for name in delivery_names * 2]
    )
    feed_df = feed_df.withColumn(
        "consumer_link", F.udf(count_read).asNondeterministic()("consumer_link")
    )
    original_conf = spark.conf.getAll
    zone = FolderZone.lay_out(feed_df, make_pointer("d1"), str(tmp_path))
    assert rows_read.value == 8
    assert spark.conf.getAll == original_conf
    assert not list(tmp_path.glob("_*"))
    for name in delivery_names:
        assert (
            rows(zone.delivery(name).rows, "delivery", "consumer_link")
            == [(name, name)] * 2
        )


def test_lay_out_does_not_overwrite_existing_delivery(spark, raw_folder):
    with pytest.raises(OSError):
        FolderZone.lay_out(make_feed(spark, [{}]), make_pointer("d1"), str(raw_folder))
    assert FolderZone(spark, str(raw_folder)).delivery("d1").rows.count() == 2
