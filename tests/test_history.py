from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedmill.errors import MismatchedStateError
from feedmill.frames import create_local_df
from feedmill.operators import history, maintenance
from feedmill.operators.comparison import DeliveryComparison
from feedmill.operators.grouping import get_latest_per_key
from feedmill.sources.stored_table import KeyedTable, PartitionedTable, StoredTable
from tests.support import SMALL_DICTIONARY, make_feed, rows

NAME_ONLY = SMALL_DICTIONARY.pick("name")


def list_partition_files(table) -> set[tuple[str, str]]:
    """Return a (partition value, file name) pair for each data file in the table."""
    files = Path(table.location).glob("rows/part=*/*.parquet")
    return {(file.parent.name.partition("=")[2], file.name) for file in files}


@pytest.fixture(scope="module")
def feed(spark):
    records = [
        ("d4", "returns", "Ona"),
        ("d1", "returns", "Ona"),
        ("d2", "returns", "overwritten"),
        ("d2", "returns", "ONA"),
        ("d1", "pauses", "Bo"),
        ("d3", "pauses", " Bo "),
        ("d1", "blanks", "Cy"),
        ("d2", "blanks", " "),
        ("d3", "", "keyless"),
    ]
    return make_feed(
        spark, [dict(zip(["delivery", "key", "name"], row)) for row in records]
    )


# Filters selecting the rows available at each run: all at once, incremental, or late-arriving.
ARRIVAL_SCENARIOS = [
    ["true"],
    [
        "false",
        "delivery <= 'd1'",
        "delivery <= 'd2'",
        "delivery <= 'd3'",
        "true",
        "true",
    ],
    ["record_id IN (1, 3, 6)", "record_id <> 4", "true"],
]


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
def test_merge_is_independent_of_arrival_order(spark, feed, tmp_path, arrivals):
    for landed_df in map(feed.where, arrivals):
        table = PartitionedTable(spark, f"{tmp_path}/table")
        merged_df = maintenance.merge_deliveries(
            landed_df, NAME_ONLY, table, f"{tmp_path}/aside"
        )
    assert rows(merged_df) == [
        ("blanks", "d1", "d2", 2, None, None),
        ("pauses", "d1", "d3", 2, None, "Bo"),
        ("returns", "d1", "d4", 3, None, "Ona"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/aside"), "delivery", "name") == [
        ("d3", "keyless")
    ]


@pytest.mark.parametrize("delivery", ["d2", "d4"])
def test_reapplying_delivery_is_idempotent(spark, feed, tmp_path, delivery):
    def apply_deliveries(landed_df):
        latest_table, history_table = (
            PartitionedTable(spark, f"{tmp_path}/{name}") for name in "ab"
        )
        merged_df = maintenance.merge_deliveries(
            landed_df, NAME_ONLY, latest_table, f"{tmp_path}/aside"
        )
        return rows(merged_df), rows(
            maintenance.update_scd2_history(landed_df, NAME_ONLY, history_table)
        )

    first_result = apply_deliveries(feed)
    files_before = list_partition_files(PartitionedTable(spark, f"{tmp_path}/b"))
    assert first_result == apply_deliveries(
        feed.union(feed.filter(F.col("delivery") == delivery))
    )
    assert files_before - list_partition_files(PartitionedTable(spark, f"{tmp_path}/b"))


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
def test_scd2_history_is_independent_of_arrival_order(spark, feed, tmp_path, arrivals):
    for landed_df in map(feed.where, arrivals):
        table = PartitionedTable(spark, str(tmp_path))
        history_df = maintenance.update_scd2_history(landed_df, NAME_ONLY, table)
    assert rows(history_df.drop("addr_lnk_key")) == [
        ("blanks", 1, "d1", "d2", "N", "Cy"),
        ("blanks", 2, "d2", None, "Y", None),
        ("pauses", 1, "d1", None, "Y", "Bo"),
        ("returns", 1, "d1", "d2", "N", "Ona"),
        ("returns", 2, "d2", "d4", "N", "ONA"),
        ("returns", 3, "d4", None, "Y", "Ona"),
    ]


def test_nulls_are_filled_from_earlier_deliveries(feed):
    assert rows(
        history.get_latest_non_null_values(feed, SMALL_DICTIONARY.pick("name", "zip"))
    ) == [
        ("blanks", "d2", 1, "Cy", None),
        ("pauses", "d3", 0, "Bo", None),
        ("returns", "d4", 0, "Ona", None),
    ]


def test_retention_counts_returning_consumers(feed):
    assert rows(
        history.compute_cohort_retention(feed), "delivery", "present", "returned"
    ) == [
        ("d1", 3, 0),
        ("d2", 2, 0),
        ("d3", 1, 1),
        ("d4", 1, 1),
    ]


def test_change_detection_compares_converted_values(spark):
    previous_records = [
        {"key": "respelled", "zip": "1", "share_pct": "x|y"},
        {"key": "moved"},
        {"key": "edited", "name": "Ona", "zip": "1"},
        {"key": "left"},
    ]
    current_records = [
        {"key": "respelled", "zip": "9"},
        {"key": "respelled", "zip": "+01", "name": " "},
        {"key": "moved", "address": "a"},
        {"key": "edited", "name": "Ona|", "a_flag": "0"},
        {"key": "joined"},
    ]
    feed = make_feed(
        spark,
        previous_records + [{"delivery": "d2", **record} for record in current_records],
    )
    comparison = DeliveryComparison.with_previous(
        feed, "d2", SMALL_DICTIONARY.attributes
    )
    assert rows(comparison.by_consumer()) == [
        ("edited", "changed", False, 4, "area,person"),
        ("joined", "added", None, None, None),
        ("left", "removed", None, None, None),
        ("moved", "changed", True, 0, ""),
        ("respelled", "unchanged", False, 0, ""),
    ]
    assert rows(comparison.by_attribute().drop("subject")) == [
        ("a flag", 1, 0, 0, 2),
        ("name", 0, 0, 1, 2),
        ("same_flag", 1, 0, 0, 2),
        ("share_pct", 0, 0, 0, 3),
        ("zip", 0, 1, 0, 2),
    ]


def test_first_delivery_marks_all_consumers_as_added(feed):
    comparison = DeliveryComparison.with_previous(feed, "d1", NAME_ONLY)
    assert rows(comparison.by_consumer(), "change_kind") == [("added",)] * 3
    assert rows(comparison.by_attribute()) == [("name", "person", 0, 0, 0, 0)]


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.read() is None
    table.commit("1", spark.range(1))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('failed by the test'), id) AS id"
    )
    with pytest.raises(Exception, match="failed by the test"):
        table.commit("2", failing_df)
    assert (table.last_label(), table.read().count()) == ("1", 1)
    table.commit("2", spark.range(2))
    table.commit("2", spark.range(7))
    assert table.read().count() == 2
    assert table.expired() == [f"{tmp_path}/full-1"]


def test_upsert_writes_plain_parquet_with_one_row_per_key(spark, tmp_path):
    def get_max_per_key(df):
        return get_latest_per_key(df, ["key"], ["value"])

    table = KeyedTable(spark, str(tmp_path), "'all'", get_max_per_key)
    for row in [("a", 5), ("b", 1), ("a", 2), ("b", 3), ("b", 3)]:
        table.upsert(create_local_df(spark, [row], "key string, value int"))
    assert rows(table.read()) == [("a", 5), ("b", 3)]
    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    for stored_df in (spark.read.parquet(f"{tmp_path}/rows"), all_files_df):
        assert rows(stored_df, "key", "value") == [("a", 5), ("b", 3)]


def test_batch_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "string(id DIV 10)", lambda df: df)
    table.upsert(spark.range(0, 40, 2))
    files_before = list_partition_files(table.partitions)
    (unrelated_file,) = tmp_path.glob("rows/part=3/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    # Corrupt an unrelated partition so that any attempt to read it fails.
    unrelated_file.write_bytes(bytes(len(original_bytes)))
    assert rows(table.look_up(spark.range(22, 24))) == [(22,)]
    table.upsert(spark.range(23, 24))
    unrelated_file.write_bytes(original_bytes)
    assert {
        partition
        for partition, _ in files_before ^ list_partition_files(table.partitions)
    } == {"2"}
    assert table.read().count() == 21
    with pytest.raises(MismatchedStateError):
        KeyedTable(spark, str(tmp_path), "string(id)", lambda df: df).upsert(
            spark.range(1)
        )


def test_resume_completes_interrupted_overwrite_exactly_once(
    spark, tmp_path, monkeypatch
):
    def make_df(*records):
        return create_local_df(spark, records, "id int, part string")

    def fail_mid_overwrite(*_):
        for file in tmp_path.glob("rows/part=01/*.parquet"):
            file.unlink()
        raise RuntimeError("stopped by the test")

    table = PartitionedTable(spark, str(tmp_path))
    table.replace([], make_df((1, "01"), (2, "02"), (3, "03")))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(PartitionedTable, "_settle", fail_mid_overwrite)
        table.replace(["01", "02"], table.read(["01"]).union(make_df((4, "01"))))
    with pytest.raises(MismatchedStateError, match="unfinished"):
        table.read()
    table.resume()
    assert rows(table.read()) == [(1, "01"), (3, "03"), (4, "01")]
    table.replace(["01"], make_df((5, "01")))
    table.resume()
    assert rows(table.read()) == [(3, "03"), (5, "01")]
    assert len(table.expired()) == 1


def test_rejects_legacy_table_format(spark, tmp_path):
    (tmp_path / "_index").mkdir()
    with pytest.raises(MismatchedStateError, match="older format"):
        PartitionedTable(spark, str(tmp_path))


def run_table_maintenance(spark, base_dir, *records):
    """Update the merged and SCD2 history tables from (record_id, delivery, key, name) tuples.

    Return each table's (consumer_key, name) rows and each table's partition files.
    """
    fields = ["record_id", "delivery", "key", "name"]
    feed = make_feed(spark, [dict(zip(fields, record)) for record in records])
    latest_table, history_table = (
        PartitionedTable(spark, f"{base_dir}/{name}") for name in "ab"
    )
    merged_df = maintenance.merge_deliveries(
        feed, NAME_ONLY, latest_table, f"{base_dir}/aside"
    )
    history_df = maintenance.update_scd2_history(feed, NAME_ONLY, history_table)
    table_rows = [rows(df, "consumer_key", "name") for df in (merged_df, history_df)]
    return table_rows, [
        list_partition_files(table) for table in (latest_table, history_table)
    ]


def test_corrected_delivery_with_same_row_count_updates_both_tables(spark, tmp_path):
    first_record = (1, "d1", "k", "Ona")
    run_table_maintenance(
        spark, tmp_path, first_record, (5, "d2", "k", "Typo"), (6, "d2", "wrong", "Bo")
    )
    actual, _ = run_table_maintenance(
        spark, tmp_path, first_record, (3, "d2", "k", "Oona"), (6, "d2", "right", "Bo")
    )
    assert actual[0] == [("k", "Oona"), ("right", "Bo")]
    assert actual[1] == [("k", "Ona"), ("k", "Oona"), ("right", "Bo")]
    assert (
        run_table_maintenance(spark, tmp_path, first_record)[0] == [[("k", "Ona")]] * 2
    )


def test_small_delivery_rewrites_one_bucket_and_no_closed_versions(spark, tmp_path):
    initial_records = [(n, f"d{n // 30}", f"k{n % 30}", f"name {n}") for n in range(60)]
    _, files_before = run_table_maintenance(spark, tmp_path, *initial_records)
    _, files_after = run_table_maintenance(
        spark, tmp_path, *initial_records, (60, "d2", "k0", "new")
    )
    ((bucket, _),) = files_before[0] - files_after[0]
    assert [partition for partition, _ in files_before[1] - files_after[1]] == [
        f"open-{bucket}"
    ]
    assert {partition for partition, _ in files_after[1] - files_before[1]} == {
        f"open-{bucket}",
        "closed-d2",
    }
