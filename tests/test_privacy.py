from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from feedmill.frames import create_local_df
from feedmill.operators.deidentification import deidentify
from feedmill.operators.maintenance import update_scd2_history
from feedmill.operators.suppression import (
    OptOuts,
    erase_consumers,
    publish_excluding_opt_outs,
)
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import TableZone
from feedmill.sources.stored_table import PartitionedTable
from tests.support import (
    PERSON,
    START,
    disable_broadcast_and_coalescing,
    make_feed,
    make_pointer,
    rows,
)


def make_opt_outs(spark) -> OptOuts:
    requests = [(" GONE\t", START), ("gone", START), ("", START), (None, START)]
    requests += [("later", START + timedelta(seconds=1))]
    schema = "consumer_link string, requested_at timestamp"
    return OptOuts(create_local_df(spark, requests, schema), as_of=START)


def test_publish_suppresses_only_opted_out_consumers(spark, tmp_path):
    feed = make_feed(
        spark, [{"key": key} for key in ["gone", "Gone ", "later", "later", "", None]]
    )
    raw_zone = TableZone(feed, make_pointer("d1"), "/raw")
    product_zone = ProductZone(spark, str(tmp_path))
    with disable_broadcast_and_coalescing(spark):
        suppressed_counts = publish_excluding_opt_outs(
            make_opt_outs(spark), raw_zone, [PERSON], product_zone, START
        )
    assert suppressed_counts == {"person": 2}
    keys = rows(product_zone.read("person", PERSON.schema), PERSON.key)
    assert keys == [(None,), (None,), ("later",), ("later",)]


def test_erasure_removes_consumers_from_all_files_and_versions(spark, tmp_path):
    keys = ["Gone", *(f"k{index}" for index in range(40))]
    records = [
        {"key": key, "delivery": delivery, "name": delivery}
        for delivery in "ab"
        for key in keys
    ]
    history_table = PartitionedTable(spark, str(tmp_path))
    opt_outs = make_opt_outs(spark)
    for landed_records in (records[: len(keys)], records):
        rows_before = rows(
            update_scd2_history(
                make_feed(spark, landed_records), PERSON.attributes, history_table
            )
        )
    assert [
        erase_consumers(opt_outs, history_table),
        erase_consumers(opt_outs, history_table),
    ] == [2, 0]
    assert rows(history_table.read().drop("part")) == [
        row for row in rows_before if row[0] != "Gone"
    ]
    files = tmp_path.rglob("*.parquet")
    assert not [
        file for file in files if "Gone" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_rows_staged_by_interrupted_job(spark, tmp_path, monkeypatch):
    def fail_after_staging(*_):
        raise RuntimeError("stopped by the test")

    table = PartitionedTable(spark, str(tmp_path))
    consumers_df = create_local_df(
        spark, [("Gone", "a"), ("k", "b")], "consumer_key string, part string"
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(PartitionedTable, "_settle", fail_after_staging)
        table.replace(["a", "b"], consumers_df)
    assert erase_consumers(make_opt_outs(spark), table) == 1
    assert rows(table.read()) == [("k", "b")]
    files = tmp_path.rglob("*.parquet")
    assert not [
        file for file in files if "Gone" in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_quasi_identifiers_are_generalized_only_until_k_anonymous(spark, dictionary):
    consumers = [
        *["XK 12345 1981 F"] * 2,
        *["XK 12345 1982 F", "XK 12345 1989 F"],
        *["XK 12345 1899 M", "XK 12399 2025 M"],
        *["XK 555 1970 M", "QA 777 1975 M"],
        "XK 12345 1981 U",
    ]
    fields = ["st_cd", "postl_cd", "brth_yr_indiv_num", "gendr_cd"]
    records = [
        {"key": f"k{n}", **dict(zip(fields, consumer.split()))}
        for n, consumer in enumerate(consumers)
    ]
    feed = make_feed(spark, records, dictionary)
    travel_attributes = dictionary.in_groups("travel")[:1]
    extract_df, report_df = deidentify(
        feed, dictionary, travel_attributes, least_group=2, this_year=2024
    )
    assert rows(extract_df)[::2] == [
        (0, "XK", "12345", 1981, "F", 2, None),
        (1, "XK", "12345", 1980, "F", 2, None),
        (2, "XK", "123", None, "M", 2, None),
        (4, None, None, 1970, "M", 2, None),
    ]
    assert rows(report_df) == [(None, 1), (0, 2), (1, 2), (2, 2), (4, 2)]
