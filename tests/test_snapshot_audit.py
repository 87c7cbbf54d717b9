from feedmill.operators import snapshot_audit
from feedmill.operators.prefilter import BloomFilter
from feedmill.operators.publishing import publish
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import Delivery, TableZone
from feedmill.workspace import save_table
from tests.support import (
    PERSON,
    START,
    disable_broadcast_and_coalescing,
    make_feed,
    make_pointer,
    rows,
    settings,
)

# Synthetic test data.
MATCHING_RECORDS = [{"key": f"k{i}", "name": "Ann"} for i in range(1000)]
STORED_RECORDS = [
    *MATCHING_RECORDS,
    *[{"key": "repeated"}] * 2,
    {"key": "recased", "name": "bo"},
]
EXPECTED_RECORDS = [
    *MATCHING_RECORDS,
    *[{"key": "repeated"}] * 3,
    {"key": "recased", "name": "Bo"},
    {"name": "Cy"},
]


def assert_audit_is_exact(spark, tmp_path):
    product_zone = ProductZone(spark, f"{tmp_path}/product")
    publish(
        Delivery("d0", make_feed(spark, STORED_RECORDS)), PERSON, product_zone, START
    )
    raw_zone = TableZone(
        make_feed(spark, EXPECTED_RECORDS), make_pointer("d1"), f"{tmp_path}/raw"
    )
    report_df = snapshot_audit.audit_snapshots(raw_zone, [PERSON], product_zone)
    assert rows(report_df) == [("person", START, 1003, 1005, 1002, 3, 1, 2, "stale")]
    mismatches_df = spark.read.parquet(product_zone.side_folder("audit", "person"))
    assert set(rows(mismatches_df, "consumer_key", "stored", "due")) == {
        (None, 0, 1),
        ("recased", 0, 1),
        ("recased", 1, 0),
        ("repeated", 2, 3),
    }


def test_large_audit_filters_matching_records_before_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffle_row_counts = []

    def save_table_spy(df, path):
        df.collect()
        stack = [df._jdf.queryExecution().executedPlan()]
        while stack:
            node = stack.pop()
            stack += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange" and "record#" in node.output().toString():
                shuffle_row_counts.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
        return save_table(df, path)

    monkeypatch.setattr(snapshot_audit, "save_table", save_table_spy)
    with disable_broadcast_and_coalescing(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        assert_audit_is_exact(spark, tmp_path)
    assert 4 <= sum(shuffle_row_counts) < 50


def test_bloom_filter_false_positives_are_not_reported(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BloomFilter, "keep_likely", lambda _, df: df)
    assert_audit_is_exact(spark, tmp_path)
