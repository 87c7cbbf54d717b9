"""The streaming jobs over shuffled, resent files, restarted between files and stopped midway."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedmill.errors import MismatchedStateError
from feedmill.frames import create_local_df
from feedmill.plans.expected import load_expected_sql
from feedmill.sources.pointer import POINTER_SCHEMA
from feedmill.sources.raw_zone import TableZone
from feedmill.sources.stored_table import StoredTable
from feedmill.streaming import jobs
from feedmill.streaming.follower import PointerFollower
from feedmill.streaming.landing import AddressChanges
from tests.support import (
    PERSON,
    START,
    assert_same_result,
    make_feed,
    make_pointer,
    rows,
    run_sql,
)

STREAMED_TABLES = {
    jobs.stream_publish_individual: "consumer_feed",
    jobs.stream_upsert_interests: "consumer_feed",
    jobs.stream_landing_monitor: "consumer_feed",
    jobs.stream_address_changes: "consumer_feed",
    jobs.stream_follow_pointer: "feed_pointer",
}


def write_input_files(source, table):
    """The table as three files. Rows come in any order, and some of the feed's twice."""
    content = pq.read_table(source / f"{table}.parquet")
    parts = np.array_split(np.random.default_rng(4).permutation(content.num_rows), 3)
    if table == "consumer_feed":
        parts[2] = np.concatenate([parts[2], parts[0][:40]])
    return [content.take(part) for part in parts]


def fail_on_next_commit(patch, after):
    commit = StoredTable.commit

    def stop(*arguments, **options):
        if after:
            commit(*arguments, **options)
        raise RuntimeError("stopped by the test")

    patch.setattr(StoredTable, "commit", stop)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_stops_and_restarts_lose_and_double_nothing(
    spark, data_root, tmp_path, monkeypatch, job
):
    source = data_root / "sf0.001"
    data = tmp_path / "data"
    table = STREAMED_TABLES[job]
    landing = data / f"{table}.parquet"
    landing.mkdir(parents=True)
    for name in {"consumer_feed", "typed_feed", "feed_pointer", "feed_dictionary"} - {
        table
    }:
        shutil.copyfile(source / f"{name}.parquet", data / f"{name}.parquet")

    def run():
        return job(spark, str(data), str(tmp_path / "output"))

    for number, file in enumerate(write_input_files(source, table)):
        pq.write_table(file, landing / f"{number}.parquet")
        if number > 0:
            with monkeypatch.context() as patch:
                fail_on_next_commit(patch, after=number == 1)
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    run()
        run()
    assert_same_result(run(), run_sql(str(data), load_expected_sql(job)))

    reset = tmp_path / "reset"
    shutil.copytree(
        tmp_path / "output", reset, ignore=shutil.ignore_patterns("_progress")
    )
    files = sorted(reset.rglob("*"))
    with pytest.raises(MismatchedStateError, match="restore its _progress"):
        job(spark, str(data), str(reset))
    assert sorted(reset.rglob("*")) == files


def test_a_late_pointer_line_takes_its_place(spark, tmp_path):
    feed = make_feed(spark, [{"key": "old"}, {"key": "new", "delivery": "d2"}])

    def follow(*lines):
        landed = create_local_df(
            spark, [(*line, START) for line in lines], POINTER_SCHEMA
        )
        landed.write.mode("append").parquet(f"{tmp_path}/lines")
        stream = spark.readStream.schema(POINTER_SCHEMA).parquet(f"{tmp_path}/lines")
        raw = TableZone(feed, make_pointer(), "/raw")
        job = PointerFollower(stream, raw, PERSON, f"{tmp_path}/output")
        log = rows(job.catch_up(), "line_no", "outcome", "snapshot_delivery")
        return log, rows(job.product.read(PERSON.name, PERSON.schema), PERSON.key)

    follow((1, "d1"), (3, " "))
    log, snapshot = follow((2, "d2"), (1, "d1"))
    assert log == [(1, "published", "d1"), (2, "published", "d2"), (3, "blank", "d2")]
    assert snapshot == [("new",)]


def test_late_rows_insert_and_withdraw_address_changes(spark, tmp_path):
    def land(*records):
        fields = ["record_id", "delivery", "address"]
        feed = make_feed(
            spark, [{"key": "k", **dict(zip(fields, record))} for record in records]
        )
        feed.write.mode("append").parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(feed.schema).parquet(f"{tmp_path}/landing")
        return rows(
            AddressChanges(stream, f"{tmp_path}/output").catch_up().drop("consumer_key")
        )

    assert land((1, "d1", "a"), (5, "d3", "b")) == [("d3", "d1", "a", "b", 1)]
    assert land((3, "d2", "c")) == [
        ("d2", "d1", "a", "c", 1),
        ("d3", "d2", "c", "b", 2),
    ]
    assert land((4, "d2", None), (2, "d1", "b"), (0, "d3", "stale")) == []
