"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

import shutil

import pyarrow.parquet as pq
import pytest

from feedmill.plans.catalog import JOBS
from feedmill.plans.expected import load_expected_sql
from tests.support import assert_same_result, run_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if load_expected_sql(job)]
)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, load_expected_sql(JOBS[name]))
    assert expected.num_rows > 0
    assert_same_result(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["publish_by_name", "reconcile_pointer", "stream_address_changes"]
)
def test_partitioning_feed_by_delivery_does_not_change_result(
    spark, data_root, tmp_path, name
):
    source_dir = data_root / "sf0.001"
    for table_name in ("feed_pointer", "feed_dictionary", "publish_requests"):
        shutil.copyfile(
            source_dir / f"{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    feed = pq.read_table(source_dir / "consumer_feed.parquet")
    pq.write_to_dataset(
        feed, tmp_path / "consumer_feed.parquet", partition_cols=["delivery"]
    )
    expected = run_sql(str(source_dir), load_expected_sql(JOBS[name]))
    assert_same_result(JOBS[name](spark, str(tmp_path)), expected)
