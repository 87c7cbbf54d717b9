from concurrent.futures import ThreadPoolExecutor

import pytest

from feedmill.cli import run_jobs
from feedmill.frames import run_concurrently
from feedmill.workspace import new_temp_path, materialize, save_table, scratch_scope


@pytest.fixture
def stored(monkeypatch, tmp_path):
    """Isolate the shared folder per test and return a function listing its table name prefixes."""
    monkeypatch.setattr("feedmill.workspace.shared_folder", lambda spark: str(tmp_path))
    return lambda: sorted(
        path.name.split("-")[0] for path in tmp_path.glob("feedmill/*")
    )


@pytest.fixture
def few(spark):
    return spark.range(0, 3, numPartitions=1)


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark, few, stored):
    materialize(few, "earlier")
    with scratch_scope():
        outer_df = materialize(few, "outer")
        with scratch_scope(), ThreadPoolExecutor() as pool:
            (inner_df,) = run_concurrently(
                spark, lambda x: materialize(outer_df, x), ["inner"]
            )
            output_df = save_table(inner_df, new_temp_path(spark, "output"))
            pool.submit(materialize, few, "unrelated").result()
        assert stored() == ["earlier", "outer", "output", "unrelated"]
    materialize(few, "later")
    assert stored() == ["earlier", "later", "output", "unrelated"]
    assert output_df.count() == 3


def test_failed_job_leaves_no_intermediate_tables(few, stored):
    with pytest.raises(Exception, match="broken on purpose"), scratch_scope():
        first_df = materialize(few, "first")
        materialize(
            first_df.selectExpr("int(raise_error('broken on purpose')) AS id"), "second"
        )
    assert stored() == []


def test_cli_removes_intermediate_tables_after_writing_result(
    spark, few, stored, tmp_path
):
    jobs = {"copy": lambda spark, data: materialize(few, "copy")}
    result_dir = f"{tmp_path}/result"
    assert (
        run_jobs(
            "test", jobs, ["run", "copy", "--data", "unused", "--result", result_dir]
        )
        == 0
    )
    assert spark.read.parquet(result_dir).count() == 3
    assert stored() == []
