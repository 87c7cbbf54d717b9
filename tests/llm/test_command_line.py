from feedmill.llm.__main__ import JOBS, main
from tests.llm.support import read_rows


def test_runs_job_by_name_with_parameters(spark, data_dir, tmp_path):
    shards_dir = tmp_path / "shards"
    result_path = str(tmp_path / "result")
    path_args = [
        "--data",
        data_dir,
        "--output",
        str(shards_dir),
        "--result",
        result_path,
    ]
    assert main(["run", "shard_documents", *path_args, "--set", "shards=3"]) == 0
    assert len(list(shards_dir.glob("shard=*"))) == 3
    assert spark.read.parquet(result_path).count() == len(
        read_rows(data_dir, "documents", "doc_id")
    )


def test_rejects_unknown_parameter(data_dir):
    assert (
        main(["run", "grade_quality", "--data", data_dir, "--set", "colour=red"]) == 1
    )


def test_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == [job.__name__ for job in JOBS]
