from datetime import datetime, timezone

import pytest

from feedmill.cli import main
from feedmill.plans.catalog import JOBS
from feedmill.sources.raw_zone import Delivery, FolderZone
from tests.support import make_feed, make_pointer, rows, read_output_text

DICTIONARY_CSV = """\
output_name,subject,col_pos,source_column,target_type,corrected_type,attribute_group
zip,person,8,SRC_ZIP,tinyint,string,address
flag,area,8,SRC_FLAG,tinyint,tinyint,flags
"""


@pytest.fixture
def publish(spark, tmp_path):
    feed_df = make_feed(
        spark, [{"key": "k", "address": "a", "zip": "01234"}, {"delivery": "d2"}]
    )
    FolderZone.lay_out(feed_df, make_pointer("d2", "d1"), str(tmp_path / "raw"))
    (tmp_path / "dictionary.csv").write_text(DICTIONARY_CSV)
    common_args = f"--raw {tmp_path}/raw --product {tmp_path}/out --dictionary {tmp_path}/dictionary.csv"
    return lambda options: main(
        f"publish {common_args} --load-time 2024-02-03 {options}".split()
    )


def test_publishes_single_table_by_name(publish, tmp_path):
    assert publish("--table person") == 0
    expected = "k|2024-02-03T00:00:00.000Z|VENDOR|VENDOR|a|a|Y|\n"
    assert read_output_text(tmp_path / "out/table=person") == expected
    assert not (tmp_path / "out/table=area").exists()


def test_publish_applies_options_to_output(publish, tmp_path):
    assert (
        publish("--all --direct --corrected-types --channel MAIL --run-id first") == 0
    )
    expected = "k|2024-02-03T00:00:00.000Z|MAIL|MAIL|a|a|Y|01234\n"
    assert read_output_text(tmp_path / "out/person") == expected
    assert read_output_text(tmp_path / "out/area")


def test_unknown_table_returns_error_code_and_writes_nothing(publish, tmp_path):
    assert publish("--table PERSON") == 1
    assert not (tmp_path / "out").exists()


def test_runs_job_by_name(spark, data_dir, tmp_path):
    assert (
        main(["run", "check_keys", "--data", data_dir, "--result", f"{tmp_path}/keys"])
        == 0
    )
    assert "repeated_keys" in spark.read.parquet(f"{tmp_path}/keys").columns


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_uses_start_time_as_load_timestamp_and_accepts_parameters(
    spark, data_root, tmp_path
):
    def run_job(job_name: str, *options: str) -> int:
        path_args = [
            "--data",
            str(data_root / "sf0.001"),
            "--result",
            str(tmp_path / job_name),
        ]
        return main(["run", job_name, *path_args, *options])

    start_time = datetime.now(timezone.utc).replace(microsecond=0)
    assert run_job("publish_individual") == 0
    ((load_time,),) = set(
        rows(spark.read.parquet(f"{tmp_path}/publish_individual"), "cret_ts")
    )
    assert start_time <= load_time <= datetime.now(timezone.utc)

    assert run_job("stratified_mail_sample", "--set", "size=1") == 1
    assert run_job("stratified_mail_sample", "--set", "share=1/1") == 0
    sample_df = spark.read.parquet(f"{tmp_path}/stratified_mail_sample")
    assert set(rows(sample_df, "is_sampled")) == {(True,)}


@pytest.fixture
def on_supplier_folders(spark, tmp_path):
    """Return a CLI runner for deliveries with supplier-named ID columns and no landing metadata."""
    zip_codes_by_delivery = {
        "d1": ["1", "1", "1", "x"],
        "d2": ["2", "x", "x", "x"],
        "d3": ["3"] * 4,
    }
    deliveries = [
        Delivery(
            name,
            make_feed(
                spark, [{"key": "k", "zip": zip_code} for zip_code in zip_codes]
            ).selectExpr(
                "consumer_link AS WHO", "address_link AS PLACE", "src_zip AS SRC_ZIP"
            ),
        )
        for name, zip_codes in zip_codes_by_delivery.items()
    ]
    pointer = make_pointer("d1", "lost", "d2", "d3", "d2")
    FolderZone.create(spark, deliveries, pointer, str(tmp_path / "raw"))
    (tmp_path / "dictionary.csv").write_text(DICTIONARY_CSV)
    common_args = f"--raw {tmp_path}/raw --product {tmp_path}/out --dictionary {tmp_path}/dictionary.csv"
    common_args += " --table person --consumer-id WHO --address-id PLACE --loader-folders feed/X_{TABLE}"
    return lambda command: main(f"{command} {common_args}".split())


def read_published_codes(output_dir) -> list[str]:
    return [
        record.split("|")[-1] for record in read_output_text(output_dir).splitlines()
    ]


def test_quarantines_invalid_supplier_records_and_audits_output(
    spark, on_supplier_folders, tmp_path
):
    assert on_supplier_folders("publish --quarantine") == 0
    assert read_published_codes(tmp_path / "out/feed/X_PERSON") == ["2"]
    assert read_published_codes(tmp_path / "out/feed/X_PERSON_QUARANTINE") == ["d2"] * 3
    assert on_supplier_folders(f"audit --result {tmp_path}/audit") == 0
    report_df = spark.read.parquet(f"{tmp_path}/audit").drop("cret_ts")
    assert rows(report_df) == [("person", 1, 4, 1, 3, 0, 1, "incomplete")]
    assert rows(spark.read.parquet(f"{tmp_path}/out/_audit/person").drop("record")) == [
        ("k", 0, 3)
    ]


def test_onboard_enforces_loss_threshold_and_reruns_single_delivery(
    spark, on_supplier_folders, tmp_path
):
    assert (
        on_supplier_folders(f"onboard --allowed-loss 0.25 --result {tmp_path}/report")
        == 0
    )
    assert on_supplier_folders("onboard --allowed-loss 0.25 --delivery d1") == 0
    assert rows(spark.read.parquet(f"{tmp_path}/report").drop("subject")) == [
        ("d1", 4, 4, 1, "passed", 1, 3, True),
        ("d2", 4, 4, 3, "too_lossy", 3, 0, False),
        ("d3", 4, 4, 0, "passed", 0, 4, False),
    ]
    assert read_published_codes(tmp_path / "out/feed/X_PERSON") == ["1"] * 3
    assert (
        read_published_codes(tmp_path / "out/_deliveries/d1/table=person") == ["1"] * 3
    )
