"""Tests for the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from feedmill.errors import FeedError
from feedmill.operators.projection import pack_subject
from feedmill.plans.catalog import JOBS
from feedmill.sources.tables import FeedTables
from feedmill.workspace import materialize, shared_folder
from tests.support import START, physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    truncation_conf_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    with settings(spark, dict.fromkeys(truncation_conf_keys, "100000")):
        yield


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_pack_subject_uses_one_pruned_filtered_scan_without_shuffle(
    spark, data_dir, dictionary
):
    current_df = FeedTables(spark, data_dir).current_rows
    for subject in dictionary.subjects:
        plan = physical_plan(pack_subject(current_df, subject, START))
        (columns,) = get_scanned_columns(plan)
        source_columns = {attribute.source for attribute in subject.attributes}
        assert set(columns) == {
            "delivery",
            "consumer_link",
            "address_link",
            *source_columns,
        }
        assert "EqualTo(delivery," in plan
        assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "job", ["column_profile", "cast_loss_audit", "interest_purchase_affinity"]
)
def test_wide_table_statistics_scan_each_attribute_once_in_column_batches(
    spark, data_dir, job
):
    scans = get_scanned_columns(physical_plan(JOBS[job](spark, data_dir)))
    key_columns = {"delivery", "record_id", "consumer_link"}
    attributes = [
        column for scan in scans for column in scan if column not in key_columns
    ]
    assert max(map(len, scans)) <= 100 < len(attributes) == len(set(attributes))


@pytest.mark.parametrize("job", ["check_birth_dates", "best_known_individual"])
def test_consumers_are_partially_aggregated_before_single_shuffle(spark, data_dir, job):
    post_shuffle, pre_shuffle = physical_plan(JOBS[job](spark, data_dir)).split(
        "Exchange"
    )
    assert "partial_max_by" in pre_shuffle
    assert "Window" not in post_shuffle


@pytest.mark.parametrize(
    "job",
    [
        "fuzzy_duplicate_consumers",
        "lookalike_responders",
        "stratified_mail_sample",
        "delivery_diff",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_collect_list(
    spark, data_root, job
):
    plan = physical_plan(JOBS[job](spark, str(data_root / "sf0.001")))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|collect_list", plan)


def test_intermediate_tables_are_stored_in_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FeedError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
