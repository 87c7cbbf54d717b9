from collections import Counter

import pytest

from feedmill.errors import FeedError
from feedmill.llm import jobs
from feedmill.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import read_rows
from tests.support import physical_plan, rows


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (10, 251), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(make_shard_names(shards), size))
    assert set(slot_counts) == set(make_shard_names(shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    shard_names = make_shard_names(20)
    before = build_lookup_table(shard_names)
    after = build_lookup_table(reversed(shard_names[1:]))
    num_reassigned = sum(
        old != new for old, new in zip(before, after) if old != shard_names[0]
    )
    assert num_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (3, 9), (8, 7), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(make_shard_names(shards), size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    shard_names = make_shard_names(5)
    sharded_df = assign_shards(
        spark.range(20_000), shard_names, key="id", table_size=251
    )
    assert "Exchange hashpartitioning" not in physical_plan(sharded_df)
    assignments = rows(sharded_df, "slot", "shard")
    lookup_table = build_lookup_table(shard_names, 251)
    assert all(shard == lookup_table[slot] for slot, shard in assignments)
    assert all(
        3700 < size < 4300
        for size in Counter(shard for _, shard in assignments).values()
    )


def test_writes_edge_case_rows_exactly_once(odd_documents, no_documents, tmp_path):
    written_df = write_shards(odd_documents, str(tmp_path / "odd"), make_shard_names(3))
    assert rows(written_df, "doc_id", "text", "ids") == rows(
        odd_documents, "doc_id", "text", "ids"
    )
    assert written_df.filter("doc_id = 10").select("shard").distinct().count() == 1
    assert write_shards(no_documents, str(tmp_path / "none"), ["only"]).count() == 0


def test_job_partitions_by_shard_and_rejects_writing_to_input_dir(
    spark, data_dir, tmp_path
):
    sharded_df = jobs.shard_documents(
        spark, data_dir, shards=4, output_dir=str(tmp_path)
    )
    assert rows(sharded_df, "doc_id") == sorted(
        read_rows(data_dir, "documents", "doc_id")
    )
    assert len(list(tmp_path.glob("shard=*"))) == 4
    with pytest.raises(FeedError, match="mix them with their input"):
        jobs.shard_documents(spark, str(tmp_path), output_dir=str(tmp_path))


def test_rejects_non_empty_output_dir_without_modifying_it(odd_documents, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FeedError, match="not empty"):
        write_shards(odd_documents, str(tmp_path), make_shard_names(3))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]
