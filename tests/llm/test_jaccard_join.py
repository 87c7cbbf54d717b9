import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.heavy_light import (
    bundle_sets,
    find_candidate_bundle_pairs,
    choose_heavy_light_boundary,
)
from feedmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from feedmill.plans.expected import load_expected_sql
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text, split_words
from tests.support import assert_same_result, rows, run_sql, settings


def brute_force_jaccard_join(
    documents: list[tuple], width: int, threshold: str
) -> Counter:
    shingle_sets = []
    for _, text in documents:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    adjacency = [set() for _ in shingle_sets]
    min_similarity = Fraction(threshold)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        ):
            adjacency[i].add(j)
            adjacency[j].add(i)
    expected = Counter()
    for index, (doc_id, _) in enumerate(documents):
        visited, frontier = {index}, {index}
        while frontier:
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
            visited |= frontier
        ids = [documents[node][0] for node in visited if documents[node][0] is not None]
        expected[
            doc_id,
            len(shingle_sets[index]),
            min(ids, default=None),
            len(adjacency[index]),
        ] += 1
    return expected


def make_near_duplicate_texts() -> list[tuple]:
    """Generate near-duplicates by successive random edits, many near the similarity threshold."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([4, 12, 21, 30, 45, 60, 90, 200, 400]):
        versions = [generate_text(seed, length).split()]
        for _ in range(14):
            words = list(rng.choice(versions))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = rng.choice([[], ["the"], [f"w{rng.random()}"]])
            words[position : position + rng.randrange(2)] = inserted
            versions.append(words)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, "0.9", None), (5, "0.8", 0), (1, "0.6", 1024)],
)
def test_groups_and_edge_counts_match_brute_force_for_any_boundary(
    spark, width, threshold, boundary
):
    documents = make_near_duplicate_texts() + EDGE_CASE_ROWS
    groups_df = find_near_duplicate_groups(
        make_documents(spark, documents),
        width,
        float(threshold),
        boundary,
        4,
        block_bytes=20_000,
    )
    assert Counter(rows(groups_df)) == brute_force_jaccard_join(
        documents, width, threshold
    )


def test_large_duplicate_cluster_matches_brute_force(spark):
    original = generate_text(3, 120).split()
    near_duplicates = [
        [*original[: n % 120], f"edit{n % 250}", *original[n % 120 + 1 :]]
        for n in range(400)
    ]
    shared_prefix_docs = [
        [*original[:60], *generate_text(n, 40).split()] for n in range(1000, 1100)
    ]
    documents = list(
        enumerate(
            map(" ".join, near_duplicates + [original] * 150 + shared_prefix_docs)
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = rows(
            find_near_duplicate_groups(
                make_documents(spark, documents), 3, 0.91, tile_sets=50
            )
        )
    assert Counter(actual) == brute_force_jaccard_join(documents, 3, "0.91")


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d, e, f = (generate_text(seed, 100) for seed in range(6))
    expected = [
        (1, a),
        (2, b),
        (3, c),
        (None, d),
        (1, e),
        (None, f),
        (7, None),
        (7, None),
        (8, " "),
    ]
    duplicates = [(1, a), (2, a), (None, c), (None, d), (4, f"{c} and more"), (5, e)]
    documents_df = make_documents(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(rows(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_posting_list_containing_all_sets_yields_one_candidate_pair(spark):
    sets = [(node, 100, [1, 2, 3, 1000 + node // 2]) for node in range(3000)]
    bundled_df = bundle_sets(
        create_local_df(spark, sets, "node long, size long, tokens array<long>")
    )
    assert (
        find_candidate_bundle_pairs(
            bundled_df, choose_heavy_light_boundary(bundled_df), 0.9
        ).count()
        == 1
    )


def test_boundary_separates_small_sets_with_frequent_tokens_from_large_sets(spark):
    small_sets = [(bundle, 3, [1, 2, 3]) for bundle in range(50)]
    large_sets = [(100 + bundle, 200, list(range(100, 300))) for bundle in range(2)]
    bundled_df = create_local_df(
        spark, small_sets + large_sets, "bundle long, width int, tokens array<long>"
    )
    assert choose_heavy_light_boundary(bundled_df) == 3


def test_empty_input_yields_no_groups(no_documents):
    assert rows(find_near_duplicate_groups(no_documents)) == []


def test_rejects_threshold_reachable_with_one_shared_shingle(no_documents):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(no_documents, threshold=0.5)


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, load_expected_sql(jobs.group_similar_documents))
    assert_same_result(jobs.group_similar_documents(spark, data_dir), expected)
