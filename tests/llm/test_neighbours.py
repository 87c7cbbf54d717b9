import math

import numpy as np
import pytest

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.kd_tree import KdTree, IncrementalNearestSearch, PointIndex
from feedmill.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import rows, settings


def make_vectors(spark, records):
    return with_conflicting_columns(
        create_local_df(spark, records, "vec_id long, embedding array<double>")
    )


def compute_recall(
    results: list, matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that scores match the exact inner products, then return recall@k."""
    scores = matrix @ matrix.T
    assert [row.score for row in results] == pytest.approx(
        [scores[row[0], row[2]] for row in results]
    )
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id])[:k]
    }
    assert len(results) == len(expected)
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_kd_tree_returns_points_by_distance_and_all_cells_in_range():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 4))
    query = rng.normal(size=4)
    squared_distances = ((points - query) ** 2).sum(axis=1)
    search = IncrementalNearestSearch(PointIndex(points, leaf_size=8), query)
    nearest_indices = [search.take(1, math.inf).item() for _ in points]
    assert nearest_indices == np.argsort(squared_distances).tolist()

    tree = KdTree(points[:200], depth=6)
    cells_in_range = set(tree.cells_within(query, 1.0))
    assert (
        set(tree.cells_of(points[squared_distances <= 1.0]))
        <= cells_in_range
        < set(range(64))
    )


def test_clustered_vectors_reach_high_recall_with_few_verified_candidates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    matrix += 0.2 * rng.normal(size=matrix.shape)
    matrix *= rng.uniform(0.98, 1, (4000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    results = find_nearest_neighbours(
        vectors_df, queries_df, 10, shard_size=500
    ).collect()
    assert compute_recall(results, matrix, range(0, 4000, 40), 10) > 0.97
    assert np.mean([row.n_verified for row in results]) < 400


def test_vectors_with_varying_norms_are_ranked_by_inner_product(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1200, 16)) * rng.lognormal(size=(1200, 1))
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = find_nearest_neighbours(
            vectors_df, vectors_df, 5, shard_size=400, sample_size=100
        ).collect()
    assert compute_recall(results, matrix, range(1200), 5) > 0.95


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(900, 8))
    matrix[::3] = matrix[0]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = make_vectors(spark, enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), 4, shard_size=50
    )
    assert rows(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 3), (3, 9), (4, 12)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-3.0, 1.0]), (2, [-3.0, 1.0]), (3, [2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = make_vectors(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=4)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <> 3"), 20
    ).drop("n_verified")
    assert rows(neighbours_df) == [
        (1, 1, 3, 2),
        (1, 2, 2, -3),
        (2, 1, 1, -3),
        (2, 2, 3, -6),
    ]
    assert (
        rows(find_nearest_neighbours(vectors_df.filter("vec_id > 3"), vectors_df, 20))
        == []
    )
    assert (
        rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0), 20))
        == []
    )


def test_job_reaches_high_recall(spark, large_data_dir):
    embedding_rows = sorted(
        read_rows(large_data_dir, "embeddings", "vec_id", "embedding")
    )
    matrix = np.array([vector for _, vector in embedding_rows])
    results = jobs.search_embeddings(spark, large_data_dir).collect()
    assert compute_recall(results, matrix, range(0, len(matrix), 20), 20) > 0.95
