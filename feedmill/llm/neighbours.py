"""Approximate maximum inner product search (MIPS) using a kd-tree over Gaussian projections.

Vectors are scaled into the unit ball and augmented with one dimension to give them unit norm,
which reduces MIPS to nearest neighbour search. Under m Gaussian projections, a squared distance is
multiplied by a chi-square variable with m degrees of freedom. Candidates are therefore verified in
order of projected distance, stopping once it exceeds the k-th best true distance by a factor that
a better candidate is unlikely to reach. See Sun et al., "SRS: solving c-approximate nearest
neighbor queries in high dimensional Euclidean space with a tiny index", 2014.

The top levels of the tree are fitted on a sample and partition all vectors into shards; each task
builds the subtree for its shard. A query searches its home shard (the one it falls in) first, then
only the shards that the stopping condition doesn't prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.frames import collect_bounded
from feedmill.llm.batches import lengths_to_offsets
from feedmill.llm.kd_tree import (
    KdTree,
    IncrementalNearestSearch,
    PointIndex,
    compute_tree_depth,
)
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize

SAMPLE_SIZE = 100_000
SHARD_SIZE = 16_384
QUERIES_PER_TASK = 512
# Roughly how many vectors stay in a core's cache between the gather and the multiplication.
_CACHED_ROWS = 400

_IS_VALID_VECTOR = """exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


class ProjectionSpace(NamedTuple):
    """The projection matrix, maximum vector norm and chi-square quantile for early stopping."""

    directions: np.ndarray
    radius: float
    quantile: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), len(self.directions) - 1))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def project(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        # Zero out rounding error for max-norm vectors, since the square root would amplify it.
        slack = 1 - np.einsum("ij,ij->i", scaled, scaled)
        return (
            np.column_stack([scaled, np.sqrt(slack * (slack > 1e-12))])
            @ self.directions
        )

    def project_query(self, query: np.ndarray) -> np.ndarray:
        return query / math.hypot(*query) @ self.directions[:-1]

    def stopping_distance(self, query_norm: float, score: float) -> float:
        """Return the projected distance beyond which a vector is unlikely to reach ``score``."""
        return self.quantile * max(0.0, 2 - 2 * score / query_norm / self.radius)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_projections: int = 12,
    confidence: float = 0.98,
    shard_size: int = SHARD_SIZE,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find the top ``k`` vectors per query by inner product, each with probability ``confidence``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id``, the exact double-precision ``score``, and ``n_verified``, the
    number of inner products computed for the query. Ties go to the smaller id. The tree's top
    levels are fitted on at most ``sample_size`` projected vectors, but every vector is indexed.

    A query never matches its own id, and gets all candidates if there are fewer than ``k``. A row
    is dropped if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate ids keep the greatest vector.
    """
    if k < 1 or num_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and confidence between 0 and 1"
        )
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    norm = F.expr("aggregate(vector, 0D, (so_far, x) -> hypot(so_far, x))")
    count, radius = vectors.agg(F.count("*"), F.max(norm)).first()
    dim = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 0
    directions = np.random.default_rng(seed).standard_normal((dim + 1, num_projections))
    space = ProjectionSpace(
        directions, radius or 1.0, chi_square_quantile(confidence, num_projections)
    )
    index = _ShardedIndex(vectors, count, space, shard_size, sample_size)

    unbounded = queries.withColumn("floor", F.lit(-math.inf))
    home_hits = materialize(index.search(unbounded, k, at_home=True), "neighbours")
    kth_score = F.coalesce(F.get("scores", k - 1), F.lit(-math.inf)).alias("floor")
    bounded = queries.join(
        home_hits.select(F.col("query_id").alias("vec_id"), kth_score), "vec_id"
    )
    other_hits = materialize(index.search(bounded, k, at_home=False), "neighbours")
    return _merge_top_k(home_hits.union(other_hits), k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection, using the incomplete gamma function's series."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (dof / 2 + n for n in range(int(value) + 100))
        log_terms = (
            power * math.log(half) - half - math.lgamma(power + 1) for power in powers
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr(
            "CAST(vec_id AS long)", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR}")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


class _ShardRouter(NamedTuple):
    """Maps cell c to shards ``[firsts[c], firsts[c + 1])``. Oversized cells span several shards."""

    space: ProjectionSpace
    tree: KdTree
    firsts: np.ndarray

    def shards_of(self, points: np.ndarray, salt: np.ndarray) -> np.ndarray:
        cells = self.tree.cells_of(points)
        return self.firsts[cells] + salt % (self.firsts[cells + 1] - self.firsts[cells])

    def route(
        self, query: np.ndarray, salt: int, min_score: float, at_home: bool
    ) -> list[int]:
        point = self.space.project_query(query)
        home_shard = self.shards_of(point[None], salt).item()
        if at_home:
            return [home_shard]
        max_dist = self.space.stopping_distance(math.hypot(*query), min_score)
        ranges = (
            self.firsts[cell : cell + 2]
            for cell in self.tree.cells_within(point, max_dist)
        )
        return [
            shard
            for start, stop in ranges
            for shard in range(start, stop)
            if shard != home_shard
        ]


class _ShardedIndex:
    def __init__(
        self,
        vectors: DataFrame,
        count: int,
        space: ProjectionSpace,
        shard_size: int,
        sample_size: int,
    ):
        def project(values: pa.Array) -> pa.Array:
            return pa.array(
                list(space.project(space.matrix(values))), pa.list_(pa.float64())
            )

        sample = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))) < sample_size
        )
        projected = sample.select(
            F.arrow_udf(project, "array<double>")("vector")
        ).limit(sample_size)
        points = pc.list_flatten(projected.toArrow()[0]).to_numpy()
        depth = min(
            compute_tree_depth(count, shard_size), compute_tree_depth(sample_size, 2)
        )
        tree = KdTree(points.reshape(-1, space.directions.shape[1]), depth)

        def assign_cells(values: pa.Array) -> pa.Array:
            return pa.array(tree.cells_of(space.project(space.matrix(values))))

        cell_sizes = vectors.groupBy(
            F.arrow_udf(assign_cells, "long")("vector")
        ).count()
        shards_per_cell = np.ones(tree.n_cells, np.int64)
        for cell_id, size in collect_bounded(cell_sizes, "cells", tree.n_cells):
            shards_per_cell[cell_id] = math.ceil(size / shard_size)
        router = _ShardRouter(space, tree, lengths_to_offsets(shards_per_cell))

        def assign_shards(values: pa.Array, salt: pa.Array) -> pa.Array:
            points = space.project(space.matrix(values))
            return pa.array(router.shards_of(points, salt.to_numpy()))

        shard_col = F.arrow_udf(assign_shards, "long")("vector", F.hash("vec_id"))
        self._router = router
        self._vectors = materialize(vectors.withColumn("shard", shard_col), "index")

    def search(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Return a row per query and searched shard with the top ``k`` scores >= its ``floor``."""
        router = self._router

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_TASK):
                    chunk = batch.slice(start, QUERIES_PER_TASK)
                    salts = chunk["spread"].to_pylist()
                    min_scores = chunk["floor"].to_pylist()
                    query_args = zip(
                        router.space.matrix(chunk["vector"]), salts, min_scores
                    )
                    shards = [router.route(*args, at_home) for args in query_args]
                    yield chunk.append_column(
                        "shards", pa.array(shards, pa.list_(pa.int64()))
                    )

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, router.space, k)

        schema = "vec_id long, vector array<double>, floor double, spread int, shards array<long>"
        routed = queries.withColumn("spread", F.hash("vec_id")).mapInArrow(
            route_queries, schema
        )
        probes = materialize(routed, "routes").withColumn("shard", F.explode("shards"))
        # Mitigate skew by splitting a hot shard's queries into blocks for separate tasks.
        loads = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / QUERIES_PER_TASK).alias("blocks")
        )
        loads = materialize(loads, "loads")
        query_blocks = lookup(
            probes.drop("shards"), loads, "shard", spread_by="vec_id"
        ).selectExpr(
            "shard",
            "pmod(xxhash64(vec_id), blocks) AS block",
            "vec_id",
            "vector",
            "floor",
        )
        replicas = lookup(self._vectors, loads, "shard", spread_by="vec_id").selectExpr(
            "shard", "explode(sequence(0, blocks - 1)) AS block", "vec_id", "vector"
        )
        groups = replicas.groupBy("shard", "block").cogroup(
            query_blocks.groupBy("shard", "block")
        )
        return groups.applyInArrow(search_block, _SEARCH_RESULT_SCHEMA)


_SEARCH_RESULT_SCHEMA = (
    "query_id long, ids array<long>, scores array<double>, n_verified long"
)


def _search_shard(
    shard: pa.Table, queries: pa.Table, space: ProjectionSpace, k: int
) -> pa.Table:
    results = [([], [], 0)] * len(queries)
    if len(shard):
        searcher = _ShardSearcher(
            shard["vec_id"].to_numpy(), space.matrix(shard["vector"]), space
        )
        ids = queries["vec_id"].to_pylist()
        min_scores = queries["floor"].to_pylist()
        query_args = zip(ids, space.matrix(queries["vector"]), min_scores)
        results = [searcher.best(*args, k) for args in query_args]
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "ids": pa.array([result[0] for result in results], pa.list_(pa.int64())),
            "scores": pa.array(
                [result[1] for result in results], pa.list_(pa.float64())
            ),
            "n_verified": pa.array([result[2] for result in results], pa.int64()),
        }
    )


class _ShardSearcher:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, space: ProjectionSpace):
        self._ids = ids
        self._vectors = vectors
        self._space = space
        self._index = PointIndex(space.project(vectors))
        self._rounded = (vectors / space.radius).astype(np.float32)

    def best(
        self, query_id: int, query: np.ndarray, min_score: float, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Verify projected neighbours in growing batches until the stopping condition is met."""
        candidates = IncrementalNearestSearch(
            self._index, self._space.project_query(query)
        )
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_verified = 0
        norm = math.hypot(*query)
        while True:
            max_dist = self._space.stopping_distance(norm, min_score)
            rows = candidates.take(4 * k + 12 * n_verified, max_dist)
            if not len(rows):
                return ids, scores, n_verified
            n_verified += len(rows)
            rows = self._may_reach(
                rows, query / norm, min_score / norm / self._space.radius
            )
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            exact_scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            is_eligible = (exact_scores >= min_score) & (self._ids[rows] != query_id)
            ids = np.concatenate([ids, self._ids[rows[is_eligible]]])
            scores = np.concatenate([scores, exact_scores[is_eligible]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                min_score = scores[-1]

    def _may_reach(
        self, rows: np.ndarray, unit_query: np.ndarray, least: float
    ) -> np.ndarray:
        """Prune rows scoring below ``least`` in float32, allowing for worst-case rounding error."""
        query_f32 = unit_query.astype(np.float32)
        max_error = (len(unit_query) + 2) * 2.0**-23
        chunks = (
            rows[start : start + _CACHED_ROWS]
            for start in range(0, len(rows), _CACHED_ROWS)
        )
        scores = np.concatenate(
            [self._rounded.take(chunk, axis=0) @ query_f32 for chunk in chunks]
        )
        return rows[scores >= least - max_error]


def _merge_top_k(shard_hits: DataFrame, k: int) -> DataFrame:
    # Spark prunes to the top k per query within each task, before the shuffle.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    verified_counts = shard_hits.groupBy("query_id").agg(
        F.sum("n_verified").alias("n_verified")
    )
    return (
        shard_hits.selectExpr(
            "query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .join(verified_counts, "query_id")
        .select("query_id", "rank", "vec_id", "score", "n_verified")
    )
