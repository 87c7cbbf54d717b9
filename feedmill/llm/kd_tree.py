"""Kd-trees over projected points. All distances are squared Euclidean."""

from __future__ import annotations

import math

import numpy as np

from feedmill.llm.batches import run_starts

LEAF_SIZE = 128
# Distances within this tolerance are ties, so rounding error cannot separate duplicate points.
TOLERANCE = 1e-9


class KdTree:
    """Partitions space into ``2 ** depth`` cells by median splits on the highest-variance axis.

    Node n has children 2n and 2n + 1. A point on a splitting plane belongs to the lower child.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._depth, self.n_cells = depth, 1 << depth
        self._axes, self._cuts = np.zeros(self.n_cells, np.int64), np.zeros(
            self.n_cells
        )
        points_by_node = {1: points}
        for node in range(1, self.n_cells):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._axes[node] = node_points.var(axis=0).argmax()
                self._cuts[node] = np.median(node_points[:, self._axes[node]])
            is_upper = node_points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_upper],
                node_points[is_upper],
            )

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - self.n_cells

    def cells_within(self, point: np.ndarray, max_distance: float) -> np.ndarray:
        """Return the cells within ``max_distance`` of the point, pruning farther branches."""
        nodes = np.ones(1, np.int64)
        axis_distances = np.zeros((1, len(point)))
        for _ in range(self._depth):
            split_offsets = point[self._axes[nodes]] - self._cuts[nodes]
            far_axis_distances = axis_distances.copy()
            far_axis_distances[np.arange(len(nodes)), self._axes[nodes]] = (
                split_offsets**2
            )
            far_in_range = far_axis_distances.sum(axis=1) <= max_distance + TOLERANCE
            near_children = 2 * nodes + (split_offsets > 0)
            nodes = np.concatenate([near_children, near_children[far_in_range] ^ 1])
            axis_distances = np.concatenate(
                [axis_distances, far_axis_distances[far_in_range]]
            )
        return nodes - self.n_cells


def compute_tree_depth(n_points: int, points_per_cell: int) -> int:
    return math.ceil(math.log2(max(1, n_points / points_per_cell)))


class PointIndex:
    """Points grouped by kd-tree leaf, with a bounding box per leaf. Requires at least one point."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        cells = KdTree(points, compute_tree_depth(len(points), leaf_size)).cells_of(
            points
        )
        order = np.argsort(cells, kind="stable")
        starts = run_starts(cells[order])
        sorted_points = points[order]
        self.rows = np.split(order, starts[1:])
        # Append each point's squared norm so that a distance takes a single dot product.
        self.points = np.split(
            np.column_stack([sorted_points, _squared_norms(sorted_points)]), starts[1:]
        )
        self.low = np.minimum.reduceat(sorted_points, starts)
        self.high = np.maximum.reduceat(sorted_points, starts)


class IncrementalNearestSearch:
    """Returns batches of indexed points, nearest to a query point first, scanning leaves lazily."""

    def __init__(self, index: PointIndex, point: np.ndarray):
        self._index, self._point = index, point
        lower_bounds = _squared_norms(point - point.clip(index.low, index.high))
        self._leaves = np.argsort(lower_bounds)
        self._bounds = lower_bounds[self._leaves]
        self._opened = 0
        self._rows = np.zeros(0, np.int64)
        self._distances = np.zeros(0)

    def take(self, count: int, max_distance: float) -> np.ndarray:
        """Return row indices of the next ``count`` points, plus ties, within ``max_distance``."""
        while True:
            cutoff = max_distance
            if np.count_nonzero(self._distances <= max_distance) >= count:
                cutoff = np.partition(self._distances, count - 1)[count - 1]
            n_leaves_in_range = np.searchsorted(
                self._bounds, cutoff + TOLERANCE, side="right"
            )
            if n_leaves_in_range <= self._opened:
                break
            self._open(min(n_leaves_in_range, 8 * self._opened + 2))
        is_selected = self._distances <= cutoff + TOLERANCE
        rows = self._rows.take(np.flatnonzero(is_selected))
        remaining = np.flatnonzero(~is_selected)
        self._rows, self._distances = self._rows.take(remaining), self._distances.take(
            remaining
        )
        return rows

    def _open(self, stop: int) -> None:
        leaves, self._opened = self._leaves[self._opened : stop].tolist(), stop
        points = np.concatenate([self._index.points[leaf] for leaf in leaves])
        self._rows = np.concatenate(
            [self._rows, *(self._index.rows[leaf] for leaf in leaves)]
        )
        distances = points @ np.append(-2 * self._point, 1) + self._point @ self._point
        self._distances = np.concatenate([self._distances, distances])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
