"""The steps that run in Python workers, where a matrix product beats exploding pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks carry this module with them, so executors needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_COUNTS = ("with_both", "with_left", "with_right", "total")


def compute_flag_cooccurrence(rows: DataFrame, left: range, right: range) -> DataFrame:
    """For each flag number in ``left`` and each in ``right``, the rows whose ``flags`` hold them.

    Returns ``left_no``, ``right_no``, ``with_both``, ``with_left``, ``with_right`` and ``total``.
    Every task reduces its rows to one such grid, whatever their number.
    """
    left_no, right_no = (
        grid.ravel() for grid in np.meshgrid(left, right, indexing="ij")
    )
    width = max(left.stop, right.stop)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros((len(left), len(right)), np.int64)
        singles, total = np.zeros(width, np.int64), 0
        for batch in batches:
            held = _indicator_matrix(batch["flags"], width)
            pairs += (held[:, left].T @ held[:, right]).astype(np.int64)
            singles += held.sum(axis=0).astype(np.int64)
            total += batch.num_rows
        counts = (
            pairs.ravel(),
            singles[left_no],
            singles[right_no],
            np.full(pairs.size, total),
        )
        yield pa.record_batch(
            [left_no, right_no, *counts], ["left_no", "right_no", *_PAIR_COUNTS]
        )

    schema = ", ".join(
        f"{name} bigint" for name in ("left_no", "right_no", *_PAIR_COUNTS)
    )
    return (
        rows.select("flags")
        .mapInArrow(count, schema)
        .groupBy("left_no", "right_no")
        .agg(*(F.sum(name).alias(name) for name in _PAIR_COUNTS))
    )


def compute_scatter_matrix(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The sum of ``weight`` times the outer product of each row's ``shares`` less the centre.

    Every task reduces its rows to one such matrix, and only their sum is collected.
    """
    width = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            offsets = _centre_vectors(batch["shares"], centre)
            total += (offsets.T * batch["weight"].to_numpy()) @ offsets
        yield pa.record_batch(
            [np.arange(total.size), total.ravel()], ["place", "value"]
        )

    partial = rows.select("shares", "weight").mapInArrow(
        add_up, "place bigint, value double"
    )
    entries = partial.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return entries.sort_by("place")["value"].to_numpy().reshape(width, width)


def project(rows: DataFrame, centre: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Replace ``shares`` by a column per axis, with the row's coordinate along it."""
    names = [f"axis_{number}" for number in range(len(axes))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = axes @ _centre_vectors(batch["shares"], centre).T
            kept = batch.drop_columns("shares")
            yield pa.record_batch(
                [*kept.columns, *coordinates], [*kept.column_names, *names]
            )

    kept_columns = rows.drop("shares").schema.toNullable().toDDL()
    return rows.mapInArrow(
        measure, ", ".join([kept_columns, *(f"{n} double" for n in names)])
    )


def recommend_unset_flags(
    rows: DataFrame, weights: np.ndarray, base: np.ndarray, picks: int
) -> DataFrame:
    """Add ``picks``: the highest scoring flag numbers that aren't in ``flags``, best first.

    Flag ``j`` scores ``base[j]`` plus ``weights[i, j]`` for each flag ``i`` that is set.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _indicator_matrix(batch["flags"], len(base))
            scores = np.where(held > 0, -np.inf, held @ weights + base)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :picks]
            is_candidate = np.take_along_axis(held, best, axis=1) == 0
            offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()])
            chosen = pa.ListArray.from_arrays(
                offsets, best[is_candidate].astype(np.int32)
            )
            yield batch.append_column("picks", chosen)

    return rows.mapInArrow(
        pick, f"{rows.schema.toNullable().toDDL()}, picks array<int>"
    )


def _centre_vectors(vectors: pa.ListArray, centre: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(centre)) - centre


def _indicator_matrix(flags: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(flags), width))
    row_numbers = np.repeat(np.arange(len(flags)), flags.value_lengths().to_numpy())
    matrix[row_numbers, flags.flatten().to_numpy()] = 1
    return matrix
