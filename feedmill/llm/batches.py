"""Helpers for applying NumPy and Arrow functions to a column in slices of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or binary array, each at most ``slice_bytes`` plus one value."""
    end_offsets = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(values)]):
        if stop > start:
            yield values.slice(start, stop - start)
    # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
    pa.default_memory_pool().release_unused()


def add_arrow_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of ``input_col``.

    Existing columns with the same names are replaced, and pass-through columns stay in the JVM.
    Each task gets its own copy of ``func``, so it can safely keep a cache.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch, slice_bytes):
                columns = zip(func(values), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic, or the optimiser duplicates it in every filter on its result.
    result_col = F.arrow_udf(process_batches, result_type).asNondeterministic()(
        input_col
    )
    temp_name = temp_column_name()
    new_cols = {name: F.col(temp_name)[name] for name in result_type.names}
    return (
        df.withColumn(temp_name, result_col)
        .drop(*new_cols)
        .withColumns(new_cols)
        .drop(temp_name)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    Packs each value's index into the low bits and sorts directly, which is several times faster.
    Values too wide to pack are sorted in multiple passes, least significant bits first.
    """
    values, index_bits = values.astype(np.uint64, copy=False), len(values).bit_length()
    order = indices = np.arange(len(values))
    for shift in range(0, int(values.max(initial=0)).bit_length(), 64 - index_bits):
        packed = (values[order] >> np.uint64(shift) if shift else values) << np.uint64(
            index_bits
        )
        packed |= indices.view(np.uint64)
        packed.sort()
        packed &= np.uint64((1 << index_bits) - 1)
        order = order[packed.view(np.int64)] if shift else packed.view(np.int64)
    return order


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of an array of non-negative integers."""
    order = stable_argsort(values)
    sorted_values = values[order]
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_values[is_run_start], inverse


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
