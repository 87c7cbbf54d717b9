"""Helpers for converting between DataFrames and small Python collections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime, timezone
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.errors import TooManyRowsError

MAX_CONTROL_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect to the driver, raising instead of truncating if there are more than ``bound`` rows.

    Intended for tables whose size does not grow with the feed.
    """
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise TooManyRowsError(f"expected at most {bound} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, map(_to_arrow_value, row), strict=True)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_arrow_value(value: object) -> object:
    """Convert datetimes to UTC. Spark collects naive local times, which Arrow would read as UTC."""
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
