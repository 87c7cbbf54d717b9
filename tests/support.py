"""Test data builders and result comparison helpers. All people and addresses are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, Dictionary
from feedmill.frames import create_local_df
from feedmill.functions.text import TRIM_CHARS
from feedmill.plans.expected import with_shared_tables
from feedmill.sources.pointer import Pointer, PointerLine

START = datetime(2024, 1, 1, tzinfo=timezone.utc)

SMALL_DICTIONARY = Dictionary(
    [
        Attribute(
            "name", "src_name", "string", subject="person", position=8, group="names"
        ),
        Attribute("zip", "src_zip", "tinyint", "string", "person", 9, "address"),
        Attribute(
            "share_pct",
            "src_share",
            "decimal(3,2)",
            "decimal(5,2)",
            "area",
            8,
            "shares",
        ),
        Attribute(
            "a flag", "src_flag", "tinyint", subject="area", position=9, group="flags"
        ),
        Attribute(
            "same_flag",
            "src_flag",
            "tinyint",
            subject="area",
            position=10,
            group="flags",
        ),
    ]
)
PERSON = SMALL_DICTIONARY.subject("person")
AREA = SMALL_DICTIONARY.subject("area")


def make_feed(
    spark: SparkSession,
    records: Iterable[dict],
    dictionary: Dictionary = SMALL_DICTIONARY,
) -> DataFrame:
    """Build a landed feed from dicts keyed by ``key``, ``address`` and attribute output names."""
    source_columns = sorted({attribute.source for attribute in dictionary.attributes})
    aliases = {"key": "consumer_link", "address": "address_link"}
    aliases |= {
        attribute.column: attribute.source for attribute in dictionary.attributes
    }
    string_columns = ["consumer_link", "address_link", *source_columns]
    feed_rows = []
    for record_id, record in enumerate(records, start=1):
        row = {
            "record_id": record_id,
            "delivery": "d1",
            "landed_at": START,
            **dict.fromkeys(string_columns),
        }
        row |= {aliases.get(name, name): value for name, value in record.items()}
        feed_rows.append(list(row.values()))
    metadata_fields = ["record_id bigint", "delivery string", "landed_at timestamp"]
    return create_local_df(
        spark,
        feed_rows,
        ", ".join([*metadata_fields, *(f"{name} string" for name in string_columns)]),
    )


def make_pointer(*lines: str) -> Pointer:
    """Build a pointer whose line n is timestamped n days after START."""
    return Pointer(
        PointerLine(line_number, text, START + timedelta(days=line_number))
        for line_number, text in enumerate(lines, start=1)
    )


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sorted_rows((frame.select(*columns) if columns else frame).toArrow())


def read_output_text(output_dir: str | Path) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def disable_broadcast_and_coalescing(spark: SparkSession):
    """Temporarily disable auto-broadcast joins and AQE coalescing to simulate large tables."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def largest_task_share(frame: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[-1] for row in frame.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


class CurrentConsumers:
    """Consumers in the current delivery, sorted by key and converted without Spark."""

    def __init__(self, records: pa.Table):
        self._records = records
        self.keys = np.array(records["consumer_key"].to_pylist())
        self.record_ids = records["record_id"].to_numpy()

    def text(self, attribute: Attribute) -> np.ndarray:
        raw_values = self._records[attribute.source].to_pylist()
        return np.array([(value or "").strip(TRIM_CHARS) for value in raw_values])

    def flags(self, attributes: Iterable[Attribute]) -> np.ndarray:
        return self._matrix(
            attributes, lambda text: bool(re.fullmatch(r"\+?0*1", text))
        )

    def shares(self, attributes: Iterable[Attribute]) -> np.ndarray:
        """Return a matrix of shares, imputing the column mean where missing or outside [0, 1]."""

        def parse_share(text: str) -> float:
            if not re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
            ):
                return math.nan
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return float(value) if 0 <= value <= 1 else math.nan

        matrix = self._matrix(attributes, parse_share)
        return np.where(np.isnan(matrix), np.nanmean(matrix, axis=0), matrix)

    def _matrix(self, attributes, convert) -> np.ndarray:
        convert = cache(convert)
        return np.array(
            [list(map(convert, self.text(attribute))) for attribute in attributes],
            float,
        ).T


@cache
def current_consumers(data_dir: str) -> CurrentConsumers:
    query = """SELECT DISTINCT consumer_key, consumer_feed.*
        FROM consumers JOIN consumer_feed USING (record_id)"""
    return CurrentConsumers(
        run_sql(data_dir, with_shared_tables(query)).sort_by("consumer_key")
    )


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert list(map(_type_name, actual_table.schema)) == list(
        map(_type_name, expected.schema)
    )
    assert actual_table.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual_table), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def _type_name(field: pa.Field) -> str:
    return "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )
