"""Deduplicate delivered records to one row per consumer or household, dropping null keys.

``value_exprs`` are aliased SQL expressions over the feed's columns. They are evaluated before the
shuffle, so only the columns a job needs are sent over the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.functions.columns import (
    CONSUMER_KEY,
    HOUSEHOLD_KEY,
    FeedColumns,
    split_scan_columns,
)
from feedmill.functions.conversion import SourceValue
from feedmill.functions.sql import struct_of
from feedmill.operators.grouping import get_latest_per_key


def select_keyed_records(feed: DataFrame, value_exprs: Sequence[str] = ()) -> DataFrame:
    """Select ``consumer_key``, ``delivery``, ``record_id`` and ``value_exprs``, dropping null keys."""
    records = feed.selectExpr(CONSUMER_KEY, "delivery", "record_id", *value_exprs)
    return records.filter("consumer_key IS NOT NULL")


def consumers(delivery: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Return the latest record per consumer in one delivery, including its ``record_id``."""
    records = select_keyed_records(delivery, value_exprs).drop("delivery")
    return get_latest_per_key(records, ["consumer_key"], ["record_id"])


def get_consumer_observations(feed: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Return the latest record per consumer and delivery."""
    records = select_keyed_records(feed, value_exprs)
    return get_latest_per_key(
        records, ["consumer_key", "delivery"], ["record_id"]
    ).drop("record_id")


def get_latest_household_records(
    delivery: DataFrame, value_exprs: Sequence[str]
) -> DataFrame:
    """Return the latest record per address in one delivery, keyed by ``hshld_lnk_key``."""
    records = delivery.selectExpr(HOUSEHOLD_KEY, "record_id", *value_exprs)
    keyed_records = records.filter("hshld_lnk_key IS NOT NULL")
    return get_latest_per_key(keyed_records, ["hshld_lnk_key"], ["record_id"]).drop(
        "record_id"
    )


def get_latest_flags(
    delivery: DataFrame,
    flags: Sequence[Attribute],
    value_exprs: Sequence[str] = (),
    key: str = CONSUMER_KEY,
) -> DataFrame:
    """Return the latest record per key, with the indices of its set flags in ``flags``."""
    columns = FeedColumns(delivery)
    chunks = split_scan_columns(flags, other_columns=3 + len(value_exprs))
    chunk_exprs = [
        columns.set_flags(chunk, first_no=offset) for offset, chunk in chunks
    ]
    return _get_latest_in_chunks(delivery, key, value_exprs, chunk_exprs, "flags")


def get_latest_cells(
    delivery: DataFrame,
    attributes: Sequence[Attribute],
    build_expr: Callable[[SourceValue], str],
) -> DataFrame:
    """Return the latest record per consumer, with ``build_expr`` of each attribute in ``cells``."""
    columns = FeedColumns(delivery)
    chunks = split_scan_columns(attributes, other_columns=3)
    chunk_exprs = [columns.map_cells(chunk, build_expr) for _, chunk in chunks]
    return _get_latest_in_chunks(delivery, CONSUMER_KEY, (), chunk_exprs, "cells")


def _get_latest_in_chunks(
    delivery: DataFrame,
    key: str,
    value_exprs: Sequence[str],
    chunk_exprs: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Scan each array chunk separately, then reassemble the latest array per key in one shuffle."""
    records = delivery.selectExpr(
        key, "record_id", *value_exprs, "0 AS part_no", f"{chunk_exprs[0]} AS part"
    )
    key_col, *passthrough_cols = records.columns[:-2]
    for index, chunk_expr in enumerate(chunk_exprs[1:], start=1):
        scan = delivery.selectExpr(
            key, "record_id", f"{index} AS part_no", f"{chunk_expr} AS part"
        )
        records = records.unionByName(scan, allowMissingColumns=True)

    def build_latest_expr(value_expr: str, chunk_index: int) -> str:
        return f"max_by({value_expr}, if(part_no = {chunk_index}, record_id, NULL))"

    array_expr = f"concat({', '.join(build_latest_expr('part', index) for index in range(len(chunk_exprs)))})"
    return (
        records.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            F.expr(f"{build_latest_expr(struct_of(passthrough_cols), 0)} AS latest"),
            F.expr(f"{array_expr} AS {output_col}"),
        )
        .select(key_col, "latest.*", output_col)
    )
