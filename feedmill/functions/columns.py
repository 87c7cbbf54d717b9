"""Resolve dictionary attributes against a delivery's schema."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

from pyspark.sql import DataFrame

from feedmill.dictionary import Attribute
from feedmill.errors import MissingColumnsError
from feedmill.functions.conversion import SourceValue
from feedmill.functions.sql import array_of, literal, quoted
from feedmill.functions.text import clean_text

CONSUMER_LINK = "consumer_link"
ADDRESS_LINK = "address_link"
# Metadata columns added to every record on ingestion into the raw zone.
LANDING_COLUMNS = {
    "record_id": "bigint",
    "delivery": "string",
    "landed_at": "timestamp",
}

CONSUMER_KEY = f"{clean_text(CONSUMER_LINK)} AS consumer_key"
ADDRESS_KEY = f"{clean_text(ADDRESS_LINK)} AS addr_lnk_key"
HOUSEHOLD_KEY = f"{clean_text(ADDRESS_LINK)} AS hshld_lnk_key"

# Spark's default for spark.sql.codegen.maxFields. A wider scan costs over twice as much per cell.
MAX_SCAN_WIDTH = 100

Item = TypeVar("Item")


class FeedColumns:
    """A delivery's source columns, resolved by name regardless of case and order."""

    def __init__(self, feed_df: DataFrame, allow_missing: bool = False):
        self.types = {name.lower(): source_type for name, source_type in feed_df.dtypes}
        self._allow_missing = allow_missing

    def missing(self, source_columns: Iterable[str]) -> list[str]:
        return sorted(
            {column for column in source_columns if column.lower() not in self.types}
        )

    def cell(self, attribute: Attribute) -> SourceValue:
        source_type = self.types.get(attribute.source.lower())
        if source_type:
            return SourceValue(
                quoted(attribute.source),
                source_type,
                attribute.type,
                literal(attribute.name),
            )
        if self._allow_missing:
            return SourceValue("cast(NULL AS string)", "string", attribute.type)
        raise MissingColumnsError(
            f"the delivery lacks the source column {attribute.source}"
        )

    def converted(self, attributes: Iterable[Attribute]) -> list[str]:
        """Return an aliased cast per attribute. Prefer packed arrays for hundreds of attributes."""
        return [
            f"{self.cell(entry).value} AS {quoted(entry.column)}"
            for entry in attributes
        ]

    def map_cells(
        self, attributes: Sequence[Attribute], build_expr: Callable[[SourceValue], str]
    ) -> str:
        """Return SQL for an array with ``build_expr`` applied to each attribute's source value.

        Consecutive attributes with the same source and target types share a lambda, which keeps
        the query plan small as the number of attributes grows.
        """
        arrays, offset = [], 0
        for type_pair, group in groupby(attributes, self._types_of):
            group_attributes = list(group)
            raw_array = array_of(
                self.cell(attribute).raw for attribute in group_attributes
            )
            label = attribute_name_at("cell_no", group_attributes)
            index_expr = f"{offset} + cell_no"
            element_expr = build_expr(
                SourceValue("cell", *type_pair, label, index_expr)
            )
            # Each lambda parameter adds per-element overhead, even when unused.
            lambda_params = "(cell, cell_no)" if "cell_no" in element_expr else "cell"
            arrays.append(f"transform({raw_array}, {lambda_params} -> {element_expr})")
            offset += len(group_attributes)
        return (
            f"concat({', '.join(arrays)})"
            if len(arrays) > 1
            else "".join(arrays) or "array()"
        )

    def set_flags(
        self, flags: Sequence[Attribute], value: int = 1, first_no: int = 0
    ) -> str:
        """Return SQL that sparsely encodes flag columns as an ascending array of set indices."""

        def index_if_set(cell: SourceValue) -> str:
            return f"if({cell.value} = {value}, {first_no} + {cell.place}, -1)"

        return f"array_remove({self.map_cells(flags, index_if_set)}, -1)"

    def _types_of(self, attribute: Attribute) -> tuple[str, str]:
        return self.cell(attribute).source_type, attribute.type


def split_scan_columns(
    columns: Sequence[Item], other_columns: int
) -> list[tuple[int, Sequence[Item]]]:
    """Split columns into evenly sized batches, returned as ``(start_index, batch)`` pairs.

    Each batch fits within ``MAX_SCAN_WIDTH`` alongside ``other_columns`` additional columns.
    """
    batch_count = max(1, math.ceil(len(columns) / (MAX_SCAN_WIDTH - other_columns)))
    bounds = (len(columns) * index // batch_count for index in range(batch_count + 1))
    return [(start, columns[start:end]) for start, end in pairwise(bounds)]


def attribute_name_at(index_expr: str, attributes: Sequence[Attribute]) -> str:
    """Return SQL for the output name of the attribute at the zero-based ``index_expr``."""
    return (
        f"{array_of(literal(attribute.name) for attribute in attributes)}[{index_expr}]"
    )
