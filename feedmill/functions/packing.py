"""Packed tables, in which adjacent numeric attributes of the same type share an array column.

Spark generates code per column at every step, and for hundreds of columns that code is slow to
compile and too large for the JVM to optimise. Packing reduces a 205-column table to about twenty
columns, and a flag takes one byte in a shuffle instead of eight.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

from feedmill.dictionary import Attribute
from feedmill.functions.columns import FeedColumns
from feedmill.functions.conversion import SourceValue
from feedmill.functions.sql import array_of, quoted


@dataclass(frozen=True)
class PackedColumn:
    """A packed table column: adjacent numeric attributes, or a single non-numeric attribute."""

    attributes: tuple[Attribute, ...]

    @property
    def is_array(self) -> bool:
        return self.attributes[0].is_numeric

    @property
    def name(self) -> str:
        first_column = self.attributes[0].column
        return f"{first_column} onward" if self.is_array else first_column

    @property
    def sql(self) -> str:
        return quoted(self.name)


def plan_packed_columns(attributes: Sequence[Attribute]) -> list[PackedColumn]:
    groups = groupby(attributes, lambda attr: attr.type if attr.is_numeric else attr)
    return [PackedColumn(tuple(group)) for _, group in groups]


def convert_packed(
    columns: FeedColumns,
    attributes: Sequence[Attribute],
    build_expr: Callable[[SourceValue], str] = lambda source: source.value,
) -> list[str]:
    """Return SQL expressions that convert a delivery's source columns to packed columns."""
    return [
        (
            f"{columns.map_cells(packed.attributes, build_expr)} AS {packed.sql}"
            if packed.is_array
            else f"{build_expr(columns.cell(*packed.attributes))} AS {packed.sql}"
        )
        for packed in plan_packed_columns(attributes)
    ]


def pack_columns(attributes: Sequence[Attribute]) -> list[str]:
    """Return SQL expressions that pack a table with one column per attribute."""
    return [
        (
            f"{array_of(quoted(attr.column) for attr in packed.attributes)} AS {packed.sql}"
            if packed.is_array
            else packed.sql
        )
        for packed in plan_packed_columns(attributes)
    ]


def unpack_columns(df: DataFrame, packed_columns: Sequence[PackedColumn]) -> DataFrame:
    """Expand each array column in ``packed_columns`` into one column per attribute."""
    exprs_by_column = {
        packed.name: [
            f"get({packed.sql}, {index}) AS {quoted(attr.column)}"
            for index, attr in enumerate(packed.attributes)
        ]
        for packed in packed_columns
        if packed.is_array
    }
    return df.selectExpr(
        *(
            expr
            for name in df.columns
            for expr in exprs_by_column.get(name, [quoted(name)])
        )
    )
