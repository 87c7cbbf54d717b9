"""Concatenate values into a pipe-delimited string, with nulls as empty fields."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from feedmill.dictionary import Attribute
from feedmill.functions.sql import array_of, literal, quoted

_BACKSLASH, _QUOTE = literal("\\"), literal('"')


def concat_numeric_arrays(*arrays: str) -> str:
    """Return SQL that concatenates numeric arrays into one pipe-delimited string."""
    # Unlike cast, try_cast avoids scientific notation for small decimals under any session config.
    joined_arrays = (
        f"array_join(try_cast({array} AS array<string>), '|', '')" for array in arrays
    )
    return f"concat_ws('|', {', '.join(joined_arrays)})"


def quote_and_escape(text: str) -> str:
    """Return SQL that double-quotes text, backslash-escaping embedded quotes and backslashes."""
    escaped = f"replace({text}, {_BACKSLASH}, {_BACKSLASH} || {_BACKSLASH})"
    return f"concat({_QUOTE}, replace({escaped}, {_QUOTE}, {_BACKSLASH} || {_QUOTE}), {_QUOTE})"


def concat_quoted_strings(columns: Iterable[str]) -> str:
    """Concatenate columns, quoting values to distinguish nulls, empty strings and embedded pipes."""
    array_expr = array_of(map(quoted, columns))
    return f"array_join(transform({array_expr}, cell -> {quote_and_escape('cell')}), '|', '')"


def collapse_numeric_columns(
    df: DataFrame, numeric_attributes: Sequence[Attribute]
) -> DataFrame:
    """Replace the given numeric columns with one pipe-delimited ``numeric_values`` column."""
    numeric_columns = [attribute.column for attribute in numeric_attributes]
    string_array = array_of(
        f"try_cast({quoted(column)} AS string)" for column in numeric_columns
    )
    return df.selectExpr(
        *(quoted(column) for column in df.columns if column not in numeric_columns),
        f"{concat_numeric_arrays(string_array)} AS numeric_values",
    )
