"""The published format: headerless, pipe-delimited UTF-8 text, parsed by position.

The format matches Spark's CSV writer output. Null is an empty field and an empty string is ``""``.
Strings containing a pipe, a quote or a line break are quoted, with embedded quotes and backslashes
escaped by a backslash. Timestamps are in UTC.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from feedmill.functions.folding import quote_and_escape, concat_numeric_arrays
from feedmill.functions.sql import literal, quoted

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Dialect:
    """CSV dialect: timestamp precision, and whether reads distinguish empty strings from null."""

    second_digits: int
    keeps_empty_text: bool

    @property
    def options(self) -> dict[str, str]:
        return {
            "sep": "|",
            "lineSep": "\n",
            "timeZone": "UTC",
            "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * self.second_digits}XXX",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def record(self, columns: Iterable[StructField]) -> str:
        """Build a SQL expression that serializes a row as a record, without a line terminator.

        Numeric arrays, as used in packed tables, expand to one field per element. Numbers never
        need quoting, so only the non-array columns go through the CSV encoder.
        """
        exprs, columns = [], list(columns)
        if self.keeps_empty_text and isinstance(columns[0].dataType, StringType):
            exprs.append(self._first_text(columns.pop(0).name))
        for is_array, group in groupby(
            columns, lambda field: isinstance(field.dataType, ArrayType)
        ):
            names = [field.name for field in group]
            exprs.append(
                concat_numeric_arrays(*map(quoted, names))
                if is_array
                else self._encoded(names)
            )
        return f"concat_ws('|', {', '.join(exprs)})"

    def _first_text(self, column: str) -> str:
        """Encode a leading string column, quoting values that start with a byte order mark.

        Readers strip an unquoted U+FEFF at the start of a file.
        """
        column_ref = quoted(column)
        has_bom = f"startswith({column_ref}, {literal(_BYTE_ORDER_MARK)})"
        return (
            f"if({has_bom}, {quote_and_escape(column_ref)}, {self._encoded([column])})"
        )

    def _encoded(self, columns: list[str]) -> str:
        # The CSV encoder special-cases the start of a line: it quotes a leading "#" and writes
        # nothing for a single null. Prepend an empty field to avoid both, then strip it.
        fields = ", ".join(["cast(NULL AS string)", *map(quoted, columns)])
        options = ", ".join(
            literal(text) for option in self.options.items() for text in option
        )
        return f"substring(to_csv(struct({fields}), map({options})), 2)"

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read files in this dialect, failing on any record that doesn't match the schema."""
        reader = spark.read.schema(schema).options(
            multiLine=True, mode="FAILFAST", **self.options
        )
        if self.keeps_empty_text:
            # Empty fields are null regardless of nullValue. A sentinel that never appears in the
            # data keeps a quoted "" from being read as null too.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return reader.csv(path)


STANDARD = Dialect(second_digits=3, keeps_empty_text=False)
LOSSLESS = Dialect(second_digits=6, keeps_empty_text=True)


def text_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def numeric_fields_as_strings(fields: Iterable[StructField]) -> StructType:
    """Return a schema with numeric fields as strings, so pass-through reads skip parsing them."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, NumericType)
                else field
            )
            for field in fields
        ]
    )
