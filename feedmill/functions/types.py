"""Supported data types for published attributes."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from feedmill.errors import DefinitionError

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

_PRIMITIVE_TYPES = {
    "string": StringType(),
    "tinyint": ByteType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "timestamp": TimestampType(),
}
_DECIMAL = re.compile(r"decimal\(([1-9][0-9]?),([0-9]+)\)")
_MAX_PRECISION = 38


def parse_data_type(type_name: str) -> DataType:
    if type_name in _PRIMITIVE_TYPES:
        return _PRIMITIVE_TYPES[type_name]
    match = _DECIMAL.fullmatch(type_name)
    if match and int(match[2]) <= int(match[1]) <= _MAX_PRECISION:
        return DecimalType(int(match[1]), int(match[2]))
    raise DefinitionError(f"unknown attribute type {type_name!r}")


def is_integer(type_name: str) -> bool:
    return type_name in INTEGER_BITS


def is_decimal(type_name: str) -> bool:
    return type_name.startswith("decimal(")


def is_numeric(type_name: str) -> bool:
    return is_integer(type_name) or is_decimal(type_name)


def is_low_cardinality(type_name: str) -> bool:
    """Return whether the type has under 200,000 possible values, which bounds histogram size."""
    if is_decimal(type_name):
        return parse_data_type(type_name).precision <= 5
    return type_name in ("tinyint", "smallint")
