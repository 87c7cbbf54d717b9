"""SQL expressions that cast source values to their target types.

All expressions return the same result regardless of the session time zone and ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from feedmill.functions.sql import literal
from feedmill.functions.text import clean_text, is_not_blank, trimmed
from feedmill.functions.types import INTEGER_BITS, is_decimal, is_integer


def _padded_regex_literal(pattern: str) -> str:
    return literal(rf"\A[\x00- ]*+{pattern}[\x00- ]*+\z")


_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_INTEGER_PATTERN = _padded_regex_literal(r"[+-]?\d++")
_DECIMAL_PATTERN = _padded_regex_literal(_MANTISSA + r"(?:[eE][+-]?\d++)?")
# Spark treats 0e50 as an overflow, and would take minutes to round 1e-99999999.
_ZERO_WITH_EXPONENT = _padded_regex_literal(
    rf"(?=[+-]?[0.]++[eE]|[^eE]++.-0*+\d{{5}}){_MANTISSA}[eE][+-]?\d++"
)
_BOUNDED_EXPONENT_PATTERN = _padded_regex_literal(
    _MANTISSA + r"(?:[eE][+-]?0*\d{1,4})?"
)

_DECIMAL_PARTS_PATTERN = literal(r"\A([+-]?)(\d*)\.\d*\z")

_TIMEZONE_NAIVE_TYPES = ("string", "date", "timestamp_ntz")
_TIME_WITH_ZONE = literal(r":[\d.]+\s*[A-Za-z+-]")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_integer(text: str, target_type: str) -> str:
    # Fast path: most values are 0/1 flags, which need no parsing.
    flag_cases = " ".join(
        f"WHEN '{flag}' THEN cast({flag} AS {target_type})" for flag in (0, 1)
    )
    # Check the range first: overflow throws an expensive exception inside try_cast, and some
    # attributes overflow on most rows.
    bigint_expr = f"try_cast({text} AS bigint)"
    limit = 2 ** (INTEGER_BITS[target_type] - 1)
    in_range = f"{bigint_expr} <= {limit - 1} AND {bigint_expr} >= {-limit}"
    parsed = f"if({in_range}, try_cast({text} AS {target_type}), NULL)"
    # Validate the format: malformed text also throws, and the cast would trim U+007F as whitespace.
    return f"CASE {text} {flag_cases} ELSE if({text} RLIKE {_INTEGER_PATTERN}, {parsed}, NULL) END"


def _parse_decimal(text: str, target_type: str) -> str:
    # The cast alone would accept non-ASCII digits. Skip the regex for the common case of ASCII
    # text without an exponent.
    is_ascii = f"octet_length({text}) = length({text})"
    is_plain = f"{is_ascii} AND NOT (contains({text}, 'e') OR contains({text}, 'E'))"
    normalized = f"regexp_replace({text}, {_ZERO_WITH_EXPONENT}, '0')"
    matched = f"regexp_extract({normalized}, {_BOUNDED_EXPONENT_PATTERN}, 0)"
    return f"try_cast(if({is_plain}, {text}, {matched}) AS {target_type})"


def _parse_timestamp(text: str) -> str:
    utc_text = f"string(try_cast({text} AS timestamp_ntz)) || 'Z'"
    return (
        f"try_cast(if({text} RLIKE {_TIME_WITH_ZONE}, {text}, {utc_text}) AS timestamp)"
    )


@dataclass(frozen=True)
class SourceValue:
    """A source value's SQL expression, with its source and target types."""

    raw: str
    source_type: str
    target_type: str
    label: str = literal("the value")
    """SQL for the attribute name, used in error messages."""
    place: str = "0"
    """SQL for the value's zero-based index among the values processed together."""

    @property
    def value(self) -> str:
        """The converted value; null if blank, malformed or out of range.

        Integer strings must be ASCII digits with an optional sign. Decimals also accept fractions
        and exponents, and round half away from zero. Numeric types are truncated toward zero when
        cast to an integer. Overflow never wraps around. Timestamps without a time zone are UTC.
        """
        if self.target_type == "string":
            return clean_text(self.raw_text)
        if self.source_type == "string" and is_integer(self.target_type):
            return _parse_integer(self.raw, self.target_type)
        if self.source_type == "string" and is_decimal(self.target_type):
            return _parse_decimal(self.raw, self.target_type)
        if (
            self.source_type in _TIMEZONE_NAIVE_TYPES
            and self.target_type == "timestamp"
        ):
            return _parse_timestamp(self.raw_text)
        return f"try_cast({self.raw} AS {self.target_type})"

    @property
    def raw_text(self) -> str:
        if self.source_type == "timestamp":
            return (
                f"string(timestampadd(MICROSECOND, unix_micros({self.raw}), {_EPOCH}))"
            )
        return (
            self.raw
            if self.source_type == "string"
            else f"try_cast({self.raw} AS string)"
        )

    @property
    def value_text(self) -> str:
        """The converted value as a canonical string; equal values produce equal strings."""
        return SourceValue(self.value, self.target_type, "string").raw_text

    @property
    def equivalent_text(self) -> str:
        """A string that converts to the same value, so mixed types can share one column."""
        if self.source_type == "string":
            return self.raw
        return f"coalesce({self.value_text}, {self.raw_text})"

    @property
    def is_filled(self) -> str:
        if self.source_type == "string":
            return is_not_blank(self.raw)
        return f"({self.raw} IS NOT NULL)"

    @property
    def is_lost(self) -> str:
        """Whether the cast turns a populated source value into null."""
        if self.target_type == "string":
            return "false"
        return f"({self.value} IS NULL AND {self.is_filled})"

    @property
    def is_well_formed(self) -> str:
        """Whether the text matches the target type's numeric format, regardless of range."""
        pattern = _INTEGER_PATTERN if is_integer(self.target_type) else _DECIMAL_PATTERN
        return f"coalesce({self.raw_text} RLIKE {pattern}, false)"

    @property
    def strict_value(self) -> str:
        """The converted value; fails the job if a populated source value cannot be cast."""
        message = (
            f"concat({self.label}, ' is no {self.target_type}: ', {self.raw_text})"
        )
        return f"coalesce({self.value}, if({self.is_filled}, raise_error({message}), NULL))"

    @property
    def legacy_value(self) -> str:
        """The non-ANSI cast result: fractions are truncated, and numeric types wrap on overflow."""
        if not is_integer(self.target_type) or self.source_type == "boolean":
            return self.value
        if self.source_type == "string":
            truncated = f"regexp_replace({trimmed(self.raw)}, {_DECIMAL_PARTS_PATTERN}, '$10$2')"
            return f"try_cast({truncated} AS {self.target_type})"
        bits = INTEGER_BITS[self.target_type]
        truncated = f"try_cast({self.raw} AS bigint)"
        if self.source_type in ("float", "double"):
            limit = 2 ** (max(bits, 32) - 1)
            truncated = (
                f"CASE WHEN isnan({self.raw}) THEN 0L "
                f"WHEN {self.raw} >= {limit}D THEN {limit - 1}L "
                f"WHEN {self.raw} <= {-limit}D THEN {-limit}L ELSE {truncated} END"
            )
        shift = 64 - bits
        return f"cast(shiftright(shiftleft({truncated}, {shift}), {shift}) AS {self.target_type})"
