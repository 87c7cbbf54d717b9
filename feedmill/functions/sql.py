"""Helpers for quoting identifiers and escaping literals in Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

# Escape "$" too, because Spark substitutes ${...} even inside string literals.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f\x7f'\\$]")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def timestamp_literal(timestamp: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP '{timestamp.astimezone(timezone.utc).isoformat()}'"


def timestamp_lookup(name: str, mapping: Mapping[str, datetime]) -> str:
    """Return SQL that maps the expression ``name`` to a timestamp, or null if no key matches."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {timestamp_literal(mapping[key])}" for key in mapping
    )
    return f"CASE {name} {cases} END" if cases else "cast(NULL AS timestamp)"


def array_of(expressions: Iterable[object]) -> str:
    return f"array({', '.join(map(str, expressions))})"


def struct_of(columns: Iterable[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def count_true(conditions: Iterable[str]) -> str:
    """Return SQL that counts true conditions, using an array to avoid a deeply nested sum."""
    return f"size(array_remove({array_of(['false', *conditions])}, false))"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of doubles with no loss of precision."""
    return array_of(f"{float(value)!r}D" for value in values)
