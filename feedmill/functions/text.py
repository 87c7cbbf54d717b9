"""SQL expressions for trimming source text and detecting blank values."""

from __future__ import annotations

from feedmill.functions.sql import literal

# Control characters and the ASCII space. Non-breaking spaces are not trimmed.
TRIM_CHARS = "".join(map(chr, range(0x21)))

_TRIM_CHARS_SQL = literal(TRIM_CHARS)


def trimmed(expr: str) -> str:
    # Fast path: trimming a set of characters is slow, and most values need no trimming.
    is_trimmed = f"{expr} >= '!' AND substring({expr}, -1) >= '!'"
    return f"if({is_trimmed}, {expr}, trim(BOTH {_TRIM_CHARS_SQL} FROM {expr}))"


def clean_text(expr: str) -> str:
    """Return SQL that trims ``expr`` and converts an empty result to null."""
    return f"nullif({trimmed(expr)}, '')"


def is_not_blank(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {trimmed(expr)} <> '')"
