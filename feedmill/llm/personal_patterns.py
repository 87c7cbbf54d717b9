"""Detect fixed-format PII with regexes: email and IP addresses, card and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= len(_digits(match)) <= 15


# A match that fails after its first run of characters would fail from any position in that run.
# (*SKIP) resumes after the run, which keeps the search linear on very long words.
_PII_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PATTERN_KINDS = tuple(_PII_PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost matches, sorted by start offset, then pattern order.

    Spans of the same kind never overlap, but spans of different kinds may. A match that fails
    validation is not searched again for shorter matches.
    """
    has_digits = any(digit in text for digit in "0123456789")
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        if ("@" in text if kind == "email" else has_digits)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)
