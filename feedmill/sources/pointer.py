"""The delivery pointer: an append-only log of delivery names whose last entry is current."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from feedmill.errors import EmptyPointerError
from feedmill.frames import collect_bounded
from feedmill.functions.text import TRIM_CHARS

POINTER_SCHEMA = "line_no bigint, line_text string, appended_at timestamp"


@dataclass(frozen=True)
class PointerLine:
    line_no: int
    text: str
    appended_at: datetime | None = None

    @property
    def delivery(self) -> str | None:
        """The delivery name on this line, or None if the line is blank."""
        return self.text.strip(TRIM_CHARS) or None


class Pointer:
    """The pointer's lines in order. A rollback is a later line that names an earlier delivery."""

    def __init__(self, lines: Iterable[PointerLine]):
        self.lines = sorted(lines, key=lambda line: line.line_no)

    @classmethod
    def from_text(cls, text: str) -> Pointer:
        lines = re.split(r"\r\n|\r|\n", text.removeprefix("\N{BYTE ORDER MARK}"))
        return cls(
            PointerLine(line_no, line) for line_no, line in enumerate(lines, start=1)
        )

    @classmethod
    def from_table(cls, lines_df: DataFrame) -> Pointer:
        return cls(
            PointerLine(
                row.line_no, row.line_text, row.appended_at.astimezone(timezone.utc)
            )
            for row in collect_bounded(lines_df, "pointer lines")
        )

    def to_text(self) -> str:
        return "".join(line.text + "\n" for line in self.lines)

    def as_of(self, timestamp: datetime) -> Pointer:
        return Pointer(line for line in self.lines if line.appended_at <= timestamp)

    @property
    def current(self) -> str | None:
        """The delivery on the last non-blank line, which may not be the name that sorts last."""
        return next(
            (line.delivery for line in reversed(self.lines) if line.delivery), None
        )

    def require_current(self) -> str:
        if self.current is None:
            raise EmptyPointerError("the pointer names no delivery")
        return self.current

    @property
    def announced_at(self) -> dict[str, datetime]:
        """The timestamp at which each delivery first appeared in the pointer."""
        first_seen: dict[str, datetime] = {}
        for line in sorted(self.lines, key=lambda line: line.appended_at):
            if line.delivery:
                first_seen.setdefault(line.delivery, line.appended_at)
        return first_seen
