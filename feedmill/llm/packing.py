"""Pack token sequences into training windows using online, bounded-space best-fit bin packing.

Each task keeps a fixed number of windows open and assigns each document to the best-fitting one.
If none fits and the limit is reached, the fullest window is emitted to make room. See Csirik and
Johnson, "Bounded space on-line bin packing: best is better than first", 2001. Windows still open
when their task finishes are merged in a second, much smaller stage.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import to_valid_utf8
from feedmill.workspace import materialize

ID_BYTES = 4
# Number of packing tasks whose leftover windows are merged by a single task.
MERGE_FAN_IN = 64

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary", "leftover boolean"]
)
_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
_SEQUENCES_PER_TASK = 1 << 32
_WINDOWS_PER_BATCH = 256
_REMAINING_CAPACITY_KEY = attrgetter("room")

Encoder = Callable[[pa.Array], Iterable[bytes]]


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(ids=self.ids[: length * ID_BYTES])
        return head, self._replace(
            start=self.start + head.length, ids=self.ids[len(head.ids) :]
        )


class Window:
    def __init__(self, sequence_id: int, capacity: int):
        self.sequence_id = sequence_id
        self.room = capacity
        self.pieces: list[Piece] = []

    def fill_from(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head)
        self.room -= head.length
        return remainder


class OpenWindows:
    """A pool of at most ``limit`` open windows, sorted by ascending remaining capacity."""

    def __init__(
        self, capacity: int, limit: int, max_padding: int, sequence_ids: Iterator[int]
    ):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._sequence_ids = sequence_ids
        self.windows: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in input order, yielding each window as it closes."""
        for piece in pieces:
            while piece.length:
                needed = min(piece.length, self._capacity)
                best_fit = bisect_left(
                    self.windows, needed, key=_REMAINING_CAPACITY_KEY
                )
                if best_fit < len(self.windows):
                    window = self.windows.pop(best_fit)
                elif len(self.windows) < self._limit or needed == self._capacity:
                    window = Window(next(self._sequence_ids), self._capacity)
                else:
                    window = self.windows.pop(0)
                    if window.room <= self._max_padding:
                        yield window
                        continue
                piece = window.fill_from(piece)
                if window.room:
                    insort(self.windows, window, key=_REMAINING_CAPACITY_KEY)
                else:
                    yield window

    def merge(self) -> Iterator[Window]:
        """Close all windows, repacking the emptiest into others until at most one is underfilled."""
        yield from (
            window for window in self.windows if window.room <= self._max_padding
        )
        underfilled = (
            window for window in self.windows if window.room > self._max_padding
        )
        self.windows = sorted(underfilled, key=_REMAINING_CAPACITY_KEY)
        while len(self.windows) > 1:
            emptiest = self.windows.pop()
            # With a limit of one, a window is opened only when all the others are closed.
            self._limit, self._sequence_ids = 1, iter([emptiest.sequence_id])
            yield from self.place(
                sorted(emptiest.pieces, key=attrgetter("length"), reverse=True)
            )
        yield from self.windows


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    max_open_windows: int = 64,
    max_padding: int = 4,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Pack the ``ids`` of each ``doc_id`` into sequences of at most ``capacity`` tokens.

    If an ``encoder`` is given, ``text`` is tokenised in the same pass, which avoids a second Python
    worker per task.

    A document is split only if it exceeds ``capacity``, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens. One sequence per ``MERGE_FAN_IN`` tasks may be
    shorter. Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence and the piece's ``ids``.

    Every token belongs to exactly one piece. Null or empty ids produce no piece, a null ``doc_id``
    stays null, and rows are not deduplicated. Ties between windows go to the least recently used.
    Other columns are ignored. The result depends on the input partitioning; it is materialised so
    that executor loss can't change it.
    """
    if capacity < 1 or max_open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        packer = OpenWindows(capacity, max_open_windows, max_padding, count(first_id))
        closed_windows = packer.place(
            _documents_to_pieces(batches, encoder or _iter_stored_ids)
        )
        while chunk := list(islice(closed_windows, _WINDOWS_PER_BATCH)):
            yield _windows_to_record_batch(chunk, leftover=False)
        yield _windows_to_record_batch(packer.windows, leftover=True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        packer = OpenWindows(capacity, max_open_windows, max_padding, iter(()))
        packer.windows = _rebuild_windows(leftovers, capacity)
        return pa.Table.from_batches(
            [_windows_to_record_batch(packer.merge(), leftover=False)]
        )

    inputs = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8() if encoder else "ids"
    )
    pieces = materialize(inputs.mapInArrow(pack_partition, _SCHEMA), "pieces")
    merged = (
        pieces.filter("leftover")
        .withColumn(
            "merger", F.expr(f"sequence_id DIV {MERGE_FAN_IN * _SEQUENCES_PER_TASK}")
        )
        .groupBy("merger")
        .applyInArrow(merge_leftovers, _SCHEMA)
    )
    return pieces.filter("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _iter_stored_ids(values: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in values)


def _documents_to_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids, contents = batch.columns
        for doc_id, ids in zip(doc_ids.to_pylist(), encoder(contents), strict=True):
            yield Piece(doc_id, len(ids) // ID_BYTES, 0, memoryview(ids))


def _rebuild_windows(leftovers: pa.Table, capacity: int) -> list[Window]:
    windows: dict[int, Window] = {}
    for row in sorted(
        leftovers.to_pylist(), key=lambda row: (row["sequence_id"], row["offset"])
    ):
        piece = Piece(
            row["doc_id"], row["doc_tokens"], row["start"], memoryview(row["ids"])
        )
        window = windows.setdefault(
            row["sequence_id"], Window(row["sequence_id"], capacity)
        )
        window.fill_from(piece)
    return list(windows.values())


def _windows_to_record_batch(
    windows: Iterable[Window], leftover: bool
) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            placement = {
                "sequence_id": window.sequence_id,
                "offset": offset,
                "leftover": leftover,
            }
            rows.append(
                piece._asdict()
                | placement
                | {"length": piece.length, "ids": bytes(piece.ids)}
            )
            offset += piece.length
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
