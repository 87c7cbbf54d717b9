"""Byte-level BPE encoding and decoding of documents.

A document's token ids are stored as one binary value of little-endian unsigned 32-bit integers.
Data loaders read this format, and Spark transfers it far more cheaply than an array column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import add_arrow_columns, to_python_list, to_valid_utf8
from feedmill.llm.merge_transducer import MergeTransducer, Vocabulary
from feedmill.llm.text_pieces import SPLIT_PATTERN, split_texts

# Pre-tokens are deduplicated per slice before encoding, so larger slices trade memory for speed.
_SLICE_BYTES = 4 << 20
_IDS_PER_FEED = 4096
_ENCODED = "ids binary, n_tokens long"
_DECODED = "decoded string"


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document in full, adding its token ``ids`` and token count, ``n_tokens``.

    Each match of ``split_pattern`` is encoded independently, with no special token handling. Null
    or empty text produces no ids. All rows are preserved, including duplicates, and existing
    ``ids`` and ``n_tokens`` columns are replaced.
    """
    encode = partial(_encode, vocabulary, split_pattern)
    return add_arrow_columns(documents, to_valid_utf8(), encode, _ENCODED, _SLICE_BYTES)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, replacing it if it exists.

    Null ``ids`` are treated as empty. Unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    decoder = StreamDecoder(vocabulary)
    return add_arrow_columns(
        encoded, F.col("ids"), lambda ids: [_decode(decoder, ids)], _DECODED
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` using one Python worker per task."""
    decoder = StreamDecoder(vocabulary)

    def round_trip(texts: pa.Array) -> list:
        ids, n_tokens = _encode(vocabulary, split_pattern, texts)
        return [ids, n_tokens, _decode(decoder, ids)]

    return add_arrow_columns(
        documents, to_valid_utf8(), round_trip, f"{_ENCODED}, {_DECODED}", _SLICE_BYTES
    )


def _encode(
    vocabulary: Vocabulary, pattern: str, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    pretokens = split_texts(texts, pattern)
    indexed = pretokens.flatten().dictionary_encode()
    ids_by_pretoken = (
        _get_cached_transducer(vocabulary)
        .encode_each(indexed.dictionary)
        .take(indexed.indices)
    )
    ids_by_text = pa.LargeListArray.from_arrays(pretokens.offsets, ids_by_pretoken)
    ids = pc.binary_join(ids_by_text, pa.scalar(b"", ids_by_pretoken.type))
    return ids, pc.binary_length(ids).to_numpy() // 4


@lru_cache(maxsize=1)
def _get_cached_transducer(vocabulary: Vocabulary) -> MergeTransducer:
    """Return the worker's cached transducer, so tasks reuse the states built by earlier tasks."""
    return MergeTransducer(vocabulary)


def _decode(decoder: StreamDecoder, encoded: pa.Array) -> list[str]:
    def decode_chunks(packed_ids: bytes) -> Iterator[str]:
        ids = np.frombuffer(packed_ids, "<u4")
        for start in range(0, len(ids), _IDS_PER_FEED):
            yield decoder.feed(ids[start : start + _IDS_PER_FEED])
        yield decoder.finish()

    return [
        "".join(decode_chunks(packed_ids or b""))
        for packed_ids in to_python_list(encoded)
    ]


class StreamDecoder:
    """Incremental token decoder that buffers a character split across tokens until complete."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = ["�".encode()] * (max(vocabulary.ranks.values()) + 2)
        for token, rank in vocabulary.ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._waiting = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next token ids, buffering any incomplete trailing character."""
        tokens = self._tokens.take(
            np.minimum(np.asarray(ids, np.uint32), len(self._tokens) - 1)
        )
        data = (
            self._waiting
            + tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        )
        # UTF-8 is self-synchronising, so the last three bytes determine the state.
        state = _UTF8_INITIAL_STATE
        for byte in data[-3:]:
            state = _next_utf8_state(state, byte)
        n_complete_bytes = len(data) - state[0]
        self._waiting = data[n_complete_bytes:]
        return data[:n_complete_bytes].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD for any incomplete character."""
        pending, self._waiting = self._waiting, b""
        return pending.decode(errors="replace")


# State: (bytes read of the current character, valid ranges for its remaining bytes).
_Utf8State = tuple[int, tuple[range, ...]]
_UTF8_INITIAL_STATE: _Utf8State = (0, ())
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Valid continuation byte ranges for each UTF-8 lead byte.
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE0, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF0, 0xF5),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


def _next_utf8_state(state: _Utf8State, byte: int) -> _Utf8State:
    bytes_read, expected = state
    if expected and byte in expected[0]:
        return (bytes_read + 1, expected[1:]) if expected[1:] else _UTF8_INITIAL_STATE
    return (
        (1, _CONTINUATIONS_BY_LEAD_BYTE[byte])
        if byte in _CONTINUATIONS_BY_LEAD_BYTE
        else _UTF8_INITIAL_STATE
    )
