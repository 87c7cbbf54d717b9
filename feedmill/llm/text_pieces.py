"""Pre-tokenize texts into the pieces that byte-pair encoding (BPE) processes independently."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from feedmill.llm.batches import lengths_to_offsets, to_python_list

# The pre-tokenization pattern used by the 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def split_texts(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.LargeListArray:
    """Return each text's pattern matches as UTF-8 bytes. Texts must not be null.

    ``SPLIT_PATTERN`` matches can be derived from the classes of adjacent characters, so they are
    vectorized over the whole batch, without creating a Python object per match.
    """
    strings = to_python_list(texts)
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)] for text in strings
        ]
        return pa.array(matches, pa.large_list(pa.large_binary()))

    joined = "".join(strings)
    text_offsets = lengths_to_offsets(list(map(len, strings)))
    match_offsets = _find_match_offsets(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    data = np.frombuffer(joined.encode() + b"\0", np.uint8)
    byte_offsets = np.flatnonzero(data >> 6 != 0b10)[match_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(match_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(match_offsets, text_offsets), pieces
    )


def _find_match_offsets(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return each match's start offset in code points, followed by the last match's end offset."""
    char_classes = _character_classes()[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run. A plain space joins the following match.
    is_last_whitespace = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    is_match_start[:-2] |= is_last_whitespace
    is_match_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_match_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_text_start[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        is_match_start[candidates + 1], is_match_start[candidates + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_match_start)


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
