"""Tokenize text with a ``tokenizers`` file, producing binary token IDs for sequence packing."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedmill.llm.batches import (
    add_arrow_columns,
    lengths_to_offsets,
    to_python_list,
    iter_slices,
    to_valid_utf8,
)
from feedmill.llm.words import TokenizedTexts

MAX_CACHED_PARTS = 400_000
MAX_CACHED_LENGTH = 32
_STRINGS_PER_CALL = 512
_SLICE_BYTES = 4 << 20


def tokenize_documents(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Add or replace the ``ids`` column with each full text's token IDs, preserving all rows."""
    return add_arrow_columns(
        documents, to_valid_utf8(), lambda texts: [list(encoder(texts))], "ids binary"
    )


class TextEncoder:
    """Encodes each text as its token IDs followed by ``end_id``, in little-endian uint32.

    ``by_word`` encodes each distinct word once per task, which is several times faster. It produces
    the same IDs only if the tokenizer discards whitespace and splits both on whitespace and between
    letters and punctuation. A null or empty text encodes to just ``end_id``.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._end = end_id.to_bytes(4, "little")
        self._by_word = by_word
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[str, bytes] = {}
        upper, lower = self._encode([string.ascii_uppercase, string.ascii_lowercase])
        self._ignores_case = upper == lower
        vocabulary = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", "")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = 1

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in iter_slices(texts.fill_null(""), _SLICE_BYTES):
            encoded = (
                self._encode_by_word(batch)
                if self._by_word
                else self._encode(to_python_list(batch))
            )
            yield from (token_ids + self._end for token_ids in encoded)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts(texts)
        if not len(words.codes):
            return [b""] * len(texts)
        parts = _split_trailing_punctuation(words.vocabulary)
        if self._ignores_case:
            parts = pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)
        dict_array = parts.dictionary_encode()
        encoded_parts = pa.array(
            self._recall(to_python_list(dict_array.dictionary)), pa.large_binary()
        )
        encoded_words = _joined(
            encoded_parts.take(dict_array.indices), np.arange(0, len(parts) + 1, 2)
        )
        return to_python_list(_joined(encoded_words.take(words.codes), words.bounds))

    def _recall(self, parts: list[str]) -> list[bytes]:
        if len(self._remembered) > MAX_CACHED_PARTS:
            self._remembered.clear()
        cache = self._remembered
        uncached = list(filterfalse(cache.__contains__, parts))
        non_alpha = list(filterfalse(str.isalpha, uncached))
        stems = list(filter(str.isalpha, uncached))
        cache.update(zip(non_alpha, self._encode(non_alpha)))
        for start in range(0, len(stems), _STRINGS_PER_CALL):
            batch = stems[start : start + _STRINGS_PER_CALL]
            cache.update(zip(batch, self._encode_stems(batch)))
        encoded = list(map(cache.__getitem__, parts))
        for part in uncached:
            if len(part) > MAX_CACHED_LENGTH:
                del cache[part]
        return encoded

    def _encode_stems(self, stems: list[str]) -> list[bytes]:
        """Encode alphabetic stems in one call if end-of-word tokens delimit them, else one by one."""
        token_ids = self._ids(" ".join(stems))
        end_offsets = 4 * (np.flatnonzero(self._ends_word[token_ids]) + 1)
        if len(end_offsets) != len(stems):
            return self._encode(stems)
        packed = token_ids.tobytes()
        return [
            packed[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])
        ]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: an alphabetic stem and its trailing punctuation.

    A word that doesn't fit this pattern yields the whole word and an empty string.
    """
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    word_lengths = pc.binary_length(words)
    stem_lengths = pc.if_else(
        pc.utf8_is_alpha(trimmed), pc.binary_length(trimmed), word_lengths
    ).to_numpy()
    offsets = lengths_to_offsets(
        np.column_stack([stem_lengths, word_lengths.to_numpy() - stem_lengths]).ravel()
    )
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), words.buffers()[2]
    )


def _joined(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the byte strings between each pair of consecutive offsets."""
    groups = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(groups, pa.scalar(b"", values.type))
