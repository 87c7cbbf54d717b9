"""Split batches of text into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedmill.llm.batches import lengths_to_offsets, to_python_list

WORD = re.compile(r"[^\x20\x09-\x0D]+")

_SHAPE_OF_CATEGORY = {
    "Lu": "A",
    "Lt": "A",
    "L": "a",
    "M": "a",
    "N": "9",
    "Pi": '"',
    "Pf": '"',
}


def _shape_of(character: str) -> str:
    category = unicodedata.category(character)
    shape = _SHAPE_OF_CATEGORY.get(category) or _SHAPE_OF_CATEGORY.get(category[0])
    return shape or (character if character.isascii() else "~")


_SHAPES = "".join(_shape_of(chr(code_point)) for code_point in range(1 << 16)).encode()
_RUN = re.compile(r"(.)\1+")


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into dictionary-encoded words.

    For each word in order, ``codes`` holds its index in ``vocabulary`` and ``text_no`` the index of
    its text. Text n has ``counts[n]`` words, from offset ``bounds[n]`` to ``bounds[n + 1]``.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        dict_array = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = dict_array.dictionary
        self.codes: np.ndarray = dict_array.indices.to_numpy()
        self.text_no: np.ndarray = (
            pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        )
        self.counts = np.bincount(self.text_no, minlength=len(texts))
        self.bounds = lengths_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def shapes(self) -> tuple[list[str], np.ndarray]:
        """Return the distinct word shapes and the shape index of each vocabulary entry.

        A shape maps uppercase letters to ``A``, other letters to ``a`` and digits to ``9``. ASCII
        punctuation is preserved, and other symbols become ``~``.
        """
        if not len(self.vocabulary):
            return [], np.zeros(0, np.int32)
        joined = " ".join(to_python_list(self.vocabulary)).encode("utf-32-le")
        shape_chars = np.frombuffer(_SHAPES, np.uint8).take(
            np.frombuffer(joined, "<u4"), mode="clip"
        )
        word_shapes = pc.split_pattern(
            pa.array([shape_chars.tobytes().decode()]), " "
        ).flatten()
        dict_array = word_shapes.dictionary_encode()
        return to_python_list(dict_array.dictionary), dict_array.indices.to_numpy()

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values`` (one integer per vocabulary entry) over the words of each text."""
        return np.diff(lengths_to_offsets(vocab_values[self.codes])[self.bounds])


def brief(shape: str) -> str:
    """Collapse runs of repeated characters in a word shape: ``Aaaa-99`` becomes ``Aa-9``."""
    return _RUN.sub(r"\1", shape)


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, strings))
    return np.fromiter(digests, np.uint64, len(strings))


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    # The multipliers and shifts come from the SplitMix64 generator.
    mixed = sequence_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
