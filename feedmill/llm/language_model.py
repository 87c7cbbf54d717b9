"""Text scoring with an n-gram language model represented as a weighted backoff automaton.

A state is a word history seen in training. It has an arc for each word observed after it, and a
failure arc to the history without its oldest word, taken when no other arc matches. See
Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models".

The full automaton is as large as the corpus and is never materialized in one place. Each block of
documents builds only the states and arcs reachable from its texts, weighted by counts from all
training documents. The model is not pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.batches import (
    lengths_to_offsets,
    unique_with_inverse,
    iter_slices,
    to_valid_utf8,
)
from feedmill.llm.corpus_counts import BLOCK_BYTES, map_with_corpus_counts
from feedmill.llm.words import TokenizedTexts, extend_hashes, hash_strings

ROOT = 0
# Texts are split into segments of this many tokens, which are scored in lockstep.
SEGMENT_LENGTH = 256
# Start and end tokens. Words never contain spaces, so they cannot collide with these.
_BOUNDARY_TOKENS = (" start", " end")


class Smoothing(NamedTuple):
    """Parameters for interpolating a history's counts with the next lower-order distribution.

    P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m), with m = ``strength`` c(h) ** ``growth``.
    As in Witten-Bell smoothing, m represents the number of distinct words after h. It is estimated
    with Heaps' law to avoid collecting all successors of a frequent word in one place.
    """

    strength: float = 8.0
    growth: float = 0.7

    def borrowed_mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, and score every document.

    Tokens are the ASCII-lowercased words plus one end token. Returns one row per input row, with:

    - ``doc_id`` and ``held_out`` (null is treated as false);
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training total);
    - ``base_score``, the log10 probability under a unigram model with add-0.5 smoothing;
    - ``score``, the log10 probability under the backoff model of n-grams up to ``order``.

    A null or empty text has only the end token. Duplicate rows are trained on and scored once per
    occurrence. Without training documents, both scores are 0. Other columns are ignored. Each
    additional order shuffles about seven more bytes per token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        to_valid_utf8().alias("text"),
    )
    distinct_tokens = _count_distinct_tokens(texts.filter("NOT held_out"))
    return map_with_corpus_counts(
        texts,
        partial(
            _BlockNgrams,
            order=order,
            smoothing=smoothing,
            distinct_tokens=distinct_tokens,
        ),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
        fingerprint_bytes=6,
        block_bytes=block_bytes,
    )


def _count_distinct_tokens(train_df: DataFrame) -> int:
    def iter_token_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], BLOCK_BYTES):
                hashes = TokenizedTexts(pc.ascii_lower(texts)).hashes()
                tokens = np.append(hashes, hash_strings(_BOUNDARY_TOKENS[1:]))
                yield pa.record_batch({"token": tokens.view(np.int64)})

    return (
        train_df.select("text")
        .mapInArrow(iter_token_hashes, "token long")
        .distinct()
        .count()
    )


class BackoffAutomaton(NamedTuple):
    """Automaton with states and arcs indexed by n-gram id. The root has an arc for every symbol.

    Texts are passed as ``ngrams``, where ``ngrams[n, position]`` is the n-gram of n + 1 symbols
    ending at that position. A state of n symbols looks up its arc there directly, without a search.
    """

    state_lengths: np.ndarray
    is_arc: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, ngrams: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol; return the next states and the transition weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = ngrams[self.state_lengths[states[pending]], positions[pending]]
            has_arc = self.is_arc[arcs]
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def walk(
        self, ngrams: np.ndarray, offsets: np.ndarray, history_length: int
    ) -> np.ndarray:
        """Return the total weight of each text, excluding its leading start token.

        A state depends only on the last ``history_length`` symbols. Each segment replays those to
        recover its initial state, so the number of steps is bounded regardless of text length.
        """
        n_segments = -(-(np.diff(offsets) - 1) // SEGMENT_LENGTH)
        text_idx = np.repeat(np.arange(len(n_segments)), n_segments)
        segment_idx = (
            np.arange(len(text_idx)) - lengths_to_offsets(n_segments)[text_idx]
        )
        starts = offsets[text_idx] + 1 + segment_idx * SEGMENT_LENGTH
        lengths = np.minimum(offsets[text_idx + 1] - starts, SEGMENT_LENGTH)

        states = np.full(len(starts), ROOT)
        totals = np.zeros(len(starts))
        for lag in range(history_length, 0, -1):
            states, _ = self.step(
                states, ngrams, np.maximum(starts - lag, offsets[text_idx])
            )
        for position in range(lengths.max()):
            active = np.flatnonzero(lengths > position)
            states[active], weights = self.step(
                states[active], ngrams, starts[active] + position
            )
            totals[active] += weights
        return np.bincount(text_idx, totals)


class _BlockNgrams:
    """N-grams for a block of texts, with ids ordered by length. The empty n-gram is the root."""

    def __init__(
        self,
        documents: pa.Table,
        texts: pa.Array,
        order: int,
        smoothing: Smoothing,
        distinct_tokens: int,
    ):
        self._documents, self._order = documents, order
        self._smoothing = smoothing
        self._distinct_tokens = distinct_tokens

        words = TokenizedTexts(pc.ascii_lower(texts))
        hashes = np.append(words.hashes(), hash_strings(_BOUNDARY_TOKENS))
        self._n_symbols = len(hashes)
        self._bounds = lengths_to_offsets(words.counts + 2)
        starts = self._bounds[:-1]
        self._symbols = np.full(self._bounds[-1], self._n_symbols - 1)
        self._symbols[starts] = self._n_symbols - 2
        self._symbols[np.arange(len(words.codes)) + 2 * words.text_no + 1] = words.codes
        is_train_doc = ~documents["held_out"].to_numpy()
        is_train_token = np.repeat(is_train_doc, words.counts + 2)

        # An n-gram's history drops its last symbol; its suffix drops the first.
        root_key = np.zeros(1, np.uint64)
        symbol_counts = np.bincount(
            self._symbols[is_train_token], minlength=self._n_symbols
        )
        self.keys = np.append(root_key, extend_hashes(root_key, hashes))
        self.counts = np.append((words.counts + 1)[is_train_doc].sum(), symbol_counts)
        self._histories = self._suffixes = np.full(len(self.keys), ROOT)
        self._levels = [1, len(self.keys)]
        self._grams = np.empty((order, len(self._symbols)), np.int64)
        self._grams[0] = self._symbols + 1
        for lower_order, higher_order in pairwise(self._grams):
            histories = np.roll(lower_order, 1)
            histories[starts] = lower_order[starts]
            higher_order[:] = self._add_level(
                histories, lower_order, hashes, is_train_token
            )

    def _add_level(
        self,
        histories: np.ndarray,
        suffixes: np.ndarray,
        hashes: np.ndarray,
        is_train_token: np.ndarray,
    ) -> np.ndarray:
        """Add the next order of n-grams; return the id of the one ending at each position."""
        symbol_bits = self._n_symbols.bit_length()
        packed, inverse = unique_with_inverse(histories << symbol_bits | self._symbols)
        history = packed >> symbol_bits
        symbol = packed & ((1 << symbol_bits) - 1)
        suffix = np.empty(len(packed), np.int64)
        suffix[inverse] = suffixes
        self.keys = np.append(
            self.keys, extend_hashes(self.keys[history], hashes[symbol])
        )
        self.counts = np.append(
            self.counts, np.bincount(inverse[is_train_token], minlength=len(packed))
        )
        self._histories = np.append(self._histories, history)
        self._suffixes = np.append(self._suffixes, suffix)
        self._levels.append(len(self.keys))
        return inverse + self._levels[-2]

    def _automaton(self, totals: np.ndarray) -> BackoffAutomaton:
        history_counts = totals[: self._levels[-2]]
        backoff_mass = self._smoothing.borrowed_mass(history_counts)
        probs = (totals + 0.5) / (totals[ROOT] + 0.5 * (self._distinct_tokens + 1))
        for start, stop in pairwise(self._levels[1:]):
            history = self._histories[start:stop]
            mass = (
                totals[start:stop]
                + backoff_mass[history] * probs[self._suffixes[start:stop]]
            )
            probs[start:stop] = mass / (history_counts + backoff_mass)[history]

        is_arc = totals > 0
        targets = self._suffixes.copy()
        states = np.flatnonzero(history_counts)
        is_arc[: self._levels[1]] = True
        targets[states] = states
        return BackoffAutomaton(
            state_lengths=np.repeat(
                np.arange(self._order), np.diff([0, *self._levels[:-1]])
            ),
            is_arc=is_arc,
            arc_weights=np.log10(probs),
            arc_targets=targets,
            failure_weights=np.log10(backoff_mass / (history_counts + backoff_mass)),
            failure_targets=self._suffixes,
        )

    def result(self, totals: np.ndarray) -> pa.Table:
        automaton = self._automaton(totals)
        starts = self._bounds[:-1]

        def sum_over_tokens(symbol_values: np.ndarray) -> np.ndarray:
            values = symbol_values[self._symbols]
            values[starts] = 0
            return np.add.reduceat(values, starts)

        return pa.table(
            {
                "doc_id": self._documents["doc_id"],
                "held_out": self._documents["held_out"],
                "n_tokens": np.diff(self._bounds) - 1,
                "n_known": sum_over_tokens(np.sign(totals[1 : self._levels[1]])),
                "train_tokens": np.full(len(starts), totals[ROOT]),
                "base_score": sum_over_tokens(
                    automaton.arc_weights[1 : self._levels[1]]
                ),
                "score": automaton.walk(self._grams, self._bounds, self._order - 1),
            }
        )
