"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair. The transducer can therefore hypothesise token boundaries and validate each token against the
previous one. A deterministic state is the set of active hypotheses, and a transition emits their
common token prefix. The output delay depends only on the vocabulary. See Berglund, Martens and
van der Merwe, "Constructing a BPE tokenization DFA", 2024.
"""

from __future__ import annotations

import base64
import math
import struct
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.batches import lengths_to_offsets, to_python_list

# A hypothesis holds the tokens not yet emitted and the byte prefix of the next token. The first
# hypothesis of a state assumes that the input ends here, so its prefix is empty.
Hypothesis = tuple[tuple[int, ...], bytes]
State = tuple[Hypothesis, ...]

_INITIAL_STATE: State = (((), b""),)
# Each cached transition uses about 500 bytes, including amortised state storage.
MAX_TRANSITIONS = 600_000
# Each piece's bytes are followed by a sentinel symbol that flushes the pending tokens.
_END_OF_PIECE, _N_SYMBOLS = 256, 257
# With this many pieces or fewer, a scalar loop is faster than a vectorised step.
_SMALL_BATCH_PIECES = 64


class Vocabulary:
    """Token ranks, and the merge rule that builds each token from two lower-ranked tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self.ranks = dict(ranks)
        self.halves = {
            rank: self._halves(token) for token, rank in ranks.items() if token[1:]
        }
        self.merges = {pair: rank for rank, pair in self.halves.items()}
        self.beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.ranks == other.ranks

    def __hash__(self) -> int:
        return len(self.ranks)

    def _halves(self, token: bytes) -> tuple[int, int]:
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] > self.ranks[token]:
                raise ValueError(f"no merge of two earlier tokens makes {token!r}")
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Undoes their merges in reverse order, checking that no merge across the boundary takes
        priority over the merges that consume the two adjacent parts. Ties go to the leftmost merge.
        """
        left_parent_rank = right_parent_rank = math.inf
        while True:
            boundary_rank = self.merges.get((left, right), math.inf)
            if boundary_rank < left_parent_rank and boundary_rank <= right_parent_rank:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                left_parent_rank = left
                left = self.halves[left][1]
            elif right in self.halves:
                right_parent_rank = right
                right = self.halves[right][0]
            else:
                return True


class MergeTransducer:
    """Encodes bytes as token ids, with one table lookup per byte once a transition is cached.

    States and outputs have integer ids. A transition's key combines a state and a symbol, and its
    value packs the next state into the upper 32 bits and the output into the lower 32. Beyond
    ``max_transitions`` the cache is cleared and rebuilt, which does not affect the result.
    """

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = MAX_TRANSITIONS):
        self._vocabulary = vocabulary
        self._max_transitions = max_transitions
        self._outputs: dict[bytes, int] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return a piece's token ids as little-endian unsigned 32-bit integers."""
        return self.encode_each(pa.array([piece], pa.binary()))[0].as_py()

    def encode_each(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of pieces, each in the same format as ``encode``."""
        if len(self._outputs) > self._max_transitions:
            self._outputs = {}
            self._forget()
        lengths = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(b"".join(to_python_list(pieces)), np.uint8).astype(
            np.int16
        )
        offsets = lengths_to_offsets(lengths + 1)
        transitions = self._run(
            np.insert(data, np.cumsum(lengths), _END_OF_PIECE), offsets[:-1]
        )
        emitted = pa.array(list(self._outputs), pa.large_binary()).take(
            transitions.astype(np.uint32)
        )
        by_piece = pa.LargeListArray.from_arrays(offsets, emitted)
        return pc.binary_join(by_piece, pa.scalar(b"", emitted.type))

    def _run(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the transition taken on each symbol.

        Pieces advance in vectorised steps, and the few longest finish in a scalar loop.
        """
        transitions, state_ids = np.empty(len(symbols), np.int64), np.zeros(
            len(positions), np.int64
        )
        while len(positions) > _SMALL_BATCH_PIECES:
            if len(self._moves) >= self._max_transitions:
                state_ids = np.array(self._forget(*state_ids))
            step_symbols = symbols[positions]
            transitions[positions] = step_transitions = self._look_up(
                state_ids * _N_SYMBOLS + step_symbols
            )
            is_active = step_symbols != _END_OF_PIECE
            positions, state_ids = (
                positions[is_active] + 1,
                step_transitions[is_active] >> 32,
            )

        for position, state in zip(
            positions.tolist(), [self._states[state_id] for state_id in state_ids]
        ):
            state_id, symbol = self._number(state), None
            while symbol != _END_OF_PIECE:
                if len(self._moves) >= self._max_transitions:
                    (state_id,) = self._forget(state_id)
                symbol = symbols.item(position)
                transitions[position] = transition = self._move(
                    state_id * _N_SYMBOLS + symbol
                )
                position, state_id = position + 1, transition >> 32
        return transitions

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, overwriting slots on a miss."""
        cached_keys, transitions = self._slots.take(keys % len(self._slots), axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
        fetched = np.fromiter(
            map(self._move, missing_keys.tolist()), np.int64, len(missing_keys)
        )
        slots, first_idx = np.unique(missing_keys % len(self._slots), return_index=True)
        self._slots[slots] = np.column_stack([missing_keys, fetched])[first_idx]
        transitions[misses] = fetched[inverse]
        return transitions

    def _move(self, key: int) -> int:
        transition = self._moves.get(key)
        if transition is None:
            state_id, symbol = divmod(key, _N_SYMBOLS)
            state = self._states[state_id]
            is_end = symbol == _END_OF_PIECE
            next_state, emitted = (
                (_INITIAL_STATE, state[0][0]) if is_end else self.advance(state, symbol)
            )
            output_id = self._outputs.setdefault(_pack_ids(emitted), len(self._outputs))
            transition = self._moves[key] = self._number(next_state) << 32 | output_id
        return transition

    def _number(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _forget(self, *active_ids: int) -> list[int]:
        """Clear the transition cache, and return new ids for the active states."""
        active_states = [self._states[state_id] for state_id in active_ids]
        self._states, self._numbers, self._moves = (
            [_INITIAL_STATE],
            {_INITIAL_STATE: 0},
            {},
        )
        self._slots = np.full((3 * self._max_transitions + 1, 2), -1, np.int64)
        return list(map(self._number, active_states))

    def advance(self, state: State | None, byte: int) -> tuple[State, tuple[int, ...]]:
        """Consume a byte; return the next state and emitted tokens. None is the initial state."""
        vocabulary = self._vocabulary
        next_byte = bytes([byte])
        complete, incomplete = None, []
        for tokens, prefix in reversed(state or _INITIAL_STATE):
            prefix += next_byte
            if complete is None and (token := vocabulary.ranks.get(prefix)) is not None:
                if not tokens or vocabulary.stay_apart(tokens[-1], token):
                    complete = (*tokens, token)
            if prefix in vocabulary.beginnings:
                incomplete.append((tokens, prefix))

        n_common = len(complete)
        for tokens, _ in incomplete:
            while tokens[:n_common] != complete[:n_common]:
                n_common -= 1
        hypotheses = [(complete, b""), *reversed(incomplete)]
        return (
            tuple([(tokens[n_common:], prefix) for tokens, prefix in hypotheses]),
            complete[:n_common],
        )


def _pack_ids(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
