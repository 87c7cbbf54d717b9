"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

See Lafferty, McCallum and Pereira, "Conditional random fields", 2001.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from feedmill.llm.batches import lengths_to_offsets
from feedmill.llm.optimizing import minimize

# Context window: a token's label is scored using the features of the tokens at these offsets.
WINDOW = (-2, -1, 0, 1, 2)
_BOUNDARY_FEATURES = ["beyond the sequence"]


class PackedSequences:
    """Token sequences packed in time-major order, sorted by descending length.

    The sequences active at each time step are a prefix of those active at the previous step, so
    each step is a contiguous slice and needs no padding. Each token is represented by its type id,
    an index into ``features``.
    """

    def __init__(
        self,
        features: Sequence[Sequence[str]],
        type_ids: np.ndarray,
        lengths: np.ndarray,
    ):
        self.features = [*features, _BOUNDARY_FEATURES]
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        bounds = lengths_to_offsets(batch_sizes)
        self._bounds = bounds.tolist()
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_ids = order[np.arange(len(type_ids)) - bounds[steps]]
        # Maps each packed position to the token's index in the input order.
        self.origins = lengths_to_offsets(lengths)[sequence_ids] + steps
        self.neighbours = [
            np.where(
                (steps + offset >= 0) & (steps + offset < lengths[sequence_ids]),
                type_ids.take(self.origins + offset, mode="clip"),
                len(features),
            )
            for offset in WINDOW
        ]

    def links(self) -> Iterator[tuple[slice, slice]]:
        """Yield aligned (previous, current) token slices for each time step after the first."""
        for prev_start, start, stop in zip(
            self._bounds, self._bounds[1:], self._bounds[2:]
        ):
            yield slice(prev_start, prev_start + stop - start), slice(start, stop)

    def indicators(self, feature_index: dict[str, int]) -> np.ndarray:
        """Return a binary matrix with one row per token type and one column per indexed feature."""
        matrix = np.zeros((len(self.features), len(feature_index)), np.float32)
        for row, names in zip(matrix, self.features):
            row[[feature_index[name] for name in names if name in feature_index]] = 1
        return matrix

    def emissions(self, type_scores: np.ndarray) -> np.ndarray:
        """Return (token, label) emission scores from scores indexed by (offset, type, label)."""
        total = type_scores[0].take(self.neighbours[0], axis=0)
        for scores, type_ids in zip(type_scores[1:], self.neighbours[1:]):
            total += scores.take(type_ids, axis=0)
        return total


class LinearChainCrf(NamedTuple):
    """A trained linear-chain CRF.

    ``weights`` is indexed by (offset, feature, label) and ``transitions`` by (label, next label).
    """

    feature_no: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Return the most probable labels using Viterbi decoding. Ties go to the lower label."""
        emissions = sequences.emissions(
            sequences.indicators(self.feature_no) @ self.weights
        )
        scores = np.ascontiguousarray(emissions.T)
        step_pairs = list(sequences.links())
        transitions = self.transitions[:, :, None]
        for prev, curr in step_pairs:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
            # Only relative scores matter, so normalise to preserve precision on long sequences.
            scores[:, curr] -= scores[0, curr]

        labels = scores.argmax(axis=0)
        for prev, curr in reversed(step_pairs):
            labels[prev] = (scores[:, prev] + self.transitions[:, labels[curr]]).argmax(
                axis=0
            )
        unpacked_labels = np.empty_like(labels)
        unpacked_labels[sequences.origins] = labels
        return unpacked_labels


def fit_crf(
    sequences: PackedSequences,
    labels: np.ndarray,
    n_labels: int,
    penalty: float,
    max_steps: int,
) -> LinearChainCrf:
    """Fit a CRF by maximising the log-likelihood minus the L2 term ``penalty * ||w||^2 / 2``."""
    feature_names = sorted({name for names in sequences.features for name in names})
    feature_index = {name: index for index, name in enumerate(feature_names)}
    indicators, labels = (
        sequences.indicators(feature_index).astype(float),
        labels[sequences.origins],
    )
    positions = np.arange(len(labels))
    observed_counts = np.zeros((n_labels, n_labels))
    for prev, curr in sequences.links():
        np.add.at(observed_counts, (labels[prev], labels[curr]), 1)
    flat_indices = [
        (ids[:, None] * n_labels + range(n_labels)).ravel()
        for ids in sequences.neighbours
    ]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(params, [-n_labels * n_labels])
        return weights.reshape(len(WINDOW), -1, n_labels), transitions.reshape(
            n_labels, -1
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack_params(params)
        emissions = sequences.emissions(indicators @ weights)
        log_z, residuals, expected_counts = _forward_backward(
            sequences, emissions, transitions
        )
        loss = (
            log_z
            - emissions[positions, labels].sum()
            - (transitions * observed_counts).sum()
        )
        residuals[positions, labels] -= 1
        type_grad = [
            np.bincount(idx, residuals.ravel(), len(indicators) * n_labels)
            for idx in flat_indices
        ]
        weight_grad = indicators.T @ np.reshape(type_grad, (len(WINDOW), -1, n_labels))
        gradient = np.concatenate(
            [weight_grad.ravel(), (expected_counts - observed_counts).ravel()]
        )
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    initial_params = np.zeros((len(WINDOW) * len(feature_names) + n_labels) * n_labels)
    fitted_params = minimize(
        loss_and_gradient, initial_params, max_steps, tolerance=1e-4
    )
    return LinearChainCrf(
        feature_index, *unpack_params(fitted_params.astype(np.float32))
    )


def _forward_backward(
    sequences: PackedSequences, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, token label marginals and expected transition counts."""
    max_scores = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_scores)
    exp_transitions = np.exp(transitions)
    scales = exp_emissions.sum(axis=1, keepdims=True)
    alpha = exp_emissions / scales
    step_pairs = list(sequences.links())
    for prev, curr in step_pairs:
        unscaled_alpha = alpha[prev] @ exp_transitions * exp_emissions[curr]
        scales[curr] = unscaled_alpha.sum(axis=1, keepdims=True)
        alpha[curr] = unscaled_alpha / scales[curr]

    beta = np.ones_like(alpha)
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_pairs):
        weighted_beta = exp_emissions[curr] * beta[curr] / scales[curr]
        beta[prev] = weighted_beta @ exp_transitions.T
        pair_sums += alpha[prev].T @ weighted_beta
    return (
        np.log(scales).sum() + max_scores.sum(),
        alpha * beta,
        pair_sums * exp_transitions,
    )
