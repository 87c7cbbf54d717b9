from itertools import pairwise, product

import numpy as np
import pytest

from feedmill.llm.crf import WINDOW, LinearChainCrf, PackedSequences, fit_crf

FEATURES = [["x"], ["y"], ["x", "z"]]
LENGTHS = np.array([3, 0, 1, 6, 2, 6])


def path_score(model: LinearChainCrf, token_types: list[int], labels: tuple) -> float:
    score = sum(model.transitions[pair] for pair in pairwise(labels))
    for (position, label), (window_index, offset) in product(
        enumerate(labels), enumerate(WINDOW)
    ):
        in_bounds = 0 <= position + offset < len(token_types)
        for feature in (
            FEATURES[token_types[position + offset]]
            if in_bounds
            else ["beyond the sequence"]
        ):
            score += model.weights[window_index, model.feature_no[feature], label]
    return score


def split_sequences(values: np.ndarray) -> list[list[int]]:
    return [sequence.tolist() for sequence in np.split(values, np.cumsum(LENGTHS)[:-1])]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    feature_index = {"x": 0, "y": 1, "z": 2, "beyond the sequence": 3}
    model = LinearChainCrf(
        feature_index, rng.normal(size=(5, 4, 3)), 3 * rng.normal(size=(3, 3))
    )
    token_types = rng.integers(3, size=LENGTHS.sum())
    decoded = split_sequences(
        model.decode(PackedSequences(FEATURES, token_types, LENGTHS))
    )
    for sequence, labels in zip(split_sequences(token_types), decoded):
        paths = product(range(3), repeat=len(sequence))
        assert tuple(labels) == max(
            paths, key=lambda path: path_score(model, sequence, path)
        )


def test_training_minimizes_regularized_negative_log_likelihood():
    rng = np.random.default_rng(0)
    token_types = rng.integers(3, size=LENGTHS.sum())
    labels = rng.integers(2, size=LENGTHS.sum())
    fitted = fit_crf(
        PackedSequences(FEATURES, token_types, LENGTHS),
        labels,
        2,
        penalty=1,
        max_steps=99,
    )

    def compute_loss(model: LinearChainCrf) -> float:
        loss = ((model.weights**2).sum() + (model.transitions**2).sum()) / 2
        for sequence, true_labels in zip(
            split_sequences(token_types), split_sequences(labels)
        ):
            scores = [
                path_score(model, sequence, path)
                for path in product(range(2), repeat=len(sequence))
            ]
            loss += np.logaddexp.reduce(scores) - path_score(
                model, sequence, true_labels
            )
        return loss

    for _ in range(10):
        perturbed = [
            param + 0.05 * rng.normal(size=param.shape) for param in fitted[1:]
        ]
        assert compute_loss(fitted) < compute_loss(
            LinearChainCrf(fitted.feature_no, *perturbed)
        )
