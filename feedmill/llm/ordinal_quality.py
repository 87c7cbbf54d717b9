"""Text quality grading with ordinal (cumulative-link) regression on hashed word features.

A single weight vector gives each text a latent score, ``merit``, which ordered thresholds divide
into grades: P(grade >= k) = sigmoid(merit - threshold k). Every rating therefore informs every
grade, and the cumulative probabilities can't cross. See McCullagh, "Regression models for ordinal
data", 1980.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.frames import create_local_df
from feedmill.llm.batches import (
    add_arrow_columns,
    lengths_to_offsets,
    to_python_list,
    run_starts,
    iter_slices,
    to_valid_utf8,
)
from feedmill.llm.optimizing import minimize
from feedmill.llm.words import TokenizedTexts, brief, hash_strings

FEATURE_BITS = 22
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 32 << 20

_PROSE_SHAPE_PATTERN = re.compile(
    r"""["'(]?(A?a|A|9)([-'".,](A?a|9))*["')]?[.,;:!?]?"""
)


class OrdinalModel(NamedTuple):
    """A fitted ordinal regression model.

    ``thresholds[k]`` separates ``grades[k]`` from the next grade. ``slots`` holds the hash slots of
    the selected features only.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def merits(self, texts: pa.Array) -> np.ndarray:
        text_idx, slots, values = extract_hashed_features(texts)
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        return np.bincount(
            text_idx, dense_weights[slots] * values, minlength=len(texts)
        ).astype(float)

    def grade_probabilities(self, scores: np.ndarray) -> np.ndarray:
        edges = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_sigmoid(edges - scores[:, None]), axis=1)


def grade_documents(
    documents: DataFrame, model: OrdinalModel, least_grade: float
) -> DataFrame:
    """Add ``merit``, ``expected_grade`` and ``tail_probability``, i.e. P(grade >= ``least_grade``).

    The full text is scored. Null or empty text has a merit of 0. A model fitted on no ratings gives
    null for the other two columns. All rows are kept; columns with the same names are replaced.
    """

    def predict(texts: pa.Array) -> tuple:
        scores = model.merits(texts)
        if not len(model.grades):
            return scores, [None] * len(texts), [None] * len(texts)
        probs = model.grade_probabilities(scores)
        return (
            scores,
            probs @ model.grades,
            probs[:, model.grades >= least_grade].sum(axis=1),
        )

    schema = "merit double, expected_grade double, tail_probability double"
    return add_arrow_columns(documents, to_valid_utf8(), predict, schema)


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.025,
    min_z_score: float = 3.0,
) -> OrdinalModel:
    """Fit a model on documents with a numeric ``grade`` in ``ratings``, joined on ``doc_id``.

    Documents are sampled by id hash, up to ``max_examples`` full texts and ``max_example_bytes`` in
    total. Null grades and unknown ids are skipped; a document yields one example per distinct
    grade. A feature is selected if its correlation with the grades exceeds ``min_z_score`` standard
    errors. Stronger correlation lowers the L2 penalty on its standardised weight, so a few
    predictive words stand out from the thousands that occur in a long text by chance.
    """
    examples = _sample_examples(documents, ratings, max_examples, max_example_bytes)
    schema = "doc_id long, grade double, slots array<int>, values array<float>"
    sample = examples.mapInArrow(_featurize, schema).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))

    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(sample["slots"]).to_numpy()
    )
    slots, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("slots", "values")
    )
    slots, columns = np.unique(slots, return_inverse=True)
    design = _DesignMatrix(rows, columns, values, len(slots))
    correlations, stds = _correlations(design, labels)
    selected = correlations * np.sqrt(len(labels)) > min_z_score
    penalties = penalty * (stds[selected] / correlations[selected] ** 2) ** 2
    thresholds, weights = _maximize_likelihood(design.keep(selected), labels, penalties)
    return OrdinalModel(grades, thresholds, slots[selected], weights)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as parallel arrays of text index, hash slot and value.

    Words are lowercased and stripped of surrounding punctuation. Each has the value 1 regardless of
    text length, so that an insult isn't diluted. A word's form is its shape, or "repeated" if it
    equals an adjacent word. Each form gets a presence feature and a frequency feature (the square
    root of its relative frequency). Forms unusual for prose also share one frequency feature.
    """
    words = TokenizedTexts(texts)
    normalized_vocab = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))
    shapes, shape_idx = words.shapes()
    forms = [*map(brief, shapes), "repeated"]
    form_idx = shape_idx[words.codes]
    repeats = np.flatnonzero(
        (np.diff(words.codes) == 0) & (np.diff(words.text_no) == 0)
    )
    form_idx[repeats] = form_idx[repeats + 1] = len(shapes)
    is_unusual = np.array([not _PROSE_SHAPE_PATTERN.fullmatch(form) for form in forms])[
        form_idx
    ]

    def encode_frequency(
        text_idx: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keys = np.sort(text_idx << FEATURE_BITS | slots)
        starts = run_starts(keys)
        counts = np.diff(starts, append=len(keys))
        return keys[starts], np.sqrt(
            counts / words.counts[keys[starts] >> FEATURE_BITS]
        )

    def encode_presence(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = encode_frequency(words.text_no, hashes)
        return keys, np.ones_like(values)

    keys, values = zip(
        encode_presence(hash_strings(to_python_list(normalized_vocab))[words.codes]),
        encode_presence(hash_strings([f"has {form}" for form in forms])[form_idx]),
        encode_frequency(
            words.text_no,
            hash_strings([f"share of {form}" for form in forms])[form_idx],
        ),
        encode_frequency(words.text_no[is_unusual], hash_strings(["unusual forms"])),
    )
    return *np.divmod(np.concatenate(keys), 1 << FEATURE_BITS), np.concatenate(values)


def _sample_examples(
    documents: DataFrame, ratings: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    )
    valid_ratings = ratings.selectExpr("doc_id", "CAST(grade AS double)").dropna()
    candidates = (
        texts.select("doc_id", F.octet_length("text").alias("size"))
        .groupBy("doc_id")
        .agg(F.max("size").alias("size"))
        .join(valid_ratings.distinct(), "doc_id")
        .filter(F.col("size") <= max_bytes)
        .orderBy(F.xxhash64("doc_id"), "grade")
        .take(max_examples)
    )
    cumulative_sizes = accumulate(row.size for row in candidates)
    selected = [
        row for row, total in zip(candidates, cumulative_sizes) if total <= max_bytes
    ]
    sample = create_local_df(
        documents.sparkSession, selected, "doc_id long, size int, grade double"
    )
    examples = texts.join(F.broadcast(sample), "doc_id")
    return examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in iter_slices(batch["text"]):
            text_idx, slots, values = extract_hashed_features(texts)
            order = np.argsort(text_idx, kind="stable")
            offsets = lengths_to_offsets(
                np.bincount(text_idx, minlength=len(texts))
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(start, len(texts)),
                    "grade": batch["grade"].slice(start, len(texts)),
                    "slots": pa.ListArray.from_arrays(
                        offsets, slots[order].astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(
                        offsets, values[order].astype(np.float32)
                    ),
                }
            )
            start += len(texts)


class _DesignMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def keep(self, column_mask: np.ndarray) -> _DesignMatrix:
        mask = column_mask[self.columns]
        new_idx = lengths_to_offsets(column_mask)
        return _DesignMatrix(
            self.rows[mask], new_idx[self.columns[mask]], self.values[mask], new_idx[-1]
        )


def _correlations(
    design: _DesignMatrix, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's maximum absolute correlation with the grade, and its standard deviation.

    The maximum is taken over the indicators ``grade == k`` and ``grade > k``.
    """

    def column_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(design.columns, values, design.width) / len(labels)

    stds = np.sqrt(
        (column_means(design.values**2) - column_means(design.values) ** 2).clip(
            min=1e-9
        )
    )
    max_correlations = np.zeros(design.width)
    for label in range(labels.max()):
        for indicator in (labels == label, labels > label):
            standardized = (indicator - indicator.mean()) / indicator.std()
            covariances = column_means(design.values * standardized[design.rows])
            max_correlations = np.maximum(max_correlations, np.abs(covariances) / stds)
    return max_correlations, stds


def _maximize_likelihood(
    design: _DesignMatrix, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds and weights by penalised maximum likelihood.

    The parameter vector holds the first threshold, the log gaps between thresholds and the weights.
    """
    n_cuts = labels.max()

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:n_cuts].clip(max=50))])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = unpack_thresholds(params)
        weights = params[n_cuts:]
        scores = np.bincount(
            design.rows, design.values * weights[design.columns], len(labels)
        )
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_margin = scores - edges[labels]
        upper_margin = edges[labels + 1] - scores
        # Factor sigmoid(upper_margin) - sigmoid(-lower_margin) to keep precision in the tails.
        gap_factor = -np.expm1(-np.diff(edges).clip(min=1e-12))[labels]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()

        grad_lower = _sigmoid(-lower_margin) + 1 / gap_factor - 1
        grad_upper = 1 - _sigmoid(-upper_margin) - 1 / gap_factor
        grad_edges = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_cuts = np.cumsum(grad_edges[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_terms = -(grad_lower + grad_upper)[design.rows] * design.values
        grad_weights = (
            np.bincount(design.columns, grad_terms, design.width) + penalties * weights
        )
        return loss + penalties @ weights**2 / 2, np.concatenate(
            [grad_cuts, grad_weights]
        )

    # Common and rare features differ greatly in curvature, so precondition with an estimate of the
    # Hessian diagonal near the optimum.
    sum_squares = np.bincount(design.columns, design.values**2, design.width)
    curvatures = np.concatenate(
        [np.full(n_cuts, 0.01 * len(labels)), 0.01 * sum_squares + penalties]
    )
    solution = minimize(
        loss_and_gradient, np.zeros(len(curvatures)), 300, curvatures=curvatures
    )
    return unpack_thresholds(solution), solution[n_cuts:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
