"""Score text quality with weak supervision: rules vote, weighted by their learned accuracies.

Each rule is a labelling function that votes good or bad, or abstains. Assuming independent errors,
expectation-maximisation estimates each rule's accuracy from agreement across the corpus, without
labels. Texts are kept based on their probability of being good, so one negative vote need not
reject a good text. See Ratner et al., "Data programming: creating large training sets, quickly",
2016.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.frames import collect_bounded
from feedmill.llm.batches import add_arrow_columns, to_python_list, to_valid_utf8
from feedmill.llm.words import TokenizedTexts
from feedmill.workspace import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_plain_words",
    "n_stop_words",
    "n_commonest_word",
    "n_lines",
    "n_sentence_lines",
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was as with be by are this at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al
""".split()

_SYMBOL = re.compile(r"[#*$%&|<>]")
_PLAIN_SHAPE = re.compile(r"""["'(~]?[Aa]a*(?:['"-][Aa]a*)*["')]?[.,;:!?]?["')]?""")
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "»", "。")
_WHITE_SPACE = " \t\n\v\f\r"
# Each rule has three possible votes, so this keeps the vote patterns within the collect limit.
MAX_RULES = 12


class Rule(NamedTuple):
    """Votes -1 if ``bad`` is true, else 1 if ``good`` is true, else 0. Both are SQL predicates."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("length", bad="n_words < 50"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("letters", bad="n_letters < 0.75 * word_chars"),
    Rule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("one_word", bad="n_commonest_word > 0.25 * n_words"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.02 * n_words",
        good="n_stop_words > 0.08 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentence_lines < 0.2 * n_lines",
        good="n_sentence_lines > 0.6 * n_lines",
    ),
)


class LabelModel(NamedTuple):
    """Each rule's accuracy when it does not abstain. Assumes equal priors for good and bad."""

    rules: Sequence[Rule]
    accuracies: np.ndarray

    def probability(self) -> Column:
        """Return the probability that a row is good, given its signal columns."""
        weights = _log_odds(self.accuracies).tolist()
        logit = sum(rule.vote() * weight for rule, weight in zip(self.rules, weights))
        return 1 / (1 + F.exp(-logit))


def with_signals(documents_df: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` counts for each full text, replacing existing columns with those names.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts any of ``#*$%&|<>``. Blank
    lines are ignored; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts words in a trigram that occurs more than once. All are 0 for a null or empty text.
    """
    return add_arrow_columns(
        documents_df,
        to_valid_utf8(),
        _compute_signals,
        ", ".join(f"{name} long" for name in SIGNALS),
    )


def apply_quality_rules(
    signals_df: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit the label model on all rows, and add ``quality_probability`` and ``kept``.

    ``kept`` is true if the probability is at least ``threshold``. Rules abstain on null signals,
    and the probability is 0.5 if all abstain. Duplicate rows all count towards the fit and get the
    same score. Existing columns with the output names are replaced. The input is materialized
    once, so drop unused columns first.
    """
    materialized_df = materialize(signals_df, "signals")
    probability = fit_label_model(materialized_df, rules).probability()
    return materialized_df.withColumns(
        {"quality_probability": probability, "kept": probability >= threshold}
    )


def fit_label_model(
    signals_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    prior_accuracy: float = 0.8,
    prior_weight: float = 0.001,
) -> LabelModel:
    """Estimate rule accuracies from the row count of each vote pattern.

    Estimates are smoothed towards ``prior_accuracy`` with a pseudo-count of ``prior_weight`` times
    the row count, so a rule that always abstains keeps the prior. Accuracies are clipped to at
    least 0.5, so a vote never gets a negative weight.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"expected 1 to {MAX_RULES} rules")
    pattern_counts_df = signals_df.groupBy(
        F.array(*(rule.vote() for rule in rules))
    ).count()
    pattern_counts = sorted(
        collect_bounded(pattern_counts_df, "vote patterns", 3 ** len(rules))
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    frequencies = np.array([count for _, count in pattern_counts], float)
    frequencies /= frequencies.sum()

    accuracies = np.full(len(rules), prior_accuracy)
    for _ in range(1000):
        p_good = 1 / (1 + np.exp(-votes @ _log_odds(accuracies)))
        expected_correct = (frequencies * p_good) @ (votes > 0) + (
            frequencies * (1 - p_good)
        ) @ (votes < 0)
        estimates = (expected_correct + prior_weight * prior_accuracy) / (
            frequencies @ (votes != 0) + prior_weight
        )
        accuracies, prev_accuracies = np.maximum(estimates, 0.5), accuracies
        if np.abs(accuracies - prev_accuracies).max() < 1e-9:
            break
    return LabelModel(rules, accuracies)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _compute_signals(texts: pa.Array) -> list:
    words = TokenizedTexts(texts)
    shapes, shape_ids = words.shapes()

    def sum_by_shape(count_fn: Callable[[str], int]) -> np.ndarray:
        return words.total(np.array(list(map(count_fn, shapes)), np.int64)[shape_ids])

    is_stop_word = pc.is_in(
        words.vocabulary, pa.array(STOP_WORDS, words.vocabulary.type)
    )
    n_commonest_word, n_repeat_words = _count_repeats(words)
    n_lines, n_dup_lines, n_sentence_lines = zip(
        *map(_count_lines, to_python_list(texts))
    )
    signals = {
        "n_words": words.counts,
        "word_chars": sum_by_shape(len),
        "n_symbols": sum_by_shape(lambda shape: len(_SYMBOL.findall(shape))),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "n_letters": sum_by_shape(lambda shape: shape.count("A") + shape.count("a")),
        "n_capitals": sum_by_shape(lambda shape: shape.count("A")),
        "n_letterless_words": sum_by_shape(lambda shape: "a" not in shape.lower()),
        "n_plain_words": sum_by_shape(
            lambda shape: bool(_PLAIN_SHAPE.fullmatch(shape))
        ),
        "n_stop_words": words.total(is_stop_word.to_numpy(zero_copy_only=False)),
        "n_commonest_word": n_commonest_word,
        "n_lines": n_lines,
        "n_sentence_lines": n_sentence_lines,
    }
    return [signals[name] for name in SIGNALS]


def _count_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's highest word frequency and its number of words in repeated trigrams."""

    def extend_ngrams(prefix_ids: np.ndarray, offset: int) -> np.ndarray:
        pairs = prefix_ids * len(words.vocabulary) + np.roll(words.codes, -offset)
        return np.unique(pairs, return_inverse=True)[1]

    unigram_ids = extend_ngrams(words.text_no, 0)
    max_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_word_counts, words.text_no, np.bincount(unigram_ids)[unigram_ids])

    starts = np.flatnonzero(words.text_no[:-2] == words.text_no[2:])
    trigram_ids = extend_ngrams(extend_ngrams(unigram_ids, 1), 2)[starts]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    in_repeated_trigram = np.zeros(len(words.codes), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    return max_word_counts, np.bincount(
        words.text_no[in_repeated_trigram], minlength=len(words.counts)
    )


def _count_lines(text: str) -> tuple[int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    n_sentence_lines = sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), n_sentence_lines
