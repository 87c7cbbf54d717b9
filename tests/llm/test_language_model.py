import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.llm import jobs
from feedmill.llm.language_model import Smoothing, _BlockNgrams, score_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    run_reference_sql,
    split_words,
)
from tests.support import assert_same_result, rows


class ReferenceNgramModel:
    """Smoothed n-gram model computed from its recursive definition, without an automaton."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter()
        self.histories = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[offset:] for offset in range(order))
            self.histories.update(ngram[offset:-1] for offset in range(order))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            *[" start"] * (self.order - 1),
            *split_words(text, lower=True),
            " end",
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram: tuple) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                history_count + 0.5 * (len(self.vocabulary) + 1)
            )
        pseudocount = Smoothing().strength * max(history_count, 1) ** Smoothing().growth
        return (self.counts[ngram] + pseudocount * self.chance(ngram[1:])) / (
            history_count + pseudocount
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


def make_small_vocabulary_corpus() -> list[tuple]:
    rng = random.Random(0)
    lengths = [1, 2, 3, 254, 255, 256, 257, 700] * 3
    return [
        (100 + i, " ".join(rng.choices("aAbcdefg", k=size)))
        for i, size in enumerate(lengths)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    documents = make_small_vocabulary_corpus() + EDGE_CASE_ROWS
    model = ReferenceNgramModel(
        [text for doc_id, text in documents if (doc_id or 0) % 3 != 1], order
    )
    scored_df = score_documents(
        make_documents(spark, documents),
        F.pmod("doc_id", F.lit(3)) == 1,
        order,
        block_bytes=10_000,
    )
    texts = dict(documents)
    actual = rows(scored_df, "doc_id", "n_tokens", "score")
    assert len(actual) == len(documents)
    for doc_id, n_tokens, score in actual:
        assert n_tokens == len(split_words(texts[doc_id])) + 1
        assert score == pytest.approx(model.score(texts[doc_id]), rel=1e-9)


def test_conditional_probabilities_sum_to_one():
    model = ReferenceNgramModel(
        [text for _, text in make_small_vocabulary_corpus()], order=3
    )
    for history in [("a", "b"), (" start", " start"), ("unseen", "a"), ("a", "unseen")]:
        next_words = [*model.vocabulary, "unseen"]
        assert sum(
            model.chance((*history, word)) for word in next_words
        ) == pytest.approx(1)


def test_scores_are_zero_without_training_documents(odd_documents, no_documents):
    scored_df = score_documents(odd_documents, F.lit(True))
    assert set(rows(scored_df, "n_known", "train_tokens", "base_score", "score")) == {
        (0, 0, 0, 0)
    }
    assert rows(score_documents(no_documents, F.lit(False))) == []


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_holdout(
    spark, data_dir
):
    scored_df = jobs.score_with_language_model(spark, data_dir)
    assert_same_result(
        scored_df.drop("score"), run_reference_sql(data_dir, "word_count_scores.sql")
    )
    model_score, baseline_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > baseline_score


def test_block_scoring_avoids_searchsorted_unique_and_argsort(monkeypatch):
    texts = [text for _, text in make_small_vocabulary_corpus()]
    model = ReferenceNgramModel(texts, order=3)
    documents = pa.table(
        {"doc_id": range(len(texts)), "held_out": [False] * len(texts)}
    )
    for slow_function in ("searchsorted", "unique", "argsort"):
        monkeypatch.delattr(np, slow_function)
    block = _BlockNgrams(
        documents, pa.array(texts), 3, Smoothing(), len(model.vocabulary)
    )
    scores = block.result(block.counts)["score"].to_pylist()
    assert scores == pytest.approx([model.score(text) for text in texts], rel=1e-9)
