import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.ordinal_quality import fit_ordinal_model, grade_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents
from tests.support import rows

RATINGS_SCHEMA = "doc_id long, grade int"
WORD_WEIGHTS = {"fine": 2.0, "great": 3.0, "poor": -2.5, "so": 0.0}
THRESHOLDS = np.array([-1.0, 1.0, 3.5])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model to ratings sampled from a cumulative-link model with known parameters."""
    rng = np.random.default_rng(0)
    word_masks = rng.random((4000, len(WORD_WEIGHTS))) < 0.5
    latent_scores = word_masks @ list(WORD_WEIGHTS.values()) + rng.logistic(
        size=len(word_masks)
    )
    grades = np.array([1, 2, 4, 5])[np.searchsorted(THRESHOLDS, latent_scores)]
    texts = [
        " ".join(["text", *np.array(list(WORD_WEIGHTS))[mask]]) for mask in word_masks
    ]
    ratings_df = create_local_df(
        spark, [*enumerate(grades.tolist()), (1, None), (-1, 9)], RATINGS_SCHEMA
    )
    return fit_ordinal_model(make_documents(spark, enumerate(texts)), ratings_df)


def test_weights_and_thresholds_are_recovered(model):
    assert model.grades.tolist() == [1, 2, 4, 5]
    assert model.thresholds == pytest.approx(THRESHOLDS, abs=0.25)
    assert model.merits(pa.array(list(WORD_WEIGHTS))) == pytest.approx(
        list(WORD_WEIGHTS.values()), abs=0.25
    )


def test_expected_grade_and_tail_probability_are_consistent_with_thresholds(
    spark, model
):
    documents_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (20, "Great, FINE."), (21, "poor")]
    )
    output_columns = "merit", "expected_grade", "tail_probability"
    graded = rows(grade_documents(documents_df, model, least_grade=4), *output_columns)
    assert [np.sign(score) for score, _, _ in graded] == [
        -1,
        *[0] * len(EDGE_CASE_ROWS),
        1,
    ]
    for score, expected_grade, tail_prob in graded:
        exceedance_probs = 1 / (1 + np.exp(model.thresholds - score))
        assert (expected_grade, tail_prob) == pytest.approx(
            (1 + exceedance_probs @ [1, 2, 1], exceedance_probs[1])
        )


def test_handles_single_grade_no_ratings_and_empty_input(
    spark, odd_documents, no_documents
):
    ratings_df = create_local_df(spark, [(1, 3), (10, 3), (8, 0)], RATINGS_SCHEMA)
    single_grade_model = fit_ordinal_model(
        odd_documents, ratings_df, max_example_bytes=10_000
    )
    graded_df = grade_documents(odd_documents, single_grade_model, 3)
    assert set(rows(graded_df, "expected_grade", "tail_probability")) == {(3, 1)}

    untrained_model = fit_ordinal_model(no_documents, ratings_df)
    assert set(
        rows(grade_documents(odd_documents, untrained_model, 3), "tail_probability")
    ) == {(None,)}
    assert rows(grade_documents(no_documents, untrained_model, 3), "merit") == []


def test_drops_low_quality_and_toxic_documents_and_keeps_clean_on_holdout(
    spark, large_data_dir
):
    documents_df = jobs.read_table(spark, large_data_dir, "documents")
    labels_df = jobs.read_table(spark, large_data_dir, "labels")
    graded_df = jobs.with_quality_grades(
        documents_df, labels_df.filter("doc_id % 3 <> 0")
    )
    holdout_df = graded_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates_df = holdout_df.groupBy("quality", "toxic").agg(F.expr("avg(int(kept))"))
    keep_rates = {
        (quality, toxic): rate for quality, toxic, rate in rows(keep_rates_df)
    }
    assert keep_rates.pop((1, 0)) > 0.99
    assert max(keep_rates.values()) < 0.03
