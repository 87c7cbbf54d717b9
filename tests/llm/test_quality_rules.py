import numpy as np
import pytest

from feedmill.frames import create_local_df
from feedmill.llm import jobs
from feedmill.llm.quality_rules import (
    Rule,
    fit_label_model,
    apply_quality_rules,
    with_signals,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_rows,
    run_reference_sql,
)
from tests.support import assert_same_result, rows


def test_signals_match_reference_sql_for_edge_cases(spark, tmp_path):
    repetition_cases = [
        "a b c a b c",
        "a a a a",
        "a b c",
        "x y\nx y\r\nx y\n \n \nA b C a b c",
        "<#é> |",
    ]
    documents = enumerate(
        [*(text for _, text in EDGE_CASE_ROWS), *repetition_cases, "b c a", "b c a"]
    )
    make_documents(spark, documents).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = jobs.vote_on_quality(spark, str(tmp_path)).drop(
        "kept", "quality_probability"
    )
    assert_same_result(actual_df, run_reference_sql(str(tmp_path), "text_signals.sql"))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], size=(20_000, 1))
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < [0.5, 0.9, 0.7, 1, 0.3]
    signals_df = create_local_df(
        spark, votes.tolist(), ", ".join(f"v{n} int" for n in range(5))
    )
    rules = [Rule(f"rule {n}", bad=f"v{n} < 0", good=f"v{n} > 0") for n in range(5)]
    assert fit_label_model(signals_df, rules).accuracies == pytest.approx(
        accuracies, abs=0.02
    )

    scored_df = apply_quality_rules(signals_df, rules)
    conflicting_votes_df = scored_df.filter("v0 = 1 AND v1 = 0 AND v2 = -1 AND v3 = -1")
    assert set(rows(conflicting_votes_df, "kept")) == {(True,)}


def test_keeps_documents_failing_one_rule_and_rejects_those_failing_several(spark):
    # The low-quality documents are deliberately corrupted prose.
    texts = {
        1: generate_text(1, 100) + " #" * 12,
        2: generate_text(2, 100).replace(" ", "$$$ "),
        3: generate_text(3, 100).replace(" ", " | "),
        4: generate_text(4, 100).upper(),
    } | {doc_id: generate_text(doc_id, 100) for doc_id in range(5, 40)}
    scored_df = apply_quality_rules(with_signals(make_documents(spark, texts.items())))
    assert rows(scored_df.filter("NOT kept"), "doc_id") == [(2,), (3,), (4,)]
    assert scored_df.filter("doc_id = 1 AND n_symbols > 0.1 * n_words").count() == 1


def test_scores_all_edge_case_rows_and_preserves_other_columns(
    odd_documents, no_documents
):
    scored_df = jobs.with_rule_verdicts(with_signals(odd_documents))
    assert scored_df.count() == len(EDGE_CASE_ROWS)
    assert rows(scored_df.filter("kept"), "doc_id", "score") == [
        (doc_id, "theirs") for doc_id in (None, 8, 10, 10)
    ]
    assert rows(apply_quality_rules(with_signals(no_documents)), "kept") == []


def test_job_matches_reference_sql_and_held_out_labels(spark, data_dir):
    scored_df = jobs.vote_on_quality(spark, data_dir)
    expected = run_reference_sql(data_dir, "text_signals.sql")
    assert_same_result(scored_df.drop("kept", "quality_probability"), expected)
    predictions = dict(rows(scored_df.filter("NOT base_failed"), "doc_id", "kept"))
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.99
    )
