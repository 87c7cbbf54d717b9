import pytest

import corpus_pipeline
from feedmill.frames import create_local_df
from feedmill.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import rows

# The low-quality documents are deliberately corrupted prose; the email address is fictitious.
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 180)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).replace(" ", "### ")
    for doc_id in range(200, 230)
}
TOXIC_DOCS = {
    doc_id: generate_text(doc_id, 120) + " You dimwit." for doc_id in range(300, 330)
}
EDGE_CASE_DOCS = {
    400: generate_text(400, 30),
    401: CLEAN_DOCS[100],
    402: CLEAN_DOCS[101] + " And a little more.",
    403: generate_text(403, 120) + " Write to ann@example.org soon.",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    corpus_path = tmp_path_factory.mktemp("corpus")
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(),
        *EDGE_CASE_ROWS,
    ]
    documents = [(doc_id, text, None, len(text or "")) for doc_id, text in texts]
    documents_df = create_local_df(
        spark, documents, "doc_id long, text string, lang string, n_chars long"
    )
    with_conflicting_columns(documents_df).write.parquet(
        str(corpus_path / "documents.parquet")
    )
    labelled_ids = (
        doc_id for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS if doc_id % 5
    )
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in labelled_ids
    ]
    create_local_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(corpus_path / "labels.parquet")
    )
    return str(corpus_path)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    documents_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results, current_df = {}, documents_df
    for name, stage in corpus_pipeline.STAGES:
        current_df = results[name] = materialize(
            stage(spark, current_df, corpus_dir), name
        )
    doc_ids = {
        name: {doc_id for (doc_id,) in rows(df, "doc_id")}
        for name, df in results.items()
    }

    assert doc_ids["quality_classifier"] >= {*CLEAN_DOCS, *EDGE_CASE_DOCS}
    assert not doc_ids["quality_classifier"] & {*LOW_QUALITY_DOCS, *TOXIC_DOCS}
    assert doc_ids["quality_rules"] == {*CLEAN_DOCS, 401, 402, 403, 8, 10, None}
    assert doc_ids["near_duplicates"] == doc_ids["quality_rules"] - {401, 402}
    assert doc_ids["packing"] == doc_ids["personal_data"] == doc_ids["near_duplicates"]

    assert all(
        results[name].dtypes == documents_df.dtypes for name in list(results)[:-1]
    )
    masked_text = EDGE_CASE_DOCS[403].replace("ann@example.org", "[EMAIL]")
    changed_df = (
        results["personal_data"].exceptAll(documents_df).filter("kept = 'theirs'")
    )
    assert rows(changed_df, "doc_id", "text", "n_chars") == [
        (403, masked_text, len(masked_text))
    ]


def test_empty_corpus_yields_no_rows_and_leaves_only_stage_outputs(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedmill.workspace.shared_folder", lambda spark: str(tmp_path))
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{corpus_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
    remaining_outputs = sorted(
        path.name.split("-")[0] for path in tmp_path.glob("feedmill/*")
    )
    assert remaining_outputs == sorted(name for name, _ in corpus_pipeline.STAGES)
