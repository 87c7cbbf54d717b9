"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with
their input columns. ``sf_dir`` is the directory containing ``documents`` and ``labels``.

No stage truncates long texts, and an empty input produces an empty output. Columns other than
``doc_id`` and ``text`` do not affect processing, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.sql import quoted
from feedmill.llm.jaccard_join import drop_near_duplicates
from feedmill.llm.jobs import (
    read_table,
    tokenize_and_pack,
    with_quality_grades,
    with_rule_verdicts,
)
from feedmill.llm.personal_data import fit_tagger, mask_personal_data
from feedmill.llm.personal_examples import generate_synthetic_examples
from feedmill.llm.quality_rules import with_signals
from feedmill.workspace import new_temp_path, save_table, scratch_scope


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as junk or toxic.

    Null text is scored as empty text, and duplicate rows get the same score. Documents with a null
    id are scored but excluded from training. A document with a predicted probability of exactly
    0.5 is kept. If there are no labels, all documents are kept.
    """
    graded_df = with_quality_grades(
        _nest_extra_columns(docs), read_table(spark, sf_dir, "labels")
    )
    return _restore_extra_columns(graded_df.filter("kept"), docs)


def keep_by_rule_votes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the combined vote of the quality rules.

    Null and empty texts are dropped as too short. Ids are ignored, duplicate rows get the same
    result, and a document is kept on a tie.
    """
    return _restore_extra_columns(
        with_rule_verdicts(with_signals(_nest_extra_columns(docs))).filter("kept"), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and identical rows are deduplicated. Rows whose text is null or has no
    words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are
    unchanged, and overlapping spans are merged into one mask.
    """
    masked_df = mask_personal_data(
        _nest_extra_columns(docs), fit_tagger(generate_synthetic_examples(spark))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_masked") > 0, F.length("text")).otherwise(
            F.col("rest.n_chars")
        )
        masked_df = masked_df.withColumn(
            "rest", F.col("rest").withField("n_chars", n_chars)
        )
    return _restore_extra_columns(masked_df, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their ids.

    Null or empty text yields only the end-of-document token. A null ``doc_id`` is preserved, and
    duplicate rows are packed once per occurrence.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_by_rule_votes),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as input to the next.

    A stage's intermediate tables are deleted as soon as its output is saved.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        with scratch_scope():
            docs = save_table(
                stage(spark, docs, sf_dir), new_temp_path(spark, stage_name)
            )
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns in a struct so operators can't replace them."""
    extras_struct = F.struct(
        *(F.col(quoted(name)) for name in docs.columns if name != "text")
    )
    return docs.select("doc_id", "text", extras_struct.alias("rest"))


def _restore_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = (
        name if name == "text" else f"rest.{quoted(name)}" for name in docs.columns
    )
    return nested_df.select(*columns)
