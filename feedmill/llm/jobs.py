"""Jobs that run each operator on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
Vocabulary files are read from ``TOKENIZER_DIR`` unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.errors import FeedError
from feedmill.llm.byte_pairs import encode_and_decode
from feedmill.llm.jaccard_join import find_near_duplicate_groups
from feedmill.llm.language_model import score_documents
from feedmill.llm.merge_transducer import Vocabulary
from feedmill.llm.neighbours import find_nearest_neighbours
from feedmill.llm.ordinal_quality import fit_ordinal_model, grade_documents
from feedmill.llm.packing import pack_documents
from feedmill.llm.personal_data import find_personal_data, fit_tagger
from feedmill.llm.personal_examples import generate_synthetic_examples
from feedmill.llm.personal_patterns import PATTERN_KINDS
from feedmill.llm.quality_rules import apply_quality_rules, with_signals
from feedmill.llm.sharding import make_shard_names, write_shards
from feedmill.llm.style_tree import extract_articles
from feedmill.llm.tokenizing import TextEncoder
from feedmill.sources import storage
from feedmill.workspace import new_temp_path

# Ordinal grades derived from the two labels: harmful, low quality, or suitable for training.
TOXIC, JUNK, CLEAN = range(3)
END_OF_DOCUMENT = 1


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each page, removing site boilerplate."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def group_similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group exact and near-duplicate documents, and count each document's links."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both outputs for auditing."""
    vocabulary = Vocabulary.read(rank_file or _tokenizer_path("byte_bpe_50k.tiktoken"))
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(texts, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, and return the chunks with their checksums."""
    return tokenize_and_pack(read_table(spark, data_dir, "documents")).drop("ids")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, and count the pattern-matched ones by kind."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tagged = find_personal_data(texts, fit_tagger(generate_synthetic_examples(spark)))
    return tagged.withColumn(
        "fixed", F.expr("filter(spans, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(fixed, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans("fixed"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def score_with_language_model(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score every document with an n-gram model trained on an 80% split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), held_out, order)


def vote_on_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality signals for each document, and combine the rule votes into ``kept``."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_rule_verdicts(with_signals(texts).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 64, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to balanced shards, and return their shard assignments."""
    if output_dir and storage.paths_overlap(spark, output_dir, data_dir):
        raise FeedError(
            f"writing shards to {output_dir} would mix them with their input"
        )
    documents = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or new_temp_path(spark, "shards")
    assignments = write_shards(documents, shard_dir, make_shard_names(shards))
    return assignments.select("doc_id", "slot", "shard")


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, and grade every document."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality_grades(texts, read_table(spark, data_dir, "labels")).drop(
        "text"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def with_quality_grades(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add grades, and flag likely clean documents as ``kept``. Without labels, all are kept."""
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    model = fit_ordinal_model(documents, labels.select("doc_id", grade.alias("grade")))
    graded = grade_documents(documents, model, least_grade=CLEAN)
    return graded.withColumn("kept", F.expr("coalesce(tail_probability >= 0.5, true)"))


def with_rule_verdicts(signals: DataFrame) -> DataFrame:
    """Add the quality rule results. Very short or mostly repetitive texts are always rejected."""
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    evaluated = apply_quality_rules(signals).withColumn("base_failed", base_failed)
    return evaluated.withColumn("kept", F.expr("kept AND NOT base_failed"))


def tokenize_and_pack(
    documents: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize with the word-level vocabulary, and return the packed chunks with ``ids_crc32``."""
    vocabulary_path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    encoder = TextEncoder(vocabulary_path, END_OF_DOCUMENT, by_word=True)
    return pack_documents(documents, capacity, encoder=encoder).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FeedError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
