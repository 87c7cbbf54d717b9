"""Train models on the current delivery and score it. Predictive jobs report holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.frames import create_local_df
from feedmill.functions.columns import FeedColumns, attribute_name_at
from feedmill.models import linear
from feedmill.models.examples import ShareVectors, build_flag_examples
from feedmill.models.principal_components import fit_pca
from feedmill.models.recommender import Recommender, hold_out_one_purchase
from feedmill.models.segments import segment_consumers
from feedmill.operators.value_checks import MIN_BIRTH_DATE
from feedmill.plans.as_of import AS_OF
from feedmill.sources.tables import INTERESTS, POPULATION, PURCHASES, SHARES, FeedTables
from feedmill.workspace import save_table

logger = logging.getLogger(__name__)


def mail_response_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a mail response classifier on interests, save it, and score every consumer."""
    tables = FeedTables(spark, data_dir, output_dir)
    interests = tables.dictionary.subject(INTERESTS).attributes
    response_expr = (
        FeedColumns(tables.feed).cell(tables.dictionary[names.MAIL_RESPONDER]).value
    )
    label_expr = f"CASE {response_expr} WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label"
    examples_df = build_flag_examples(tables.current_rows, interests, [label_expr])

    model = linear.fit_classifier(examples_df, interests)
    model.save(spark, tables.output("response_model"))
    score = model.probability(interests).alias("score")
    scored_df = examples_df.select("consumer_key", "label", "is_holdout", score)
    _report_metrics(
        tables, "response_model_quality", linear.evaluate_classifier(scored_df)
    )
    return scored_df


def impute_birth_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = AS_OF.year,
) -> DataFrame:
    """Estimate every consumer's birth year from their interests and purchases."""
    tables = FeedTables(spark, data_dir, output_dir)
    flags = (
        tables.dictionary.subject(INTERESTS).flags
        + tables.dictionary.subject(PURCHASES).flags
    )
    birth_year_exprs = FeedColumns(tables.feed).converted(
        [tables.dictionary[names.BIRTH_YEAR]]
    )
    year = F.col(names.BIRTH_YEAR).cast("int")
    min_year = MIN_BIRTH_DATE.year
    examples_df = build_flag_examples(
        tables.current_rows, flags, birth_year_exprs
    ).withColumn("label", F.when(year.between(min_year, this_year), year))

    model = linear.fit_regression(
        examples_df, flags, default=(min_year + this_year) / 2
    )
    prediction = F.least(
        F.greatest(model.value(flags), F.lit(min_year)), F.lit(this_year)
    )
    predictions_df = examples_df.withColumn("prediction", prediction)
    _report_metrics(
        tables, "birth_year_quality", linear.evaluate_regressor(predictions_df)
    )
    return predictions_df.selectExpr(
        "consumer_key",
        "label AS known_year",
        "is_holdout",
        "prediction AS predicted_year",
    )


def neighbourhood_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_count: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster consumers by the household shares of their area, and save the segment means."""
    tables = FeedTables(spark, data_dir, output_dir)
    vectors = ShareVectors.of(
        tables.current_rows, tables.dictionary.subject(SHARES).shares
    )
    assignments_df, segments_df = segment_consumers(vectors, segment_count, seed)
    save_table(segments_df, tables.output("segments"))
    return assignments_df


def population_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Fit PCA on the population shares, save the consumer scores, and return the loadings."""
    tables = FeedTables(spark, data_dir, output_dir)
    shares = tables.dictionary.subject(POPULATION).shares
    loadings_df, scores_df = fit_pca(tables.current_rows, shares, count)
    save_table(scores_df, tables.output("component_scores"))
    return loadings_df


def recommend_purchase_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, picks: int = 5
) -> DataFrame:
    """Recommend the top ``picks`` new purchase categories for each buyer."""
    tables = FeedTables(spark, data_dir, output_dir)
    purchases = tables.dictionary.subject(PURCHASES).flags
    buyers_df = build_flag_examples(tables.current_rows, purchases).filter(
        "size(flags) > 0"
    )
    baskets_df = hold_out_one_purchase(buyers_df).select(
        "consumer_key", "flags", "hidden"
    )

    model = Recommender.fit(baskets_df, len(purchases))
    _report_metrics(tables, "recommendation_quality", model.quality(baskets_df, picks))
    recommendations_df = model.recommend(baskets_df, picks).selectExpr(
        "*", "posexplode(picks) AS (place, pick)"
    )
    return recommendations_df.selectExpr(
        "consumer_key",
        "place + 1 AS pick_rank",
        f"{attribute_name_at('pick', purchases)} AS output_name",
    )


def _report_metrics(
    tables: FeedTables, name: str, metrics: dict[str, float | None]
) -> None:
    """Log the metrics and save them under ``name`` in the job's output directory."""
    logger.info("%s: %s", name, metrics)
    metrics_df = create_local_df(
        tables.spark, metrics.items(), "measure string, value double"
    )
    save_table(metrics_df.coalesce(1), tables.output(name))
