"""Linear models that predict mail response and birth year from consumer flags."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import collect_bounded, create_local_df
from feedmill.functions.sql import double_array_literal
from feedmill.workspace import save_table

# L2 regularization strengths. They are divided by the row count, so they matter less as data grows.
RESPONSE_PRIOR = 10.0
REGRESSION_PRIOR = 30.0


@dataclass(frozen=True)
class FlagModel:
    """A linear model over binary flags. Weights are keyed by name, so flags can be reordered."""

    intercept: float
    weights: Mapping[str, float]

    def value(self, flags: Sequence[Attribute]) -> Column:
        """Return the linear predictor for the ``flags`` column, which indexes the given attributes."""
        weights = double_array_literal(
            self.weights.get(flag.name, 0.0) for flag in flags
        )
        weight_sum = F.expr(
            f"aggregate(flags, 0D, (sum, flag) -> sum + {weights}[flag])"
        )
        return self.intercept + weight_sum

    def probability(self, flags: Sequence[Attribute]) -> Column:
        return 1 / (1 + F.exp(-self.value(flags)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of weights; the intercept row has a null ``output_name``."""
        rows = [(None, self.intercept), *self.weights.items()]
        save_table(
            create_local_df(spark, rows, "output_name string, weight double").coalesce(
                1
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlagModel:
        weights = dict(collect_bounded(spark.read.parquet(path), "model weights"))
        return cls(weights.pop(None), weights)


def fit_classifier(examples: DataFrame, flags: Sequence[Attribute]) -> FlagModel:
    """Fit a logistic regression for a 0/1 ``label``, excluding unlabelled and holdout examples."""
    training = examples.filter("NOT is_holdout AND label IS NOT NULL")
    count, positives = training.agg(F.count("*"), F.expr("count_if(label = 1)")).first()
    if positives in (0, count):
        return FlagModel(math.log((positives + 1) / (count - positives + 1)), {})
    estimator = LogisticRegression(
        regParam=RESPONSE_PRIOR / count, standardization=False, tol=1e-4
    )
    return _fit(estimator, training, flags)


def fit_regression(
    examples: DataFrame, flags: Sequence[Attribute], default: float
) -> FlagModel:
    """Fit a ridge regression for ``label`` in one pass. With no training data, predict ``default``."""
    training = examples.filter("NOT is_holdout AND label IS NOT NULL")
    count, mean, stddev = training.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not stddev:
        return FlagModel(default if mean is None else mean, {})
    # Spark divides the penalty by the label's standard deviation.
    penalty = REGRESSION_PRIOR * stddev / count
    estimator = LinearRegression(
        regParam=penalty, standardization=False, solver="normal"
    )
    return _fit(estimator, training, flags)


def _fit(
    estimator: LogisticRegression | LinearRegression,
    training: DataFrame,
    flags: Sequence[Attribute],
) -> FlagModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(index) for index in range(len(flags))],
        inputCol="flags",
        outputCol="features",
    )
    tokens = training.selectExpr(
        "double(label) AS label", "cast(flags AS array<string>) AS flags"
    )
    model = estimator.fit(vectorizer.transform(tokens))
    weights = zip(flags, model.coefficients.toArray().tolist(), strict=True)
    return FlagModel(model.intercept, {flag.name: weight for flag, weight in weights})


def evaluate_classifier(predictions: DataFrame) -> dict[str, float | None]:
    """Return the labelled holdout count and the ROC AUC of ``score`` (None if a class is absent)."""
    holdout = predictions.filter("is_holdout AND label IS NOT NULL")
    count, class_count = holdout.agg(F.count("*"), F.count_distinct("label")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {
        "held_out": count,
        "auc": evaluator.evaluate(holdout) if class_count == 2 else None,
    }


def evaluate_regressor(predictions: DataFrame) -> dict[str, float | None]:
    """Return the labelled holdout count and the RMSE of ``prediction`` and of a mean baseline."""
    metrics = predictions.filter("is_holdout AND label IS NOT NULL").selectExpr(
        "count(*) AS held_out",
        "sqrt(avg(pow(prediction - label, 2))) AS rmse",
        "stddev_pop(label) AS rmse_of_constant",
    )
    return metrics.first().asDict()
