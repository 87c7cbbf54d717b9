"""Training data shared by the models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import collect_bounded
from feedmill.functions.sql import double_array_literal
from feedmill.operators.consumers import get_latest_cells, get_latest_flags
from feedmill.workspace import materialize

# A key's last digit is arbitrary and never changes, so the train/holdout split is stable.
IS_HOLDOUT = "right(consumer_key, 1) IN ('0', '1', '2')"


def build_flag_examples(
    delivery: DataFrame, flags: Sequence[Attribute], value_exprs: Sequence[str] = ()
) -> DataFrame:
    """Materialize each consumer's ``flags`` (set flag indices), ``is_holdout`` and ``value_exprs``."""
    consumer_flags = get_latest_flags(delivery, flags, value_exprs)
    return materialize(
        consumer_flags.withColumn("is_holdout", F.expr(IS_HOLDOUT)), "examples"
    )


@dataclass(frozen=True)
class ShareVectors:
    """Consumers' area shares, with mean imputation for values that are missing or outside [0, 1].

    Both DataFrames hold the values as a ``shares`` array and as a ``features`` vector.
    """

    by_consumer: DataFrame
    distinct: DataFrame
    """Deduplicated vectors, with the consumer count as ``weight``. Consumers in the same area have
    identical shares, so this is a much smaller table to train on."""
    consumers: int
    means: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, delivery: DataFrame, shares: Sequence[Attribute]) -> ShareVectors:
        converted = get_latest_cells(
            delivery, shares, lambda cell: f"double({cell.value})"
        )
        valid_shares = "transform(cells, share -> if(share >= 0 AND share <= 1, share, NULL)) AS shares"
        consumer_shares = materialize(
            converted.selectExpr("consumer_key", valid_shares), "shares"
        )
        area_shares = materialize(
            consumer_shares.groupBy("shares").agg(F.count("*").alias("weight")), "areas"
        )

        valid_weight = "sum(if(share IS NULL, NULL, weight))"
        scatter = f"sum(weight * share * share) - pow(sum(weight * share), 2) / {valid_weight}"
        moments = (
            area_shares.selectExpr("weight", "posexplode(shares) AS (place, share)")
            .groupBy("place")
            .agg(
                F.sum("weight").alias("consumers"),
                F.expr(f"coalesce(sum(weight * share) / {valid_weight}, 0) AS mean"),
                F.expr(f"if(min(share) < max(share), {scatter}, 0) AS scatter"),
            )
        )
        means = np.zeros(len(shares))
        total_scatter = 0.0
        consumer_count = 0
        for row in collect_bounded(moments, "shares", len(shares)):
            means[row.place], consumer_count = row.mean, row.consumers
            total_scatter += row.scatter

        def impute_features(df: DataFrame) -> DataFrame:
            imputed = f"zip_with(shares, {double_array_literal(means)}, (share, mean) -> coalesce(share, mean))"
            df = df.withColumn("shares", F.expr(imputed))
            return df.withColumn("features", array_to_vector(F.col("shares")))

        variance = total_scatter / max(consumer_count - 1, 1)
        return cls(
            impute_features(consumer_shares),
            impute_features(area_shares),
            consumer_count,
            means,
            variance,
        )
