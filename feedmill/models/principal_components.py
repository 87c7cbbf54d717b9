"""Principal component analysis (PCA) to reduce many correlated area shares to a few scores."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import create_local_df
from feedmill.functions.matrices import project, compute_scatter_matrix
from feedmill.models.examples import ShareVectors

_LOADINGS_SCHEMA = (
    "component int, output_name string, loading double, "
    "component_variance double, variance_share double"
)


class PCAResult(NamedTuple):
    loadings: DataFrame
    """One row per component and share; empty if the shares have zero variance."""
    scores: DataFrame
    """``consumer_key`` and the centred scores ``component_1``, ``component_2`` and so on."""


def fit_pca(
    delivery: DataFrame, shares: Sequence[Attribute], component_count: int
) -> PCAResult:
    """Fit PCA by aggregating the covariance matrix in Spark and decomposing it on the driver.

    The matrix has only one row per share.
    """
    spark = delivery.sparkSession
    vectors = ShareVectors.of(delivery, shares)
    score_columns = [
        f"component_{component}" for component in range(1, component_count + 1)
    ]
    if vectors.total_variance == 0:
        scores = vectors.by_consumer.select(
            "consumer_key", *map(F.lit(0.0).alias, score_columns)
        )
        return PCAResult(create_local_df(spark, [], _LOADINGS_SCHEMA), scores)

    covariance = compute_scatter_matrix(vectors.distinct, vectors.means) / (
        vectors.consumers - 1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = eigenvalues[::-1][:component_count].clip(min=0)
    axes = eigenvectors.T[::-1][:component_count]
    loadings = [
        (component, share.name, loading, variance, variance / covariance.trace())
        for component, (axis, variance) in enumerate(
            zip(axes, variances, strict=True), start=1
        )
        for share, loading in zip(shares, axis, strict=True)
    ]
    projected = project(
        vectors.by_consumer.select("consumer_key", "shares"), vectors.means, axes
    )
    scores = projected.toDF("consumer_key", *score_columns)
    return PCAResult(create_local_df(spark, loadings, _LOADINGS_SCHEMA), scores)
