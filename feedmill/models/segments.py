"""Geodemographic segmentation: k-means clustering on each consumer's area shares."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.models.examples import ShareVectors
from feedmill.workspace import materialize


class Segmentation(NamedTuple):
    members: DataFrame
    """``consumer_key``, ``segment`` and the ``squared_distance`` to the segment's centroid."""
    segments: DataFrame
    """``segment``, its number of ``consumers`` and its centroid as ``mean_vector``."""


def segment_consumers(
    vectors: ShareVectors, segment_count: int, seed: int
) -> Segmentation:
    areas, consumers = vectors.distinct, vectors.by_consumer
    if vectors.total_variance > 0:
        k_means = KMeans(
            k=segment_count, seed=seed, maxIter=50, tol=1e-3, weightCol="weight"
        )
        model = k_means.setPredictionCol("segment").fit(areas)
        areas, consumers = model.transform(areas), model.transform(consumers)
    else:
        areas, consumers = (
            df.withColumn("segment", F.lit(0)) for df in (areas, consumers)
        )

    centroid = vector_to_array(Summarizer.mean(F.col("features"), F.col("weight")))
    aggregates = F.sum("weight").alias("consumers"), centroid.alias("mean_vector")
    segments = materialize(areas.groupBy("segment").agg(*aggregates), "segments")
    squared_diffs = "zip_with(shares, mean_vector, (share, mean) -> (share - mean) * (share - mean))"
    members = consumers.join(F.broadcast(segments), "segment").selectExpr(
        "consumer_key",
        "segment",
        f"aggregate({squared_diffs}, 0D, (sum, square) -> sum + square) AS squared_distance",
    )
    return Segmentation(members, segments)
