"""Raking (iterative proportional fitting): weight a consumer sample to match population marginals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.frames import collect_bounded, create_local_df
from feedmill.functions.sql import double_array_literal
from feedmill.workspace import materialize


def rake(
    population_df: DataFrame, dimensions: Sequence[str], num_iterations: int
) -> DataFrame:
    """Return ``consumer_key`` and ``weight`` for the rows where ``in_subset`` is true.

    Each iteration scales the weights to the population's category counts, one dimension at a time.
    A weight is therefore a product of one factor per category, and each step is a single aggregation
    over the materialized contingency table, regardless of its size. Dimensions must be categorical;
    one with more categories than the control table row limit is rejected.
    """
    population_df = materialize(
        population_df.select("consumer_key", "in_subset", *dimensions), "raking"
    )
    sample_df = population_df.filter("in_subset")
    target_counts = []
    for dim_index, dimension in enumerate(dimensions):
        counts = collect_bounded(
            population_df.groupBy(dimension).count(), f"categories of {dimension}"
        )
        target_counts.append([count for _, count in counts])
        categories_df = create_local_df(
            population_df.sparkSession,
            (
                (category, category_index)
                for category_index, (category, _) in enumerate(counts)
            ),
            f"category {population_df.schema[dimension].dataType.simpleString()}, no_{dim_index} int",
        )
        join_condition = sample_df[dimension].eqNullSafe(categories_df["category"])
        sample_df = sample_df.join(F.broadcast(categories_df), join_condition).drop(
            categories_df["category"]
        )

    index_cols = [f"no_{dim_index}" for dim_index in range(len(dimensions))]
    contingency_df = materialize(sample_df.groupBy(*index_cols).count(), "raking-cells")
    factors = [[1.0] * max(len(counts), 1) for counts in target_counts]
    for dim_index in [*range(len(dimensions))] * num_iterations:
        marginals_df = contingency_df.groupBy(index_cols[dim_index]).agg(
            F.sum(F.col("count") * _weight_expr(factors))
        )
        for category_index, weighted_count in marginals_df.collect():
            factors[dim_index][category_index] *= (
                target_counts[dim_index][category_index] / weighted_count
            )
    return sample_df.select("consumer_key", _weight_expr(factors).alias("weight"))


def _weight_expr(factors: list[list[float]]) -> Column:
    return F.expr(
        " * ".join(
            f"{double_array_literal(dim_factors)}[no_{dim_index}]"
            for dim_index, dim_factors in enumerate(factors)
        )
    )
