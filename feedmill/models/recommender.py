"""Next-purchase recommendations, using a ridge regression of each item on all the others (EASE).

The regressions share a closed-form solution that needs only item co-occurrence counts. See
Steck, "Embarrassingly shallow autoencoders for sparse data", 2019.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.matrices import recommend_unset_flags, compute_flag_cooccurrence

# L2 regularization strength, expressed as an equivalent number of baskets.
RIDGE_PENALTY = 300.0


def hold_out_one_purchase(examples: DataFrame) -> DataFrame:
    """Move one item from ``flags`` to ``hidden`` for each holdout consumer with at least two."""
    held_out_item = (
        "if(is_holdout AND size(flags) > 1, flags[pmod(record_id, size(flags))], NULL)"
    )
    remaining_items = "filter(flags, flag -> flag IS DISTINCT FROM hidden)"
    return examples.withColumn("hidden", F.expr(held_out_item)).withColumn(
        "flags", F.expr(remaining_items)
    )


@dataclass(frozen=True)
class Recommender:
    weights: np.ndarray
    base: np.ndarray

    @classmethod
    def fit(cls, baskets: DataFrame, item_count: int) -> Recommender:
        """Fit on ``flags``, collecting ``item_count`` x ``item_count`` counts to the driver."""
        items = range(item_count)
        pairs = compute_flag_cooccurrence(baskets, items, items).toArrow()
        cooccurrence = np.zeros((item_count, item_count))
        cooccurrence[pairs["left_no"].to_numpy(), pairs["right_no"].to_numpy()] = pairs[
            "with_both"
        ]
        basket_count = pairs["total"].to_numpy().max(initial=1)

        popularity = cooccurrence.diagonal() / basket_count
        scatter = cooccurrence - basket_count * np.outer(popularity, popularity)
        precision = np.linalg.inv(scatter + RIDGE_PENALTY * np.eye(item_count))
        weights = np.eye(item_count) - precision / precision.diagonal()
        return cls(weights, popularity - popularity @ weights)

    def recommend(self, baskets: DataFrame, top_k: int) -> DataFrame:
        """Add a ``picks`` column with the ``top_k`` items not in ``flags``, highest score first."""
        return recommend_unset_flags(baskets, self.weights, self.base, top_k)

    def quality(self, baskets: DataFrame, top_k: int) -> dict[str, float | None]:
        """Return the holdout count and hit rate: how often ``hidden`` is in the ``top_k`` items."""
        recommendations = self.recommend(baskets.filter("hidden IS NOT NULL"), top_k)
        hit_rate = "avg(int(array_contains(picks, hidden))) AS hit_rate"
        return (
            recommendations.selectExpr("count(*) AS held_out", hit_rate)
            .first()
            .asDict()
        )
