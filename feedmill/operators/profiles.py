"""Exact attribute profiling: summary statistics, code frequencies and drift between deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, create_attribute_df, join_attribute_metadata
from feedmill.frames import create_local_df
from feedmill.functions.columns import FeedColumns
from feedmill.operators.cells import (
    cell_slices,
    converted_text,
    explode_slices,
    raw_value_counts,
)
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import lookup
from feedmill.sources.raw_zone import count_rows_by_delivery
from feedmill.workspace import materialize

# Wide enough to report any int or two-place decimal attribute.
REPORT_DECIMAL_TYPE = "decimal(12,2)"


def profile_attributes(
    delivery_df: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Compute each attribute's non-null, null and distinct counts, plus min/max/mean or max length."""
    value_counts_df = raw_value_counts(delivery_df, attributes).selectExpr(
        "attribute_no",
        "value",
        "rows",
        f"if(target_type = 'string', NULL, try_cast(value AS {REPORT_DECIMAL_TYPE})) AS number",
        "if(target_type = 'string', length(value), NULL) AS text_length",
    )
    agg_exprs = [
        "sum(if(value IS NULL, 0, rows)) AS non_null",
        "sum(if(value IS NULL, rows, 0)) AS null_count",
        "count(DISTINCT value) AS distinct_values",
        "min(number) AS min_value",
        "max(number) AS max_value",
        "double(sum(number * rows)) / sum(if(number IS NULL, NULL, rows)) AS mean_value",
        "max(text_length) AS max_length",
    ]
    stats_df = value_counts_df.groupBy("attribute_no").agg(*map(F.expr, agg_exprs))
    return (
        create_attribute_df(delivery_df.sparkSession, attributes)
        .select("attribute_no", "output_name", "subject")
        .join(stats_df, "attribute_no", "left")
        .drop("attribute_no")
        .fillna(0, ["non_null", "null_count", "distinct_values"])
    )


def compute_code_frequencies(
    delivery_df: DataFrame, code_attributes: Sequence[Attribute]
) -> DataFrame:
    """Count consumers per value of each attribute, and rank the values by that count."""
    values_expr = FeedColumns(delivery_df).map_cells(
        code_attributes, lambda cell: cell.value_text
    )
    counts_df = (
        consumers(delivery_df, [f"{values_expr} AS codes"])
        .selectExpr("posexplode(codes) AS (attribute_no, code_value)")
        .groupBy("attribute_no", "code_value")
        .agg(F.count("*").alias("consumers"))
    )
    counts_df = materialize(
        counts_df.withColumn("tier", F.struct("attribute_no", "consumers")), "codes"
    )
    # Invalid codes make cardinality unbounded, but n consumers give at most ~sqrt(2n) distinct counts.
    attribute_window = Window.partitionBy("attribute_no")
    higher_counts_window = attribute_window.orderBy(F.desc("consumers")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks_df = (
        counts_df.groupBy("tier", "attribute_no", "consumers")
        .agg(F.count("*").alias("ties"))
        .withColumn(
            "everyone", F.sum(F.expr("consumers * ties")).over(attribute_window)
        )
        .withColumn(
            "ahead", F.coalesce(F.sum("ties").over(higher_counts_window), F.lit(0))
        )
        .select("tier", "everyone", "ahead")
    )
    ranked_codes_df = lookup(
        counts_df, materialize(ranks_df, "standings"), "tier", spread_by="code_value"
    )
    return join_attribute_metadata(ranked_codes_df, code_attributes).selectExpr(
        "output_name",
        "code_value",
        "consumers",
        "consumers / everyone AS consumer_share",
        "int(ahead + 1) AS frequency_rank",
    )


def find_redundant_attributes(
    delivery_df: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Find attributes that are entirely null or that duplicate an earlier attribute on every row.

    To avoid pairwise comparison, each column is fingerprinted as a sum of 64-bit hashes of its
    values and their record IDs. The collision probability is negligible.
    """

    def hash_sum_expr(columns: str) -> str:
        return f"sum(cast(xxhash64({columns}) AS decimal(28)))"

    raw_values_df = (
        explode_slices(cell_slices(delivery_df, attributes, ["record_id"]))
        .groupBy("attribute_no", "raw")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"{hash_sum_expr('record_id')} AS records"),
        )
    )
    fingerprints_df = (
        join_attribute_metadata(raw_values_df, attributes)
        .withColumn("value", F.expr(converted_text(attributes)))
        .filter("value IS NOT NULL")
        .groupBy("attribute_no", "value")
        .agg(F.sum("rows").alias("rows"), F.sum("records").alias("records"))
        .groupBy("attribute_no")
        .agg(
            F.sum("rows").alias("non_null"),
            F.expr(f"{hash_sum_expr('value, records')} fingerprint"),
        )
    )
    fingerprint_window = Window.partitionBy("fingerprint").orderBy("attribute_no")
    return (
        create_attribute_df(delivery_df.sparkSession, attributes)
        .join(fingerprints_df, "attribute_no", "left")
        .withColumn("first_alike", F.first("output_name").over(fingerprint_window))
        .filter("fingerprint IS NULL OR first_alike <> output_name")
        .selectExpr(
            "output_name",
            "subject",
            "if(fingerprint IS NULL, 'empty', 'copy') AS finding",
            "if(fingerprint IS NULL, NULL, first_alike) AS copy_of",
            "coalesce(non_null, 0) AS non_null",
        )
    )


def compute_drift(feed_df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Compute each attribute's total variation distance between consecutive deliveries."""
    row_counts = count_rows_by_delivery(feed_df)
    deliveries = list(row_counts)
    # A delivery is the current side of its own comparison and the baseline for the next.
    comparisons_df = create_local_df(
        feed_df.sparkSession,
        [
            (side, current, previous, row_counts[side])
            for previous, current in zip(deliveries, deliveries[1:])
            for side in (previous, current)
        ],
        "side string, delivery string, previous_delivery string, size bigint",
    )
    group_cols = ["delivery", "output_name", "previous_delivery"]
    return (
        raw_value_counts(feed_df, attributes, ["delivery"])
        .withColumnRenamed("delivery", "side")
        .join(F.broadcast(comparisons_df), "side")
        .groupBy(*group_cols, "value")
        .agg(
            _relative_frequency("delivery").alias("share"),
            _relative_frequency("previous_delivery").alias("previous_share"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("least(sum(abs(share - previous_share)) / 2, 1D) AS distance"),
            F.expr("sum(if(value IS NULL, share, 0)) AS null_share"),
            F.expr("sum(if(value IS NULL, previous_share, 0)) AS previous_null_share"),
        )
    )


def _relative_frequency(delivery_column: str):
    """Return a value's share of rows, summing before dividing so equal shares compare exactly equal."""
    filter_clause = f"FILTER (WHERE side = {delivery_column})"
    return F.expr(f"coalesce(sum(rows) {filter_clause} / max(size) {filter_clause}, 0)")
