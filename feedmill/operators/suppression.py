"""Suppress opted-out consumers when publishing and erase them from stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Subject
from feedmill.frames import collect_bounded, run_concurrently
from feedmill.functions.sql import timestamp_literal, quoted
from feedmill.functions.text import clean_text
from feedmill.operators.grouping import lookup
from feedmill.operators.projection import DEFAULT_RULES, Rules, validate_source_columns
from feedmill.operators.publishing import publish
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.raw_zone import Delivery, RawZone
from feedmill.sources.stored_table import PARTITION_COLUMN, PartitionedTable
from feedmill.workspace import materialize


class OptOuts:
    """Consumer keys opted out as of a given time, materialized for consistency across uses.

    Keys are trimmed and lowercased before comparison. Blank keys never match.
    """

    def __init__(self, requests_df: DataFrame, as_of: datetime):
        keys_df = (
            requests_df.filter(f"requested_at <= {timestamp_literal(as_of)}")
            .selectExpr(f"{_normalized_key_expr('consumer_link')} AS opt_out_key")
            .filter("opt_out_key IS NOT NULL")
        )
        self._links = materialize(keys_df.distinct(), "opt-outs")

    def without(self, df: DataFrame, key_column: str) -> DataFrame:
        return self._join(df, key_column, "left_anti")

    def among(self, df: DataFrame, key_column: str) -> DataFrame:
        return self._join(df, key_column, "left_semi")

    def _join(self, df: DataFrame, key_column: str, how: str) -> DataFrame:
        keyed_df = df.withColumn(
            "opt_out_key", F.expr(_normalized_key_expr(key_column))
        )
        salt_column = (
            "record_id" if "record_id" in df.columns else quoted(df.columns[-1])
        )
        return lookup(keyed_df, self._links, "opt_out_key", salt_column, how).drop(
            "opt_out_key"
        )


def publish_excluding_opt_outs(
    opt_outs: OptOuts,
    raw_zone: RawZone,
    subjects: Sequence[Subject],
    product: ProductZone,
    load_time: datetime,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, int]:
    """Publish the current delivery without opt-outs and return suppressed row counts by subject."""
    product.require_apart_from(raw_zone.location)
    delivery = raw_zone.current()
    validate_source_columns(delivery.rows, subjects, rules)
    input_count = delivery.rows.count()
    filtered_delivery = Delivery(
        delivery.name, opt_outs.without(delivery.rows, rules.consumer_id)
    )
    with product.release() as zone:
        results = run_concurrently(
            zone.spark,
            lambda subject: publish(filtered_delivery, subject, zone, load_time, rules),
            subjects,
        )
    return {result.subject: input_count - result.rows_written for result in results}


def erase_consumers(
    opt_outs: OptOuts, table: PartitionedTable, key_column: str = "consumer_key"
) -> int:
    """Delete opted-out consumers from a table and all of its older versions.

    Only partitions containing their rows are rewritten, so the operation is idempotent. Returns
    the number of rows deleted from the current version.
    """
    table.resume()
    stored_df = table.read()
    if stored_df is None:
        return 0
    counts_by_partition = dict(
        collect_bounded(
            opt_outs.among(stored_df, key_column).groupBy(PARTITION_COLUMN).count(),
            "parts",
        )
    )
    if counts_by_partition:
        table.replace(
            counts_by_partition,
            opt_outs.without(table.read(counts_by_partition), key_column),
        )

    reader = table.spark.read.schema(stored_df.drop(PARTITION_COLUMN).schema)
    expired_paths = table.expired()
    if expired_paths:
        expired_df = reader.parquet(*expired_paths).select(
            key_column, "_metadata.file_path"
        )
        directories_df = opt_outs.among(expired_df, key_column).selectExpr(
            "regexp_replace(file_path, '/[^/]*$', '')"
        )

        def rewrite_partition(path: str) -> None:
            remaining_df = materialize(
                opt_outs.without(reader.parquet(path), key_column), "remaining"
            )
            remaining_df.write.mode("overwrite").parquet(path)

        affected_uris = collect_bounded(directories_df.distinct(), "superseded folders")
        path_suffixes = {
            tuple(unquote(uri).split("/")[-2:]) for (uri,) in affected_uris
        }
        paths_to_rewrite = [
            path
            for path in expired_paths
            if tuple(path.split("/")[-2:]) in path_suffixes
        ]
        run_concurrently(table.spark, rewrite_partition, paths_to_rewrite)
    return sum(counts_by_partition.values())


def _normalized_key_expr(key_column: str) -> str:
    return f"lower({clean_text(quoted(key_column))})"
