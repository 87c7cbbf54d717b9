"""Incrementally maintained consumer tables: a current-state table and an SCD Type 2 history.

Both are bucketed by consumer key and checkpoint a digest of the records per delivery and bucket.
A run processes new deliveries, late-arriving rows and corrections, and rewrites only the affected
buckets. Updates are idempotent, so an interrupted run is safe to retry.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute
from feedmill.frames import collect_bounded, create_local_df
from feedmill.functions.columns import ADDRESS_KEY, CONSUMER_KEY, FeedColumns
from feedmill.functions.sql import struct_of
from feedmill.operators.consumers import get_consumer_observations
from feedmill.sources import storage
from feedmill.sources.raw_zone import filter_by_delivery
from feedmill.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    PARTITION_COLUMN,
    PartitionedTable,
    StoredTable,
    key_bucket_expr,
)

_PROGRESS_SCHEMA = (
    "delivery string, bucket string, last_id bigint, digest decimal(38,0)"
)


class _IngestionProgress:
    """Tracks differences between the feed and a table's checkpoint, by delivery and bucket.

    ``pending`` holds every (delivery, bucket) pair that differs. ``corrected`` is the subset whose
    already applied records changed, as opposed to only having new records appended.
    """

    def __init__(self, feed_df: DataFrame, table: PartitionedTable, bucket: str):
        table.require_layout(bucket)
        table.resume()
        self._log = StoredTable(table.spark, storage.join(table.location, "_applied"))
        log_df = self._log.read(_PROGRESS_SCHEMA)
        self.applied = (
            {row[:2]: row[2:] for row in collect_bounded(log_df, "digests")}
            if log_df
            else {}
        )

        digest_expr = "cast(xxhash64(record_id, consumer_key) AS decimal(28,0))"
        applied_df = F.broadcast(
            self._as_table().withColumnRenamed("last_id", "applied_id")
        )
        digests_df = (
            feed_df.selectExpr("delivery", "record_id", CONSUMER_KEY)
            .withColumn("bucket", F.expr(bucket))
            .join(applied_df, ["delivery", "bucket"], "left")
            .groupBy("delivery", "bucket")
            .agg(
                F.max("record_id"),
                F.expr(f"sum({digest_expr})"),
                F.expr(f"sum(if(record_id <= applied_id, {digest_expr}, NULL))"),
            )
        )
        digest_rows = collect_bounded(digests_df, "digests")
        self._landed = {row[:2]: row[2:4] for row in digest_rows}
        self.pending = {key for key, _ in self._landed.items() ^ self.applied.items()}
        recomputed_digests = {row[:2]: row[4] for row in digest_rows}
        self.corrected = {
            key
            for key, (_, digest) in self.applied.items()
            if recomputed_digests.get(key) != digest
        }

    def note(self, keys: Collection[tuple[str, str]]) -> None:
        self.applied = {
            key: state for key, state in self.applied.items() if key not in keys
        }
        self.applied |= {
            key: state for key, state in self._landed.items() if key in keys
        }
        self._log.commit_next(self._as_table().coalesce(1))

    def forget(self, buckets: Collection[str]) -> None:
        """Reset the checkpoint for these buckets, marking all their deliveries as pending."""
        self.applied = {
            key: state for key, state in self.applied.items() if key[1] not in buckets
        }
        self.pending = {key for key, _ in self._landed.items() - self.applied.items()}
        self.note(())

    def _as_table(self) -> DataFrame:
        entries = [(*key, *state) for key, state in self.applied.items()]
        return create_local_df(self._log.spark, entries, _PROGRESS_SCHEMA)


def merge_deliveries(
    feed_df: DataFrame,
    attributes: Sequence[Attribute],
    table: PartitionedTable,
    null_key_path: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert the pending deliveries one at a time, and return the table.

    Keys absent from a delivery are retained. A correction may retract stored records, so its buckets
    are rebuilt. Rows with a null key are written to ``null_key_path``, partitioned by delivery.
    """
    bucket_col = F.expr(key_bucket_expr("consumer_key", num_buckets))
    progress = _IngestionProgress(
        feed_df, table, key_bucket_expr("consumer_key", num_buckets)
    )
    value_exprs = [ADDRESS_KEY, *FeedColumns(feed_df).converted(attributes)]
    records_df = feed_df.selectExpr(CONSUMER_KEY, "delivery", "record_id", *value_exprs)
    keyed_df = records_df.filter("consumer_key IS NOT NULL")
    empty_df = merge_delivery(None, keyed_df.limit(0)).withColumn(
        PARTITION_COLUMN, bucket_col
    )

    if progress.corrected:
        progress.forget({bucket for _, bucket in progress.corrected})
    untracked_buckets = table.parts() - {bucket for _, bucket in progress.applied}
    if untracked_buckets:
        table.replace(untracked_buckets, empty_df)

    pending_deliveries = sorted({name for name, _ in progress.pending})
    null_key_df = records_df.filter(
        F.col("consumer_key").isNull() & F.col("delivery").isin(pending_deliveries)
    )
    writer = null_key_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("delivery").parquet(null_key_path)
    for name in pending_deliveries:
        pending_buckets = [
            bucket for delivery, bucket in progress.pending if delivery == name
        ]
        existing_df = (table.read(pending_buckets) or empty_df).drop(PARTITION_COLUMN)
        merged_df = merge_delivery(
            existing_df,
            filter_by_delivery(keyed_df, name).filter(bucket_col.isin(pending_buckets)),
        )
        table.replace(
            pending_buckets, merged_df.withColumn(PARTITION_COLUMN, bucket_col)
        )
        progress.note({(name, bucket) for bucket in pending_buckets})
    merged_df = (table.read() or empty_df).drop(PARTITION_COLUMN)
    return merged_df.selectExpr(
        "consumer_key",
        "array_min(deliveries) AS first_delivery",
        "delivery AS last_delivery",
        "size(deliveries) AS deliveries_seen",
        "* EXCEPT (consumer_key, deliveries, delivery, record_id)",
    )


def merge_delivery(existing_df: DataFrame | None, delivery_df: DataFrame) -> DataFrame:
    """Merge one delivery, returning the latest record and the ``deliveries`` array for each key.

    A single aggregation both deduplicates the delivery by key and merges it.
    """
    record_expr = struct_of(delivery_df.drop("consumer_key").columns)
    updates_df = delivery_df.withColumn("deliveries", F.array("delivery"))
    # A key has at most two distinct arrays (existing and incoming), so min and max cover both.
    deliveries_expr = (
        "sort_array(array_union(min(deliveries), max(deliveries))) AS deliveries"
    )
    return (
        (updates_df.unionByName(existing_df) if existing_df else updates_df)
        .groupBy("consumer_key")
        .agg(
            F.expr(deliveries_expr),
            F.expr(f"max_by({record_expr}, struct(delivery, record_id)) AS latest"),
        )
        .select("consumer_key", "deliveries", "latest.*")
    )


def update_scd2_history(
    feed_df: DataFrame,
    attributes: Sequence[Attribute],
    table: PartitionedTable,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Apply the oldest pending delivery and all later ones in one pass, and return the history.

    Open versions are partitioned by bucket, and closed ones by the delivery that closed them. A
    closed partition is rewritten only if that delivery or an earlier one changes.
    """
    bucket_col = F.expr(key_bucket_expr("consumer_key", num_buckets))
    progress = _IngestionProgress(
        feed_df, table, key_bucket_expr("consumer_key", num_buckets)
    )
    observations_df = get_consumer_observations(
        feed_df, [ADDRESS_KEY, *FeedColumns(feed_df).converted(attributes)]
    )
    if progress.pending:
        since = min(progress.pending)[0]
        pending_buckets = sorted({bucket for _, bucket in progress.pending})
        closed_partitions = {
            name for name in table.parts() if name.startswith("closed-")
        }
        partitions = {f"open-{bucket}" for bucket in pending_buckets} | {
            name for name in closed_partitions if name >= f"closed-{since}"
        }
        existing_df = (
            table.read(partitions)
            or apply_scd2_observations(None, observations_df.limit(0), since)
        ).drop(PARTITION_COLUMN)
        is_pending = bucket_col.isin(pending_buckets)
        versions_df = apply_scd2_observations(
            existing_df.filter(is_pending), observations_df.filter(is_pending), since
        )
        partition_col = F.coalesce(
            F.expr("'closed-' || valid_to"), F.concat(F.lit("open-"), bucket_col)
        )
        table.replace(
            partitions,
            versions_df.unionByName(existing_df.filter(~is_pending)).withColumn(
                PARTITION_COLUMN, partition_col
            ),
        )
        progress.note(progress.pending)
    return (
        table.read() or apply_scd2_observations(None, observations_df, since="")
    ).drop(PARTITION_COLUMN)


def apply_scd2_observations(
    history_df: DataFrame | None, observations_df: DataFrame, since: str
) -> DataFrame:
    """Recompute an SCD Type 2 history from delivery ``since`` onward.

    A change to any value closes a version and opens the next. Versions closed before ``since``
    bypass the shuffle, and a consumer's window has at most one row per delivery.
    """
    profile_expr = f"{struct_of(observations_df.drop('consumer_key', 'delivery').columns)} AS profile"
    recent_df = observations_df.filter(F.col("delivery") >= since)
    staged_df = recent_df.selectExpr(
        "consumer_key", "1 AS version_no", "delivery AS valid_from", profile_expr
    )
    if history_df is None:
        return _assign_versions(staged_df)
    was_closed = F.coalesce(F.col("valid_to") < since, F.lit(False))
    open_at_start_df = history_df.filter((F.col("valid_from") < since) & ~was_closed)
    staged_df = staged_df.union(
        open_at_start_df.selectExpr(
            "consumer_key", "version_no", "valid_from", profile_expr
        )
    )
    return _assign_versions(staged_df).unionByName(history_df.filter(was_closed))


def _assign_versions(df: DataFrame) -> DataFrame:
    """Drop consecutive duplicates and number versions from each consumer's first ``version_no``."""
    window = Window.partitionBy("consumer_key").orderBy("valid_from")
    version_no = F.first("version_no").over(window) + F.row_number().over(window) - 1
    return (
        df.withColumn(
            "is_repeat", F.col("profile").eqNullSafe(F.lag("profile").over(window))
        )
        .filter("NOT is_repeat")
        .withColumns(
            {"version_no": version_no, "valid_to": F.lead("valid_from").over(window)}
        )
        .selectExpr(
            "consumer_key",
            "version_no",
            "valid_from",
            "valid_to",
            "if(valid_to IS NULL, 'Y', 'N') AS curr_rcd_ind",
            "profile.*",
        )
    )
