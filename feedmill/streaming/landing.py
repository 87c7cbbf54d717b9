"""Streaming jobs that process feed rows as they land.

Rows can arrive weeks late and must not be dropped, so these jobs use no watermarks. State that
grows with the number of consumers is therefore kept in stored tables, not in executor state stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmill.dictionary import Attribute, Subject
from feedmill.functions.columns import (
    ADDRESS_KEY,
    CONSUMER_KEY,
    HOUSEHOLD_KEY,
    FeedColumns,
)
from feedmill.functions.packing import (
    convert_packed,
    plan_packed_columns,
    unpack_columns,
)
from feedmill.functions.sql import timestamp_lookup
from feedmill.operators.consumers import select_keyed_records
from feedmill.operators.grouping import get_latest_per_key
from feedmill.operators.projection import pack_subject
from feedmill.sources.pointer import Pointer
from feedmill.sources.product_zone import ProductZone
from feedmill.sources.stored_table import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    key_bucket_expr,
)
from feedmill.streaming.batches import StreamJob

# IDs increase with landing time, so a batch touches only recent ranges and those of resent records.
IDS_PER_PARTITION = 1 << 24


class ContinuousPublisher(StreamJob):
    """Appends each record exactly once to a delimited table, using its landing time as load time.

    Each batch writes its own ``delivery=<name>/batch_id=<n>`` partitions, which a replay
    overwrites, then adds its record IDs to a ledger used to deduplicate resent records.
    """

    def __init__(self, feed_df: DataFrame, subject: Subject, location: str):
        leading_columns = ["record_id", "delivery"]
        super().__init__(
            pack_subject(feed_df, subject, "landed_at", leading=leading_columns),
            location,
        )
        self._subject = subject
        self._product = ProductZone(self.spark, location)
        self._ledger = KeyedTable(
            self.spark,
            self.folder("_published_ids"),
            part=f"string(record_id DIV {IDS_PER_PARTITION})",
            resolve=lambda ids_df: ids_df.distinct(),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = get_latest_per_key(batch_df, ["record_id"], ["record_id"])
        published_ids_df = self._ledger.look_up(batch_df.select("record_id"))
        if published_ids_df is not None:
            new_df = new_df.join(published_ids_df, "record_id", "left_anti")
        new_df = new_df.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            self._product.replace_parts(
                self._subject.name, new_df, by=["delivery", "batch_id"]
            )
            self._ledger.upsert(new_df.select("record_id"))
        finally:
            new_df.unpersist()

    def result(self) -> DataFrame:
        schema = StructType([*self.rows.schema[:2], *self._subject.schema])
        return self._product.read_parts(self._subject.name, schema).select(
            *schema.names
        )


class LatestAttributes(StreamJob):
    """Maintains each consumer's latest record, by delivery then record ID, not by arrival order."""

    def __init__(
        self,
        feed_df: DataFrame,
        attributes: Sequence[Attribute],
        location: str,
        num_buckets: int = DEFAULT_NUM_BUCKETS,
    ):
        value_exprs = [HOUSEHOLD_KEY, *convert_packed(FeedColumns(feed_df), attributes)]
        super().__init__(select_keyed_records(feed_df, value_exprs), location)
        self._packs = plan_packed_columns(attributes)
        partition_expr = key_bucket_expr("consumer_key", num_buckets)
        self._table = KeyedTable(
            self.spark, self.folder("latest"), partition_expr, self._newest
        )

    @staticmethod
    def _newest(records_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            records_df, ["consumer_key"], ["delivery", "record_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(unpack_columns(self._newest(batch_df), self._packs))

    def result(self) -> DataFrame:
        return self._table.read() or unpack_columns(self.empty_batch(), self._packs)


class LandingMonitor(StreamJob):
    """Counts rows, null keys, late rows and lossy rows per delivery and landing-time window.

    The aggregation state is one row per window and delivery, regardless of data volume. Lateness
    is evaluated against the pointer as of job start.
    """

    output_mode = "update"

    def __init__(
        self,
        feed_df: DataFrame,
        pointer: Pointer,
        monitored_attributes: Sequence[Attribute],
        window_duration: str,
        location: str,
    ):
        loss_flags_expr = FeedColumns(feed_df).map_cells(
            monitored_attributes, lambda cell: cell.is_lost
        )
        flagged_df = feed_df.selectExpr(
            "delivery",
            "landed_at",
            CONSUMER_KEY,
            f"array_contains({loss_flags_expr}, true) AS is_lossy",
        )
        announced_at_expr = timestamp_lookup("delivery", pointer.announced_at)
        counts_df = flagged_df.groupBy(
            F.window("landed_at", window_duration), "delivery"
        ).agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(consumer_key IS NULL) AS null_keys"),
            F.expr(f"count_if(landed_at > {announced_at_expr}) AS late_rows"),
            F.count_if("is_lossy").alias("lossy_rows"),
        )
        counts_df = counts_df.selectExpr("window.start AS window_start", "*").drop(
            "window"
        )
        super().__init__(counts_df, location)
        partition_expr = key_bucket_expr("delivery", DEFAULT_NUM_BUCKETS)
        self._table = KeyedTable(
            self.spark, self.folder("windows"), partition_expr, self._fullest
        )

    @staticmethod
    def _fullest(counts_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            counts_df, ["window_start", "delivery"], ["row_count"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._table.read() or self.empty_batch()


class AddressChanges(StreamJob):
    """Tracks each consumer's address changes, correcting them when older rows arrive late.

    A consumer's stored row holds one address observation per delivery and the derived changes.
    Each batch recomputes the rows of its consumers, which retracts changes that no longer hold.
    """

    def __init__(
        self, feed_df: DataFrame, location: str, num_buckets: int = DEFAULT_NUM_BUCKETS
    ):
        super().__init__(select_keyed_records(feed_df, [ADDRESS_KEY]), location)
        folder = self.folder("address_changes")
        partition_expr = key_bucket_expr("consumer_key", num_buckets)
        self._table = KeyedTable(self.spark, folder, partition_expr, self._last_written)

    @staticmethod
    def _last_written(history_df: DataFrame) -> DataFrame:
        return get_latest_per_key(history_df, ["consumer_key"], ["batch_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df
        existing_df = self._table.look_up(batch_df.select("consumer_key"))
        if existing_df is not None:
            records_df = batch_df.unionByName(
                existing_df.select("consumer_key", F.inline("sightings"))
            )
        history_df = self._trace(records_df).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        self._table.upsert(history_df)

    @staticmethod
    def _trace(records_df: DataFrame) -> DataFrame:
        observation = F.struct("delivery", "record_id", "addr_lnk_key")
        transitions_expr = """transform(homes, (home, place) -> struct(
            home.delivery,
            get(homes, place - 1).delivery AS previous_delivery,
            get(homes, place - 1).addr_lnk_key AS old_address,
            home.addr_lnk_key AS new_address))"""
        return (
            get_latest_per_key(records_df, ["consumer_key", "delivery"], ["record_id"])
            .groupBy("consumer_key")
            .agg(F.sort_array(F.collect_list(observation)).alias("sightings"))
            .withColumn(
                "homes",
                F.expr("filter(sightings, seen -> seen.addr_lnk_key IS NOT NULL)"),
            )
            .selectExpr(
                "consumer_key",
                "sightings",
                f"filter({transitions_expr}, step -> step.old_address <> step.new_address) AS changes",
            )
        )

    def result(self) -> DataFrame:
        history_df = self._table.read() or self._trace(self.empty_batch())
        changes_df = history_df.selectExpr(
            "consumer_key", "posexplode(changes) AS (place, change)"
        )
        return changes_df.selectExpr("consumer_key", "change.*", "place + 1 AS move_no")
