"""Change detection between two deliveries or two snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import Attribute, create_attribute_df, join_attribute_metadata
from feedmill.functions.columns import ADDRESS_KEY, CONSUMER_KEY
from feedmill.functions.sql import literal, struct_of
from feedmill.operators.cells import CELLS_DIGEST, cell_slices, converted_text
from feedmill.operators.prefilter import BloomFilter
from feedmill.workspace import materialize


@dataclass(frozen=True)
class DeliveryComparison:
    """Compares a delivery with the previous one, using each consumer's latest record in each."""

    rows: DataFrame
    delivery: str
    attributes: Sequence[Attribute]

    @classmethod
    def with_previous(
        cls, feed: DataFrame, delivery: str, attributes: Sequence[Attribute]
    ) -> DeliveryComparison:
        delivery_col = F.col("delivery")
        previous = (
            feed.filter(delivery_col < delivery).agg(F.max(delivery_col)).first()[0]
        )
        return cls(
            feed.filter(delivery_col.isin(delivery, previous or delivery)),
            delivery,
            attributes,
        )

    def by_consumer(self) -> DataFrame:
        """Classify consumers as added, removed, changed or unchanged, and list changed subjects."""
        changes = (
            self.changed_cells()
            .groupBy("consumer_key")
            .agg(
                F.expr("int(count(*)) AS attributes"),
                F.expr("array_join(sort_array(collect_set(subject)), ',') AS subjects"),
            )
        )
        is_matched = "old IS NOT NULL AND new IS NOT NULL"
        return (
            self._addresses()
            .join(changes, "consumer_key", "left")
            .selectExpr(
                "consumer_key",
                "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' "
                "WHEN old <> new OR attributes > 0 THEN 'changed' ELSE 'unchanged' END change_kind",
                "old <> new AS address_changed",
                f"if({is_matched}, coalesce(attributes, 0), NULL) AS changed_attributes",
                f"if({is_matched}, coalesce(subjects, ''), NULL) AS changed_subjects",
            )
        )

    def by_attribute(self) -> DataFrame:
        """Count gained, lost, altered and unchanged values per attribute.

        Only consumers present in both deliveries are counted.
        """
        matched_count = (
            self._addresses().filter("old IS NOT NULL AND new IS NOT NULL").count()
        )
        changes = (
            self.changed_cells()
            .groupBy("output_name")
            .agg(
                F.expr("count_if(old_value IS NULL) AS gained"),
                F.expr("count_if(new_value IS NULL) AS lost"),
                F.expr("count_if(old_value <> new_value) AS altered"),
            )
        )
        return (
            create_attribute_df(self.rows.sparkSession, self.attributes)
            .select("output_name", "subject")
            .join(changes, "output_name", "left")
            .fillna(0)
            .withColumn("unchanged", matched_count - F.expr("gained + lost + altered"))
        )

    def changed_cells(self) -> DataFrame:
        """Return old and new values as strings, one row per matched consumer and changed attribute.

        Identical raw text converts to identical values, so record slices are first compared by hash.
        Only slices that differ are shuffled, and only their differing cells are converted.
        """
        slices = cell_slices(self.rows, self.attributes, self._record_columns)
        digests = self._old_and_new(slices, CELLS_DIGEST, "first_no")
        keys = ["consumer_key", "first_no"]
        changed_keys = materialize(
            digests.filter("old <> new").select(*keys), "unequal-slices"
        )
        candidate_slices = BloomFilter(changed_keys, keys).keep_likely(slices)
        diff_expr = "if(cell <=> old[place], NULL, struct(place, old[place] old_raw, cell new_raw))"
        raw_changes = (
            self._old_and_new(candidate_slices, "cells", "first_no")
            .filter("old <> new")
            .selectExpr(
                "consumer_key",
                "first_no",
                f"inline(array_compact(transform(new, (cell, place) -> {diff_expr})))",
            )
            .withColumn("attribute_no", F.expr("first_no + place"))
        )
        return (
            join_attribute_metadata(raw_changes, self.attributes)
            .selectExpr(
                "consumer_key",
                "output_name",
                "subject",
                f"{converted_text(self.attributes, 'old_raw')} AS old_value",
                f"{converted_text(self.attributes, 'new_raw')} AS new_value",
            )
            .filter("old_value IS DISTINCT FROM new_value")
        )

    @property
    def _record_columns(self) -> list[str]:
        return [
            CONSUMER_KEY,
            f"delivery = {literal(self.delivery)} AS is_new",
            "record_id",
        ]

    def _addresses(self) -> DataFrame:
        """Pair old and new addresses, as structs to distinguish a missing record from a null address."""
        records = self.rows.selectExpr(*self._record_columns, ADDRESS_KEY)
        return self._old_and_new(records, "struct(addr_lnk_key)")

    @staticmethod
    def _old_and_new(records: DataFrame, value_expr: str, *keys: str) -> DataFrame:
        """Pair the latest old and new values per key in a single aggregation, avoiding a join."""
        return (
            records.filter("consumer_key IS NOT NULL")
            .groupBy("consumer_key", *keys)
            .agg(
                F.expr(f"max_by({value_expr}, if(is_new, NULL, record_id)) AS old"),
                F.expr(f"max_by({value_expr}, if(is_new, record_id, NULL)) AS new"),
            )
        )


def compute_snapshot_delta(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts (I), updates (U) and deletes (D) that turn ``old_df`` into ``new_df``.

    Both must have one row per key. The columns of ``new_df`` are compared; deletes carry old values.
    """
    value_struct = struct_of(new_df.drop(key).columns)
    return (
        old_df.selectExpr(key, f"{value_struct} AS old")
        .join(new_df.selectExpr(key, f"{value_struct} AS new"), key, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'I' WHEN new IS NULL THEN 'D' ELSE 'U' END AS change_code",
            "coalesce(new, old) AS carried",
        )
        .select(key, "change_code", "carried.*")
    )
