"""Join published subject tables into one wide profile per consumer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.dictionary import AUDIT_FIELDS, Subject
from feedmill.errors import ReconciliationError
from feedmill.frames import run_concurrently, union_all
from feedmill.functions.folding import concat_numeric_arrays
from feedmill.functions.packing import pack_columns, plan_packed_columns, unpack_columns
from feedmill.functions.sql import quoted
from feedmill.sources.product_zone import ProductZone
from feedmill.workspace import materialize


class RejoinedSubjects:
    """Joins subject snapshots on their keys, deduplicating first to avoid fan-out.

    Exact duplicates collapse to one row. A key with conflicting rows in any table is excluded,
    because published rows have no tiebreaker. Missing or incomplete tables are rejected, as are
    tables from different loads, which would produce inconsistent profiles.
    """

    def __init__(self, product: ProductZone, subjects: Sequence[Subject]):
        self._subjects = subjects
        self._tables = run_concurrently(
            product.spark,
            lambda subject: materialize(
                _deduplicate_by_key(product, subject), subject.name
            ),
            subjects,
        )
        load_times_df = union_all(
            df.selectExpr("explode(load_times) AS at") for df in self._tables
        )
        earliest, latest = load_times_df.agg(F.min("at"), F.max("at")).first()
        if earliest != latest:
            raise ReconciliationError(
                f"the tables mix the loads of {earliest} and {latest}"
            )

    def profiles(self) -> DataFrame:
        """Return ``consumer_key``, ``addr_lnk_key`` and one typed column per attribute."""
        packs = [
            pack
            for subject in self._subjects
            for pack in plan_packed_columns(subject.attributes)
        ]
        return unpack_columns(self._joined(), packs)

    def folded_profiles(self) -> DataFrame:
        """Return the profiles with each subject's numeric attributes in a ``<subject>_values`` column."""
        string_cols, numeric_exprs = [], []
        for subject in self._subjects:
            packs = plan_packed_columns(subject.attributes)
            string_cols += [pack.sql for pack in packs if not pack.is_array]
            concat_expr = concat_numeric_arrays(
                *(pack.sql for pack in packs if pack.is_array)
            )
            numeric_exprs.append(f"{concat_expr} AS {quoted(subject.name + '_values')}")
        return self._joined().selectExpr(
            "consumer_key", "addr_lnk_key", *string_cols, *numeric_exprs
        )

    def ambiguous_keys(self) -> DataFrame:
        """Return each excluded ``consumer_key``, once per ``subject`` in which its rows conflict."""
        return union_all(
            df.filter("is_ambiguous").select(
                "consumer_key", F.lit(subject.name).alias("subject")
            )
            for subject, df in zip(self._subjects, self._tables, strict=True)
        )

    def _joined(self) -> DataFrame:
        joined_df, *other_dfs = (df.filter("NOT is_ambiguous") for df in self._tables)
        for other_df in other_dfs:
            # Force a sort-merge join: these tables compress so well that Spark would broadcast large ones.
            joined_df = joined_df.join(
                other_df.drop("addr_lnk_key").hint("merge"), "consumer_key"
            )
        return joined_df.drop("is_ambiguous", "load_times")


def _deduplicate_by_key(product: ProductZone, subject: Subject) -> DataFrame:
    """Return one row per key, flagging conflicts via min and max, which pre-aggregate before the shuffle."""
    record_fields = ", ".join(
        [*(field.name for field in AUDIT_FIELDS), *pack_columns(subject.attributes)]
    )
    return (
        product.read(subject.name, subject.schema)
        .selectExpr(
            f"{quoted(subject.key)} AS consumer_key",
            f"struct({record_fields}) AS record",
        )
        .filter("consumer_key IS NOT NULL")
        .groupBy("consumer_key")
        .agg(F.min("record").alias("lowest"), F.max("record").alias("highest"))
        .selectExpr(
            "consumer_key",
            "lowest <> highest AS is_ambiguous",
            "array(lowest.cret_ts, highest.cret_ts) AS load_times",
            "lowest.addr_lnk_key",
            *(f"lowest.{pack.sql}" for pack in plan_packed_columns(subject.attributes)),
        )
    )
