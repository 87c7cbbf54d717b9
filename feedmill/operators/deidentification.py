"""Build a k-anonymous extract by generalizing consumers' demographic quasi-identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.frames import union_all
from feedmill.functions.columns import FeedColumns
from feedmill.functions.packing import (
    convert_packed,
    plan_packed_columns,
    unpack_columns,
)
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import lookup, with_group_aggregates
from feedmill.operators.value_checks import MIN_BIRTH_DATE
from feedmill.workspace import materialize

# One (field, expression) pair per level after the first, applied to the previous level's output.
GENERALIZATION_STEPS = (
    ("birth_from", "shown.birth_from - shown.birth_from % 10"),
    ("postal_area", "left(shown.postal_area, 3)"),
    ("postal_area", "string(NULL)"),
    ("st_cd", "string(NULL)"),
)


def deidentify(
    delivery: DataFrame,
    dictionary: Dictionary,
    attributes: Sequence[Attribute],
    least_group: int,
    this_year: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the extract and a count of ``consumers`` per ``coarsening`` level (null if suppressed).

    The quasi-identifiers are state, postal area, birth year and gender. At each level, the remaining
    consumers are grouped by them, and groups of at least ``least_group`` are released. The extract
    has the generalized values from ``shown``, the ``group_size`` and the attributes, but no names or
    link keys. Generalization runs on counts per quasi-identifier combination; consumer-level rows
    are processed only at the start and the end.
    """
    columns = FeedColumns(delivery)
    quasi_identifiers = dictionary.pick(
        names.STATE, names.POSTAL_CODE, names.BIRTH_YEAR, names.GENDER
    )
    state, postal, year, gender = (
        columns.cell(attr.corrected()).value for attr in quasi_identifiers
    )
    valid_year = (
        f"int(if({year} BETWEEN {MIN_BIRTH_DATE.year} AND {this_year}, {year}, NULL))"
    )
    quasi_id_struct = f"""struct({state} AS st_cd, {postal} AS postal_area,
        {valid_year} AS birth_from, {gender} AS gendr_cd) AS description"""
    records = consumers(
        delivery, [quasi_id_struct, *convert_packed(columns, attributes)]
    )
    records = materialize(records.drop("consumer_key"), "described")

    remaining = records.groupBy("description").agg(F.count("*").alias("consumers"))
    remaining = remaining.withColumn("shown", F.col("description"))
    released = []
    for level, step in enumerate([None, *GENERALIZATION_STEPS]):
        if step:
            remaining = remaining.withColumn(
                "shown", F.col("shown").withField(step[0], F.expr(step[1]))
            )
        group_sizes = with_group_aggregates(
            remaining, "shown", "description", group_size=(F.sum, "consumers")
        )
        group_sizes = materialize(
            group_sizes.withColumn("coarsening", F.lit(level)), "groups"
        )
        released.append(group_sizes.filter(F.col("group_size") >= least_group))
        remaining = group_sizes.filter(F.col("group_size") < least_group).drop(
            "group_size", "coarsening"
        )

    released_groups = union_all(released)
    packed_cols = plan_packed_columns(attributes)
    extract = lookup(
        records, released_groups, "description", spread_by="record_id"
    ).selectExpr(
        "coarsening",
        "shown.*",
        "group_size",
        *(packed_col.sql for packed_col in packed_cols),
    )
    all_groups = released_groups.unionByName(remaining, allowMissingColumns=True)
    report = all_groups.groupBy("coarsening").agg(F.sum("consumers").alias("consumers"))
    # Sort by value: rows in link-key order could be re-identified by aligning with a published table.
    return (
        unpack_columns(
            extract.sortWithinPartitions(*range(1, len(extract.columns) + 1)),
            packed_cols,
        ),
        report,
    )
