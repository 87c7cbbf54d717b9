"""Cross-column consistency checks for shares, birth dates and postal addresses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.functions.columns import FeedColumns
from feedmill.functions.sql import literal
from feedmill.operators.consumers import consumers
from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize

MIN_BIRTH_DATE = date(1900, 1, 1)


def check_share_units(
    feed_df: DataFrame, distributions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Infer the share unit per delivery and distribution from rows summing to about 1 or 100."""
    columns = FeedColumns(feed_df)

    def build_total_expr(source_columns: Sequence[str]) -> str:
        share_attributes = [
            Attribute(source, source, "decimal(5,2)") for source in source_columns
        ]
        shares_expr = columns.map_cells(share_attributes, lambda cell: cell.value)
        merge_expr = "(sum, share) -> cast(sum + share AS decimal(12,2))"
        return f"aggregate({shares_expr}, cast(0 AS decimal(12,2)), {merge_expr})"

    map_entries = ", ".join(
        f"{literal(name)}, {build_total_expr(source_columns)}"
        for name, source_columns in distributions.items()
    )
    is_fraction = "total BETWEEN 0.95 AND 1.05"
    is_percent = "total BETWEEN 95 AND 105"
    return (
        feed_df.selectExpr(
            "delivery", f"explode(map({map_entries})) AS (distribution, total)"
        )
        .groupBy("delivery", "distribution")
        .agg(
            F.expr("count_if(total IS NULL) AS incomplete"),
            F.expr(f"count_if({is_fraction}) AS as_fraction"),
            F.expr(f"count_if({is_percent}) AS as_percent"),
            F.expr(f"count_if(NOT ({is_fraction} OR {is_percent})) AS inconsistent"),
        )
        .withColumn(
            "share_unit",
            F.when(F.expr("as_fraction > as_percent"), "fraction")
            .when(F.expr("as_percent > as_fraction"), "percent")
            .otherwise("unknown"),
        )
    )


def validate_birth_dates(
    delivery_df: DataFrame, dictionary: Dictionary, today: date
) -> DataFrame:
    """Derive each consumer's birth date and age, if valid, and check the supplier's age code."""
    date_columns = [names.BIRTH_YEAR, names.BIRTH_MONTH, names.BIRTH_DAY]
    value_exprs = FeedColumns(delivery_df).converted(
        dictionary.pick(*date_columns, names.AGE_CODE)
    )
    year, month, day = (F.col(column).cast("int") for column in date_columns)

    parsed_date = F.try_make_timestamp_ntz(year, month, day, *[F.lit(0)] * 3).cast(
        "date"
    )
    birth_date = F.when(parsed_date.between(MIN_BIRTH_DATE, today), parsed_date)
    status = (
        F.when(F.coalesce(year, month, day).isNull(), "missing")
        .when((year + month + day).isNull(), "partial")
        .when(F.col("birth_date").isNotNull(), "valid")
        .otherwise("invalid")
    )
    is_before_birthday = month * 100 + day > today.month * 100 + today.day
    age = today.year - F.year("birth_date") - is_before_birthday.cast("int")
    return (
        consumers(delivery_df, value_exprs)
        .withColumn("birth_date", birth_date)
        .select(
            "consumer_key",
            status.alias("status"),
            "birth_date",
            age.alias("age_years"),
            F.col(names.AGE_CODE).alias("age_code"),
            (F.abs(age - F.col(names.AGE_CODE)) <= 2).alias("code_agrees"),
        )
    )


def find_postal_mismatches(delivery_df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return consumers whose city or state differs from the majority in their postal code.

    The comparison is case-insensitive. Consumers with a null city or state are excluded when
    computing the majority, but are still reported as mismatches.
    """
    address_attributes = dictionary.pick(names.POSTAL_CODE, names.STATE, names.CITY)
    value_exprs = FeedColumns(delivery_df).converted(
        attribute.corrected() for attribute in address_attributes
    )
    location = F.struct(
        F.upper(names.STATE).alias("state"), F.upper(names.CITY).alias("city")
    )
    addresses_df = consumers(delivery_df, value_exprs).dropna(subset=names.POSTAL_CODE)
    consumers_df = materialize(addresses_df.withColumn("place", location), "places")
    majority_locations_df = materialize(
        consumers_df.dropna()
        .groupBy(names.POSTAL_CODE, "place")
        .agg(F.count("*").alias("residents"))
        .groupBy(names.POSTAL_CODE)
        .agg(
            F.max_by("place", "residents").alias("usual"),
            F.expr("max(residents) / sum(residents) AS usual_share"),
        )
        .filter("usual_share > 0.5"),
        "usual-places",
    )
    return (
        lookup(
            consumers_df,
            majority_locations_df,
            names.POSTAL_CODE,
            spread_by="consumer_key",
        )
        .filter("place <> usual")
        .selectExpr(
            "consumer_key",
            *(attribute.column for attribute in address_attributes),
            "usual.state AS usual_state",
            "usual.city AS usual_city",
            "usual_share",
        )
    )
