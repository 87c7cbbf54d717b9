"""Consumer history across deliveries: latest non-null values, address changes and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Attribute, Dictionary
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.functions.sql import array_of, count_true, literal, quoted
from feedmill.operators.consumers import select_keyed_records, get_consumer_observations
from feedmill.sources.raw_zone import list_delivery_names


def get_latest_non_null_values(
    feed: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return each consumer's latest non-null values and how many came from earlier records."""
    columns = [quoted(attr.column) for attr in attributes]
    non_null_count = count_true(f"{column} IS NOT NULL" for column in columns)
    sort_key = "struct(delivery, record_id)"
    agg_exprs = [
        "max(delivery) AS last_delivery",
        f"max_by({non_null_count}, {sort_key}) AS filled_in_last",
        *(
            f"max_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
            for name in columns
        ),
    ]
    return (
        select_keyed_records(feed, FeedColumns(feed).converted(attributes))
        .groupBy("consumer_key")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "consumer_key",
            "last_delivery",
            f"{non_null_count} - filled_in_last AS recovered_attributes",
            *columns,
        )
    )


def count_moves_by_state(feed: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count moves by delivery, origin and destination state, with the mean area income change."""
    select_exprs = FeedColumns(feed).converted(
        dictionary.pick(names.STATE, names.AREA_INCOME)
    )
    consumer_window = Window.partitionBy("consumer_key").orderBy("delivery")
    address = F.struct("addr_lnk_key", names.STATE, names.AREA_INCOME)
    income_change = (
        F.col(names.AREA_INCOME).cast("bigint") - F.col("old")[names.AREA_INCOME]
    )
    return (
        get_consumer_observations(feed, [ADDRESS_KEY, *select_exprs])
        .filter("addr_lnk_key IS NOT NULL")
        .withColumn("old", F.lag(address).over(consumer_window))
        .filter("old.addr_lnk_key <> addr_lnk_key")
        .groupBy(
            "delivery",
            F.col("old")[names.STATE].alias("from_state"),
            F.col(names.STATE).alias("to_state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(income_change).alias("mean_income_change"),
        )
    )


def compute_cohort_retention(feed: DataFrame) -> DataFrame:
    """Count present and returning consumers per delivery for each first-delivery cohort."""
    deliveries = (
        f"cast({array_of(map(literal, list_delivery_names(feed)))} AS array<string>)"
    )
    # collect_set is bounded by the number of deliveries, however many records a consumer has.
    presence_patterns = (
        select_keyed_records(feed)
        .groupBy("consumer_key")
        .agg(F.sort_array(F.collect_set("delivery")).alias("held_by"))
        .groupBy("held_by")
        .agg(F.count("*").alias("consumers"))
    )
    is_present = "array_contains(held_by, delivery)"
    was_absent = f"delivery > cohort AND NOT array_contains(held_by, get({deliveries}, place - 1))"
    return (
        presence_patterns.selectExpr(
            "*", "held_by[0] cohort", f"posexplode({deliveries}) (place, delivery)"
        )
        .filter("delivery >= cohort")
        .groupBy("cohort", "delivery")
        .agg(
            F.expr("sum(consumers) AS cohort_size"),
            F.expr(f"sum(if({is_present}, consumers, 0)) AS present"),
            F.expr(f"sum(if({is_present} AND {was_absent}, consumers, 0)) AS returned"),
        )
        .withColumn("retention", F.expr("present / cohort_size"))
    )
