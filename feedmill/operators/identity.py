"""Identity resolution: cluster consumer keys into individuals or extended households.

Consumer keys that share a match key are each linked to the smallest of them, the anchor. This
yields the same connected components as linking all pairs, with only one edge per key.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill import attributes as names
from feedmill.dictionary import Dictionary
from feedmill.functions.columns import ADDRESS_KEY, FeedColumns
from feedmill.operators.components import connected_components
from feedmill.operators.consumers import select_keyed_records
from feedmill.operators.grouping import GROUP_SIZE, AggregateSpec, with_group_aggregates
from feedmill.workspace import materialize

_MIN_CONSUMER_KEY = (F.min, "consumer_key")


def resolve_identities(feed: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the ``person_key`` and ``cluster_size`` for each consumer key.

    Records match on first name and birth date together with either surname or address.
    """
    birth_columns = [names.BIRTH_YEAR, names.BIRTH_MONTH, names.BIRTH_DAY]
    match_attrs = dictionary.pick(names.FIRST_NAME, names.LAST_NAME, *birth_columns)

    def build_match_key(match_type: str, match_col: Column) -> Column:
        parts = [F.lower(names.FIRST_NAME), *map(F.col, birth_columns), match_col]
        is_complete = reduce(operator.and_, (part.isNotNull() for part in parts))
        fields = (part.alias(f"part_{i}") for i, part in enumerate(parts))
        return F.when(is_complete, F.struct(F.lit(match_type).alias("kind"), *fields))

    match_keys = F.array(
        build_match_key("surname", F.lower(names.LAST_NAME)),
        build_match_key("address", F.col("addr_lnk_key")),
    )
    match_rows = materialize(
        select_keyed_records(
            feed, [ADDRESS_KEY, *FeedColumns(feed).converted(match_attrs)]
        )
        .select("consumer_key", F.explode(match_keys).alias("evidence"))
        .distinct(),
        "identity-claims",
    )
    anchored = with_group_aggregates(
        match_rows.filter("evidence IS NOT NULL"),
        "evidence",
        "consumer_key",
        anchor=_MIN_CONSUMER_KEY,
    )
    nodes = match_rows.select("consumer_key").distinct()
    return _aggregate_by_component(
        nodes, anchored, person_key=_MIN_CONSUMER_KEY, cluster_size=GROUP_SIZE
    )


def build_address_networks(feed: DataFrame, max_residents: int) -> DataFrame:
    """Return ``network_key``, ``network_size`` and ``network_addresses`` for each consumer key.

    Consumers are connected by any shared address with at most ``max_residents`` all-time residents.
    """
    records = select_keyed_records(feed, [ADDRESS_KEY])
    consumer_addresses = materialize(
        records.select("consumer_key", "addr_lnk_key").distinct(), "stays"
    )
    anchored = materialize(
        with_group_aggregates(
            consumer_addresses.filter("addr_lnk_key IS NOT NULL"),
            key="addr_lnk_key",
            spread_by="consumer_key",
            anchor=_MIN_CONSUMER_KEY,
            residents=GROUP_SIZE,
        )
        .filter(F.col("residents") <= max_residents)
        .select("consumer_key", "anchor"),
        "private-stays",
    )
    # Count each address only on its anchor to avoid double counting.
    nodes = (
        anchored.unionByName(
            consumer_addresses.select("consumer_key"), allowMissingColumns=True
        )
        .groupBy("consumer_key")
        .agg(F.expr("count_if(anchor = consumer_key) AS addresses"))
    )
    return _aggregate_by_component(
        nodes,
        anchored,
        network_key=_MIN_CONSUMER_KEY,
        network_size=GROUP_SIZE,
        network_addresses=(F.sum, "addresses"),
    )


def _aggregate_by_component(
    nodes: DataFrame, anchored: DataFrame, **aggs: AggregateSpec
) -> DataFrame:
    """Return each consumer key in ``nodes`` with aggregates over its connected component."""
    edges = anchored.filter("consumer_key <> anchor").selectExpr(
        "anchor AS a", "consumer_key AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "consumer_key")
    members = materialize(
        nodes.join(components, "consumer_key", "left").withColumn(
            "component", F.coalesce("component", "consumer_key")
        ),
        "cluster-members",
    )
    clusters = with_group_aggregates(members, "component", "consumer_key", **aggs)
    return clusters.select("consumer_key", *aggs)
