"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.grouping import lookup
from feedmill.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, a member node's ID.

    Each pass merges every node into its first-ranked neighbour by hash. This removes a constant
    fraction of the nodes in expectation, so even a long chain takes only O(log n) passes, each
    smaller than the last. Every pass is materialized. To avoid skew, neither the edges of a
    high-degree node nor the members of a giant component are shuffled to a single task.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    pass_mappings: list[DataFrame] = []
    while not pass_mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, pass_no=len(pass_mappings)), "leaders"
        )
        edges = materialize(_contract_edges(edges, representatives), "edges")
        pass_mappings.append(representatives)

    components = pass_mappings.pop()
    for representatives in reversed(pass_mappings):
        root_mapping = components.toDF("component", "merged_into")
        merged = lookup(
            representatives, root_mapping, "component", spread_by="node", how="left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
        components = materialize(merged, "components")
    return components


def _select_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    def build_rank_struct(node_col: str) -> str:
        # The first pass ranks by node ID, immediately collapsing any star centred on its smallest node.
        rank = f"xxhash64({pass_no}, {node_col})" if pass_no else "0L"
        return f"struct({rank} AS rank, {node_col} AS leader)"

    min_endpoint = f"least({build_rank_struct('a')}, {build_rank_struct('b')}) AS best"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
        .groupBy("node")
        .agg(F.min("best")["leader"].alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    partially_mapped = lookup(
        edges, representatives.toDF("a", "leader_a"), "a", spread_by="b"
    )
    return (
        lookup(
            partially_mapped, representatives.toDF("b", "leader_b"), "b", spread_by="a"
        )
        .filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
