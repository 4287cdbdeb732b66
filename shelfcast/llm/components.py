"""Distributed connected components using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.frames import LookupTable, repartition_per_core
from shelfcast.sources.scratch import materialize_to_parquet


def sparsify_edges(edges_df: DataFrame) -> DataFrame:
    """Rewrite (``node``, ``peer``) edges as (``a``, ``b``) edges with the same connectivity.

    Assumes each node has few peers. A node keeps one edge, and its peers are connected to each other instead. Many
    nodes with the same peers therefore add one distinct edge each, regardless of the number of peers.
    """
    adjacency_df = edges_df.groupBy("node").agg(
        *alias_expressions(peers="collect_set(peer)", b="min(peer)")
    )
    return adjacency_df.selectExpr("explode(array_append(peers, node)) AS a", "b")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with its component's smallest node as ``root``.

    Self-loops are ignored. Each edge is directed from its larger endpoint, the child, to a parent. In each iteration
    a child's other parents are hooked to its smallest parent, and its remaining edge jumps to its grandparent. This
    converges to one star per component in logarithmically many iterations. A parent's children are never collected
    into a single task.
    """
    pointers_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        pointers_df = materialize_to_parquet(
            repartition_per_core(pointers_df.distinct())
        )
        endpoints_df = pointers_df.selectExpr(
            "stack(2, child, parent, parent, NULL) AS (node, parent)"
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            *alias_expressions(least="min(parent)", n_edges="count(*)")
        )
        unconverged = LookupTable.of(
            degrees_df.filter("least IS NOT NULL AND n_edges > 1").drop("n_edges")
        )
        if not unconverged.n_rows:
            return degrees_df.selectExpr("node", "coalesce(least, node) AS root")
        pointers_df = unconverged.renamed("child", "least").attach(
            pointers_df, "child", spread_by="parent"
        )
        pointers_df = unconverged.renamed("parent", "grandparent").attach(
            pointers_df, "parent", spread_by="child"
        )
        pointers_df = pointers_df.selectExpr(
            "if(parent > least, parent, child) AS child",
            "if(parent > least, least, coalesce(grandparent, parent)) AS parent",
        )
