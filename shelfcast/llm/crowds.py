"""Exact link counts within dense clusters of similar sets, without producing a row per pair.

A cluster's *core* is the shingles that most of its sets contain, and each set is stored as its symmetric *difference*
from the core. By the triangle inequality, two sets differ by at most the sum of their differences, so the *inner*
sets, those close enough to the core, are all linked without comparison. The remaining sets are compared with every
set in the cluster, one tile (a pair of blocks) at a time.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import Columns, map_groups
from shelfcast.llm.frames import extend
from shelfcast.operators.keys import salted_lookup, with_group_totals
from shelfcast.sources.scratch import materialize_to_parquet

CORE_SAMPLE_SIZE = 64
SETS_PER_BLOCK = 2048
SHINGLES_PER_BLOCK = 500_000
_MATRIX_CHUNK_SIZE = 1024


def find_dense_cluster_links(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return rows of ``node``, a partial ``n_links`` count, and a ``peer`` in the same connected component.

    ``members_df`` is a materialized table of ``node``, ``crowd`` (the cluster id), ``crowd_size``, ``shingles`` and
    ``weight``, the amount a link to that set adds to a count. A node's partial counts sum to its link count within
    its cluster, and the peer edges have exactly the same connectivity as those links.
    """
    # Sets of sizes a and b that differ in d shingles are linked if size_factor * (a + b) >= cost * d.
    size_factor = threshold.denominator - threshold.numerator
    cost = threshold.denominator + threshold.numerator
    diffs_df = extend(
        _with_core_differences(members_df),
        slack=f"{size_factor}L * size(shingles) - {cost}L * size(difference)",
    )
    diffs_df = with_group_totals(
        materialize_to_parquet(
            diffs_df.select("crowd", "node", "weight", "difference", "slack")
        ),
        ["crowd"],
        "node",
        inner_weight="sum(weight) FILTER (WHERE slack >= 0)",
        inner_peer="min(node) FILTER (WHERE slack >= 0)",
        inner_blocks=_block_count_expr("slack >= 0"),
        outer_blocks=_block_count_expr("slack < 0"),
    )
    block_expr = "if(slack < 0, pmod(xxhash64(node), outer_blocks), outer_blocks + pmod(xxhash64(node), inner_blocks))"
    diffs_df = materialize_to_parquet(extend(diffs_df, block=block_expr))
    inner_links_df = diffs_df.filter("slack >= 0").selectExpr(
        "node", "inner_weight - weight AS n_links", "inner_peer AS peer"
    )

    partner_expr = (
        "explode(sequence(0, outer_blocks + if(slack < 0, inner_blocks, 0) - 1))"
    )
    paired_df = extend(diffs_df.filter("outer_blocks > 0"), partner=partner_expr)
    tile_keys = alias_expressions(
        low="least(block, partner)", high="greatest(block, partner)"
    )
    tiles_df = paired_df.select(
        "crowd", *tile_keys, "block", "node", "weight", "slack", "difference"
    )
    schema = "node bigint, n_links bigint, peer bigint"
    return inner_links_df.unionByName(
        map_groups(
            tiles_df,
            ["crowd", "low", "high"],
            partial(_compare_tile, cost=cost),
            schema,
        )
    )


def _with_core_differences(members_df: DataFrame) -> DataFrame:
    """Add each set's symmetric ``difference`` from its cluster's core.

    The choice of core affects only performance, not the links, so it is estimated from a small sample.
    """
    sample_df = members_df.filter(
        f"pmod(xxhash64(node), crowd_size) < {CORE_SAMPLE_SIZE}"
    )
    shingles_df = sample_df.selectExpr(
        "crowd", "crowd_size", "explode(shingles) AS shingle"
    )
    majority_df = (
        shingles_df.groupBy(*shingles_df.columns)
        .count()
        .filter(f"2 * count > least(crowd_size, {CORE_SAMPLE_SIZE})")
    )
    # A core is at most about twice the size of the average sampled set.
    cores_df = majority_df.groupBy("crowd").agg(
        *alias_expressions(core="collect_list(shingle)")
    )
    difference_expr = "coalesce(concat(array_except(shingles, core), array_except(core, shingles)), shingles)"
    return extend(
        salted_lookup(members_df, cores_df, ["crowd"], "node"),
        difference=difference_expr,
    )


def _block_count_expr(condition: str) -> str:
    """Return SQL for a block count that bounds tile memory and spreads even a modest cluster across several tasks."""
    n_sets = f"count_if({condition})"
    n_shingles = f"sum(if({condition}, size(difference), 0))"
    return f"ceil(greatest({n_sets} / {SETS_PER_BLOCK}, sqrt({n_sets}) / 8, {n_shingles} / {SHINGLES_PER_BLOCK}))"


def _compare_tile(tile: pa.Table, cost: int) -> Columns:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    if not left.num_rows or not right.num_rows:
        return []
    # Two sets agree on any shingle in both differences, so add back the cost subtracted from each set's slack.
    margins = (
        2
        * cost
        * _count_overlaps(
            left["difference"].combine_chunks(), right["difference"].combine_chunks()
        )
    )
    margins += left["slack"].to_numpy()[:, None]
    adjacency = margins >= -right["slack"].to_numpy()
    left_nodes = left["node"].to_numpy()
    right_nodes = right["node"].to_numpy()
    left_peers, right_peers = _find_component_peers(adjacency, left_nodes, right_nodes)
    left_links = adjacency @ right["weight"].to_numpy()
    if tile["low"][0] == tile["high"][0]:
        return left_nodes, left_links - left["weight"].to_numpy(), left_peers
    right_links = left["weight"].to_numpy() @ adjacency
    return (
        np.append(left_nodes, right_nodes),
        np.append(left_links, right_links),
        np.append(left_peers, right_peers),
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes between the left and right lists by multiplying incidence matrices."""
    common_values = pa.array(
        np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    )

    def iter_incidence_chunks(lists: pa.ListArray):
        rows = pc.list_parent_indices(lists).to_numpy()
        chunk_ids, columns = np.divmod(
            pc.index_in(lists.flatten(), common_values).fill_null(-1).to_numpy(),
            _MATRIX_CHUNK_SIZE,
        )
        for chunk_id, start in enumerate(
            range(0, len(common_values), _MATRIX_CHUNK_SIZE)
        ):
            chunk = np.zeros(
                (len(lists), min(_MATRIX_CHUNK_SIZE, len(common_values) - start)),
                np.float32,
            )
            chunk[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
            yield chunk

    counts = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_incidence_chunks(left), iter_incidence_chunks(right), strict=True
    ):
        counts += (left_chunk @ right_chunk.T).astype(np.int32)
    return counts


def _find_component_peers(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find a component representative for each node of a bipartite adjacency matrix using breadth-first search."""
    left_peers = left.copy()
    right_peers = right.copy()
    left_unvisited = adjacency.any(axis=1)
    right_unvisited = np.ones(len(right), bool)
    while left_unvisited.any():
        left_frontier = np.flatnonzero(left_unvisited)[:1]
        peer = left[left_frontier[0]]
        while len(left_frontier):
            left_unvisited[left_frontier], left_peers[left_frontier] = False, peer
            right_frontier = adjacency[left_frontier].any(axis=0) & right_unvisited
            right_unvisited[right_frontier], right_peers[right_frontier] = False, peer
            left_frontier = np.flatnonzero(
                adjacency[:, right_frontier].any(axis=1) & left_unvisited
            )
    return left_peers, right_peers
