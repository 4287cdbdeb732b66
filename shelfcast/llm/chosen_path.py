"""Candidate generation for a chosen-path join: find candidate pairs and dense clusters from distinct sets' signatures."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import Columns, map_partitions, map_slices, slices
from shelfcast.llm.frames import LookupTable, extend
from shelfcast.llm.path_tree import (
    SimilarityConfig,
    search_buckets,
    compute_root_paths,
    split,
)
from shelfcast.llm.shingles import (
    SHORT_SIGNATURE,
    SIGNATURE_TOKENS,
    to_signature_matrix,
)
from shelfcast.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# Leaf depth assumed when choosing the initial number of runs.
ASSUMED_DEPTH = 4
_CANDIDATE_SCHEMA = "a bigint, b bigint, crowded boolean, depth int"


def search(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return distinct candidate pairs (``a``, ``b``) and member-to-hub edges (``node``, ``peer``) for dense clusters.

    ``sets_df`` is a materialized table of ``node`` and ``signature``. Independent runs are added until the depths at
    which pairs were found indicate that the target recall has been reached.
    """
    batches = []
    completed_runs = 0
    target_runs = similarity.runs_for({ASSUMED_DEPTH: 1})
    while completed_runs < target_runs:
        batches.append(
            _run_repetitions(sets_df, range(completed_runs, target_runs), similarity)
        )
        canonical_df = reduce(DataFrame.unionByName, batches).selectExpr(
            "if(crowded, a, least(a, b)) AS a",
            "if(crowded, b, greatest(a, b)) AS b",
            "crowded",
            "depth",
        )
        candidates_df = materialize_to_parquet(
            canonical_df.filter("a != b")
            .groupBy("a", "b", "crowded")
            .agg(*alias_expressions(depth="max(depth)"))
        )
        pairs_by_depth = dict(
            _filter_pairs_outside_dense_clusters(candidates_df)
            .groupBy("depth")
            .count()
            .collect()
        )
        log.info(
            "%d chosen-path runs found these candidate pairs by depth: %s",
            target_runs,
            pairs_by_depth,
        )
        batches = [candidates_df]
        completed_runs = target_runs
        target_runs = similarity.runs_for(pairs_by_depth, target_runs)
    return candidates_df.filter("NOT crowded").select("a", "b"), candidates_df.filter(
        "crowded"
    ).selectExpr("a AS node", "b AS peer")


def _filter_pairs_outside_dense_clusters(candidates_df: DataFrame) -> DataFrame:
    """Keep pairs with an endpoint outside all dense clusters. Cluster links are counted later regardless of depth."""
    members_df = candidates_df.filter("crowded").select("a").distinct()
    pairs_df = candidates_df.filter("NOT crowded")
    for endpoint in "ab":
        pairs_df = pairs_df.join(
            members_df.selectExpr(f"a AS {endpoint}", f"true AS {endpoint}_crowded"),
            endpoint,
            "left",
        )
    return pairs_df.filter("a_crowded IS NULL OR b_crowded IS NULL")


def _run_repetitions(
    sets_df: DataFrame, runs: range, similarity: SimilarityConfig
) -> DataFrame:
    """Execute several runs at once, one Spark step per level, until each bucket fits a task or is a dense cluster."""
    first_level_df = _build_first_level(sets_df, runs, similarity)
    small_bucket_dfs = [
        extend(
            first_level_df.filter(f"n_sets <= {similarity.task_bucket}").drop("n_sets"),
            depth="1",
        )
    ]
    frontier_df = first_level_df.filter(f"n_sets > {similarity.task_bucket}").drop(
        "n_sets"
    )
    hub_edge_dfs = []
    while (large_buckets := _find_large_buckets(frontier_df, similarity)).n_rows:
        depth = len(hub_edge_dfs) + 1
        with_hubs_df = large_buckets.attach(frontier_df, "path", spread_by="node")
        small_bucket_dfs.append(
            extend(
                with_hubs_df.filter("hub IS NULL").select(*frontier_df.columns),
                depth=str(depth),
            )
        )
        children_df = _split_large_buckets(
            with_hubs_df.filter("hub IS NOT NULL"), similarity
        )
        hub_edge_dfs.append(
            children_df.filter("loose IS NULL").selectExpr(
                "node a", "hub b", "true crowded", f"{depth} depth"
            )
        )
        frontier_df = children_df.filter("loose").select(*frontier_df.columns)
    small_bucket_dfs.append(extend(frontier_df, depth=str(len(hub_edge_dfs) + 1)))

    buckets_df = (
        reduce(DataFrame.unionByName, small_bucket_dfs)
        .repartition("path")
        .sortWithinPartitions("path")
    )
    candidates_df = map_partitions(
        buckets_df, partial(_search_partition, similarity=similarity), _CANDIDATE_SCHEMA
    )
    return reduce(DataFrame.unionByName, hub_edge_dfs, candidates_df)


def _build_first_level(
    sets_df: DataFrame, runs: range, similarity: SimilarityConfig
) -> DataFrame:
    """Return sets that share a first-level bucket. Most don't, so signatures are joined only after filtering."""
    root_paths = compute_root_paths(runs, similarity)

    def assign_first_paths(batch: pa.RecordBatch) -> Columns:
        row_indices = np.repeat(np.arange(batch.num_rows), len(root_paths))
        paths, row_indices = split(
            np.tile(root_paths, batch.num_rows),
            row_indices,
            to_signature_matrix(batch["signature"]),
            similarity,
        )
        return paths.view(np.int64), batch["node"].take(row_indices)

    signatures_df = sets_df.select(
        "node", *alias_expressions(signature=SHORT_SIGNATURE)
    )
    assigned_df = materialize_to_parquet(
        map_slices(
            sets_df.select("node", "signature"),
            assign_first_paths,
            "path bigint, node bigint",
        )
    )
    shared_buckets = LookupTable.of(
        assigned_df.groupBy("path")
        .agg(*alias_expressions(n_sets="count(*)"))
        .filter("n_sets > 1")
    )
    return materialize_to_parquet(
        shared_buckets.attach(assigned_df, "path", spread_by="node")
        .filter("n_sets > 1")
        .join(signatures_df, "node")
    )


def _find_large_buckets(
    frontier_df: DataFrame, similarity: SimilarityConfig
) -> LookupTable:
    """Find buckets too large for one task and sample one member of each as its hub."""
    hub_expr = "min_by(struct(node, signature), xxhash64(signature, path))"
    buckets_df = frontier_df.groupBy("path").agg(
        *alias_expressions(n_sets="count(*)", drawn=hub_expr)
    )
    large_buckets_df = buckets_df.filter(f"n_sets > {similarity.task_bucket}")
    hubs_df = large_buckets_df.selectExpr(
        "path", "drawn.node AS hub", "drawn.signature AS hub_signature"
    )
    return LookupTable.of(hubs_df, row_bytes=64 + 2 * SIGNATURE_TOKENS)


def _split_large_buckets(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split large buckets row by row. ``loose`` is null if the parent is a dense cluster and true otherwise."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        tokens = to_signature_matrix(batch["signature"])
        is_far_from_hub = (tokens == to_signature_matrix(batch["hub_signature"])).sum(
            axis=1
        ) < similarity.crowd_tokens
        paths, row_indices = split(
            batch["path"].to_numpy().view(np.uint64),
            np.arange(batch.num_rows),
            tokens,
            similarity,
        )
        return (
            paths.view(np.int64),
            is_far_from_hub[row_indices],
            *batch.select(["path", "hub", "node", "signature"])
            .take(row_indices)
            .columns,
        )

    schema = "path bigint, far boolean, parent bigint, hub bigint, node bigint, signature binary"
    children_df = materialize_to_parquet(map_slices(members_df, split_batch, schema))
    non_dense_parents = LookupTable.of(
        children_df.filter("far").selectExpr("parent", "far AS loose").distinct()
    )
    return non_dense_parents.attach(children_df, "parent", spread_by="node")


def _search_partition(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[Columns]:
    for batch in _align_batches_to_buckets(batches):
        nodes = batch["node"].to_numpy()
        depths = batch["depth"].to_numpy()
        paths = batch["path"].to_numpy().view(np.uint64)
        tokens = to_signature_matrix(batch["signature"])
        for left, right, is_dense, n_splits in search_buckets(
            paths, tokens, similarity
        ):
            if len(left):
                yield nodes[left], nodes[right], np.full(len(left), is_dense), depths[
                    left
                ] + n_splits


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by path so that no bucket spans multiple batches."""
    pending = []
    for batch in slices(batches):
        batch = pa.concat_batches([*pending, batch])
        paths = batch["path"].to_numpy()
        last_bucket_start = int(np.searchsorted(paths, paths[-1]))
        pending = [batch.slice(last_bucket_start)]
        if last_bucket_start:
            yield batch.slice(0, last_bucket_start)
    yield from pending
