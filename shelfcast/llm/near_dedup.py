"""Cluster near-duplicate documents using a Jaccard similarity self-join on word n-grams.

Identical shingle sets are collapsed into one weighted *node*. A chosen-path search generates candidate pairs and dense
clusters, which are verified against the full shingle sets, so there are no false positives. Only the texts of those
candidates are read a second time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.batches import Columns, map_slices
from shelfcast.llm.chosen_path import search
from shelfcast.llm.components import connected_components, sparsify_edges
from shelfcast.llm.crowds import find_dense_cluster_links
from shelfcast.llm.frames import (
    LookupTable,
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
    materialize_and_count,
)
from shelfcast.llm.path_tree import SimilarityConfig
from shelfcast.llm.shingles import build_shingle_sets, signature, word_hashes_sql
from shelfcast.llm.text import DOCUMENT_KEY
from shelfcast.operators.keys import with_group_totals
from shelfcast.sources.scratch import materialize_to_parquet

_DOCUMENT_KEY_SCHEMA = "document struct<no_id boolean, doc_id bigint, text_hash bigint>"
_KEYED_ROW_BYTES = 160


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their shingle sets is greater than or equal to the threshold.
    A class is a connected component, identified by its smallest ``doc_id``. Texts are never truncated. A text with
    too few words becomes a single shingle, so null and empty texts match only each other. Repeated rows are treated
    like any other duplicates. ``class_id`` is null only if every id in the class is null. No other columns are read,
    and empty input produces no rows.
    """
    return _assign_duplicate_classes(docs, similarity).selectExpr(
        "document.doc_id",
        "coalesce(leader, document).doc_id AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per ``jaccard_join`` class: the one whose ``doc_id`` is the class id."""
    duplicates = _assign_duplicate_classes(docs, similarity).filter(
        "leader IS NOT NULL"
    )
    leader_lookup = LookupTable.of(
        duplicates.selectExpr("document", "document = leader AS leads").distinct(),
        _KEYED_ROW_BYTES,
    )
    flagged = leader_lookup.attach_sieved(
        select_with_passthrough(docs, document=DOCUMENT_KEY),
        "document",
        spread_by="document",
    )
    return restore_passthrough_columns(
        flagged.filter("leads IS NULL").unionByName(
            flagged.filter("leads").dropDuplicates(["document"])
        ),
        docs,
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document`` key with its class ``leader``, class size and link count (null for singletons)."""
    signatures = _compute_signatures(docs, similarity)
    nodes = signatures.groupBy("digest", "signature").agg(
        *alias_expressions(weight="count(*)", document="min(document)")
    )
    nodes = materialize_to_parquet(extend(nodes, node="monotonically_increasing_id()"))
    links = materialize_to_parquet(_find_verified_links(docs, nodes, similarity))

    components = connected_components(sparsify_edges(links))
    degrees = links.groupBy("node").agg(*alias_expressions(outward="sum(n_links)"))
    class_members = nodes.drop("signature").join(
        components.join(degrees, "node"), "node", "left"
    )
    class_members = class_members.filter("weight > 1 OR root IS NOT NULL").selectExpr(
        "digest",
        "document",
        "weight",
        "coalesce(root, node) AS root",
        "weight - 1 + coalesce(outward, 0) AS n_links",
    )
    classes = with_group_totals(
        materialize_to_parquet(class_members),
        ["root"],
        "digest",
        leader="min(document)",
        class_size="sum(weight)",
    )
    class_lookup = LookupTable.of(
        classes.select("digest", "leader", "class_size", "n_links"), _KEYED_ROW_BYTES
    )
    return class_lookup.attach(
        signatures.drop("signature"), "digest", spread_by="document"
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key with the 128-bit ``digest`` and the ``signature`` of its shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["words"], similarity.shingle_words)
        return (
            batch["document"],
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(map(signature, shingle_sets)),
        )

    word_hashes = docs.select(
        *alias_expressions(
            document=DOCUMENT_KEY, words=word_hashes_sql(similarity.fold_case)
        )
    )
    return materialize_to_parquet(
        map_slices(
            word_hashes,
            sketch_batch,
            f"{_DOCUMENT_KEY_SCHEMA}, digest binary, signature binary",
        )
    )


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links between distinct shingle sets, in the same format as ``find_dense_cluster_links``."""
    pairs, hub_edges = search(nodes, similarity)
    dense_clusters, n_clustered = materialize_and_count(
        connected_components(sparsify_edges(hub_edges)).withColumnRenamed(
            "root", "crowd"
        )
    )
    dense_clusters = with_group_totals(
        dense_clusters, ["crowd"], "node", crowd_size="count(*)"
    )
    candidate_nodes = (
        pairs.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .join(dense_clusters, "node", "full")
    )
    candidates = _with_shingles(
        docs,
        candidate_nodes.join(nodes.select("node", "document", "weight"), "node"),
        similarity,
    )

    def select_side(alias: str, *columns: str) -> DataFrame:
        prefixed_columns = (f"{column} AS {alias}_{column}" for column in columns)
        return candidates.selectExpr(f"node AS {alias}", *prefixed_columns).hint(
            "merge"
        )

    # Pairs within a dense cluster are counted with that cluster. Leaf buckets are small, so a node has few other pairs.
    sparse_pairs = pairs.join(select_side("b", "crowd", "weight"), "b").join(
        select_side("a", "crowd", "weight", "shingles"), "a"
    )
    sparse_pairs = sparse_pairs.filter("coalesce(a_crowd != b_crowd, true)").join(
        select_side("b", "shingles"), "b"
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    intersection_size = "size(array_intersect(a_shingles, b_shingles))"
    total_size = "size(a_shingles) + size(b_shingles)"
    verified_pairs = sparse_pairs.filter(
        f"{numerator + denominator}L * {intersection_size} >= {numerator}L * ({total_size})"
    )
    links = verified_pairs.selectExpr(
        "stack(2, a, b_weight, b, b, a_weight, a) AS (node, n_links, peer)"
    )
    return (
        links.unionByName(
            find_dense_cluster_links(
                candidates.filter("crowd IS NOT NULL"), similarity.ratio
            )
        )
        if n_clustered
        else links
    )


def _with_shingles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute ``shingles`` for the given nodes, since storing every set would take more space than the texts."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = build_shingle_sets(batch["words"], similarity.shingle_words)
        return *batch.columns[:-1], [
            shingles.view(np.int64) for shingles in shingle_sets
        ]

    texts = docs.select("text", *alias_expressions(document=DOCUMENT_KEY))
    texts = LookupTable.of(nodes, _KEYED_ROW_BYTES).attach_sieved(
        texts, "document", spread_by="document"
    )
    texts = texts.filter("node IS NOT NULL").dropDuplicates(["node"])
    word_hashes = texts.select(
        "node",
        "weight",
        "crowd",
        "crowd_size",
        *alias_expressions(words=word_hashes_sql(similarity.fold_case)),
    )
    schema = "node bigint, weight bigint, crowd bigint, crowd_size bigint, shingles array<bigint>"
    return materialize_to_parquet(map_slices(word_hashes, shingle_batch, schema))
