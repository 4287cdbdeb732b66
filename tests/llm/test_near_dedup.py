import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.components import connected_components
from shelfcast.llm.crowds import find_dense_cluster_links
from shelfcast.llm.near_dedup import drop_near_duplicates, jaccard_join
from shelfcast.llm.path_tree import SimilarityConfig, search_buckets, compute_root_paths
from shelfcast.llm.shingles import signature, to_signature_matrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def shingles(text):
    words = split_words(text and text.lower())
    return set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}


def find_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(members) for node, members in components.items()}


def brute_force_join(texts):
    links = find_similar_pairs([shingles(text) for text in texts])
    roots = find_component_roots(range(len(texts)), links)
    degrees = Counter(node for link in links for node in link)
    sizes = Counter(roots.values())
    return [
        (doc_id, root, sizes[root], degrees[doc_id]) for doc_id, root in roots.items()
    ]


def test_clusters_and_links_match_brute_force(spark):
    large_base = generate_text(150, "crowd")
    small_base = generate_text(200, "small")
    passage = generate_text(60, "passage")
    unique_words = [f"w{i}" for i in range(104)]
    book = generate_text(400, "book").split()
    long_text = generate_text(30_000, "l")
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        long_text,
        replace_random_words(long_text, 300, 1),
        long_text[:90_000] + generate_text(15_000, "other end"),
    ]
    texts += [" ".join(unique_words[:length]) for length in (104, 84, 67)]
    texts += [" ".join(book[start : start + 200]) for start in range(0, 200, 15)]
    texts += [replace_random_words(large_base, i % 4, i) for i in range(240)]
    texts += [replace_random_words(small_base, 2, i) for i in range(25)]
    texts += [f"{passage} {generate_text(10 + i, i)}" for i in range(150)]
    expected = brute_force_join(texts)
    assert [row[3] for row in expected[13:16]] == [1, 1, 0]
    result_df = jaccard_join(
        documents(spark, list(enumerate(texts))),
        SimilarityConfig(small_bucket=8, task_bucket=100),
    )
    assert sorted(result_df.collect()) == expected


def test_keeps_one_unchanged_row_per_cluster(spark, no_broadcasts):
    first, second, third, fourth = (generate_text(200, seed) for seed in range(4))
    expected = [(4, first), (4, second), (None, third), (None, fourth), (6, None)]
    duplicates = [
        (4, first),
        (9, replace_random_words(first, 1, 0)),
        (None, replace_random_words(first, 1, 1)),
        (None, third),
        (7, ""),
    ]
    result_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(documents(spark, expected))


def test_planned_runs_meet_recall_target_for_threshold_pairs_with_shared_text():
    rng = np.random.default_rng(0)
    config = SimilarityConfig(small_bucket=2, recall=0.95)
    shared_shingles = rng.integers(2**64, size=40, dtype=np.uint64)
    pair_shingles = rng.integers(2**64, size=(500, 60), dtype=np.uint64)
    sets = [
        np.concatenate([shared_shingles, part])
        for pair in pair_shingles
        for part in (pair[:50], pair[10:])
    ]
    signatures = to_signature_matrix(pa.array(map(signature, sets)))
    depths, completed_runs, required_runs = {}, 0, 1
    while completed_runs < required_runs:
        for root in compute_root_paths(range(completed_runs, required_runs), config):
            for left, right, is_dense, splits in search_buckets(
                np.full(len(sets), root), signatures, config
            ):
                depths |= {
                    a // 2: max(splits, depths.get(a // 2, 0))
                    for a, b in zip(left, right)
                    if a == b ^ 1
                }
        completed_runs = required_runs
        required_runs = config.runs_for(Counter(depths.values()), required_runs)
    assert completed_runs > 2 and len(depths) >= 0.95 * 500


@pytest.mark.parametrize(
    "most_edits", [4, 14], ids=["inner sets", "inner and outer sets"]
)
def test_dense_cluster_link_counts_are_exact_without_materialising_all_pairs(
    spark, most_edits
):
    rng = random.Random(0)
    sets = [
        set(range(100)) ^ set(rng.sample(range(200), rng.randint(0, 2 * most_edits)))
        for _ in range(400)
    ]
    rows = [
        (node, 0, len(sets), list(shingle_set), node % 3 + 1)
        for node, shingle_set in enumerate(sets)
    ]
    df = spark.createDataFrame(
        rows,
        "node long, crowd long, crowd_size long, shingles array<long>, weight long",
    )
    link_rows = find_dense_cluster_links(df, Fraction(4, 5)).collect()
    links = find_similar_pairs(sets)
    actual = Counter()
    expected = Counter()
    for a, b in links:
        expected += {a: b % 3 + 1, b: a % 3 + 1}
    for row in link_rows:
        actual[row.node] += row.n_links
    assert +actual == expected and len(link_rows) <= (400 if most_edits == 4 else 2000)
    assert find_component_roots(
        range(400), [(row.node, row.peer) for row in link_rows]
    ) == find_component_roots(range(400), links)


def test_connected_components_handles_long_chains_stars_and_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(100, 400)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    expected = find_component_roots(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
