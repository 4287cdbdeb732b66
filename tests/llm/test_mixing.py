import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.apportion import (
    allocate_capped_targets,
    apportion_sainte_lague,
    allocate_shard_quotas,
)
from shelfcast.llm.mixing import SourceMix, MixingConfig
from tests.llm.corpus import documents, to_sorted_tuples, split_words

_rng = random.Random(0)
SOURCES = ["hot"] * 6 + ["Z", "a", "é", None]
ROWS = [
    (doc_id, "w " * _rng.randint(1, 60), "en", _rng.choice(SOURCES))
    for doc_id in range(600)
]
ROWS += [
    (600, None, "en", "a"),
    (601, "", "en", "void"),
    (None, "x y", None, "a"),
    ROWS[0],
]
ROWS += [(602, "w " * 900, "en", "a")]


def apportion_sequentially(votes, seats, caps):
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            i for i, vote in enumerate(votes) if vote and allocated[i] < caps[i]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda i: (Fraction(votes[i], 2 * allocated[i] + 1), -i),
                )
            ] += 1
    return allocated


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 20)), max_size=6),
    st.integers(0, 60),
)
def test_apportionment_matches_sequential_reference(parties, seats):
    votes = [party[0] for party in parties]
    caps = [party[1] for party in parties]
    expected = apportion_sequentially(votes, seats, caps)
    assert apportion_sainte_lague(votes, seats, caps).tolist() == expected
    quotas = allocate_shard_quotas(votes, seats, caps, 4)
    assert quotas.sum(axis=1).tolist() == expected and (quotas >= 0).all()
    assert quotas.sum(axis=0).max() - quotas.sum(axis=0).min() <= 1


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets([5, 2, 1, 1, 0], [10, 40, 900, 900, 900], 100) == [
        10,
        40,
        25,
        25,
        0,
    ]
    assert allocate_capped_targets([1, 1], [3, 0], 100) == [3, 0]


def test_source_usage_is_near_target_regardless_of_partitioning(
    spark, fixed_partitions
):
    mix = SourceMix(documents(spark, ROWS), jobs.tiered_weights)
    usage = mix.usage().collect()
    assert to_sorted_tuples([row[:2] for row in usage]) == to_sorted_tuples(
        [(row[0], len(split_words(row[1]))) for row in ROWS]
    )
    source_order = ["Z", "a", "hot", "void", "é", None]
    sizes = [
        sum(row.size for row in usage if row.source == source)
        for source in source_order
    ]
    targets = allocate_capped_targets(
        [5, 2, 1, 5, 2, 1], [3 * size for size in sizes], sum(sizes)
    )
    assert targets[0] == 3 * sizes[0]
    for source, size, target in zip(source_order, sizes, targets, strict=True):
        rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in rows} == {(size, target)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= 2 * mix.block_tokens
            <= 0.02 * min(filter(None, targets))
        )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert to_sorted_tuples(
        SourceMix(
            documents(spark, ROWS[::-1]).repartition(7), jobs.tiered_weights
        ).usage()
    ) == to_sorted_tuples(usage)


def test_blocks_have_equal_size_and_meet_shard_quotas(spark):
    def build_mix(seed):
        weights = {"hot": 1, "a": 3, None: 1}
        return SourceMix(
            documents(spark, ROWS),
            weights,
            MixingConfig(12_000, shards=5, block_tokens=50, seed=seed),
        )

    mix, block_sizes = build_mix(0), Counter()
    spans = mix.spans().collect()
    for span in spans:
        block_sizes[span.source, span.shard, span.block] += span.stop - span.start
    assert set(block_sizes.values()) == {50} and len(block_sizes) == 240
    quotas = {
        (row.source, row.shard): row.blocks
        for row in mix.quotas().filter("blocks > 0").collect()
    }
    assert Counter(key[:2] for key in block_sizes) == quotas
    assert {span.doc_id for span in build_mix(1).spans().collect()} != {
        span.doc_id for span in spans
    }


def test_resamples_whole_documents_without_modifying_them(spark):
    docs = documents(spark, ROWS)
    mixed = (
        SourceMix(docs, {"hot": 1, "Z": 5}, MixingConfig(budget=12_000, block_tokens=3))
        .documents()
        .collect()
    )
    assert set(mixed) <= set(docs.collect())
    assert Counter(row.doc_id for row in mixed if row.source == "Z") == Counter(
        [r[0] for r in ROWS if r[3] == "Z"] * 3
    )
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        12_000, abs=150
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_input_without_tokens_returns_empty_mix(spark, rows):
    mix = SourceMix(documents(spark, rows), jobs.tiered_weights)
    assert mix.usage().collect() == [(1, 0, 0, 0.0, 0, "web")] * len(rows)
    assert mix.documents().collect() == []
