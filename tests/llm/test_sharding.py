import random
import zlib
from collections import Counter

import pytest

from shelfcast.llm import jobs
from shelfcast.llm.sharding import (
    SlotMap,
    SlotMapStore,
    find_moved_documents,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_sorted_tuples

_rng = random.Random(0)
ROWS = [
    (doc_id, "é" * _rng.randint(0, 200) if doc_id % 3 else "a copy")
    for doc_id in range(3000)
]
ROWS += [(5000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
    (None, "no id"),
    ROWS[1],
]
SLOT_BYTES = [_rng.randint(0, 1000) for _ in range(4096)]


def compute_shard_bytes(slot_map, slot_bytes=SLOT_BYTES):
    return [
        sum(n for n, owner in zip(slot_bytes, slot_map.shards) if owner == shard)
        for shard in range(slot_map.n_shards)
    ]


@pytest.mark.parametrize("n_shards", [9, 11])
def test_rebalancing_keeps_data_movement_near_minimum(n_shards):
    old_map = SlotMap(0, 4096, list(range(4096))).rebalanced(SLOT_BYTES, 10)
    assert old_map.rebalanced(SLOT_BYTES, 10) is old_map
    new_map = old_map.rebalanced(SLOT_BYTES, n_shards)
    moved_bytes = sum(
        n
        for n, before, after in zip(SLOT_BYTES, old_map.shards, new_map.shards)
        if before != after
    )
    assert new_map.version == 2 and max(compute_shard_bytes(new_map)) < 1.01 * min(
        compute_shard_bytes(new_map)
    )
    assert moved_bytes < 1.05 * sum(SLOT_BYTES) / max(10, n_shards)


def test_oversized_slot_gets_dedicated_shard():
    old_map = SlotMap(0, 4096, list(range(4096))).rebalanced(SLOT_BYTES, 4)
    skewed_bytes = [sum(SLOT_BYTES), *SLOT_BYTES[1:]]
    *others, largest = sorted(
        compute_shard_bytes(old_map.rebalanced(skewed_bytes, 4), skewed_bytes)
    )
    assert largest == skewed_bytes[0] and others[-1] < 1.02 * others[0]


def test_all_rows_get_contiguous_positions_in_balanced_shards(spark, tmp_path):
    docs = documents(spark, ROWS)
    write_shards(
        shard_documents(docs, 7, str(tmp_path / "maps")), str(tmp_path / "shards")
    )
    saved_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(
        saved_df.select("doc_id", "text", "body")
    ) == to_sorted_tuples(docs.select("doc_id", "text", "body"))
    rows, sizes = saved_df.collect(), Counter()
    for row in rows:
        assert row.size == len((row.text or "").encode()) + 16
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    for shard in sizes:
        positions = sorted(row.position for row in rows if row.shard == shard)
        assert positions == list(range(len(positions)))


def test_resharding_reports_moved_rows_and_preserves_previous_slot_map(spark, tmp_path):
    docs = documents(spark, ROWS[:3000])
    store = SlotMapStore(spark, str(tmp_path))
    before = dict(
        shard_documents(docs, 4, store.folder).select("doc_id", "shard").collect()
    )
    old_map = store.load(1)
    assert (
        dict(
            shard_documents(docs.repartition(5), 4, store.folder)
            .select("doc_id", "shard")
            .collect()
        )
        == before
    )
    after = dict(
        shard_documents(docs, 5, store.folder).select("doc_id", "shard").collect()
    )
    assert store.versions() == [1, 2] and store.load(1) == old_map
    moved_df = find_moved_documents(docs, old_map, store.load(2)).select(
        "doc_id", "old_shard", "shard"
    )
    assert sorted(moved_df.collect()) == [
        (key, before[key], 4) for key in sorted(before) if before[key] != after[key]
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert shard_documents(documents(spark, []), 3, str(tmp_path)).collect() == []
    assert set(SlotMapStore(spark, str(tmp_path)).load(1).shards) == {0, 1, 2}


def test_job_runs_without_python_udfs(spark, sample_dir, plan_has):
    result_df = jobs.slot_shards(spark, sample_dir)
    assert not plan_has(result_df, "Python|Arrow|RDD|SinglePartition")
    input_rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = {row.doc_id: zlib.crc32(row.text.encode()) for row in input_rows}
    assert dict(result_df.select("doc_id", "text_crc32").collect()) == expected
