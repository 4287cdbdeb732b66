from collections import Counter
from itertools import permutations

import pytest
from pyspark.errors import PySparkException

from shelfcast.sources.scratch import resolve_output_dir, get_checkpoint_root
from shelfcast.sources.tables import UpsertTable, StoreTable, Table
from tests.compare import get_file_mtimes

EDGE_CASE_STORE_IDS = [
    "007",
    "7",
    "a/b=c",
    "50% +x",
    "Zürich",
    " padded ",
    "A",
    "a",
    "",
]


def make_store_df(spark, stores, value):
    return spark.createDataFrame(
        [(value, store, "z") for store in stores], "n int, store_id string, last string"
    )


def make_ranked_df(spark, *rows):
    return spark.createDataFrame(list(rows), "k int, value string, rank int")


def inject_failure(df):
    """Return a DataFrame that raises when evaluated, simulating an interrupted job."""
    return df.filter("if(rand() < 2, raise_error('stopped'), true)")


def test_partitioned_write_preserves_store_ids_and_column_order(spark, tmp_path):
    df = make_store_df(spark, EDGE_CASE_STORE_IDS, 1)
    table = StoreTable(spark, str(tmp_path)).write(df, inputs=["b", "a"])
    assert sorted(table.read().collect()) == sorted(df.collect())
    assert table.stores() == set(EDGE_CASE_STORE_IDS)
    assert table.notes() == {"inputs": ["b", "a"]}


def test_single_store_read_prunes_other_partitions(spark, tmp_path):
    store_df = (
        StoreTable(spark, str(tmp_path))
        .write(make_store_df(spark, EDGE_CASE_STORE_IDS, 1))
        .read(["007"])
    )
    assert store_df.collect() == [(1, "007", "z")]
    assert all("store_id=007" in path for path in store_df.inputFiles())


def test_replace_stores_does_not_modify_existing_files(spark, tmp_path):
    table = StoreTable(spark, str(tmp_path)).write(make_store_df(spark, "abc", 1))
    mtimes = get_file_mtimes(tmp_path)
    table.replace_stores(["b", "c"], make_store_df(spark, "b", 2))
    assert sorted(table.read().collect()) == [(1, "a", "z"), (2, "b", "z")]
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_empty_table_preserves_columns(spark, tmp_path):
    saved_df = (
        StoreTable(spark, str(tmp_path)).write(make_store_df(spark, [], 1)).read()
    )
    assert (saved_df.columns, saved_df.count()) == (["n", "store_id", "last"], 0)


def test_data_files_without_manifest_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    make_store_df(spark, "a", 1).write.parquet(table.next_folder())
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(make_store_df(spark, "a", 2)).read().collect() == [
        (2, "a", "z")
    ]


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], ["rank"]).write(
        make_ranked_df(spark, (1, "old", None))
    )
    with pytest.raises(PySparkException):
        table.merge(inject_failure(make_ranked_df(spark, (1, "new", 1))))
    assert table.read().collect() == [(1, "old", None)]
    table.merge(make_ranked_df(spark, (1, "new", 1)))
    assert table.read().collect() == [(1, "new", 1)]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_ranked_merges_are_order_independent_and_idempotent(spark, tmp_path, order):
    batches = [
        [(1, "first", 1), (3, "added", 1)],
        [(1, None, 3)],
        [(1, "second", 2), (3, "changed", 2)],
    ]
    table = UpsertTable(spark, str(tmp_path), ["k"], ["rank"], max_change_sets=2)
    table.write(make_ranked_df(spark, (1, "base", None), (2, "base", None)))
    for batch_index in order:
        table.merge(make_ranked_df(spark, *batches[batch_index]))
    dirs_before_replay = table.folders()
    assert (
        table.merge(make_ranked_df(spark, *batches[order[0]])).isEmpty()
        and table.folders() == dirs_before_replay
    )
    assert sorted(table.read().collect()) == [
        (1, None, 3),
        (2, "base", None),
        (3, "changed", 2),
    ]
    assert len(table.folders()) <= 3


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_unranked_merge_uses_last_write_wins(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("shelfcast.sources.tables.BROADCAST_KEYS", broadcast_keys)
    table = UpsertTable(spark, str(tmp_path), ["k"])
    for value in "cba":
        table.merge(make_ranked_df(spark, (1, value, 0)))
    assert table.read().collect() == [(1, "a", 0)]


@pytest.mark.parametrize("sieve_words", [1, 1000])
def test_large_upsert_is_exact_regardless_of_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, sieve_words
):
    monkeypatch.setattr("shelfcast.sources.tables.BROADCAST_KEYS", 0)
    monkeypatch.setattr("shelfcast.operators.keys.MAX_SIEVE_WORDS", sieve_words)
    base = dict.fromkeys([None, *range(1000)], "old")
    updates = dict.fromkeys(range(-30, 1200, 3), "new")
    table = UpsertTable(spark, str(tmp_path), ["k"]).write(
        make_ranked_df(spark, *((*row, 0) for row in base.items()))
    )
    table.merge(make_ranked_df(spark, *((*row, 0) for row in updates.items())))
    expected = Counter((*row, 0) for row in (base | updates).items())
    assert Counter(table.read().collect()) == expected
    assert Counter(table.compact().read().collect()) == expected


def test_compaction_avoids_shuffle_and_sort_for_most_base_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.tables.BROADCAST_KEYS", 0)
    table = UpsertTable(spark, str(tmp_path), ["id"]).write(
        spark.range(10_000, 0, -1, 1).selectExpr("id", "0 AS n")
    )
    table.merge(spark.range(50, 10_000, 50).selectExpr("id", "1 AS n"))
    ids_per_file = (
        spark.read.parquet(path).toArrow()["id"].to_pylist()
        for path in table.compact().read().inputFiles()
    )
    largest_file_ids = max(ids_per_file, key=len)
    assert len(largest_file_ids) > 9000 and largest_file_ids == sorted(
        largest_file_ids, reverse=True
    )


def test_output_dir_defaults_to_unique_path_under_checkpoint_root(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(
        f"{get_checkpoint_root(spark)}/"
    )
    assert resolve_output_dir(spark, "chosen") == "chosen"
