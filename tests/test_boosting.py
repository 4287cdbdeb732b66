import logging
from contextlib import closing
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.model import boosting, splits, training
from shelfcast.model.binned import (
    Binning,
    dictionary_encode_feature,
    round_up_to_bin_edge,
)
from shelfcast.model.diagnostics import compute_rmse_by_round
from shelfcast.model.histograms import find_best_split
from shelfcast.model.training import ModelFolder, train_models
from shelfcast.model.training_set import TrainingSet
from shelfcast.model.tree import Tree
from shelfcast.settings import Boosting
from tests import brute_force
from tests.compare import get_file_mtimes

FEATURES = ["x", "word", "noise", "absent"]
SMALL_BOOSTING_PARAMS = Boosting(
    rounds=3,
    learning_rate=0.7,
    max_leaves=6,
    min_leaf_rows=15,
    max_bins=8,
    input_fraction=0.75,
)


def make_synthetic_sales(spark, seed=0, n_rows=3000):
    """Generate sales driven by a numeric feature, its missingness, and a categorical with more values than bins."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n_rows)
    is_missing = rng.random(n_rows) < 0.2
    categories = np.where(
        rng.random(n_rows) < 0.8,
        rng.integers(0, 4, n_rows),
        rng.integers(4, 60, n_rows),
    )
    mean_sales = np.where(is_missing, 5.0, np.where(x > 0, 2.0, 0.3)) * np.where(
        np.isin(categories, [1, 3]), 0.3, 1.5
    )
    columns = {
        "id": [f"series {row % 50}" for row in range(n_rows)],
        "d": np.arange(n_rows, dtype=np.int32),
        "store_id": rng.choice(["large", "small"], n_rows, p=[0.8, 0.2]),
        "sales": rng.poisson(mean_sales).astype(float),
        "level": mean_sales,
        "x": pa.array(x, mask=is_missing),
        "word": pa.array(
            [f"w{category}" for category in categories], mask=categories == 2
        ),
        "noise": rng.random(n_rows),
        "absent": pa.nulls(n_rows, pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def fit(df, path, params=SMALL_BOOSTING_PARAMS) -> ModelFolder:
    model_folder = ModelFolder(df.sparkSession, str(path))
    train_models(TrainingSet(df, FEATURES, valid="d >= 2500"), params, model_folder)
    return model_folder


def collect_nodes(model_folder: ModelFolder, *stores: str) -> list:
    return sorted(model_folder.trees.read(stores or None).collect())


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    return fit(
        make_synthetic_sales(spark).coalesce(1), tmp_path_factory.mktemp("model")
    )


@settings(deadline=None, database=None)
@given(seed=st.integers(0, 10_000), min_rows=st.integers(1, 12))
def test_best_split_matches_exhaustive_search(seed, min_rows):
    rng = np.random.default_rng(seed)
    n_rows = 30
    n_bins = 6
    bins = rng.integers(0, n_bins, (3, n_rows))
    gradient = rng.normal(size=n_rows)
    hessian = rng.uniform(0.1, 2, n_rows)
    histograms = np.array(
        [
            [np.bincount(row, weight, n_bins) for row in bins]
            for weight in (gradient, hessian, None)
        ]
    )

    def compute_gain(left_mask):
        if min(left_mask.sum(), (~left_mask).sum()) < min_rows:
            return 0
        scores = [
            gradient[mask].sum() ** 2 / hessian[mask].sum()
            for mask in (left_mask, ~left_mask, left_mask | ~left_mask)
        ]
        return scores[0] + scores[1] - scores[2]

    candidates = product(bins, range(1, n_bins), (False, True))
    best_gain = max(
        compute_gain(np.where(row == 0, missing_left, row <= threshold))
        for row, threshold, missing_left in candidates
    )
    split = find_best_split(histograms, np.zeros(3, bool), min_rows)
    assert split["gain"] == pytest.approx(best_gain)
    if best_gain:
        goes_right = np.unpackbits(np.frombuffer(split["goes_right"], np.uint8))
        assert compute_gain(goes_right[bins[split["input"]]] == 0) == pytest.approx(
            best_gain
        )


def test_leaf_values_are_newton_steps_over_assigned_rows(spark, tmp_path):
    df = make_synthetic_sales(spark)
    model_folder = fit(
        df,
        tmp_path,
        replace(SMALL_BOOSTING_PARAMS, rounds=1, row_fraction=1.0, input_fraction=1.0),
    )
    nodes = model_folder.trees.read().toArrow().to_pylist()
    sales_by_leaf = {}
    for row in df.toArrow().to_pylist():
        sales_by_leaf.setdefault(
            brute_force.leaves(nodes, row)[0]["node_id"], []
        ).append(row["sales"])
    newton_steps = {
        leaf: 0.7 * (np.mean(sales) - 1) / (0.9 + 0.1 * np.mean(sales))
        for leaf, sales in sales_by_leaf.items()
    }
    assert {
        n["node_id"]: n["leaf_value"] for n in nodes if n["feature"] is None
    } == pytest.approx(newton_steps, abs=1e-5)
    assert (
        len(newton_steps) == 2 * SMALL_BOOSTING_PARAMS.max_leaves
        and min(map(len, sales_by_leaf.values())) >= SMALL_BOOSTING_PARAMS.min_leaf_rows
    )


def test_saved_trees_reproduce_rmse_recorded_during_training(spark, fitted):
    rescored_df = compute_rmse_by_round(
        make_synthetic_sales(spark), fitted.models(), "d >= 2500"
    )
    recorded = sorted(fitted.error_history().select(*rescored_df.columns).collect())
    assert len(recorded) == 2 * SMALL_BOOSTING_PARAMS.rounds
    for actual, expected in zip(sorted(rescored_df.collect()), recorded):
        assert tuple(actual) == pytest.approx(tuple(expected))


def test_model_is_independent_of_partitioning_and_execution_settings(
    spark, fitted, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "TASKS_PER_PART", 3)
    monkeypatch.setattr(boosting, "SETTLE_STEPS", 1)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MAX_HELD_BYTES", 30)
    monkeypatch.setattr(splits, "SUBTRACTION_ROWS", 0)
    monkeypatch.setattr(splits, "GATHERED_ROWS", 0)
    assert collect_nodes(
        fit(make_synthetic_sales(spark).repartition(7), tmp_path)
    ) == collect_nodes(fitted)


def test_store_model_is_independent_of_other_stores(spark, fitted, tmp_path):
    single_store_model = fit(
        make_synthetic_sales(spark).filter("store_id = 'large'"), tmp_path
    )
    assert collect_nodes(single_store_model) == collect_nodes(fitted, "large")


def test_resumed_training_skips_completed_stores(
    spark, fitted, tmp_path, monkeypatch, caplog
):
    def interrupt_on_second_store(wave, *args):
        if "small" in wave.owners:
            raise InterruptedError
        return boosting.boost(wave, *args)

    monkeypatch.setattr(boosting, "STORES_PER_WAVE", 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training, "boost", interrupt_on_second_store)
        fit(make_synthetic_sales(spark), tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    with caplog.at_level(logging.INFO, "shelfcast"):
        caplog.clear()
        assert collect_nodes(
            fit(make_synthetic_sales(spark), tmp_path)
        ) == collect_nodes(fitted)
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert "small after 3 trees" in caplog.text and "large after" not in caplog.text
    with pytest.raises(ValueError, match="other boosting"):
        fit(
            make_synthetic_sales(spark),
            tmp_path,
            replace(SMALL_BOOSTING_PARAMS, seed=1),
        )


def test_empty_training_set_produces_no_models(spark, tmp_path):
    assert (
        collect_nodes(fit(make_synthetic_sales(spark).filter("sales < 0"), tmp_path))
        == []
    )


def test_mid_wave_interruption_loses_only_uncommitted_trees(
    spark, fitted, tmp_path, monkeypatch
):
    calls = []

    def interrupt_on_third_tree(*args):
        calls.append(len(calls) + 1)
        if len(calls) == 3:
            raise InterruptedError
        return splits.grow_trees(*args)

    monkeypatch.setattr(boosting, "grow_trees", interrupt_on_third_tree)
    with pytest.raises(InterruptedError):
        fit(
            make_synthetic_sales(spark),
            tmp_path,
            replace(SMALL_BOOSTING_PARAMS, commit_every=2),
        )
    with pytest.raises(ValueError, match="has not finished"):
        ModelFolder(spark, str(tmp_path)).models()
    assert collect_nodes(
        fit(
            make_synthetic_sales(spark),
            tmp_path,
            replace(SMALL_BOOSTING_PARAMS, commit_every=2),
        )
    ) == collect_nodes(fitted)
    assert len(calls) == 4


def test_dictionary_encoding_preserves_numeric_bin_assignment():
    edges = np.unique(round_up_to_bin_edge(np.random.default_rng(0).normal(size=60)))
    adjacent_values = [
        np.nextafter(edges, direction) for direction in (-np.inf, np.inf)
    ]
    values = np.concatenate(
        [edges, *adjacent_values, [0.0, -0.0, 5e-324, np.inf, -np.inf, np.nan]]
    )
    binning = Binning(("x",), frozenset(), 100, {"x": edges})
    (actual_bins,) = binning.apply(
        pa.record_batch({"x": dictionary_encode_feature(pa.array(values))})
    )
    assert actual_bins.tolist() == [*(np.searchsorted(edges, values[:-1]) + 1), 0]


def test_float_features_are_stored_compactly_before_binning(spark):
    feature_names = [f"x{seed}" for seed in range(10)]
    feature_exprs = (
        f"rand({seed}) AS {name}" for seed, name in enumerate(feature_names)
    )
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "0 AS d", "'s' AS store_id", "1D AS sales", *feature_exprs
    )
    (stored_bytes,) = (
        TrainingSet(df, feature_names)._chunks.selectExpr("sum(length(chunk))").first()
    )
    assert stored_bytes < 3 * len(feature_names) * 20_000


def test_store_subset_uses_full_parallelism(spark):
    df = make_synthetic_sales(spark).repartitionByRange(4, "store_id", "d")
    wave = TrainingSet(df, FEATURES).of(["small"])
    partition_ids_df = wave.map_chunks(
        lambda owner, chunk: {"n": [len(chunk)]}, "n bigint"
    ).selectExpr("spark_partition_id()")
    assert partition_ids_df.distinct().count() == spark.sparkContext.defaultParallelism


def test_exponential_target_grows_deepest_tree_allowed_by_max_leaves(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "'a' id", "int(id) d", "'s' store_id", "double(id % 6) x"
    )
    df = df.selectExpr("*", "pow(3, x - 5) AS sales")
    params = Boosting(rounds=1, max_leaves=6, min_leaf_rows=5, row_fraction=1.0)
    trees_df = train_models(
        TrainingSet(df, ["x"]), params, ModelFolder(spark, str(tmp_path))
    ).trees
    split_nodes_df = trees_df.filter("feature IS NOT NULL").select(
        "split_no", "node_depth", "threshold", "n_sampled"
    )
    assert sorted(split_nodes_df.collect()) == [
        (depth + 1, depth, 4 - depth, 600 - 100 * depth) for depth in range(5)
    ]


@settings(deadline=None, database=None)
@given(seed=st.integers(0, 10_000), max_leaves=st.integers(1, 20))
def test_level_wise_search_matches_leaf_wise_growth(seed, max_leaves):
    def get_gain(position):
        return max(0.0, np.random.default_rng([seed, position]).uniform(-0.2, 1))

    # Nodes are identified by their one-based, level-order position in a complete binary tree.
    leaves, expected_gains = [1], []
    while (
        len(leaves) < max_leaves
        and get_gain(best_leaf := max(leaves, key=get_gain)) > 0
    ):
        leaves = [
            *(leaf for leaf in leaves if leaf != best_leaf),
            2 * best_leaf,
            2 * best_leaf + 1,
        ]
        expected_gains.append(get_gain(best_leaf))

    tree, positions, frontier, depth = Tree.stump(), [1], [0], 0
    while len(frontier):
        split_defaults = {
            "input": 0,
            "goes_right": b"",
            "sums": np.zeros(3),
            "left_sums": np.zeros(3),
        }
        tree, _ = tree.with_splits(
            [
                split_defaults | {"node": n, "gain": get_gain(positions[n])}
                for n in frontier
            ],
            max_leaves,
        )
        parents = sorted(
            np.flatnonzero(tree.nodes["gain"]),
            key=lambda node: tree.nodes["left"][node],
        )
        positions, depth = [1], depth + 1
        for parent in parents:
            positions += [2 * positions[parent], 2 * positions[parent] + 1]
        frontier = tree.open_leaves(depth, max_leaves)
    assert tree.nodes["gain"][parents].tolist() == expected_gains


@pytest.mark.parametrize("partitions_per_core", [1, 20, 37])
def test_task_count_is_multiple_of_core_count(spark, partitions_per_core):
    n_cores = spark.sparkContext.defaultParallelism
    blocks_df = spark.range(0, 1000, 1, n_cores * partitions_per_core)
    with closing(boosting._CachedBlocks(blocks_df, SMALL_BOOSTING_PARAMS)) as cached:
        assert cached.n_tasks % n_cores == 0
        assert (
            n_cores * partitions_per_core
            <= cached.n_tasks * boosting.PARTITIONS_PER_TASK
        )


def test_histogram_pass_receives_only_required_features(
    spark, fitted, tmp_path, monkeypatch
):
    def check_feature_pruning(batches, this_round, **kwargs):
        batches = list(batches)
        for block in (row for batch in batches for row in batch.to_pylist()):
            split_features = (
                trees.value[block["group"]].nodes["tested"]
                for trees in this_round.pending
            )
            required_features = set(this_round.inputs).union(*split_features)
            assert [bins is not None for bins in block["bins"]] == [
                index in required_features for index in range(len(FEATURES))
            ]
        return splits._histograms(iter(batches), this_round, **kwargs)

    monkeypatch.setattr(splits, "_histograms", check_feature_pruning)
    assert collect_nodes(fit(make_synthetic_sales(spark), tmp_path)) == collect_nodes(
        fitted
    )


def test_first_tree_uses_histogram_subtraction_for_large_leaves(
    spark, fitted, tmp_path, monkeypatch
):
    original_search = splits._search
    used_subtraction = []

    def spy_on_search(blocks, parts, levels, *args):
        used_subtraction.extend(
            bool(level.families) for level in levels.values() if level.depth >= 2
        )
        return original_search(blocks, parts, levels, *args)

    monkeypatch.setattr(splits, "_search", spy_on_search)
    monkeypatch.setattr(splits, "SUBTRACTION_ROWS", 1)
    monkeypatch.setattr(splits, "GATHERED_ROWS", 0)
    single_round_model = fit(
        make_synthetic_sales(spark), tmp_path, replace(SMALL_BOOSTING_PARAMS, rounds=1)
    )
    assert used_subtraction and all(used_subtraction)
    assert sorted(single_round_model.error_history().collect()) == sorted(
        fitted.error_history().filter("tree_no = 1").collect()
    )
