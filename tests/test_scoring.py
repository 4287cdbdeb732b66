import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from shelfcast.model.diagnostics import build_corruption_report
from shelfcast.model.explain import BASE_FEATURE, compute_shapley_values
from shelfcast.model.forest import Forest
from shelfcast.model.models import BROADCAST_BYTES, Models
from shelfcast.plans.features import select_inference_tail
from shelfcast.plans.forecast import fill_template
from shelfcast.sources import schemas
from shelfcast.sources.tables import StoreTable
from tests import brute_force, shop

NODES = shop.make_retail_tables()["store_trees"].to_pylist()
BROADCAST_AND_SHARDED = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["broadcast", "sharded"]
)


def make_models(spark, nodes=NODES, broadcast_bytes=BROADCAST_BYTES) -> Models:
    return Models(
        spark.createDataFrame(shop.table(schemas.TREES_SCHEMA, nodes)),
        broadcast_bytes=broadcast_bytes,
        rows_per_shard=100,
    )


@settings(deadline=None, database=None)
@given(seed=st.integers(0, 10_000), damage=st.sampled_from([0, 0.1]))
def test_forest_scores_match_brute_force_tree_traversal(seed, damage):
    rng = np.random.default_rng(seed)
    nodes = shop.make_random_trees(
        ["s"], {"x": 3, "y": 3}, {"word": ["a", "A", "a ", "é"]}, seed
    )
    for node in nodes:
        for name in (
            "feature",
            "threshold",
            "left_values",
            "left_id",
            "right_id",
            "leaf_value",
        ):
            node[name] = None if rng.random() < damage else node[name]
    numbers = [
        None,
        -math.inf,
        math.inf,
        0.0,
        1.0,
        2.0,
        *(node["threshold"] for node in nodes),
    ]
    categories = [None, "a", "A", "a ", "é", "unseen"]
    rows = [
        {
            "store_id": "s",
            "x": rng.choice(numbers),
            "y": rng.choice(numbers),
            "word": rng.choice(categories),
        }
        for _ in range(40)
    ]
    batch = shop.table(
        {"x": "double", "y": "double", "word": "string"}, rows
    ).to_batches()[0]
    forest = Forest(shop.table(schemas.TREES_SCHEMA, nodes))
    assert forest.score(forest.matrix(batch)) == pytest.approx(
        [brute_force.score(nodes, row) for row in rows]
    )


def test_corruption_report_counts_each_corruption_type_and_affected_rows(spark, caplog):
    # Synthetic model with intentionally corrupt nodes.
    nodes = [
        (1, "s", 1, 0, "x", 1.0, None, False, 2, 99, None),
        (2, "s", 1, 1, "x", None, None, False, 3, 4, None),
        (3, "s", 1, 2, None, None, None, False, None, None, None),
        (4, "s", 1, 2, None, None, None, False, None, None, 0.5),
    ]
    df = spark.createDataFrame(
        [("s", 0.0), ("s", 2.0), ("s", None), ("bare", 1.0)],
        "store_id string, x double",
    )
    report_df = build_corruption_report(df, make_models(spark, nodes))
    assert sorted(report_df.collect()) == [
        ("bare", 0, 0, 0, 0, 1, 0),
        ("s", 4, 1, 1, 1, 3, 2),
    ]
    assert "2 nodes lack" in caplog.text


def test_saved_models_round_trip_and_load_by_store(spark, tmp_path):
    models = make_models(spark)
    feature_cols = [*reversed(models.inputs), "untested"]
    assert sorted(models.save(str(tmp_path), feature_cols).trees.collect()) == sorted(
        models.trees.collect()
    )
    assert StoreTable(spark, str(tmp_path)).notes()["inputs"] == feature_cols
    assert {
        row.store_id
        for row in Models.load(spark, str(tmp_path), ["007"]).trees.collect()
    } == {"007"}


def test_fill_template_zero_fills_ids_without_first_day_prediction(spark):
    rows = [("a", 1, 1.5), ("a", 2, 2.5), ("late", 2, 9.0), ("unrequested", 1, 1.0)]
    predictions = spark.createDataFrame(rows, "id string, step int, prediction double")
    template = spark.createDataFrame(pa.table({"id": ["a", "A", "late"]}))
    assert sorted(fill_template(template, predictions, 2).collect()) == [
        ("A", 0, 0),
        ("a", 1.5, 2.5),
        ("late", 0, 0),
    ]


@pytest.fixture(scope="module")
def refitted(shop_features):
    return brute_force.refit_leaves(
        NODES, shop_features.filter("sales >= 0").toArrow().to_pylist(), rate=0.03
    )


def assert_refitted(leaves, expected):
    assert {node_id: n_rows for node_id, n_rows, _ in leaves} == {
        key: leaf[0] for key, leaf in expected.items()
    }
    expected_values = {key: leaf[1] for key, leaf in expected.items()}
    assert {node_id: value for node_id, _, value in leaves} == pytest.approx(
        expected_values, rel=1e-9
    )


@settings(deadline=None, database=None, max_examples=50)
@given(seed=st.integers(0, 10_000), damage=st.sampled_from([0, 0.1]))
def test_shapley_values_match_brute_force_over_feature_permutations(seed, damage):
    rng = np.random.default_rng(seed)
    nodes = shop.make_random_trees(
        ["s"], {"x": 3, "y": 3, "z": 3}, {"word": ["a", "b"]}, seed, n_trees=2
    )
    for node in nodes:
        node["left_share"] = rng.choice([0, 1, rng.random(), rng.random()])
        node |= {
            name: None
            for name in ("feature", "left_id", "leaf_value")
            if rng.random() < damage
        }
    row = {"word": rng.choice([None, "a", "c"])} | {
        name: rng.choice([None, 0.5, 2.0]) for name in "xyz"
    }
    forest = Forest(shop.table(schemas.TREES_SCHEMA | {"left_share": "double"}, nodes))
    batch = shop.table(
        {"word": "string"} | dict.fromkeys("xyz", "double"), [row]
    ).to_batches()[0]
    actual = dict(
        zip(
            [*forest.inputs, BASE_FEATURE],
            compute_shapley_values(forest, forest.matrix(batch))[0],
        )
    )
    assert actual == pytest.approx(
        brute_force.shapley_values(nodes, row, BASE_FEATURE), abs=1e-12
    )
