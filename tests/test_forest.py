import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.model.forest import Forest
from shelfcast.sources import schemas

N_ROWS = 20_000


@pytest.fixture
def make_forest(spark):
    """Return a factory that builds a forest of three full trees, optionally corrupted, and a feature matrix."""

    def make(seed, corrupted):
        rng, nodes = np.random.default_rng(seed), []
        for tree_no, position in np.ndindex(3, 31):
            root_id = 100 * tree_no
            node = {
                "store_id": "s",
                "tree_no": tree_no,
                "node_id": root_id + position,
                "missing_left": position % 3 == 0,
            }
            if position < 15:
                extra_fields = {
                    "threshold": rng.normal(),
                    "left_id": root_id + 2 * position + 1,
                }
                node |= {
                    "feature": f"x{position % 2}",
                    "right_id": root_id + 2 * position + 2,
                }
            else:
                extra_fields = {"leaf_value": rng.normal()}
            if corrupted and rng.random() < 0.5:
                categorical_split = {
                    "feature": "word",
                    "threshold": None,
                    "left_values": ["a", "c"],
                }
                corruptions = [
                    {"threshold": None},
                    {"left_id": 999},
                    {"left_id": 0},
                    {"leaf_value": None},
                    categorical_split,
                ]
                extra_fields |= corruptions[rng.integers(len(corruptions))]
            nodes.append(
                node | extra_fields | {"node_depth": (position + 1).bit_length() - 1}
            )
        forest = Forest(
            pa.Table.from_pylist(
                nodes,
                to_arrow_schema(
                    StructType.fromDDL(schemas.to_ddl(schemas.TREES_SCHEMA))
                ),
            )
        )
        columns = dict(zip(["x0", "x1"], rng.normal(size=(2, N_ROWS)))) | {
            "word": rng.choice([*"abc"], N_ROWS)
        }
        arrays = {
            name: pa.array(values, mask=rng.random(N_ROWS) < 0.1)
            for name, values in columns.items()
        }
        return forest, forest.matrix(pa.record_batch(arrays))

    return make


@pytest.mark.parametrize("seed", range(5))
def test_large_batch_leaves_and_scores_match_level_wise_traversal(make_forest, seed):
    forest, matrix = make_forest(seed, corrupted=True)
    *_, (expected, _) = forest.descend(matrix)
    np.testing.assert_array_equal(forest.leaves(matrix), expected)
    np.testing.assert_array_equal(
        forest.score(matrix), forest.value[expected].sum(axis=1)
    )


def test_small_trees_score_large_batch_without_per_row_node_lookup(make_forest):
    forest, matrix = make_forest(0, corrupted=False)
    forest.goes_left = lambda *_: pytest.fail("rows were tested at their own nodes")
    assert np.isfinite(forest.score(matrix)).all()


@pytest.mark.parametrize("seed", range(5))
def test_large_batch_visit_counts_are_derived_from_leaves_without_traversal(
    make_forest, seed
):
    forest, matrix = make_forest(seed, corrupted=True)
    small_batch_visits = np.sum(
        [forest.visits(batch) for batch in np.split(matrix, 100)], axis=0
    )
    forest.descend = lambda *_: pytest.fail("rows were counted level by level")
    np.testing.assert_array_equal(forest.visits(matrix), small_batch_visits)
