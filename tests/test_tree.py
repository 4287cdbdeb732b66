import numpy as np
import pytest

from shelfcast.model import tree


@pytest.mark.parametrize("splits_per_level", [0, 1000])
@pytest.mark.parametrize("n_splits", [0, 7, 127, 128])
def test_per_split_and_per_level_routing_match_reference_traversal(
    monkeypatch, n_splits, splits_per_level
):
    monkeypatch.setattr(tree, "SPLITS_PER_LEVEL", splits_per_level)
    rng = np.random.default_rng(n_splits)
    nodes = np.zeros(2 * n_splits + 1, tree.NODE_DTYPE)
    leaves = [0]
    nodes["tested"], nodes["left"] = tree.NO_INPUT, np.arange(len(nodes))
    for left in range(1, len(nodes), 2):
        node = nodes[leaves.pop(rng.integers(len(leaves)))]
        node["tested"], node["left"], node["goes_right"] = (
            rng.integers(5),
            left,
            rng.integers(0, 256, 32),
        )
        nodes["depth"][left : left + 2] = node["depth"] + 1
        leaves += [left, left + 1]
    bins = rng.integers(0, 256, (5, 900), np.uint8)
    row_indices = np.arange(0, 900, 3)

    def find_expected_leaf(row_idx, node_idx=0):
        while (feature_idx := nodes["tested"][node_idx]) != tree.NO_INPUT:
            node_idx = (
                nodes["left"][node_idx]
                + np.unpackbits(nodes["goes_right"][node_idx])[
                    bins[feature_idx, row_idx]
                ]
            )
        return node_idx

    assert tree.Tree(nodes).route(bins, row_indices).tolist() == list(
        map(find_expected_leaf, row_indices)
    )
