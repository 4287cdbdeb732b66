"""The training-time representation of a decision tree, with splits defined on feature bins."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.model.binned import MISSING_BIN, Binning

NO_INPUT = -1
GRADIENT, HESSIAN, COUNT = range(3)
# Number of levels to traverse before filtering out the rows that have already reached a leaf.
LEVELS_PER_SWEEP = 6
# Up to this many splits per level, evaluating every split for every row is faster than a per-row node lookup.
SPLITS_PER_LEVEL = 4

NODE_DTYPE = np.dtype(
    [
        ("tested", "i4"),
        ("left", "i4"),
        ("depth", "i4"),
        ("goes_right", "u1", 32),
        ("gain", "f8"),
        ("sums", "f8", 3),
    ]
)


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as an array of ``NODE_DTYPE`` records in creation order.

    Each node holds its split feature index in ``tested`` (``NO_INPUT`` for a leaf); the index of its ``left`` child
    (the right child is at the next index, and a leaf points to itself); a ``goes_right`` bitmask over the bins; its
    split ``gain``; and the ``sums`` of gradient, hessian and count over its sampled rows.
    """

    nodes: np.ndarray

    @classmethod
    def stump(cls) -> Tree:
        """Create a tree with a single leaf whose value is zero."""
        return cls(_make_leaves(0, 1, depth=0))

    @property
    def depth(self) -> int:
        """The maximum node depth, with the root at depth 0."""
        return int(self.nodes["depth"].max())

    @property
    def steps(self) -> np.ndarray:
        """Each node's Newton step, before the learning rate is applied."""
        gradient, hessian, _ = self.nodes["sums"].T
        return np.divide(
            -gradient, hessian, out=np.zeros(len(hessian)), where=hessian > 0
        )

    def with_splits(
        self, split_results: Sequence[dict], max_leaves: int
    ) -> tuple[Tree, list[int]]:
        """Rebuild the tree best-first from its existing splits and the ``find_best_split`` results for its leaves.

        A leaf's best split doesn't depend on the order in which leaves are split, so a whole level can be searched at
        once, and a new split may displace an existing one. Ties in gain go to the leaf that was created first.

        Returns:
            The new tree and the previous index of each of its nodes.
        """
        candidate_nodes = np.append(
            self.nodes,
            _make_leaves(len(self.nodes), 2 * len(split_results), self.depth + 1),
        )
        for child, split in zip(
            range(len(self.nodes), len(candidate_nodes), 2), split_results
        ):
            node = candidate_nodes[split["node"]]
            node["sums"] = split["sums"]
            if split["gain"] > 0:
                node["tested"], node["left"], node["gain"] = (
                    split["input"],
                    child,
                    split["gain"],
                )
                node["goes_right"][: len(split["goes_right"])] = np.frombuffer(
                    split["goes_right"], np.uint8
                )
                candidate_nodes["sums"][child : child + 2] = (
                    split["left_sums"],
                    node["sums"] - split["left_sums"],
                )

        gains = candidate_nodes["gain"].tolist()
        left_children = candidate_nodes["left"].tolist()
        order = [0]
        split_nodes = []
        leaf_heap = [(-gains[0], 0)]
        while len(split_nodes) + 1 < max_leaves and leaf_heap[0][0] < 0:
            split_nodes.append(heapq.heappop(leaf_heap)[1])
            left = left_children[order[split_nodes[-1]]]
            for child in (left, left + 1):
                heapq.heappush(leaf_heap, (-gains[child], len(order)))
                order.append(child)
        selected_nodes = candidate_nodes[order]
        nodes = _make_leaves(0, len(order), candidate_nodes["depth"][order])
        nodes["sums"], nodes[split_nodes] = (
            selected_nodes["sums"],
            selected_nodes[split_nodes],
        )
        nodes["left"][split_nodes] = range(1, len(order), 2)
        return Tree(nodes), order

    def open_leaves(self, level: int, max_leaves: int) -> np.ndarray:
        """Return the leaves at ``level`` that can still be split, excluding those from a full tree's last split."""
        return np.flatnonzero(self.nodes["depth"][: 2 * max_leaves - 3] == level)

    def route(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the given rows of a block."""
        left_children, split_features = (
            self.nodes[field].astype(np.intp) for field in ("left", "tested")
        )
        goes_right = np.unpackbits(self.nodes["goes_right"], axis=1)
        split_nodes = np.flatnonzero(split_features != NO_INPUT).tolist()
        if len(split_nodes) <= SPLITS_PER_LEVEL * self.depth and len(self.nodes) <= 256:
            row_nodes = np.zeros(len(rows), np.uint8)
            for node in split_nodes:
                offset_table = (
                    goes_right[node] + int(left_children[node] - node)
                ).tobytes()
                child_offsets = np.frombuffer(
                    bins[split_features[node]]
                    .take(rows)
                    .tobytes()
                    .translate(offset_table),
                    np.uint8,
                )
                row_nodes += child_offsets * (row_nodes == node).view(np.uint8)
            return row_nodes.astype(np.intp)
        feature_offsets = np.maximum(split_features, 0) * bins.shape[1]
        row_nodes = np.zeros(len(rows), np.intp)
        active_indices = np.arange(len(rows))
        for level in range(0, self.depth, LEVELS_PER_SWEEP):
            if level:
                active_indices = active_indices[
                    split_features.take(row_nodes.take(active_indices)) != NO_INPUT
                ]
            nodes = row_nodes.take(active_indices)
            active_rows = rows.take(active_indices)
            for _ in range(min(LEVELS_PER_SWEEP, self.depth - level)):
                row_bins = bins.take(feature_offsets.take(nodes) + active_rows)
                nodes = left_children.take(nodes) + goes_right.take(
                    nodes * goes_right.shape[1] + row_bins
                )
            row_nodes[active_indices] = nodes
        return row_nodes

    def node_columns(self, binning: Binning, first_id: int, rate: float) -> dict:
        """The nodes as they are stored, with thresholds and texts in the place of bins."""
        nodes = self.nodes
        is_leaf = nodes["tested"] == NO_INPUT
        left_children = nodes["left"].astype(np.int64)
        goes_left = (
            np.unpackbits(nodes["goes_right"], axis=1, count=binning.max_bins + 1) == 0
        )
        feature_names = [
            None if feature_index == NO_INPUT else binning.inputs[feature_index]
            for feature_index in nodes["tested"].tolist()
        ]
        return {
            "node_id": first_id + np.arange(len(nodes)),
            "node_depth": nodes["depth"].copy(),
            "feature": pa.array(feature_names, pa.string()),
            "threshold": pa.array(
                map(binning.threshold, feature_names, goes_left), pa.float64()
            ),
            "left_values": pa.array(
                map(binning.left_values, feature_names, goes_left),
                pa.list_(pa.string()),
            ),
            "missing_left": goes_left[:, MISSING_BIN] & ~is_leaf,
            "left_id": pa.array(first_id + left_children, mask=is_leaf),
            "right_id": pa.array(first_id + left_children + 1, mask=is_leaf),
            "leaf_value": pa.array(rate * self.steps, mask=~is_leaf),
            "n_sampled": nodes["sums"][:, COUNT].astype(np.int64),
            "sum_g": nodes["sums"][:, GRADIENT].copy(),
            "sum_h": nodes["sums"][:, HESSIAN].copy(),
            "gain": pa.array(nodes["gain"].copy(), mask=is_leaf),
            "split_no": pa.array((nodes["left"] + 1) // 2, mask=is_leaf),
        }


def _make_leaves(first: int, count: int, depth: int | np.ndarray) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["tested"], leaves["left"], leaves["depth"] = (
        NO_INPUT,
        np.arange(first, first + count),
        depth,
    )
    return leaves
