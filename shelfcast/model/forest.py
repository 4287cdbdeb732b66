"""Flat-array representation of one model's trees for vectorized batch inference."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.model.batches import as_floats, is_text, index_in
from shelfcast.model.tree import LEVELS_PER_SWEEP

# Traverse about this many (row, tree) pairs at a time so the working set fits in the CPU cache.
PAIRS_PER_SLICE = 1 << 15
# Limits on trees and splits per tree for a sweep, which evaluates each split on a whole column without row lookups.
SWEPT_TREES = 64
SWEPT_SPLITS = 127
# Maximum rows per sweep, and the minimum at which a sweep outperforms level-by-level traversal.
ROWS_PER_SWEEP = 1 << 14
MIN_SWEPT_ROWS = 1 << 10


class _TreeLayout(NamedTuple):
    """A tree's ``nodes`` in breadth-first order. ``splits`` maps each split's position to that of its first child."""

    nodes: np.ndarray
    splits: dict[int, int]


class Forest:
    """The tree nodes of one model, indexed by position.

    Malformed nodes only affect the rows that reach them: a tree contributes 0 for a row that reaches a missing
    child or a leaf without a value, and a split without a condition routes all non-null values right.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by(
            [("tree_no", "ascending"), ("node_id", "ascending")]
        ).combine_chunks()
        features = pc.unique(nodes["feature"]).drop_null()
        depth = nodes["node_depth"].to_numpy()

        # The traversal arrays end with a zero-valued sentinel leaf that replaces any missing child.
        self.node_ids = nodes["node_id"].to_numpy()
        self.inputs: list[str] = features.to_pylist()
        self.is_split = np.append(nodes["feature"].is_valid().to_numpy(), False)
        self.tested = np.where(
            self.is_split, np.append(index_in(nodes["feature"], features), 0), 0
        )
        self.threshold = np.append(as_floats(nodes["threshold"]), np.nan)
        self.missing_left = np.append(nodes["missing_left"].to_numpy(), False)
        self.has_value = (
            np.append(nodes["leaf_value"].is_valid().to_numpy(), False) & ~self.is_split
        )
        self.value = np.where(
            self.has_value, np.append(as_floats(nodes["leaf_value"]), 0.0), 0.0
        )
        self.roots = np.flatnonzero(depth == 0)
        self.tree_numbers = nodes["tree_no"].to_numpy()[self.roots]
        self.levels = int(depth.max(initial=0))
        # Fraction of historical rows routed left, if available.
        self.left_share = (
            as_floats(nodes["left_share"])
            if "left_share" in nodes.column_names
            else None
        )

        # Children are stored as (right, left) pairs. Leaves point to themselves, so further steps are no-ops.
        children = [
            np.append(index_in(nodes[side], nodes["node_id"]), 0)
            for side in ("right_id", "left_id")
        ]
        self.children = np.where(
            self.is_split, children, np.arange(len(self.is_split))
        ).T.ravel()

        categories = pc.list_flatten(nodes["left_values"])
        self.vocabulary = pc.unique(categories).drop_null()
        node_idx = pc.list_parent_indices(nodes["left_values"]).to_numpy()
        self.has_members = np.isin(np.arange(len(self.is_split)), node_idx)
        self.members = np.append(
            np.unique(
                self._member_key(node_idx, index_in(categories, self.vocabulary))
            ),
            np.inf,
        )

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build the feature matrix, encoding strings as vocabulary indices and nulls or missing columns as NaN."""
        matrix = np.full((max(len(self.inputs), 1), batch.num_rows), np.nan)
        for feature_idx, name in enumerate(self.inputs):
            if batch.schema.get_field_index(name) < 0:
                continue
            column = batch[name]
            if is_text(column):
                not_null = column.is_valid().to_numpy(zero_copy_only=False)
                matrix[feature_idx, not_null] = index_in(column, self.vocabulary)[
                    not_null
                ]
            else:
                matrix[feature_idx] = as_floats(column)
        return matrix.T

    def slices(self, n_rows: int) -> Iterator[slice]:
        """Return cache-sized row slices for level-by-level traversal."""
        step = max(PAIRS_PER_SLICE // max(len(self.roots), 1), 1)
        return (slice(start, start + step) for start in range(0, n_rows, step))

    def sweeps(self, n_rows: int) -> Iterator[slice]:
        """Return row slices for ``leaves``. Small trees allow larger slices than ``slices`` returns."""
        if not self._is_swept(n_rows):
            return self.slices(n_rows)
        return (
            slice(start, start + ROWS_PER_SWEEP)
            for start in range(0, n_rows, ROWS_PER_SWEEP)
        )

    def descend(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Yield the node and feature value per (row, tree) at each level. The values are None at the last level."""
        flat = matrix.ravel()
        row_offsets = np.arange(0, flat.size, matrix.shape[1])[:, None]
        nodes = np.tile(self.roots, (len(matrix), 1))
        for _ in range(self.levels):
            values = flat.take(row_offsets + self.tested.take(nodes))
            yield nodes, values
            nodes = self.children.take(2 * nodes + self.goes_left(nodes, values))
        yield nodes, None

    def goes_left(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each node routes its value to the left child."""
        left_mask = values <= self.threshold.take(nodes)
        categorical_idx = np.flatnonzero(self.has_members.take(nodes))
        keys = self._member_key(
            nodes.take(categorical_idx), values.take(categorical_idx)
        )
        left_mask.put(
            categorical_idx,
            self.members.take(self.members.searchsorted(keys), mode="clip") == keys,
        )
        missing_idx = np.flatnonzero(np.isnan(values))
        left_mask.put(missing_idx, self.missing_left.take(nodes.take(missing_idx)))
        return left_mask

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index per (row, tree). Finished pairs are skipped to keep deep branches cheap."""
        if self._is_swept(len(matrix)):
            return np.stack(
                [tree.nodes.take(self._sweep(tree, matrix)) for tree in self._layouts]
            ).T
        flat, n_trees = matrix.ravel(), len(self.roots)
        current_nodes = np.tile(self.roots, len(matrix))
        row_offsets = np.repeat(np.arange(0, flat.size, matrix.shape[1]), n_trees)
        for level in range(0, self.levels, LEVELS_PER_SWEEP):
            active = (
                np.flatnonzero(self.is_split.take(current_nodes))
                if level
                else slice(None)
            )
            nodes = current_nodes[active]
            offsets = row_offsets[active]
            for _ in range(min(LEVELS_PER_SWEEP, self.levels - level)):
                values = flat.take(offsets + self.tested.take(nodes))
                nodes = self.children.take(2 * nodes + self.goes_left(nodes, values))
            current_nodes[active] = nodes
        return current_nodes.reshape(len(matrix), n_trees)

    def score(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's raw score, the sum of its leaf values across all trees."""
        scores = np.empty(len(matrix))
        for row_slice in self.sweeps(len(matrix)):
            scores[row_slice] = self.value.take(self.leaves(matrix[row_slice])).sum(
                axis=1
            )
        return scores

    def visits(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the rows that reach each node and the rows it routes left."""
        visit_counts, left_counts = np.zeros((2, len(self.is_split)), np.int64)
        if self._is_swept(len(matrix)):
            for tree in self._layouts:
                counts = np.bincount(
                    self._sweep(tree, matrix), minlength=len(tree.nodes)
                )
                np.add.at(visit_counts, tree.nodes, counts * ~self.is_split[tree.nodes])
                for position, child in reversed(tree.splits.items()):
                    counts[position] = counts[child] + counts[child + 1]
                    visit_counts[tree.nodes[position]] += counts[position]
                    left_counts[tree.nodes[position]] += counts[child + 1]
            return visit_counts, left_counts
        for row_slice in self.slices(len(matrix)):
            for nodes, values in self.descend(matrix[row_slice]):
                is_split = self.is_split.take(nodes)
                np.add.at(
                    visit_counts, nodes[~is_split if values is None else is_split], 1
                )
                if values is not None:
                    np.add.at(
                        left_counts, nodes[is_split & self.goes_left(nodes, values)], 1
                    )
        return visit_counts, left_counts

    def _is_swept(self, n_rows: int) -> bool:
        return (
            n_rows >= MIN_SWEPT_ROWS
            and len(self.roots) <= SWEPT_TREES
            and bool(self._layouts)
        )

    @cached_property
    def _layouts(self) -> list[_TreeLayout]:
        """The layout of each tree's reachable nodes, or an empty list if any tree exceeds ``SWEPT_SPLITS``."""
        layouts = []
        for root in self.roots:
            nodes, depths, splits = [root], [0], {}
            for position, node in enumerate(nodes):
                if self.is_split[node] and depths[position] < self.levels:
                    if len(splits) == SWEPT_SPLITS:
                        return []
                    splits[position] = len(nodes)
                    nodes.extend(self.children[2 * node : 2 * node + 2])
                    depths.extend([depths[position] + 1] * 2)
            layouts.append(_TreeLayout(np.array(nodes), splits))
        return layouts

    def _sweep(self, tree: _TreeLayout, matrix: np.ndarray) -> np.ndarray:
        """Evaluate a tree's splits column-wise and return the layout position of each row's leaf."""
        positions = np.zeros(len(matrix), np.uint8)
        for position, child in tree.splits.items():
            node = tree.nodes[position]
            node_mask = positions == position
            values = matrix[:, self.tested[node]]
            left_mask = values <= self.threshold[node]
            if self.has_members[node]:
                row_indices = np.flatnonzero(node_mask)
                left_mask[row_indices] = self.goes_left(
                    np.full(len(row_indices), node), values[row_indices]
                )
            elif self.missing_left[node]:
                left_mask |= np.isnan(values)
            positions += (
                left_mask.view(np.uint8) + (child - position)
            ) * node_mask.view(np.uint8)
        return positions

    def _member_key(self, nodes: np.ndarray, category_codes: np.ndarray) -> np.ndarray:
        return nodes * float(len(self.vocabulary) + 1) + category_codes
