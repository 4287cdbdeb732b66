"""Distributed leaf-wise (best-first) training of the next tree of all models, with one pass over the data per level.

Each task aggregates gradients by leaf, feature and bin over its own blocks. The non-empty histogram bins are shuffled
by model, leaf and feature, then merged and searched for the best split on the executors. Only the split results are
collected to the driver. This is the data-parallel histogram method of Ke et al. (2017) with the Newton gain of Chen
and Guestrin (2016).

Large datasets use histogram subtraction: a level's merged histograms are checkpointed, the next pass aggregates only
the smaller child of each split, and the sibling's histogram is the parent's minus that child's. Once a tree's open
leaves hold few rows, the rows are shuffled instead and a single task grows the remaining levels (Panda et al., 2009).
All sums are integers, so every strategy produces identical trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.model import tweedie
from shelfcast.model.binned import Block, select_block_features
from shelfcast.model.histograms import (
    add_packed_histogram,
    find_best_split,
    pack_histogram,
)
from shelfcast.model.tree import COUNT, NO_INPUT, NODE_DTYPE, Tree
from shelfcast.settings import Boosting
from shelfcast.sources.scratch import checkpoint

# Above this many tasks, a leaf's histograms are merged in several parts, each covering a subset of the features.
TASKS_PER_PART = 64
# Each part of each leaf returns one split result to the driver, so more leaves means fewer parts per leaf.
MAX_SPLIT_RESULTS = 1 << 17
# Checkpointing a level's histograms costs two extra small jobs, which pays off at this many sampled rows per task.
SUBTRACTION_ROWS = 500_000
# A tree is finished in a single task once its open leaves have at most this many sampled rows (about 25 MB).
GATHERED_ROWS = 200_000
# Scale factors that convert fixed-point gradient and hessian sums back to floats. Row counts are unscaled.
HISTOGRAM_SCALES = np.array(
    [1 / tweedie.FIXED_POINT_SCALE, 1 / tweedie.FIXED_POINT_SCALE, 1]
)[:, None, None]

# A record with ``sibling`` set holds the parent histogram of ``node`` and ``sibling``. A record whose node is the
# ``ROWS`` sentinel holds gathered rows, and its result is the finished ``tree``. Any other record holds one task's
# partial histogram for a leaf.
ROWS = -1
HISTOGRAM_SCHEMA = pa.schema(
    dict.fromkeys(["model", "node", "part", "sibling"], pa.int32())
    | {"histogram": pa.binary()}
)
SPLIT_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["model", "node", "part", "input"], pa.int32())
    | dict.fromkeys(["sums", "left_sums"], pa.list_(pa.float64()))
    | {
        "gain": pa.float64(),
        "goes_right": pa.binary(),
        "histogram": pa.binary(),
        "tree": pa.binary(),
    }
)


@dataclass(frozen=True)
class BoostingRound:
    """The state that tasks need to grow the next tree of every model.

    A store has one candidate model per power; candidate ``c`` of group ``g`` is model ``g * len(powers) + c``.

    Attributes:
        inputs: Indices of the features sampled for this tree.
        is_text: Whether each sampled feature is categorical.
        scramble: An odd multiplier applied to the row hashes (``Block.ticket``) to select this tree's row sample.
        pending: Finished trees, keyed by model, that are not yet included in the blocks' scores.
    """

    boosting: Boosting
    powers: tuple[float, ...]
    inputs: np.ndarray
    is_text: np.ndarray
    scramble: np.uint32
    pending: tuple[Broadcast[dict[int, Tree]], ...]

    @classmethod
    def draw(
        cls,
        tree_no: int,
        boosting: Boosting,
        powers: Sequence[float],
        is_text: np.ndarray,
        pending: Sequence[Broadcast],
    ) -> BoostingRound:
        """Draw the feature and row samples deterministically from the seed and tree number."""
        rng = np.random.default_rng([boosting.seed, tree_no])
        n_features = max(1, round(len(is_text) * boosting.input_fraction))
        feature_indices = np.sort(rng.permutation(len(is_text))[:n_features])
        hash_multiplier = np.uint32(rng.integers(2**31) * 2 + 1)
        return cls(
            boosting,
            tuple(powers),
            feature_indices,
            is_text[feature_indices],
            hash_multiplier,
            tuple(pending),
        )

    def sample(self, block: Block) -> np.ndarray:
        """Return the indices of the block's training rows that are sampled for this tree."""
        return np.flatnonzero(
            block.train
            & (block.ticket * self.scramble < self.boosting.row_fraction * 2**32)
        )

    def derivatives(self, block: Block, rows: np.ndarray, model: int) -> np.ndarray:
        """Return fixed-point gradients and hessians, packed as complex numbers so both are summed in one operation."""
        candidate = model % len(self.powers)
        score = block.scores[candidate].take(rows)
        for broadcast_trees in self.pending:
            tree = broadcast_trees.value[model]
            score += (self.boosting.learning_rate * tree.steps).take(
                tree.route(block.bins, rows)
            )
        gradient, hessian = tweedie.derivatives(
            block.label.take(rows), score, self.powers[candidate]
        )
        return np.rint(gradient * tweedie.FIXED_POINT_SCALE) + 1j * np.rint(
            hessian * tweedie.FIXED_POINT_SCALE
        )

    def search(self, node: int, total: np.ndarray, part: np.ndarray) -> dict:
        """Find a leaf's best split from its merged histogram over a subset of the sampled features."""
        split = find_best_split(
            total.reshape(3, len(part), -1) * HISTOGRAM_SCALES,
            self.is_text[part],
            self.boosting.min_leaf_rows,
        )
        return split | {"node": node, "input": self.inputs[part[split["input"]]]}


@dataclass(frozen=True)
class _TreeLevel:
    """The leaves of one tree that are searched for splits in a single pass.

    Attributes:
        leaves: The leaves whose rows are read. Empty if the tree is finished.
        families: Maps a parent's node index in the previous pass to its (smaller child, sibling) pair.
        gathered: Whether the rows are shuffled to a single task instead of being pre-aggregated into histograms.
    """

    tree: Tree
    depth: int
    leaves: np.ndarray
    families: dict[int, tuple[int, int]] = field(default_factory=dict)
    gathered: bool = False

    def rows_in_leaves(
        self, bins: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that reach one of ``leaves`` and, for each row, its leaf's position in that array."""
        positions = np.full(len(self.tree.nodes), -1)
        positions[self.leaves] = np.arange(len(self.leaves))
        leaf_positions = positions.take(self.tree.route(bins, rows))
        return rows[leaf_positions >= 0], leaf_positions[leaf_positions >= 0]

    def following(
        self,
        split_results: Sequence[dict],
        boosting: Boosting,
        subtract: bool,
        max_gathered_rows: int = 0,
    ) -> _TreeLevel:
        """Apply the split results and return the next level.

        The level is gathered if it has at most ``max_gathered_rows`` rows. Otherwise, if ``subtract`` is set, it
        includes only the smaller leaf of each sibling pair.
        """
        tree, previous_indices = self.tree.with_splits(
            split_results, boosting.max_leaves
        )
        depth = self.depth + 1
        counts = tree.nodes["sums"][:, COUNT]
        pairs = tree.open_leaves(depth, boosting.max_leaves).reshape(-1, 2)
        pairs = pairs[
            (counts[pairs].max(axis=1) >= 2 * boosting.min_leaf_rows)
            & (depth != boosting.max_depth)
        ]
        gathered = counts[pairs].sum() <= max_gathered_rows
        if gathered or not subtract:
            return _TreeLevel(tree, depth, pairs.ravel(), gathered=gathered)
        split_nodes = np.flatnonzero(tree.nodes["tested"] != NO_INPUT)
        parent_by_left_child = dict(
            zip(tree.nodes["left"][split_nodes].tolist(), split_nodes.tolist())
        )
        children_by_parent = {
            previous_indices[parent_by_left_child[pair[0]]]: tuple(
                sorted(pair, key=counts.item)
            )
            for pair in pairs.tolist()
        }
        return _TreeLevel(
            tree,
            depth,
            np.array([smaller for smaller, _ in children_by_parent.values()]),
            children_by_parent,
        )


def grow_trees(
    blocks: DataFrame,
    n_tasks: int,
    sample_sizes: Sequence[float],
    this_round: BoostingRound,
) -> dict[int, Tree]:
    """Grow the next tree of every model. ``sample_sizes`` estimates each model's sampled row count (NaN if unknown)."""
    boosting = this_round.boosting
    n_features = len(this_round.inputs)
    n_parts = min(
        n_features,
        math.ceil(n_tasks / TASKS_PER_PART),
        MAX_SPLIT_RESULTS // (len(sample_sizes) * boosting.max_leaves),
    )
    parts = np.array_split(np.arange(n_features), max(1, n_parts))
    root = np.array([0])
    levels = {
        model: _TreeLevel(Tree.stump(), 0, root, gathered=size <= GATHERED_ROWS)
        for model, size in enumerate(sample_sizes)
    }
    trees, totals_df = {}, None
    while levels:
        row_counts = {
            model: level.tree.nodes["sums"][0, COUNT]
            for model, level in levels.items()
            if level.depth
        }
        n_aggregated_rows = sum(
            row_counts.get(model, sample_sizes[model])
            for model, level in levels.items()
            if not level.gathered
        )
        keep_totals = n_aggregated_rows >= SUBTRACTION_ROWS * n_tasks
        results_by_model, totals_df = _search(
            blocks, parts, levels, this_round, totals_df, keep_totals
        )
        searched_levels, levels = levels, {}
        for model, level in searched_levels.items():
            split_results = results_by_model.get(model, [])
            if level.gathered and split_results:
                trees[model] = Tree(np.frombuffer(split_results[0]["tree"], NODE_DTYPE))
            elif len(
                (
                    level := level.following(
                        split_results, boosting, keep_totals, GATHERED_ROWS
                    )
                ).leaves
            ):
                levels[model] = level
            else:
                trees[model] = level.tree
    return trees


def get_split_features(
    pending: Sequence[Broadcast], models: Iterable[int], n_candidates: int
) -> dict[int, set[int]]:
    """Return the indices of the features that the given models' pending trees split on, keyed by group."""
    features_by_group: dict[int, set[int]] = {}
    for model in models:
        split_features = {
            feature_index
            for broadcast_trees in pending
            for feature_index in broadcast_trees.value[model].nodes["tested"].tolist()
        }
        features_by_group.setdefault(model // n_candidates, set()).update(
            split_features - {NO_INPUT}
        )
    return features_by_group


def _search(
    blocks: DataFrame,
    parts: list[np.ndarray],
    levels: dict[int, _TreeLevel],
    this_round: BoostingRound,
    parents: DataFrame | None,
    keep_totals: bool,
) -> tuple[dict[int, list], DataFrame | None]:
    """Return the best split of each non-empty searched leaf by model, and the merged histograms if ``keep_totals``."""
    broadcast_levels = blocks.sparkSession.sparkContext.broadcast(levels)
    schema = from_arrow_schema(HISTOGRAM_SCHEMA)
    task_kwargs = {"this_round": this_round, "levels": broadcast_levels, "parts": parts}
    split_features = get_split_features(
        this_round.pending, levels, len(this_round.powers)
    )
    active_blocks_df = select_block_features(
        blocks,
        {
            group: features.union(this_round.inputs.tolist())
            for group, features in split_features.items()
        },
    )
    histograms_df = active_blocks_df.mapInArrow(
        partial(_histograms, **task_kwargs), schema
    )
    if parents is not None:
        histograms_df = histograms_df.union(
            parents.mapInArrow(
                partial(_route_parent_histograms, levels=broadcast_levels), schema
            )
        )
    partition_key = F.expr("struct(model, node, part)")
    results_df = histograms_df.repartition(partition_key).sortWithinPartitions(
        partition_key
    )
    results_df = results_df.mapInArrow(
        partial(_find_best_splits, **task_kwargs, keep_totals=keep_totals),
        from_arrow_schema(SPLIT_RESULT_SCHEMA),
    )
    if keep_totals:
        results_df = checkpoint(results_df)
    split_results = results_df.drop("histogram").collect()
    broadcast_levels.destroy()
    best_splits: dict[int, dict[int, dict]] = defaultdict(dict)
    for result in sorted(
        split_results, key=lambda result: (-result.gain, result.input)
    ):
        best_splits[result.model].setdefault(result.node, result.asDict())
    totals_df = (
        results_df.select("model", "node", "part", "histogram") if keep_totals else None
    )
    return {
        model: list(by_leaf.values()) for model, by_leaf in best_splits.items()
    }, totals_df


def _histograms(
    batches: Iterator[pa.RecordBatch],
    this_round: BoostingRound,
    levels: Broadcast,
    parts: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's partial histograms, or its serialized rows for gathered levels, for the searched leaves.

    Blocks are contiguous by store, so only one store's results are held in memory at a time.
    """
    n_candidates = len(this_round.powers)
    active_blocks = Block.read(
        batches, {model // n_candidates for model in levels.value}
    )
    for group, blocks in groupby(active_blocks, key=lambda block: block.group):
        group_levels = {
            model: level
            for model, level in levels.value.items()
            if model // n_candidates == group
        }
        histograms = {
            model: _Histogram(this_round, level)
            for model, level in group_levels.items()
            if not level.gathered
        }
        records = []
        for block in blocks:
            sampled_rows = this_round.sample(block)
            for model, level in group_levels.items():
                rows, leaves = level.rows_in_leaves(block.bins, sampled_rows)
                derivatives = this_round.derivatives(block, rows, model)
                if level.gathered:
                    payload = (
                        derivatives.tobytes()
                        + block.bins[this_round.inputs].take(rows, axis=1).tobytes()
                    )
                    records.append(
                        {"model": model, "node": ROWS, "part": 0, "histogram": payload}
                    )
                else:
                    histograms[model].add_block(block, rows, leaves, derivatives)
        records += [
            {
                "model": model,
                "node": node,
                "part": part_index,
                "histogram": pack_histogram(leaf_histogram[:, part]),
            }
            for model, histogram in histograms.items()
            for node, leaf_histogram in histogram.by_leaf()
            for part_index, part in enumerate(parts)
        ]
        yield pa.RecordBatch.from_pylist(records, HISTOGRAM_SCHEMA)


def _route_parent_histograms(
    batches: Iterator[pa.RecordBatch], levels: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Re-key the previous pass's merged histogram of each newly split leaf to its smaller child."""
    for batch in batches:
        rekeyed_rows = []
        for row in batch.to_pylist():
            if (level := levels.value.get(row["model"])) and row[
                "node"
            ] in level.families:
                rekeyed_rows.append(
                    row | dict(zip(("node", "sibling"), level.families[row["node"]]))
                )
        yield pa.RecordBatch.from_pylist(rekeyed_rows, HISTOGRAM_SCHEMA)


class _Histogram:
    """Gradient sums, hessian sums and row counts by feature, leaf and bin for one level of a tree."""

    def __init__(self, this_round: BoostingRound, level: _TreeLevel):
        self.inputs = this_round.inputs
        self.leaves = level.leaves
        self.n_bins = this_round.boosting.max_bins + 1
        shape = len(self.inputs), len(self.leaves) * self.n_bins
        self.derivatives = np.zeros(shape, np.complex128)
        self.counts = np.zeros(shape, np.int64)

    def add(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        derivatives: np.ndarray,
    ) -> None:
        self._add_rows(range(len(self.inputs)), bins, rows, leaves, derivatives)

    def add_block(
        self,
        block: Block,
        rows: np.ndarray,
        leaves: np.ndarray,
        derivatives: np.ndarray,
    ) -> None:
        """Add a block's rows to the histogram. ``rows`` must be in ascending order.

        Features that are constant within each run share one pre-aggregated sum per run and leaf.
        """
        run_starts = block.run_starts
        is_run_constant = block.steady[self.inputs]
        n_leaves = len(self.leaves)
        if len(run_starts) * n_leaves > len(rows):
            self.add(block.bins, rows, leaves, derivatives)
            return
        self._add_rows(
            np.flatnonzero(~is_run_constant), block.bins, rows, leaves, derivatives
        )
        run_sizes = np.diff(rows.searchsorted(run_starts), append=len(rows))
        run_leaf_keys = (
            np.repeat(np.arange(len(run_starts)) * n_leaves, run_sizes) + leaves
        )
        counts = np.bincount(run_leaf_keys)
        sums = np.zeros(len(counts), np.complex128)
        np.add.at(sums, run_leaf_keys, derivatives)
        nonempty_keys = np.flatnonzero(counts)
        feature_positions = np.flatnonzero(is_run_constant)[:, None]
        runs, run_leaves = np.divmod(nonempty_keys, n_leaves)
        run_bins = block.bins.take(
            self.inputs[feature_positions] * block.bins.shape[1] + run_starts[runs]
        )
        flat_indices = (
            (feature_positions * n_leaves + run_leaves) * self.n_bins + run_bins
        ).ravel()
        for total, increments in ((self.derivatives, sums), (self.counts, counts)):
            np.add.at(
                total.ravel(),
                flat_indices,
                np.tile(increments[nonempty_keys], len(feature_positions)),
            )

    def _add_rows(
        self,
        feature_positions: Iterable[int],
        bins: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
        derivatives: np.ndarray,
    ) -> None:
        leaf_offsets = leaves * self.n_bins
        for position in feature_positions:
            flat_indices = leaf_offsets + bins[self.inputs[position]].take(rows)
            np.add.at(self.derivatives[position], flat_indices, derivatives)
            np.add.at(self.counts[position], flat_indices, 1)

    def by_leaf(self) -> Iterator[tuple[int, np.ndarray]]:
        for position, node in enumerate(self.leaves.tolist()):
            leaf_slice = slice(position * self.n_bins, (position + 1) * self.n_bins)
            derivatives = self.derivatives[:, leaf_slice]
            counts = self.counts[:, leaf_slice]
            if counts[0].any():
                yield node, np.stack(
                    [derivatives.real, derivatives.imag, counts]
                ).astype(np.int64)


def _find_best_splits(
    batches: Iterator[pa.RecordBatch],
    this_round: BoostingRound,
    levels: Broadcast,
    parts: list[np.ndarray],
    keep_totals: bool,
) -> Iterator[pa.RecordBatch]:
    """Merge a sorted stream of partial histograms by model, leaf and part, and find the best split of each."""

    def generate_split_results() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (model, node, part_index), group_rows in groupby(
            rows, key=itemgetter("model", "node", "part")
        ):
            key_fields = {"model": model, "part": part_index}
            if node == ROWS:
                tree = _finish_tree(
                    levels.value[model],
                    [row["histogram"] for row in group_rows],
                    this_round,
                )
                yield key_fields | {
                    "node": node,
                    "gain": 0.0,
                    "input": 0,
                    "tree": tree.nodes.tobytes(),
                }
                continue
            node_histogram, parent_histogram = np.zeros(
                (2, 3, len(parts[part_index]) * (this_round.boosting.max_bins + 1)),
                np.int64,
            )
            sibling = None
            for row in group_rows:
                sibling = row["sibling"] or sibling
                add_packed_histogram(
                    parent_histogram if row["sibling"] else node_histogram,
                    row["histogram"],
                )
            for leaf, total in (
                [(node, node_histogram), (sibling, parent_histogram - node_histogram)]
                if sibling
                else [(node, node_histogram)]
            ):
                histogram_field = (
                    {"histogram": pack_histogram(total)} if keep_totals else {}
                )
                yield key_fields | this_round.search(
                    leaf, total, parts[part_index]
                ) | histogram_field

    for split_results in batched(generate_split_results(), 64):
        yield pa.RecordBatch.from_pylist(split_results, SPLIT_RESULT_SCHEMA)


def _finish_tree(
    level: _TreeLevel, payloads: Sequence[bytes], this_round: BoostingRound
) -> Tree:
    """Grow a tree's remaining levels locally, given all rows of its open leaves in serialized form."""
    feature_indices = this_round.inputs
    end_offsets = np.cumsum(
        [len(payload) // (16 + len(feature_indices)) for payload in payloads]
    )
    bins = np.zeros((feature_indices[-1] + 1, end_offsets[-1]), np.uint8)
    derivatives = np.empty(end_offsets[-1], np.complex128)
    for payload, start, end in zip(payloads, [0, *end_offsets], end_offsets):
        derivatives[start:end] = np.frombuffer(payload, np.complex128, end - start)
        bins[feature_indices, start:end] = np.frombuffer(payload, np.uint8)[
            16 * (end - start) :
        ].reshape(len(feature_indices), -1)
    rows, totals = np.arange(len(derivatives)), {}
    while len(level.leaves):
        histogram, (active_rows, leaves) = _Histogram(
            this_round, level
        ), level.rows_in_leaves(bins, rows)
        histogram.add(bins, active_rows, leaves, derivatives.take(active_rows))
        parent_totals, totals = totals, dict(histogram.by_leaf())
        totals |= {
            sibling: parent_totals[parent] - totals[smaller]
            for parent, (smaller, sibling) in level.families.items()
        }
        split_results = [
            this_round.search(node, total, np.arange(len(feature_indices)))
            for node, total in totals.items()
        ]
        level = level.following(split_results, this_round.boosting, subtract=True)
    return level.tree
