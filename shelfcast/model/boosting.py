"""Distributed Tweedie gradient boosting that trains many models at once, each on any number of rows.

Rows are binned once and cached in their existing partitions. Each pass over them is shared by all models, so the
number of Spark jobs depends on tree count and depth rather than on the number of stores. A large store spans
as many tasks as its rows require, and its model is independent of the partitioning.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.model import tweedie
from shelfcast.model.batches import serialize_array
from shelfcast.model.binned import Binning, Block, select_block_features
from shelfcast.model.diagnostics import aggregate_rmse
from shelfcast.model.splits import BoostingRound, grow_trees, get_split_features
from shelfcast.model.training_set import TrainingSet
from shelfcast.model.tree import COUNT, NODE_DTYPE, Tree
from shelfcast.settings import Boosting
from shelfcast.sources import schemas
from shelfcast.sources.scratch import cache_large_rows, checkpoint, distribute_package
from shelfcast.sources.tables import Table

log = logging.getLogger(__name__)

# Stores are trained in groups (waves), capped by store count and by total leaves per boosting round.
# This bounds everything that is collected or broadcast: the wave's bins and its latest trees.
STORES_PER_WAVE = 512
LEAVES_PER_WAVE = 1 << 17
# Each task emits its own histograms, so coalesce up to this many partitions per task as long as all cores stay busy.
PARTITIONS_PER_TASK = 16
# Each pass reapplies the pending trees. Cached scores are updated once that costs more than this many steps per row.
SETTLE_STEPS = 150
# Updated scores are checkpointed after this many trees, to limit recomputation when an executor is lost.
TREES_PER_CHECKPOINT = 25
# Buffered trees are committed early if they exceed this size.
MAX_HELD_BYTES = 64 << 20

NODE_STATS_TYPES = {
    "n_sampled": "bigint",
    "sum_g": "double",
    "sum_h": "double",
    "gain": "double",
    "split_no": "int",
}
NODE_TYPES = schemas.TREES_SCHEMA | NODE_STATS_TYPES
ERROR_METRIC_TYPES = {
    "store_id": "string",
    "tweedie_power": "double",
    "tree_no": "int",
    "n_train": "bigint",
    "n_valid": "bigint",
    "train_rmse": "double",
    "valid_rmse": "double",
}
PROGRESS_SCHEMA = schemas.to_ddl(
    ERROR_METRIC_TYPES | {"model": "bigint", "tree": "binary"}
)
BLOCK_ERRORS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(["model", "position", "train_rows", "valid_rows"], pa.int64())
        | dict.fromkeys(["train_squares", "valid_squares"], pa.float64())
    )
)
SCORED_BLOCK_SCHEMA = (
    f"{Block.SCHEMA}, errors {from_arrow_type(BLOCK_ERRORS_TYPE).simpleString()}"
)


def waves(
    stores: Sequence[str], boosting: Boosting, n_candidates: int = 1
) -> Iterator[Sequence[str]]:
    """Split stores into waves, the groups that are trained together in one ``boost`` call."""
    wave_size = min(
        STORES_PER_WAVE, max(1, LEAVES_PER_WAVE // (boosting.max_leaves * n_candidates))
    )
    return (
        stores[start : start + wave_size] for start in range(0, len(stores), wave_size)
    )


def boost(
    training: TrainingSet,
    bins: DataFrame,
    boosting: Boosting,
    progress: Table,
    powers: Sequence[float] = (),
) -> tuple[DataFrame, DataFrame]:
    """Fit a model for each store in a wave and each Tweedie power (``boosting.power`` by default).

    Trees are appended to ``progress`` during training, and training resumes from any trees already saved there.
    Returns the models' nodes and their training and validation RMSE after each tree. Node IDs start at 0 and
    are less than ``node_ids_per_model(boosting)`` times the number of models.
    """
    spark = training.rows.sparkSession
    distribute_package(spark)
    powers = tuple(powers) or (boosting.power,)
    binnings = spark.sparkContext.broadcast(training.binnings(bins, boosting.max_bins))
    if not binnings.value:
        progress.create(PROGRESS_SCHEMA)
    elif progress.notes().get("rounds", [0])[-1] < boosting.rounds:
        models = [
            {"store_id": store_id, "tweedie_power": power}
            for store_id in binnings.value
            for power in powers
        ]
        is_categorical = np.isin(training.inputs, list(training.text_inputs))
        with closing(
            _CachedBlocks(training.blocks(binnings, len(powers)), boosting, len(powers))
        ) as cache:
            _run_boosting_rounds(
                cache,
                models,
                partial(
                    BoostingRound.draw,
                    boosting=boosting,
                    powers=powers,
                    is_text=is_categorical,
                ),
                progress,
            )
    to_node_rows = partial(_trees_to_node_rows, binnings=binnings, boosting=boosting)
    return progress.read().mapInArrow(
        to_node_rows, schemas.to_ddl(NODE_TYPES)
    ), progress.read().select(*ERROR_METRIC_TYPES)


def _run_boosting_rounds(
    cache: _CachedBlocks,
    models: Sequence[dict],
    draw: Callable[..., BoostingRound],
    progress: Table,
) -> None:
    """Replay the saved trees onto the cached scores, then train and commit the remaining rounds."""
    boosting, commits = cache.boosting, progress.notes().get("rounds", [0])
    for trees in _load_saved_rounds(progress):
        cache.add_trees(trees)
    tree_buffer, errors, sample_sizes = {}, [], [np.nan] * len(models)
    for round_no in range(commits[-1] + 1, boosting.rounds + 1):
        trees = grow_trees(
            cache.blocks,
            cache.n_tasks,
            sample_sizes,
            draw(round_no, pending=cache.pending),
        )
        sample_sizes = [
            trees[model_idx].nodes["sums"][0, COUNT] for model_idx in range(len(models))
        ]
        tree_buffer |= {
            (round_no, model_idx): tree.nodes.tobytes()
            for model_idx, tree in trees.items()
        }
        should_commit = round_no in (
            commits[-1] + boosting.commit_every,
            boosting.rounds,
        )
        should_commit = (
            should_commit or sum(map(len, tree_buffer.values())) > MAX_HELD_BYTES
        )
        new_errors = [
            row | models[row["model"]]
            for row in cache.add_trees(trees, should_commit)
            if row["tree_no"] > commits[-1]
        ]
        _log_progress(new_errors, boosting)
        errors += new_errors
        if should_commit:
            rows = [
                row | {"tree": tree_buffer[row["tree_no"], row["model"]]}
                for row in errors
            ]
            table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(PROGRESS_SCHEMA))
            )
            commits, tree_buffer, errors = [*commits, round_no], {}, []
            progress.append(progress.spark.createDataFrame(table), rounds=commits)


def _load_saved_rounds(progress: Table) -> Iterator[dict[int, Tree]]:
    """Yield each saved round's trees keyed by model index, loading one commit at a time."""
    for prev_commit, commit in pairwise(progress.notes().get("rounds", [])):
        saved = (
            progress.read()
            .where(f"tree_no BETWEEN {prev_commit + 1} AND {commit}")
            .toArrow()
            .sort_by("tree_no")
        )
        for _, rows in groupby(saved.to_pylist(), key=lambda row: row["tree_no"]):
            yield {
                row["model"]: Tree(np.frombuffer(row["tree"], NODE_DTYPE))
                for row in rows
            }


def _trees_to_node_rows(
    batches: Iterator[pa.RecordBatch],
    binnings: Broadcast[dict[str, Binning]],
    boosting: Boosting,
) -> Iterator[pa.RecordBatch]:
    """Deserialize saved trees into node rows matching ``NODE_TYPES``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        tree = Tree(np.frombuffer(row["tree"], NODE_DTYPE))
        store_id = row["store_id"]
        first_id = (
            row["model"] * node_ids_per_model(boosting)
            + (row["tree_no"] - 1) * 2 * boosting.max_leaves
        )
        columns = tree.node_columns(
            binnings.value[store_id], first_id, boosting.learning_rate
        )
        columns |= {
            "store_id": [store_id] * len(tree.nodes),
            "tree_no": np.int32([row["tree_no"]] * len(tree.nodes)),
        }
        yield pa.record_batch(columns).select(list(NODE_TYPES))


def node_ids_per_model(boosting: Boosting) -> int:
    """Return the number of node IDs reserved for each model."""
    return boosting.rounds * 2 * boosting.max_leaves


class _CachedBlocks:
    """A wave's cached ``blocks`` and the ``pending`` trees not yet applied to their scores."""

    def __init__(self, blocks: DataFrame, boosting: Boosting, n_candidates: int = 1):
        self.boosting = boosting
        self._n_candidates = n_candidates
        n_partitions = blocks.rdd.getNumPartitions()
        n_cores = blocks.sparkSession.sparkContext.defaultParallelism
        # A pass has to wait for its last task, so give every core the same number of tasks.
        self.n_tasks = min(
            n_partitions,
            n_cores * math.ceil(n_partitions / (n_cores * PARTITIONS_PER_TASK)),
        )
        self.blocks = self._cache = cache_large_rows(blocks.coalesce(self.n_tasks))
        self.pending: list[Broadcast] = []
        self._n_trees = 0
        # Trees broadcast since the last checkpoint, which are needed to recompute a lost block.
        self._in_lineage: list[Broadcast] = []

    def add_trees(
        self, trees: dict[int, Tree], force_update: bool = False
    ) -> list[dict]:
        """Queue each model's next tree. If this triggers a score update, return the errors after each applied tree."""
        self.pending.append(self.blocks.sparkSession.sparkContext.broadcast(trees))
        self._in_lineage.append(self.pending[-1])
        self._n_trees += 1
        is_last_round = self._n_trees == self.boosting.rounds
        mean_depth = np.mean([tree.depth for tree in trees.values()])
        if (
            not (is_last_round or force_update)
            and (len(self.pending) + 1) * mean_depth**2 <= SETTLE_STEPS
        ):
            return []

        update_scores = partial(
            _apply_pending_trees,
            pending=tuple(self.pending),
            rate=self.boosting.learning_rate,
        )
        if is_last_round:
            self.blocks = select_block_features(
                self.blocks, get_split_features(self.pending, trees, self._n_candidates)
            )
        scored_blocks = self.blocks.mapInArrow(update_scores, SCORED_BLOCK_SCHEMA)
        stale_broadcasts = []
        if not is_last_round:
            if len(self._in_lineage) >= TREES_PER_CHECKPOINT:
                scored_blocks, stale_broadcasts, self._in_lineage = (
                    checkpoint(scored_blocks),
                    self._in_lineage,
                    [],
                )
            cache_large_rows(scored_blocks)
        errors = _collect_error_metrics(
            scored_blocks, first_tree=self._n_trees - len(self.pending) + 1
        )
        self._cache.unpersist()
        self._cache, self.blocks, self.pending = (
            scored_blocks,
            scored_blocks.drop("errors"),
            [],
        )
        for broadcast in stale_broadcasts:
            broadcast.destroy()
        return errors

    def close(self) -> None:
        """Unpersist the cached blocks and destroy the tree broadcasts."""
        self._cache.unpersist()
        for broadcast in self._in_lineage + self.pending:
            broadcast.destroy()


def _apply_pending_trees(
    batches: Iterator[pa.RecordBatch], pending: Sequence[Broadcast], rate: float
) -> Iterator[pa.RecordBatch]:
    """Apply the pending trees to each block's scores, recording its ``errors`` after every tree."""
    for block_row in (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    ):
        (block,) = Block.read([block_row])
        row_indices = np.arange(len(block.label))
        scores = block.scores.copy()
        errors = []
        for model_idx, score in enumerate(scores, block.group * len(scores)):
            for position, broadcast in enumerate(pending):
                tree = broadcast.value[model_idx]
                score += (rate * tree.steps).take(tree.route(block.bins, row_indices))
                sq_errors = tweedie.round_to_fixed_point(
                    np.square(np.exp(score) - block.label)
                )
                counts = {
                    "train_rows": int(block.train.sum()),
                    "valid_rows": int(block.valid.sum()),
                }
                sums = {
                    "train_squares": sq_errors[block.train].sum(),
                    "valid_squares": sq_errors[block.valid].sum(),
                }
                errors.append(
                    {"model": model_idx, "position": position} | counts | sums
                )
        updated_columns = {
            "scores": [serialize_array(scores)],
            "errors": pa.array([errors], BLOCK_ERRORS_TYPE),
        }
        yield pa.record_batch(
            dict(zip(block_row.column_names, block_row.columns)) | updated_columns
        )


def _collect_error_metrics(scored_blocks: DataFrame, first_tree: int) -> list[dict]:
    """Collect each model's training and validation RMSE after each newly applied tree."""
    sums = scored_blocks.selectExpr("inline(errors)").selectExpr(
        "*", f"int(position + {first_tree}) AS tree_no"
    )
    return (
        aggregate_rmse(sums, ["tree_no", "model"])
        .toArrow()
        .sort_by("model")
        .sort_by("tree_no")
        .to_pylist()
    )


def _log_progress(errors: Sequence[dict], boosting: Boosting) -> None:
    for row in errors:
        if (
            row["tree_no"] % boosting.report_every == 0
            or row["tree_no"] == boosting.rounds
        ):
            log.info(
                "%(store_id)s after %(tree_no)d trees: RMSE %(train_rmse)s, in validation %(valid_rmse)s",
                row,
            )
