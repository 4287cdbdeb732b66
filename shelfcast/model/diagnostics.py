"""Diagnostics for stored models: size, learning curves, feature usage, corruption and ablation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import alias_expressions, quoted
from shelfcast.functions.numbers import rmse
from shelfcast.model.batches import MODEL_KEY, as_floats
from shelfcast.model.forest import Forest
from shelfcast.model.models import Models
from shelfcast.model.scoring import predict
from shelfcast.sources.scratch import materialize_to_parquet

ERROR_SUMS_SCHEMA = (
    "train_rows bigint, valid_rows bigint, train_squares double, valid_squares double"
)


def compute_model_sizes(models: Models) -> DataFrame:
    """Return each store's maximum tree depth and its counts of trees, nodes, leaves and distinct split features."""
    return models.trees.groupBy("store_id").agg(
        *alias_expressions(
            n_trees="int(count(DISTINCT tree_no))",
            n_nodes="int(count(*))",
            n_leaves="int(count_if(feature IS NULL))",
            max_depth="max(node_depth)",
            n_inputs="int(count(DISTINCT feature))",
        )
    )


def compute_rmse_by_round(
    training_df: DataFrame, models: Models, validation_filter: str
) -> DataFrame:
    """Compute each store's RMSE after every boosting round, on all rows and on rows matching ``validation_filter``.

    A single traversal yields the prediction after every tree, and tasks emit only per-tree partial sums.
    """

    def sum_squared_errors(forest: Forest, chunk: pa.RecordBatch) -> dict:
        matrix = forest.matrix(chunk)
        sales = as_floats(chunk["sales"])
        valid_mask = chunk["valid"].to_numpy(zero_copy_only=False)
        n_trees = len(forest.roots)
        train_sse = np.zeros(n_trees)
        valid_sse = np.zeros(n_trees)
        for row_slice in forest.slices(len(matrix)):
            predictions = np.exp(
                forest.value.take(forest.leaves(matrix[row_slice])).cumsum(axis=1)
            )
            sq_errors = np.square(predictions - sales[row_slice, None])
            train_sse += sq_errors.sum(axis=0)
            valid_sse += sq_errors[valid_mask[row_slice]].sum(axis=0)
        return {
            "store_id": pa.repeat(chunk[MODEL_KEY][0], n_trees),
            "tree_no": forest.tree_numbers,
            "train_rows": np.full(n_trees, len(sales)),
            "valid_rows": np.full(n_trees, valid_mask.sum()),
            "train_squares": train_sse,
            "valid_squares": valid_sse,
        }

    flagged = training_df.selectExpr("*", f"{validation_filter} AS valid")
    sums = models.apply(
        flagged,
        sum_squared_errors,
        f"store_id string, tree_no int, {ERROR_SUMS_SCHEMA}",
        ["sales", "valid"],
    )
    return aggregate_rmse(sums, ["store_id", "tree_no"])


def aggregate_rmse(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate partial row counts and sums of squared errors into training and validation RMSE."""
    return partial_sums.groupBy(*keys).agg(
        *alias_expressions(
            n_train="sum(train_rows)",
            n_valid="sum(valid_rows)",
            train_rmse="sqrt(try_divide(sum(train_squares), sum(train_rows)))",
            valid_rmse="sqrt(try_divide(sum(valid_squares), sum(valid_rows)))",
        )
    )


def compute_feature_usage(df: DataFrame, models: Models) -> DataFrame:
    """Count the splits, split visits, visits with a null value and unreached splits per store and feature."""

    def count_split_visits(forest: Forest, chunk: pa.RecordBatch) -> dict:
        matrix = forest.matrix(chunk)
        visits, null_visits = np.zeros((2, len(forest.is_split)), np.int64)
        for row_slice in forest.slices(len(matrix)):
            for nodes, values in forest.descend(matrix[row_slice]):
                if values is not None:
                    np.add.at(visits, nodes.ravel(), 1)
                    np.add.at(null_visits, nodes[np.isnan(values)], 1)
        visited = np.flatnonzero(forest.is_split & (visits > 0))
        return {
            "node_id": forest.node_ids[visited],
            "visits": visits[visited],
            "null_visits": null_visits[visited],
        }

    visit_counts = (
        models.apply(
            df, count_split_visits, "node_id bigint, visits bigint, null_visits bigint"
        )
        .groupBy("node_id")
        .agg(*alias_expressions(visits="sum(visits)", null_visits="sum(null_visits)"))
    )
    return (
        models.trees.filter("feature IS NOT NULL")
        .join(visit_counts, "node_id", "left")
        .groupBy("store_id", "feature")
        .agg(
            *alias_expressions(
                n_splits="int(count(*))",
                n_visits="coalesce(sum(visits), 0)",
                n_null_visits="coalesce(sum(null_visits), 0)",
                n_unreached="int(count_if(visits IS NULL))",
            )
        )
    )


def with_row_counts(df: DataFrame, models: Models) -> DataFrame:
    """Return the nodes with the number of rows reaching each (``n_rows``) and the fraction sent left (``left_share``).

    ``left_share`` defaults to 0.5 for nodes that no row reaches.
    """

    def count_node_visits(forest: Forest, chunk: pa.RecordBatch) -> dict:
        visits, left_counts = forest.visits(forest.matrix(chunk))
        visited = np.flatnonzero(visits[:-1])
        return {
            "node_id": forest.node_ids[visited],
            "reached": visits[visited],
            "went_left": left_counts[visited],
        }

    counts = models.apply(
        df, count_node_visits, "node_id bigint, reached bigint, went_left bigint"
    ).groupBy("node_id")
    totals = counts.agg(
        *alias_expressions(
            n_rows="sum(reached)", left_share="sum(went_left) / sum(reached)"
        )
    )
    return materialize_to_parquet(
        models.trees.join(totals, "node_id", "left").fillna(
            {"n_rows": 0, "left_share": 0.5}
        )
    )


def build_corruption_report(df: DataFrame, models: Models) -> DataFrame:
    """Count nodes, corrupt nodes by type, rows and incompletely scored rows for each store with a model or data.

    Scoring only warns about corrupt nodes and skips them, so use this report to see their impact. A row is
    incompletely scored (``rows_cut_short``) if it reaches a missing child or a leaf without a value in any tree.
    """

    def count_fully_scored_rows(forest: Forest, chunk: pa.RecordBatch) -> dict:
        matrix = forest.matrix(chunk)
        leaves_by_slice = (
            forest.leaves(matrix[row_slice]) for row_slice in forest.slices(len(matrix))
        )
        n_fully_scored = sum(
            forest.has_value.take(leaves).all(axis=1).sum()
            for leaves in leaves_by_slice
        )
        return {
            "store_id": chunk[MODEL_KEY][:1],
            "scored": [len(chunk)],
            "whole": [n_fully_scored],
        }

    row_stats = (
        models.covering_all()
        .apply(
            df, count_fully_scored_rows, "store_id string, scored bigint, whole bigint"
        )
        .groupBy("store_id")
        .agg(
            *alias_expressions(
                n_rows="sum(scored)", rows_cut_short="sum(scored - whole)"
            )
        )
    )
    nodes = models.trees
    for side in ("left", "right"):
        nodes = nodes.join(
            models.trees.selectExpr(f"node_id AS {side}_id", f"1 AS {side}_found"),
            f"{side}_id",
            "left",
        )
    node_stats = nodes.groupBy("store_id").agg(
        *alias_expressions(
            n_nodes="count(*)",
            childless_splits="count_if(feature IS NOT NULL AND left_found + right_found IS NULL)",
            untested_splits="count_if(feature IS NOT NULL AND threshold IS NULL AND left_values IS NULL)",
            valueless_leaves="count_if(feature IS NULL AND leaf_value IS NULL)",
        )
    )
    return node_stats.join(row_stats, "store_id", "full").fillna(0)


def run_block_ablation(
    df: DataFrame, models: Models, feature_blocks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each store's RMSE with each feature block set to null in turn. Block ``none`` is the baseline."""
    models.require_inputs(df.columns)
    block_by_col = {
        column: block for block, columns in feature_blocks.items() for column in columns
    }
    variants = df.selectExpr(
        "*",
        f"explode({array_of(repr(block) for block in ['none', *feature_blocks])}) AS block",
    )
    feature_exprs = (
        (
            f"if(block = '{block_by_col[name]}', NULL, {quoted(name)}) AS {quoted(name)}"
            if name in block_by_col
            else quoted(name)
        )
        for name in models.inputs
    )
    passthrough_cols = ["store_id", "block", "sales"]
    return (
        predict(
            variants.selectExpr(*passthrough_cols, *feature_exprs),
            models,
            passthrough_cols,
        )
        .groupBy("store_id", "block")
        .agg(
            *alias_expressions(
                n_rows="count(*)", rmse=rmse(), total_prediction="sum(prediction)"
            )
        )
    )
