"""Equal-frequency binning for every feature of every model.

Tasks reduce each chunk of rows to weighted values. Spark then sums the weights and splits them into quantiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.names import sql_column_list, alias_expressions, quoted
from shelfcast.model.batches import MODEL_KEY, as_floats, is_text, map_chunks
from shelfcast.model.binned import dictionary_encode_feature
from shelfcast.model.training_set import LABEL, TRAIN, TrainingSet

# Points per quantile summary. The relative rank error is at most 1 / SUMMARY_POINTS.
SUMMARY_POINTS = 1000
# Each store's summaries are pre-aggregated in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256
# Labels are scaled by LABEL_STEPS and summed as integers. SMOOTHING_ROWS is the weight, in rows, with which
# a category's mean label is smoothed toward the overall mean.
LABEL_STEPS = 256
SMOOTHING_ROWS = 10

SUMMARY_POINT_SCHEMA = "store_id string, feature string, value double, text string, weight bigint, labels bigint"


def compute_training_bins(training: TrainingSet, max_bins: int) -> DataFrame:
    """Compute upper bin ``edges``, or ``categories`` with their bins, per model (``store_id``) and ``feature``.

    All rows are counted and all sums are integers, so the result is independent of partitioning.
    A numeric feature's last bin is unbounded. When there are more categories than bins, they are sorted by smoothed
    mean label and split into equal-frequency bins, so that categories in the same bin have similar sales.
    The label is also binned, so that every model with a training row appears even if all its features are null.
    """
    keys = ["store_id", "feature"]
    by_feature = f"PARTITION BY {sql_column_list(keys)}"
    feature_cols = list(training.inputs)

    def count_values(store_id: str, chunk: pa.RecordBatch) -> dict:
        train_rows = chunk.filter(chunk[TRAIN]) if chunk[TRAIN].false_count else chunk
        labels = np.rint(as_floats(train_rows[LABEL]) * LABEL_STEPS).astype(np.int64)
        columns = {name: train_rows[name] for name in feature_cols} | {
            LABEL: dictionary_encode_feature(train_rows[LABEL])
        }
        return _to_summary_points(
            store_id,
            {name: _count_values(column, labels) for name, column in columns.items()},
        )

    counts = training.map_chunks(count_values, SUMMARY_POINT_SCHEMA).groupBy(
        *keys, "value", "text"
    )
    totals = counts.agg(
        *alias_expressions(weight="sum(weight)", labels="sum(labels)")
    ).selectExpr(
        "*",
        f"count(*) OVER ({by_feature}) AS n_distinct",
        f"sum(weight) OVER ({by_feature}) AS total",
        f"sum(labels) OVER ({by_feature}) AS all_labels",
    )
    smoothed_mean = f"(labels + {SMOOTHING_ROWS} * (all_labels / total)) / (weight + {SMOOTHING_ROWS})"
    running_window = f"OVER ({by_feature} ORDER BY value, {smoothed_mean}, text ROWS UNBOUNDED PRECEDING)"
    ranked = totals.selectExpr(
        "*",
        f"sum(weight) {running_window} AS so_far",
        f"count(*) {running_window} AS place",
    )
    crosses_quantile = (
        f"(so_far * {max_bins}) DIV total > ((so_far - weight) * {max_bins}) DIV total"
    )
    is_edge = f"so_far < total AND (n_distinct <= {max_bins} OR {crosses_quantile})"
    category_bin = f"if(n_distinct < {max_bins}, place, ((2 * so_far - weight) * {max_bins - 1}) DIV (2 * total) + 1)"
    return ranked.groupBy(*keys).agg(
        *alias_expressions(
            edges=f"sort_array(collect_list(if({is_edge}, value, NULL)))",
            categories=f"sort_array(collect_list(if(text IS NULL, NULL, struct(text, int({category_bin}) AS bin))))",
        )
    )


def compute_quantile_edges(
    df: DataFrame, feature_cols: Sequence[str], n_bins: int
) -> DataFrame:
    """Approximate the k/``n_bins`` quantile per store and numeric ``feature``, for ``k`` from 1 to ``n_bins`` - 1.

    Each ``edge`` is an observed value of the feature. Each of the two summarization stages adds a rank error of at
    most 0.1% of ``n_values``, the exact number of non-null values.
    """
    keys = ["store_id", "feature"]
    keyed_df = df.selectExpr(f"store_id AS {MODEL_KEY}", *map(quoted, feature_cols))

    def summarize(store_id: str, chunk: pa.RecordBatch) -> dict:
        return _to_summary_points(
            store_id,
            {
                name: _summarize_quantiles(as_floats(chunk[name]))
                for name in feature_cols
            },
        )

    points = map_chunks(
        keyed_df, feature_cols, summarize, SUMMARY_POINT_SCHEMA
    ).selectExpr("*", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group")
    merged = (
        _with_running_weight(points, [*keys, "merge_group"])
        .selectExpr("*", f"((so_far - 1) * {SUMMARY_POINTS}) DIV total AS share")
        .selectExpr(
            "*", f"((so_far - weight) * {SUMMARY_POINTS}) DIV total AS first_share"
        )
        .groupBy(*keys, "merge_group", "first_share", "share")
        .agg(*alias_expressions(value="max(value)", weight="sum(weight)"))
    )
    # A point is the edge for every k whose target rank falls within the point's cumulative weight range.
    return (
        _with_running_weight(merged, keys)
        .selectExpr(
            "*",
            f"int(((so_far - weight) * {n_bins}) DIV total) + 1 AS first_k",
            f"least(int((so_far * {n_bins}) DIV total), {n_bins - 1}) AS last_k",
        )
        .filter("first_k <= last_k")
        .selectExpr(
            *keys,
            "explode(sequence(first_k, last_k)) AS k",
            "total AS n_values",
            "value AS edge",
        )
    )


def _with_running_weight(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = f"PARTITION BY {sql_column_list(keys)} ORDER BY value"
    return points.selectExpr(
        "*",
        f"sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS so_far",
        f"sum(weight) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )


def _to_summary_points(store_id: str, summaries: Mapping[str, dict]) -> dict:
    """Combine a chunk's per-feature summaries into columns matching ``SUMMARY_POINT_SCHEMA``."""
    batches = [pa.record_batch(summary) for summary in summaries.values()]
    points = pa.concat_batches(batches)
    features = pa.array(list(summaries)).take(
        np.repeat(np.arange(len(batches)), [len(batch) for batch in batches])
    )
    keys = {"store_id": pa.repeat(store_id, len(points)), "feature": features}
    return keys | dict(zip(points.column_names, points.columns))


def _count_values(column: pa.DictionaryArray, labels: np.ndarray) -> dict:
    """Count each finite value or non-null category of an encoded feature. For categories, also sum ``labels``."""
    values = column.dictionary
    codes = column.indices.to_numpy()
    weights = np.bincount(codes, minlength=len(values))
    if not is_text(values):
        mask = (weights > 0) & np.isfinite(as_floats(values))
        return _build_numeric_summary(as_floats(values)[mask], weights[mask])
    mask = (weights > 0) & values.is_valid().to_numpy(zero_copy_only=False)
    categories = values.filter(mask).cast(pa.string())
    sums = np.bincount(codes, labels, len(values)).astype(np.int64)
    return {
        "value": pa.nulls(len(categories), pa.float64()),
        "text": categories,
        "weight": weights[mask],
        "labels": sums[mask],
    }


def _summarize_quantiles(values: np.ndarray) -> dict:
    """Downsample the finite values to a quantile summary, weighting each point by the number of values it covers."""
    sorted_values = np.sort(values[np.isfinite(values)])
    ranks = np.arange(
        len(sorted_values) - 1, -1, -(len(sorted_values) // SUMMARY_POINTS + 1)
    )[::-1]
    deduplicated_ranks = ranks[_find_run_ends(sorted_values[ranks])]
    return _build_numeric_summary(
        sorted_values[deduplicated_ranks], np.diff(deduplicated_ranks, prepend=-1)
    )


def _build_numeric_summary(values: np.ndarray, weights: np.ndarray) -> dict:
    return {
        "value": values,
        "text": pa.nulls(len(values), pa.string()),
        "weight": weights,
        "labels": 0 * weights,
    }


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    """Return the index of the last element in each run of equal values."""
    return np.flatnonzero(np.diff(values, append=np.inf))
