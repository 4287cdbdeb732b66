"""Recursive forecasting, where each day's prediction is used as its sales when computing features for later days.

Only the recent rolling means depend on predictions, and only within the same series. Each series is therefore packed
into one row, so a task can forecast a batch of series in a single pass regardless of the horizon length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.columns import recent_mean_windows
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.model.batches import MODEL_KEY, as_floats
from shelfcast.model.forest import Forest
from shelfcast.model.models import Models, get_column_types
from shelfcast.operators.reshape import get_series_partition_columns
from shelfcast.settings import Settings
from shelfcast.sources.schemas import to_ddl

# Approximate number of (horizon row, feature) pairs per batch of series. A kernel may emit one row per pair.
VALUES_PER_BATCH = 1 << 18


class HorizonForecast(NamedTuple):
    """The horizon ``rows`` of a batch of series, with each row's series index, feature values and prediction."""

    rows: pa.RecordBatch
    series_of: np.ndarray
    inputs: np.ndarray
    predictions: np.ndarray


def recursive_forecast(
    tail_df: DataFrame, models: Models, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``id``, ``d``, ``step``, the model group, ``prediction`` and the ``keep`` columns for each horizon row.

    ``tail_df`` holds the feature rows for the horizon and for the lookback window of the rolling means. If a horizon
    row already has actual sales, later days use those instead of its prediction. Predictions are not rounded or
    clipped, missing historical sales are not imputed, and stores without a model are dropped.
    """

    def kernel(
        forest: Forest, series: pa.RecordBatch, horizon: HorizonForecast
    ) -> dict:
        days = horizon.rows["d"].to_numpy()
        return {
            "id": series["id"].take(horizon.series_of),
            "d": days,
            "step": days - settings.last_day,
            settings.group: series[MODEL_KEY].take(horizon.series_of),
            "prediction": horizon.predictions,
        } | {name: horizon.rows[name] for name in keep}

    fields = {
        "id": "string",
        "d": "int",
        "step": "int",
        settings.group: "string",
        "prediction": "double",
    }
    return apply_to_horizon(
        tail_df,
        models,
        settings,
        kernel,
        to_ddl(fields | get_column_types(tail_df, keep)),
        keep,
    )


def apply_to_horizon(
    tail_df: DataFrame,
    models: Models,
    settings: Settings,
    kernel: Callable[[Forest, pa.RecordBatch, HorizonForecast], dict],
    schema: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast packed series in batches, calling ``kernel`` with each model, batch and forecast to build the output."""
    windows = recent_mean_windows(settings)
    models.require_inputs([*tail_df.columns, *windows], untested=True)
    precomputed_cols = dict.fromkeys(
        [
            "d",
            settings.target,
            *keep,
            *(name for name in models.inputs if name not in windows),
        ]
    )
    last_day = settings.last_day
    series = (
        tail_df.filter(
            f"d BETWEEN {last_day - settings.recent_reach + 1} AND {settings.end_day}"
        )
        .groupBy(*get_series_partition_columns(settings.group))
        .agg(
            *alias_expressions(
                past=f"collect_list(if(d <= {last_day}, struct(d, {settings.target}), NULL))",
                future=f"collect_list(if(d > {last_day}, struct({sql_column_list(precomputed_cols)}), NULL))",
            )
        )
    )

    def process_chunk(forest: Forest, chunk: pa.RecordBatch) -> dict:
        return kernel(forest, chunk, _forecast_batch(forest, chunk, settings))

    max_series = max(
        VALUES_PER_BATCH // (settings.horizon * (len(models.inputs) + 1)), 1
    )
    return models.apply(
        series,
        process_chunk,
        schema,
        ["id", "past", "future"],
        [],
        settings.group,
        settings.horizon,
        max_series,
    )


def _unnest(lists: pa.ListArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Explode a list-of-structs column, returning the rows and each row's parent list index."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pa.RecordBatch.from_struct_array(lists.flatten()), np.repeat(
        np.arange(len(lists)), sizes
    )


def _forecast_batch(
    forest: Forest, series: pa.RecordBatch, settings: Settings
) -> HorizonForecast:
    """Recursively forecast the ``future`` rows of a batch of packed series, preserving their order."""
    lookback = settings.recent_reach
    first_day = settings.last_day - lookback + 1
    past, past_series = _unnest(series["past"])
    sales = np.full((series.num_rows, lookback + settings.horizon), np.nan)
    sales[past_series, past["d"].to_numpy() - first_day] = as_floats(
        past[settings.target]
    )

    future, future_series = _unnest(series["future"])
    future_days = future["d"].to_numpy() - first_day
    matrix = forest.matrix(future)
    actuals = as_floats(future[settings.target])
    predictions = np.empty(len(future))
    windows = recent_mean_windows(settings)
    feature_windows = {
        feature_idx: windows[name]
        for feature_idx, name in enumerate(forest.inputs)
        if name in windows
    }
    for day in range(lookback, lookback + settings.horizon):
        rows = np.flatnonzero(future_days == day)
        features = matrix[rows]
        history = sales[future_series[rows]]
        for feature_idx, (lag, window_size) in feature_windows.items():
            features[:, feature_idx] = (
                history[:, day - lag - window_size + 1 : day - lag + 1].sum(axis=1)
                / window_size
            )
        matrix[rows], predictions[rows] = features, np.exp(forest.score(features))
        sales[future_series[rows], day] = np.where(
            np.isnan(actuals[rows]), predictions[rows], actuals[rows]
        )
    return HorizonForecast(future, future_series, matrix, predictions)
