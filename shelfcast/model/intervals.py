"""Prediction intervals calibrated on the residuals of a previous forecast, following split conformal prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.names import alias_expressions
from shelfcast.sources.scratch import materialize_to_parquet

# Residuals are autocorrelated within a series, so a group needs a large sample for reliable quantiles.
MIN_CALIBRATION_ERRORS = 1000
RANKS = 1000


def with_intervals(
    predictions: DataFrame, calibration_df: DataFrame, coverage: float, power: float
) -> DataFrame:
    """Add ``lower`` and ``upper`` prediction bounds for the target ``coverage``.

    ``calibration_df`` holds a previous forecast and the actual ``sales``. Its residuals are scaled by the Tweedie
    standard deviation of each prediction, so that slow and fast sellers can be pooled. Approximate quantiles are
    computed per store and week ahead, with the finite-sample (n + 1) correction. Stores with too few residuals fall
    back to the chain-wide quantiles. Bounds are clipped at 0, and are null if there are no chain-wide residuals.
    """
    if not 0 < coverage < 1:
        raise ValueError("the coverage must lie strictly between 0 and 1")
    week_ahead = f"(step - 1) DIV {DAYS_PER_WEEK} AS week_ahead"
    stddev = f"pow(prediction, {power / 2})"
    errors = calibration_df.selectExpr(
        "store_id", week_ahead, f"try_divide(sales - prediction, {stddev}) AS error"
    )
    quantiles = f"percentile_approx(error, from_json('{[rank / RANKS for rank in range(RANKS + 1)]}', 'array<double>'))"
    groups = errors.groupingSets(
        [["store_id", "week_ahead"], ["week_ahead"]], "store_id", "week_ahead"
    )
    tail_idx = f"int({RANKS} * greatest(floor((n + 1) * {(1 - coverage) / 2}D) - 1, 0) / greatest(n, 1))"
    margins_expr = (
        f"array(quantiles[{tail_idx}], quantiles[{RANKS} - {tail_idx}]) AS margins"
    )
    margins = groups.agg(
        *alias_expressions(n="count(error)", quantiles=quantiles)
    ).selectExpr("* EXCEPT (quantiles)", margins_expr)
    margins = materialize_to_parquet(
        margins.filter(f"n >= if(store_id IS NULL, 1, {MIN_CALIBRATION_ERRORS})")
    )
    pooled = margins.filter("store_id IS NULL").selectExpr(
        "week_ahead", "margins AS pooled"
    )
    bounds = (
        f"if(pooled IS NULL, NULL, greatest(prediction + coalesce(margins, pooled)[{i}] * {stddev}, 0)) AS {name}"
        for i, name in enumerate(["lower", "upper"])
    )
    # The pooled margins are safe to broadcast: there is only one row per week of the horizon.
    joined_df = predictions.selectExpr("*", week_ahead).join(
        pooled.hint("broadcast"), "week_ahead", "left"
    )
    return joined_df.join(margins, ["store_id", "week_ahead"], "left").selectExpr(
        *predictions.columns, *bounds
    )
