"""Feature diagnostics to run before training and forecasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.profile import aggregate_columns, fill_missing_column_stats
from shelfcast.settings import Settings


def compute_target_correlation(
    training_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each numeric feature's count, mean and correlation with sales over its non-null rows.

    The correlation is null if either side is constant. This is detected by comparing min and max, which is not
    affected by rounding error.
    """
    paired_sales = "if(value IS NULL, NULL, sales)"
    both_vary = f"min(value) < max(value) AND min({paired_sales}) < max({paired_sales})"
    # Spark's built-in corr raises an error on a constant column.
    correlation = f"try_divide(covar_pop(value, sales), stddev_pop(value) * stddev_pop({paired_sales}))"
    feature_stats = aggregate_columns(
        training_df,
        feature_names,
        "feature",
        n_pairs="count(value)",
        input_mean="avg(value)",
        correlation=f"if({both_vary}, {correlation}, NULL)",
    )
    return fill_missing_column_stats(
        feature_stats, feature_names, "feature", ["n_pairs"]
    )


def compute_horizon_drift(
    features: DataFrame, feature_names: Sequence[str], settings: Settings
) -> DataFrame:
    """Compare row count, null count and mean between recent training days and the horizon, by store and numeric feature."""
    periods = {
        "recent": f"d <= {settings.last_day}",
        "horizon": f"d > {settings.last_day}",
    }
    metrics = {}
    for period, in_period in periods.items():
        metrics[f"{period}_rows"] = f"count_if({in_period})"
        metrics[f"{period}_nulls"] = f"count_if({in_period} AND value IS NULL)"
        metrics[f"{period}_mean"] = f"avg(if({in_period}, value, NULL))"
    return aggregate_columns(
        features.filter(f"d > {settings.cutoff_day}"),
        feature_names,
        "feature",
        ["store_id"],
        **metrics,
    )
