"""Incrementally refresh saved lag and rolling features for new days and sales corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfcast.columns import ROW_KEY, window_feature_names
from shelfcast.operators.keys import covering
from shelfcast.operators.panel import Panel
from shelfcast.operators.reports import with_reported_sales
from shelfcast.plans.features import select_labelled, build_window_table


def recompute_affected_rows(panel: Panel, reports: DataFrame) -> DataFrame:
    """Recompute the rows of a saved window table that are affected by sales reports or a new horizon.

    ``panel`` is as of the new last training day. A row is affected if it is in the new horizon, or if a report falls on
    its day or on a grid day within its lookback. Each series is exploded only from its first affected day onward.
    """
    settings = panel.settings
    last_day = settings.last_day
    updated = with_reported_sales(panel, reports)
    series = updated.series.selectExpr(
        "*", f"filter(reported_days, day -> day >= {panel.grid_start}) AS applied"
    )
    df = build_window_table(
        replace(updated, series=series),
        since=f"least(array_min(applied), {last_day + 1})",
    )
    affected_df = df.filter(
        f"d > {last_day} OR exists(applied, day -> day BETWEEN d - {settings.reach} AND d)"
    )
    return select_labelled(
        affected_df, [*ROW_KEY, "sales", *window_feature_names(settings)]
    )


def find_changed_rows(new_df: DataFrame, saved_df: DataFrame) -> DataFrame:
    """Return the rows of ``new_df`` that are missing from ``saved_df`` or have different values there.

    Non-key columns must be doubles. Only the keys and value hashes of the saved rows are shuffled.
    """
    values_sql = ", ".join(
        f"coalesce({name}, double('NaN'))"
        for name in new_df.columns
        if name not in ROW_KEY
    )
    hash_expr = f"xxhash64({values_sql}) AS _values"
    saved_hashes = saved_df.filter(covering(new_df, "d")).selectExpr(
        *ROW_KEY, hash_expr
    )
    return (
        new_df.selectExpr("*", hash_expr)
        .join(saved_hashes, [*ROW_KEY, "_values"], "left_anti")
        .drop("_values")
    )
