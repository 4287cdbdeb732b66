"""Reconcile series-level forecasts with a baseline forecast of their group's total.

Small model biases accumulate across a group, while the group total is smooth enough for a simple baseline to forecast
well. The two totals are combined using the weight that minimizes squared error in a backtest (Bates and Granger, 1969).
The result is disaggregated in proportion to the predictions, which keeps them non-negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.names import alias_expressions
from shelfcast.operators.keys import salted_lookup
from shelfcast.operators.panel import Panel


def with_baseline_sales(
    predictions: DataFrame, panel: Panel, n_weeks: int
) -> DataFrame:
    """Add ``usual``, the series' mean sales for that weekday over the last ``n_weeks``, defaulting to the prediction.

    Days with null or negative sales (returns) are excluded.
    """
    last_day = panel.settings.last_day
    weekday = alias_expressions(weekday=f"d % {DAYS_PER_WEEK}")
    recent_sales = panel.grid(last_day - n_weeks * DAYS_PER_WEEK + 1, last_day).filter(
        "sales >= 0"
    )
    weekday_means = recent_sales.groupBy("id", *weekday).agg(
        *alias_expressions(usual="avg(sales)")
    )
    joined_df = predictions.select("*", *weekday).join(
        weekday_means.hint("merge"), ["id", "weekday"], "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (weekday, usual)", "coalesce(usual, prediction) AS usual"
    )


def reconcile(
    predictions: DataFrame, backtest_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the group's baseline ``weight``, its daily ``group_total`` and each series' ``reconciled`` forecast.

    Both DataFrames need ``group_cols``, ``id``, ``d``, ``prediction`` and ``usual``. ``backtest_df`` also needs the
    actual ``sales``. Groups whose weight cannot be estimated from the backtest keep their original predictions.
    Note that ``predictions`` is scanned more than once.
    """
    labeled_df = backtest_df.filter("sales IS NOT NULL")
    daily_errors = labeled_df.groupBy(*group_cols, "d").agg(
        *alias_expressions(
            gap="sum(usual - prediction)", miss="sum(sales - prediction)"
        )
    )
    slopes = daily_errors.groupBy(*group_cols).agg(
        *alias_expressions(slope="try_divide(sum(gap * miss), sum(gap * gap))")
    )
    agg_exprs = alias_expressions(
        n_series="count(*)", modelled="sum(prediction)", gap="sum(usual - prediction)"
    )
    totals = (
        predictions.groupBy(*group_cols, "d")
        .agg(*agg_exprs)
        .join(slopes, list(group_cols), "left")
        .selectExpr(
            "* EXCEPT (slope)", "least(greatest(coalesce(slope, 0D), 0D), 1D) AS weight"
        )
        .selectExpr("* EXCEPT (gap)", "modelled + weight * gap AS group_total")
    )
    proportion = "coalesce(try_divide(prediction, modelled), 1 / n_series)"
    return salted_lookup(
        predictions, totals, [*group_cols, "d"], spread_by="id"
    ).selectExpr(
        "* EXCEPT (n_series, modelled)", f"group_total * {proportion} AS reconciled"
    )
