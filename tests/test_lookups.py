from itertools import accumulate

import numpy as np

from shelfcast.functions.arrays import long_running_sums
from shelfcast.operators.windows import RUNNING_SUMS, get_running_sum_slices
from shelfcast.settings import Settings
from tests import shop


def test_long_running_sums_are_exact_across_array_lengths(spark):
    values = [
        None if x == 9 else x
        for x in np.random.default_rng(0).integers(-3, 10, 2200).tolist()
    ]
    series_df = spark.createDataFrame(
        [(values[:size],) for size in [*range(1, 131), 2048, 2200]], "cells array<int>"
    )
    sums_expr = long_running_sums("cells", lambda x: f"coalesce(bigint({x}), {2**46})")
    for row_values, actual in series_df.selectExpr("cells", sums_expr).collect():
        assert actual == list(
            accumulate((2**46 if x is None else x for x in row_values), initial=0)
        )


def test_weekly_rows_store_only_rolling_window_endpoints(make_inputs):
    settings = Settings(last_day=280, n_lags=1, rolling_spans=(180,), recent_spans=())
    inputs = make_inputs(
        sales_wide=shop.sales([("s", "a", [1, 2] * 140)]),
        weekly_prices=shop.prices([("s", "a", 0, 1.0)]),
        day_calendar=shop.calendar(settings.end_day),
    )
    weekly_df = inputs.panel(settings).weeks(
        past=RUNNING_SUMS, stretches=get_running_sum_slices(settings)
    )
    element_counts = [
        sum(len(value) for value in row if isinstance(value, list))
        for row in weekly_df.collect()
    ]
    # Six 7-day slices: the week's sales, its lag, and both window endpoints for each of the two running sums.
    assert max(element_counts) == 6 * 7
