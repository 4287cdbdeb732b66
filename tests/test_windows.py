import math
import statistics
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from shelfcast.columns import window_feature_names
from shelfcast.operators.densify import build_daily_panel
from shelfcast.operators.windows import with_window_features
from shelfcast.plans.features import build_window_table
from shelfcast.settings import Settings
from tests import shop
from tests.compare import column

SHORT_WINDOW_SETTINGS = Settings(
    horizon=2,
    base_shift=2,
    n_lags=2,
    rolling_spans=(2, 5),
    recent_shifts=(1,),
    recent_spans=(2,),
)


@pytest.fixture(params=["long", "packed"])
def windows_of(request, spark, make_inputs):
    """Return a function that computes window features for one of two input series, in long or packed layout."""

    def compute_from_long(values, dtype):
        rows = [
            ("s", series_id, d, value)
            for d, value in enumerate(values)
            for series_id in ("a_s", "b_s")
        ][::-1]
        df = spark.createDataFrame(
            rows, f"store_id string, id string, d int, sales {dtype}"
        )
        return with_window_features(df, SHORT_WINDOW_SETTINGS)

    def compute_from_packed(values, dtype):
        inputs = make_inputs(
            sales_wide=shop.sales([("s", item, values) for item in "ab"], dtype),
            weekly_prices=shop.prices([("s", item, 0, 1.0) for item in "ab"]),
            day_calendar=shop.calendar(len(values)),
        )
        return build_window_table(
            inputs.panel(SHORT_WINDOW_SETTINGS.as_of(len(values)))
        )

    compute = compute_from_long if request.param == "long" else compute_from_packed
    return (
        lambda values, dtype: compute(values, dtype)
        .filter("id = 'b_s'")
        .toArrow()
        .sort_by("d")
        .to_pydict()
    )


def expected_rolling_statistic(values, statistic, shift, window_size):
    windows = [
        values[max(end - window_size + 1, 0) : max(end + 1, 0)]
        for end in range(-shift, len(values) - shift)
    ]
    return [
        statistic(window) if len(window) == window_size and None not in window else None
        for window in windows
    ]


def test_nulls_propagate_to_lags_and_rolling_windows(windows_of):
    actual = windows_of([1, 3, 5, None, 2, 4, 6, 8], "int")
    assert actual["sales_lag_2"] == [None, None, 1, 3, 5, None, 2, 4]
    assert actual["rolling_mean_tmp_1_2"] == [None, None, 2, 4, None, None, 3, 5]
    assert actual["rolling_std_2"] == [
        None,
        None,
        None,
        math.sqrt(2),
        math.sqrt(2),
        None,
        None,
        math.sqrt(2),
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "int",
            [
                None if x == 9 else int(x)
                for x in np.random.default_rng(1).integers(-2, 10, 80)
            ],
        ),
        (
            "int",
            [400_000_000] * 6
            + [400_000_001, None, -400_000_000, 0, 1, 0, 0, 2, 3, 3, 3, 3, 3, 3, 3, 3],
        ),
        (
            "int",
            [2**31 - 1] * 6 + [-(2**31)] * 2 + [0, 1, 0, 0, 2, 3, 3, 3, 3, 3, 3, 3, 3],
        ),
        ("double", [1e15, 0.3, None] + [0.1] * 8 + [2.5, 1e-3, 7.25, 0.0, 0.0]),
    ],
    ids=["counts", "bulk", "extremes", "fractions"],
)
def test_rolling_statistics_match_reference_implementation(windows_of, kind, values):
    actual = windows_of(values, kind)
    for window_size in SHORT_WINDOW_SETTINGS.rolling_spans:
        for name, statistic in (("mean", statistics.mean), ("std", statistics.stdev)):
            # No absolute tolerance: the standard deviation of a constant window must be exactly 0.
            actual_and_expected = np.array(
                [
                    actual[f"rolling_{name}_{window_size}"],
                    expected_rolling_statistic(values, statistic, 2, window_size),
                ],
                float,
            )
            np.testing.assert_allclose(*actual_and_expected, rtol=1e-9, atol=0)


@pytest.mark.parametrize(
    "spans", [{"rolling_spans": (1, 7, 30)}, {"rolling_spans": (), "recent_spans": ()}]
)
def test_revenue_features_avoid_window_operator_and_match_its_output_exactly(
    shop_panel, capsys, spans
):
    panel = replace(
        shop_panel, settings=replace(shop.SETTINGS, target="revenue", **spans)
    )
    columns = ["id", "d", *window_feature_names(panel.settings)]
    actual_df = build_window_table(panel, first=20).select(*columns)
    actual_df.explain()
    assert "Window" not in capsys.readouterr().out
    daily_df = (
        panel.with_target().grid().selectExpr("store_id", "id", "d", "sales AS revenue")
    )
    expected_df = (
        with_window_features(daily_df, panel.settings, target="revenue")
        .filter("d >= 20")
        .select(*columns)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_daily_panel_zero_fills_gaps_and_leaves_horizon_null(spark):
    timestamps = [datetime(2020, 2, 26 + offset, 23) for offset in range(4)]
    valid_rows = [
        (1, timestamps[0], 2.0),
        (1, timestamps[0], 2.0),
        (1, timestamps[2], 1.0),
        (2, timestamps[3], 5.0),
    ]
    invalid_rows = [
        (None, datetime(2021, 1, 1), 1.0),
        (1, None, 1.0),
        (2, timestamps[0], float("nan")),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows, "`the key` int, at timestamp_ntz, amount double"
    )
    panel = build_daily_panel(df, "the key", "at", "amount", horizon=1)
    assert column(panel, "amount", "the key", "at") == [4, 0, 1, 0, None, 5, None]
    assert column(panel, "at", "the key", "at")[-2:] == [
        date(2020, 2, 29),
        date(2020, 3, 1),
    ]
