"""Test the analysis reports against hand-computed values, using synthetic stores with several items each."""

import math
from collections import Counter

import pytest

from shelfcast.analysis import demand
from shelfcast.analysis.features import compute_horizon_drift
from shelfcast.analysis.inputs import audit_inputs
from shelfcast.settings import Settings
from shelfcast.sources import schemas
from tests import shop

THREE_WEEK_SETTINGS = Settings(last_day=21, horizon=2, base_shift=2)
HISTORIES = [
    ("north", "tea", [4] * 7 + [1] * 7 + [4] * 7),
    ("north", "salt", [9] * 7 + [0, 0, 0, None, 0, 0, 2] + [0, 0, 0, 0, -1, 0, 3]),
    ("007", "tea", [1] * 21),
    ("007", "jam", [5] * 21),
]
# Salt is released in the second week and has no price in the third. Jam is never priced.
PRICES = [
    ("north", "tea", 0, 1.0),
    ("north", "tea", 1, 2.0),
    ("north", "tea", 2, 1.0),
    ("north", "salt", 1, 5.0),
]
PRICES += [("007", "tea", week, 3.0) for week in range(3)] + [
    ("007", "oil", 9, 0.0),
    PRICES[0],
]


@pytest.fixture
def inputs(make_inputs):
    return make_inputs(
        sales_wide=shop.sales([*HISTORIES, HISTORIES[2]]),
        weekly_prices=shop.prices(PRICES),
        day_calendar=shop.calendar(28),
        forecast_template=shop.table(
            schemas.TEMPLATE_SCHEMA,
            [("tea_north",), ("tea_007",), ("jam_007",), ("SALT_north",)],
        ),
        sales_reports=shop.reports(
            [(1, "north", "tea", 22, 5, 23), (2, "007", "tea", 23, 2, 24)]
        ),
    )


def test_weekly_totals_aggregate_released_items_by_hierarchy_level(inputs):
    weekly_df = demand.aggregate_hierarchy_sales(
        inputs.panel(THREE_WEEK_SETTINGS)
    ).filter(f"wm_yr_wk = {shop.week_code(1)}")
    totals = {tuple(row[:3]): tuple(row[4:]) for row in weekly_df.collect()}
    assert totals["total", "", ""] == (21, 16, 45.0)
    assert totals["store", "north", ""] == totals["state", "CA", ""] == (14, 9, 24.0)
    assert totals["item", "tea", ""] == (14, 14, 35.0)
    assert totals["store_dept", "north", "dept0"] == (7, 2, 10.0)


def test_event_lift_uses_same_day_of_previous_week_as_baseline(inputs):
    lift_df = demand.compute_event_lift(inputs.panel(THREE_WEEK_SETTINGS)).drop(
        "event_name", "cat_id"
    )
    assert sorted(lift_df.collect()) == [("CA", 2, 7, 3, 7 / 3), ("TX", 1, 1, 1, 1.0)]


def test_elasticity_is_minus_two_when_doubling_price_quarters_sales(inputs):
    assert demand.estimate_price_elasticity(
        inputs.panel(THREE_WEEK_SETTINGS)
    ).collect() == [("tea", 2, 6, -2.0)]


def test_null_or_negative_sales_end_zero_sales_run(inputs):
    runs_df = demand.zero_sales_runs(inputs.panel(THREE_WEEK_SETTINGS), 3).select(
        "id", "first_day", "last_day", "priced_days"
    )
    assert sorted(runs_df.collect()) == [
        ("salt_north", 8, 10, 3),
        ("salt_north", 15, 18, 0),
    ]


def test_audit_counts_data_quality_issues_per_store(inputs):
    audit_df = audit_inputs(
        inputs.sales(), inputs.prices(), inputs.calendar(), inputs.template()
    )
    counts = {
        row.store_id: +Counter(dict(zip(audit_df.columns[1:], row[1:])))
        for row in audit_df.collect()
    }
    expected_issues = [
        "extra_price_rows",
        "missing_cells",
        "negative_cells",
        "unrequested_series",
    ]
    assert counts["north"] == dict.fromkeys(expected_issues, 1) | {
        "n_series": 2,
        "unpriced_sale_days": 8,
    }
    expected_issues = [
        "extra_series_rows",
        "unpriced_series",
        "orphan_items",
        "unusable_prices",
        "off_calendar_prices",
    ]
    assert counts["007"] == dict.fromkeys(expected_issues, 1) | {
        "n_series": 2,
        "unpriced_sale_days": 21,
    }


def test_drift_aggregates_by_store_before_and_after_training_cutoff(spark):
    rows = [
        ("s", 19, 99.0),
        ("s", 20, 1.0),
        ("s", 20, 2.0),
        ("s", 21, None),
        ("s", 22, 6.0),
        ("t", 23, None),
    ]
    drift_df = compute_horizon_drift(
        spark.createDataFrame(rows, "store_id string, d int, x double"),
        ["x"],
        THREE_WEEK_SETTINGS,
    )
    assert sorted(drift_df.collect()) == [
        ("s", "x", 3, 1, 1.5, 1, 0, 6.0),
        ("t", "x", 0, 0, None, 1, 1, None),
    ]
