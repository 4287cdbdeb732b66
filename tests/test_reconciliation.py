import pytest
from shelfcast.model.reconciliation import reconcile, with_baseline_sales
from shelfcast.settings import Settings
from tests import shop

FORECAST_SCHEMA = "dept string, id string, d int, prediction double, usual double"


def test_reconcile_blends_totals_with_baseline_by_historical_accuracy(spark):
    # Every historical row has a prediction of 10 and a baseline of 14.
    sales_by_dept = {
        "half": 12.0,
        "worse": 5.0,
        "beyond": 30.0,
        "unknown": None,
        "zero": 14.0,
    }
    history = [
        (dept, "a", 1, 10.0, 14.0, sales) for dept, sales in sales_by_dept.items()
    ]
    depts = ["half", "worse", "beyond", "unknown", "new"]
    rows = [
        (dept, series_id, 2, value, 6.0)
        for dept in depts
        for series_id, value in (("a", 1.0), ("b", 3.0))
    ]
    rows += [("zero", "a", 2, 0.0, 1.0), ("zero", "b", 2, 0.0, 5.0)]
    dfs = spark.createDataFrame(rows, FORECAST_SCHEMA), spark.createDataFrame(
        history, f"{FORECAST_SCHEMA}, sales double"
    )
    actual = reconcile(*dfs, ["dept"]).toArrow().to_pandas().sort_values("id")
    expected = {
        "half": [2, 6],
        "worse": [1, 3],
        "beyond": [3, 9],
        "unknown": [1, 3],
        "new": [1, 3],
        "zero": [3, 3],
    }
    assert actual.groupby("dept").reconciled.agg(list).to_dict() == expected


def test_baseline_excludes_old_weeks_nulls_and_negative_sales(spark, make_inputs):
    history = [99] * 7 + [2, 5, None, 0, 0, 0, 0] + [4, -1, None, 0, 0, 0, 0]
    inputs = make_inputs(
        sales_wide=shop.sales([("north", "tea", history)]),
        weekly_prices=shop.prices([("north", "tea", 0, 1.0)]),
        day_calendar=shop.calendar(28),
    )
    df = spark.createDataFrame(
        [("tea_north", d, 7.0) for d in (22, 23, 24)],
        "id string, d int, prediction double",
    )
    actual_df = with_baseline_sales(
        df, inputs.panel(Settings(last_day=21, horizon=3, base_shift=3)), n_weeks=2
    )
    assert sorted(actual_df.select("d", "usual").collect()) == [
        (22, 3.0),
        (23, 5.0),
        (24, 7.0),
    ]
