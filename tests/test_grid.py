from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from shelfcast.operators.calendar import day_features
from shelfcast.operators.reshape import unpivot_days
from shelfcast.plans.features import (
    build_feature_table,
    build_grid_table,
    build_window_table,
)
from shelfcast.plans.refresh import recompute_affected_rows
from shelfcast.settings import Settings
from tests import shop
from tests.compare import assert_same_rows, column

TWO_WEEK_SETTINGS = Settings(last_day=12, horizon=2)
DAILY_SALES = [5, 0, None, -1, 0, 0, 0, 1, 2, 3, 4, 5]


@pytest.fixture
def make_panel(make_inputs):
    def make(
        sales, prices=(("s", "x", 0, 1.0),), calendar=None, settings=TWO_WEEK_SETTINGS
    ):
        tables = {
            "weekly_prices": shop.prices(prices),
            "day_calendar": calendar or shop.calendar(21),
        }
        return make_inputs(sales_wide=sales, **tables).panel(settings)

    return make


def with_cell(table: pa.Table, column_name: str, row_index: int, value) -> pa.Table:
    rows = table.to_pylist()
    rows[row_index][column_name] = value
    return pa.Table.from_pylist(rows, table.schema)


def test_grid_starts_at_release_week_and_encodes_release_as_week_code_offset(
    make_panel,
):
    sales = shop.sales(
        [
            ("s", item, DAILY_SALES)
            for item in ("x", "x", "y", "never priced", "priced too late")
        ]
    )
    grid_df = build_grid_table(
        make_panel(
            sales,
            [("s", "x", 0, 1.0), ("s", "y", 1, None), ("s", "priced too late", 2, 1.0)],
        )
    )
    rows = sorted(grid_df.select("item_id", "d", "release", "sales").collect())
    padded_sales = [*DAILY_SALES, None, None]
    expected = [("x", d, 0, padded_sales[d - 1]) for d in range(1, 15)] + [
        ("y", d, 49, padded_sales[d - 1]) for d in range(8, 15)
    ]
    assert rows == expected


def test_ignores_days_outside_training_range(make_panel):
    panel = make_panel(
        shop.sales([("s", "x", DAILY_SALES)]),
        settings=Settings(first_day=8, last_day=10, horizon=2),
    )
    assert column(panel.grid(), "sales", "d") == [1, 2, 3, None, None]


def test_preserves_fractional_sales_and_converts_nan_to_null(make_panel):
    panel = make_panel(shop.sales([("s", "x", [0.25, float("nan"), 2.5])], "double"))
    assert column(panel.grid(last=4), "sales", "d") == [0.25, None, 2.5, None]


def test_rejects_conflicting_rows_with_same_id(make_panel):
    with pytest.raises(PySparkException, match="differing rows with one key"):
        make_panel(shop.sales([("s", "x", [None, 1]), ("s", "x", [1, None])]))


def test_rejects_null_key(make_panel):
    with pytest.raises(PySparkException, match="null key"):
        make_panel(with_cell(shop.sales([("s", "x", DAILY_SALES)]), "dept_id", 0, None))


def test_rejects_missing_key_column(make_panel):
    with pytest.raises(ValueError, match="lacks the columns"):
        make_panel(shop.sales([("s", "x", DAILY_SALES)]).drop_columns("state_id"))


@pytest.mark.parametrize(
    ("name", "value", "problem"),
    [
        ("d", "d_1", "repeats day 1"),
        ("d", None, "unreadable"),
        ("d", "day two", "unreadable"),
        ("date_text", "2011-02-30", "unreadable"),
        ("wm_yr_wk", 1, "week code falls"),
    ],
)
def test_rejects_calendar_with_duplicate_malformed_or_out_of_order_values(
    make_inputs, name, value, problem
):
    with pytest.raises(ValueError, match=problem):
        make_inputs(day_calendar=with_cell(shop.calendar(7), name, 1, value)).calendar()


def test_missing_calendar_day_is_dropped_from_grid_and_fails_window_features(
    make_panel,
):
    calendar = shop.calendar(21).take([row for row in range(21) if row != 3])
    panel = make_panel(shop.sales([("s", "x", DAILY_SALES)]), calendar=calendar)
    assert column(panel.grid(last=6), "d", "d") == [1, 2, 3, 5, 6]
    with pytest.raises(ValueError, match="no days between 3 and 5"):
        build_window_table(panel)


def test_feature_table_is_empty_without_prices(make_panel):
    assert (
        build_feature_table(
            make_panel(shop.sales([("s", "x", DAILY_SALES)]), prices=[])
        ).collect()
        == []
    )


def test_unpivot_skips_missing_day_columns(make_inputs):
    wide_df = make_inputs(
        sales_wide=shop.sales([("s", "x", [1, 2, None, 4])]).drop_columns("d_2")
    ).sales()
    long_df = unpivot_days(wide_df, 0, 3).select("d", "d_label", "sales")
    assert sorted(long_df.collect()) == [(1, "d_1", 1), (3, "d_3", None)]


def test_date_features_handle_year_boundary_and_leap_day(make_inputs):
    calendar = make_inputs(day_calendar=shop.calendar(60, date(2016, 1, 1))).calendar()
    days_df = calendar.days.filter("d IN (1, 3, 4, 60)").selectExpr(
        "d", *day_features(2015)
    )
    assert sorted(
        days_df.select("d", "tm_w", "tm_dw", "tm_wm", "tm_w_end", "tm_y").collect()
    ) == [
        (1, 53, 4, 1, 0, 1),
        (3, 53, 6, 1, 1, 1),
        (4, 1, 0, 1, 0, 1),
        (60, 9, 0, 5, 0, 1),
    ]


def test_features_for_recent_days_match_full_build(shop_panel, shop_features):
    assert_same_rows(
        build_feature_table(shop_panel, first=130), shop_features.filter("d >= 130")
    )


def test_features_for_single_store_match_full_build(shop_panel, shop_features):
    assert_same_rows(
        build_feature_table(shop_panel.of_stores(["opening"])),
        shop_features.filter("store_id = 'opening'"),
    )


def test_double_and_integer_sales_produce_same_features(
    make_inputs, shop_panel, shop_features
):
    tables = shop.make_retail_tables()
    column_types = {
        name: "double" if name.startswith("d_") else "string"
        for name in tables["sales_wide"].column_names
    }
    inputs = make_inputs(
        **tables
        | {"sales_wide": shop.table(column_types, tables["sales_wide"].to_pylist())}
    )
    double_panel = inputs.panel(shop.SETTINGS, profiled=True)
    assert_same_rows(
        build_feature_table(double_panel, first=20), shop_features.filter("d >= 20")
    )
    assert_same_rows(
        *(
            recompute_affected_rows(panel.as_of(147), inputs.reports())
            for panel in (double_panel, shop_panel)
        )
    )
