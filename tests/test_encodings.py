import math

import pytest

from shelfcast.operators.categories import CATEGORY_KEY, with_codes
from shelfcast.operators.encodings import (
    compute_point_in_time_encodings,
    compute_series_encodings,
    unpack_encodings_sql,
)
from shelfcast.settings import Settings
from tests import shop
from tests.compare import column


@pytest.fixture
def panel(make_inputs):
    histories = [
        ("a", "x", [1, 3, 100]),
        ("b", "x", [10, 30, 100]),
        ("c", "y", [4, 4, 9]),
        ("d", "z", [None, None, 1]),
    ]
    return make_inputs(
        sales_wide=shop.sales(histories),
        weekly_prices=shop.prices(
            [(store, item, 0, 1.0) for store, item, _ in histories]
        ),
        day_calendar=shop.calendar(7),
    ).panel(Settings(last_day=3, horizon=1, base_shift=1))


def test_encodings_are_per_store_and_exclude_validation_days(panel):
    encodings = (
        compute_series_encodings(panel)
        .selectExpr("id", *unpack_encodings_sql())
        .toArrow()
        .sort_by("id")
        .to_pydict()
    )
    assert (
        encodings["enc_item_id_mean"]
        == encodings["enc_state_id_mean"]
        == [2, 20, 4, None]
    )
    assert encodings["enc_item_id_std"] == [math.sqrt(2), math.sqrt(200), 0, None]


def test_encodings_with_empty_scope_aggregate_across_stores(panel):
    pooled_df = compute_series_encodings(panel, scope=()).selectExpr(
        "id", *unpack_encodings_sql()
    )
    assert column(pooled_df, "enc_item_id_mean", "id") == [11, 11, 4, None]


def test_point_in_time_encodings_exclude_current_day(panel):
    series_df = compute_point_in_time_encodings(panel).filter("id = 'x_a'")
    assert column(series_df, "enc_store_id_mean", "d") == [None, 1, 2, 104 / 3]


def test_category_codes_follow_byte_order_across_partitions(spark, fixed_partitions):
    categories = ["", " a", "A", "a", "a ", "é", "é", "￿", "😀", *map(str, range(200))]
    categories_df = spark.createDataFrame(
        [(name, category) for name in "xy" for category in categories], CATEGORY_KEY
    )
    codes = with_codes(categories_df).collect()
    expected = {
        category: code
        for code, category in enumerate(sorted(categories, key=str.encode))
    }
    assert len(codes) == 2 * len(categories)
    assert all(row.code == expected[row.category] for row in codes)


def test_stddev_is_numerically_stable_for_large_values(make_inputs):
    high_volume_panel = make_inputs(
        sales_wide=shop.sales([("a", "x", [10_000_000, 10_000_001] * 2 + [0])]),
        weekly_prices=shop.prices([("a", "x", 0, 1.0)]),
        day_calendar=shop.calendar(7),
    ).panel(Settings(last_day=5, horizon=1, base_shift=1))
    assert compute_series_encodings(high_volume_panel).selectExpr(
        *unpack_encodings_sql()
    ).first().enc_item_id_std == math.sqrt(1 / 3)
    assert compute_point_in_time_encodings(high_volume_panel).filter(
        "d = 5"
    ).first().enc_store_id_std == math.sqrt(1 / 3)
