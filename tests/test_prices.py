import pytest
from pyspark.errors import PySparkException

from shelfcast.operators import prices
from tests import shop
from tests.compare import assert_same_rows

# Week 1 runs from 2011-12-31 to 2012-01-06. Weeks 2, 6 and 58 start in 2012-01, 2012-02 and 2013-02.
ROWS = [
    ("s", "x", 2, 2.0),
    ("s", "x", 6, 4.0),
    ("s", "x", 58, 2.0),
    ("s", "y", 6, 2.0),
    ("other", "z", 2, 2.0),
]


@pytest.fixture
def features_of(make_inputs):
    def compute_features(rows) -> dict[str, list]:
        inputs = make_inputs(
            weekly_prices=shop.prices(rows), day_calendar=shop.calendar(420)
        )
        features_df = prices.compute_weekly_price_features(
            inputs.prices(), inputs.calendar()
        ).filter("store_id = 's'")
        return (
            features_df.toArrow()
            .sort_by([("item_id", "ascending"), ("wm_yr_wk", "ascending")])
            .to_pydict()
        )

    return compute_features


def test_computes_price_statistics_distinct_counts_and_momentum(features_of):
    actual = features_of(ROWS + ROWS[:2])
    assert actual["price_mean"] == pytest.approx([8 / 3] * 3 + [2])
    assert actual["price_std"] == pytest.approx([1.1547005] * 3 + [None])
    assert actual["price_norm"] == [0.5, 1, 0.5, 1]
    assert actual["price_nunique"] == [2, 2, 2, 1]
    assert actual["item_nunique"] == [2, 1, 2, 2]
    assert actual["price_momentum"] == [None, 2, 0.5, None]
    assert actual["price_momentum_m"] == pytest.approx([1, 4 / 3, 2 / 3, 1])
    assert actual["price_momentum_y"] == pytest.approx([2 / 3, 4 / 3, 1, 1])


def test_period_momentum_uses_week_start_date_and_is_null_outside_calendar(features_of):
    actual = features_of(
        [
            ("s", "x", -1, 9.0),
            ("s", "x", 0, 1.0),
            ("s", "x", 1, 3.0),
            ("s", "x", 2, 5.0),
        ]
    )
    assert (
        actual["price_momentum_y"] == actual["price_momentum_m"] == [None, 0.5, 1.5, 1]
    )


def test_invalid_prices_produce_nulls_without_raising(features_of):
    edge_cases = [float("nan"), 0.0, -0.0, float("inf"), None]
    actual = features_of(
        [("s", "x", week, price) for week, price in enumerate(edge_cases)]
        + [("s", "y", 0, None)]
    )
    assert actual["sell_price"] == [None, 0, 0, None, None, None]
    assert actual["price_nunique"] == [1, 1, 1, 1, 1, 0]
    assert actual["price_std"] == [0, 0, 0, 0, 0, None]
    assert actual["item_nunique"] == [None, 1, 1, None, None, None]
    assert set(
        actual["price_norm"] + actual["price_momentum"] + actual["price_momentum_m"]
    ) == {None}


@pytest.mark.parametrize("other", [3.0, None])
@pytest.mark.parametrize("operator", [prices.price_lists, prices.distinct_prices])
def test_conflicting_prices_for_same_week_raise(make_inputs, operator, other):
    prices_df = make_inputs(
        weekly_prices=shop.prices([*ROWS, ("s", "x", 2, other)])
    ).prices()
    with pytest.raises(PySparkException, match="differing rows with one key"):
        operator(prices_df).collect()


def test_point_in_time_features_do_not_leak_future_weeks(make_inputs):
    prices_df = make_inputs(weekly_prices=shop.prices(ROWS)).prices()
    cutoff_filter = f"wm_yr_wk < {shop.week_code(6)}"
    full_df = prices.compute_point_in_time_price_features(prices_df)
    assert_same_rows(
        full_df.filter(cutoff_filter),
        prices.compute_point_in_time_price_features(prices_df.filter(cutoff_filter)),
    )


def test_estimated_items_per_price_are_within_tolerance(spark):
    counts = {0.0: 1, 1.0: 7, 2.0: 300, 3.0: 30_000}
    rows = [
        ("s", str(item or ""), week, price)
        for price, n in counts.items()
        for item in range(n)
        for week in (1, 5)
    ]
    prices_df = spark.createDataFrame(
        shop.prices([*rows, ("s", "x", 9, float("nan")), ("s", "x", 8, None)])
    )
    actual = prices.estimate_items_per_price(prices_df).collect()
    assert {row.sell_price: row.approx_items for row in actual} == pytest.approx(
        counts, rel=0.03
    )
    assert {(row.first_week, row.last_week) for row in actual} == {
        (shop.week_code(1), shop.week_code(5))
    }
