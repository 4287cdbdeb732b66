"""Weekly prices and price features.

The price table is shuffled once, into one row per store-item pair with a sorted array of its weeks. Row size
is bounded by the number of weeks, and duplicates are removed before the shuffle. Nearly every feature can
then be computed from that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.columns import STORE_ITEM_KEY, PRICE_FEATURES, PRICE_KEY
from shelfcast.functions.arrays import array_mean, array_sum
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.keys import require, require_non_null, with_group_totals


def clean_prices(prices: DataFrame) -> DataFrame:
    """Replace non-finite prices with null. A null key fails the job."""
    validated = require_non_null(prices, PRICE_KEY, "the price table")
    return validated.selectExpr(
        *PRICE_KEY, f"{finite_or_null('sell_price')} AS sell_price"
    )


def find_release_weeks(prices: DataFrame) -> DataFrame:
    """Return the first week in which each store listed each item, regardless of price."""
    return (
        clean_prices(prices)
        .groupBy(*STORE_ITEM_KEY)
        .agg(*alias_expressions(release_week="min(wm_yr_wk)"))
    )


def distinct_prices(prices: DataFrame) -> DataFrame:
    """Clean and deduplicate prices by store, item and week. Conflicting prices for a key fail the job."""
    prices_match = (
        "min(sell_price) <=> max(sell_price) AND count(sell_price) IN (0, count(*))"
    )
    grouped = (
        clean_prices(prices)
        .groupBy(*PRICE_KEY)
        .agg(*alias_expressions(_agree=prices_match, sell_price="min(sell_price)"))
    )
    return require(
        grouped, "_agree", "the price table has differing rows with one key", PRICE_KEY
    ).drop("_agree")


def price_lists(prices: DataFrame) -> DataFrame:
    """Return one row per store and item, with ``price_by_week``, a map from week to price."""
    packed = _pack_weeks(clean_prices(prices))
    return packed.selectExpr(
        *STORE_ITEM_KEY, "map_from_entries(weeks) AS price_by_week"
    )


def build_price_profiles(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per store and item, with a ``pair`` struct holding its weeks and all price feature inputs.

    The statistics cover all weeks, including future ones, because shelf prices are planned in advance.
    """
    sum_squared_deviations = array_sum("known", "(x - price_mean) * (x - price_mean)")
    return (
        _pack_weeks(calendar.attach_week_period(clean_prices(prices)))
        .join(_count_items_per_price(prices).hint("merge"), STORE_ITEM_KEY, "left")
        .selectExpr("*", "filter(weeks, w -> w.sell_price IS NOT NULL) AS priced")
        .selectExpr(
            "*",
            "priced.sell_price AS known",
            f"{array_mean('priced.sell_price')} AS price_mean",
        )
        .selectExpr(
            *STORE_ITEM_KEY,
            f"""struct(
                weeks.wm_yr_wk AS weeks, weeks.sell_price AS prices,
                weeks.week_month AS months, weeks.week_year AS years,
                array_max(known) AS price_max, array_min(known) AS price_min, price_mean,
                CASE WHEN array_size(known) < 2 THEN NULL WHEN array_min(known) = array_max(known) THEN 0D
                     ELSE sqrt({sum_squared_deviations} / (array_size(known) - 1)) END AS price_std,
                array_size(array_distinct(known)) AS price_nunique,
                items_by_price,
                {_period_means_sql("week_month")} AS mean_by_month,
                {_period_means_sql("week_year")} AS mean_by_year
            ) AS pair""",
        )
    )


def with_price_features(
    df: DataFrame, week_no: str = "int(array_position(pair.weeks, wm_yr_wk)) - 1"
) -> DataFrame:
    """Replace each row's ``pair`` profile with the price features for its week ``wm_yr_wk``.

    All features are null if the pair has no price row for that week: prices are never forward-filled.
    ``week_no`` is SQL for the week's index in ``pair.weeks``.
    """
    return (
        df.selectExpr("*", f"{week_no} AS week_no")
        .selectExpr("*", "get(pair.prices, week_no) AS sell_price")
        .selectExpr("* EXCEPT (pair, week_no)", *_week_features_sql())
    )


def packed_price_features_sql() -> str:
    """Return SQL for an array with one struct of ``wm_yr_wk`` and price features per week of a ``pair`` profile."""
    fields = ", ".join(
        [
            "get(pair.weeks, week_no) AS wm_yr_wk",
            "sell_price AS sell_price",
            *_week_features_sql(),
        ]
    )
    return f"transform(pair.prices, (sell_price, week_no) -> struct({fields}))"


def compute_weekly_price_features(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute price statistics, distinct counts and momentum for every store, item and priced week."""
    weeks = build_price_profiles(prices, calendar).selectExpr(
        "*", "posexplode(pair.weeks) AS (position, wm_yr_wk)"
    )
    return with_price_features(weeks, "position").select(*PRICE_KEY, *PRICE_FEATURES)


def compute_point_in_time_price_features(prices: DataFrame) -> DataFrame:
    """Compute price statistics and distinct counts per store, item and week, using only that and earlier weeks."""
    expanding_window = "OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk ROWS UNBOUNDED PRECEDING)"
    weeks = (
        _pack_weeks(clean_prices(prices))
        .selectExpr(*STORE_ITEM_KEY, "weeks.sell_price AS prices", "weeks")
        .selectExpr(*STORE_ITEM_KEY, "prices", "posexplode(weeks) AS (position, week)")
        .selectExpr(
            *STORE_ITEM_KEY,
            "week.*",
            "array_position(prices, week.sell_price) = position + 1 AS new_price",
        )
    )
    running_stats = weeks.selectExpr(
        *PRICE_KEY,
        "sell_price",
        f"max(sell_price) {expanding_window} AS price_max",
        f"min(sell_price) {expanding_window} AS price_min",
        f"stddev_samp(sell_price) {expanding_window} AS price_std",
        f"avg(sell_price) {expanding_window} AS price_mean",
        f"try_divide(sell_price, max(sell_price) {expanding_window}) AS price_norm",
        f"int(count_if(new_price) {expanding_window}) AS price_nunique",
    )
    # An item is counted only in its first week at each price, so a running sum gives the distinct item count.
    join_keys = ["store_id", "sell_price", "wm_yr_wk"]
    running_item_count = (
        "sum(joined) OVER (PARTITION BY store_id, sell_price ORDER BY wm_yr_wk)"
    )
    item_counts = (
        weeks.filter("sell_price IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*alias_expressions(joined="count_if(new_price)"))
        .selectExpr(*join_keys, f"int({running_item_count}) AS item_nunique")
    )
    return running_stats.join(item_counts.hint("merge"), join_keys, "left").select(
        *running_stats.columns, "item_nunique"
    )


def estimate_items_per_price(prices: DataFrame) -> DataFrame:
    """Return the first week, last week and HyperLogLog estimate of distinct items for each store and price.

    A sketch with 2^14 registers has about 0.8% error, and remains a short exact list at low cardinality.
    """
    # The prefix ensures that an empty item id is counted; the sketch skips empty strings.
    estimate = "hll_sketch_estimate(hll_sketch_agg(concat('#', item_id), 14))"
    return (
        clean_prices(prices)
        .filter("sell_price IS NOT NULL")
        .groupBy("store_id", "sell_price")
        .agg(
            *alias_expressions(
                first_week="min(wm_yr_wk)",
                last_week="max(wm_yr_wk)",
                approx_items=estimate,
            )
        )
    )


def _week_features_sql() -> list[str]:
    """Return SQL for the features derived from a ``pair`` profile, the index ``week_no`` and its ``sell_price``."""
    statistics = ["price_max", "price_min", "price_std", "price_mean", "price_nunique"]
    return [
        *(f"if(week_no >= 0, pair.{name}, NULL) AS {name}" for name in statistics),
        "try_divide(sell_price, pair.price_max) AS price_norm",
        "try_element_at(pair.items_by_price, sell_price) AS item_nunique",
        "try_divide(sell_price, get(pair.prices, week_no - 1)) AS price_momentum",
        "try_divide(sell_price, try_element_at(pair.mean_by_month, get(pair.months, week_no))) AS price_momentum_m",
        "try_divide(sell_price, try_element_at(pair.mean_by_year, get(pair.years, week_no))) AS price_momentum_y",
    ]


def _pack_weeks(prices: DataFrame) -> DataFrame:
    """Collect the distinct rows of each store and item into a ``weeks`` array, sorted by week."""
    fields = ["wm_yr_wk", *(name for name in prices.columns if name not in PRICE_KEY)]
    packed = prices.groupBy(*STORE_ITEM_KEY).agg(
        *alias_expressions(
            weeks=f"sort_array(collect_set(struct({sql_column_list(fields)})))"
        )
    )
    has_unique_weeks = "array_size(array_distinct(weeks.wm_yr_wk)) = array_size(weeks)"
    return require(
        packed,
        has_unique_weeks,
        "the price table has differing rows with one key",
        STORE_ITEM_KEY,
    )


def _count_items_per_price(prices: DataFrame) -> DataFrame:
    """For each store and item, map each of its prices to the number of items the store ever listed at that price."""
    group_keys = ["store_id", "sell_price"]
    item_prices = (
        clean_prices(prices)
        .filter("sell_price IS NOT NULL")
        .select("item_id", *group_keys)
        .distinct()
    )
    item_counts = with_group_totals(
        item_prices, group_keys, spread_by="item_id", items="int(count(*))"
    )
    items_by_price = "map_from_entries(collect_list(struct(sell_price, items)))"
    return item_counts.groupBy(*STORE_ITEM_KEY).agg(
        *alias_expressions(items_by_price=items_by_price)
    )


def _period_means_sql(period: str) -> str:
    """Return SQL for a map from month number or year to the mean price of a pair's priced weeks in that period."""
    periods = f"array_distinct(array_compact(priced.{period}))"
    weeks_by_period = f"transform({periods}, p -> filter(priced, w -> w.{period} = p))"
    return f"map_from_arrays({periods}, transform({weeks_by_period}, ws -> {array_mean('ws', 'x.sell_price')}))"
