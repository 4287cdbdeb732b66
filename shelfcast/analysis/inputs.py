"""Profiling, data quality and forecast coverage reports for the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.columns import STORE_ITEM_KEY, PRICE_KEY, SERIES_COLUMNS
from shelfcast.functions.arrays import array_count, array_sum, int_array
from shelfcast.functions.names import alias_expressions
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.panel import Panel
from shelfcast.operators.prices import clean_prices, find_release_weeks
from shelfcast.operators.reshape import get_day_columns, pack_days
from shelfcast.settings import Settings

AUDIT_COUNTS = [
    "n_series",
    "extra_series_rows",
    "extra_price_rows",
    "missing_cells",
    "negative_cells",
    "unpriced_series",
    "unrequested_series",
    "orphan_items",
    "unusable_prices",
    "off_calendar_prices",
    "unpriced_sale_days",
]


def summarize_series(packed_series: DataFrame, days: list[int]) -> DataFrame:
    """Summarize each packed series: day count, null and negative counts, total sales, and first and last sale day."""
    selling_days = (
        f"zip_with(history, {int_array(days)}, (cell, d) -> if(cell > 0, d, NULL))"
    )
    return packed_series.selectExpr("*", f"{selling_days} AS selling_days").selectExpr(
        *SERIES_COLUMNS,
        "copies",
        "array_size(history) AS n_days",
        f"{array_count('history', 'x IS NULL')} AS n_missing",
        f"{array_count('history', 'x < 0')} AS n_negative",
        f"bigint({array_sum('history')}) AS total_sales",
        "array_min(selling_days) AS first_sale_day",
        "array_max(selling_days) AS last_sale_day",
    )


def build_release_report(panel: Panel) -> DataFrame:
    """Report each series' release week and the pre-release days and units excluded from the grid."""
    end_day = panel.settings.end_day
    pre_release_sales = f"slice({panel.cells(panel.origin, end_day)}, 1, days_dropped)"
    return (
        panel.series.selectExpr(
            "*", f"if(release_day <= {end_day}, {panel.grid_start}, NULL) AS first_day"
        )
        .selectExpr(
            "*", f"coalesce(first_day, {end_day + 1}) - {panel.origin} AS days_dropped"
        )
        .selectExpr(
            "id",
            "store_id",
            "release_week",
            "first_day",
            f"{end_day - panel.origin + 1} - days_dropped AS days_kept",
            "days_dropped",
            f"bigint({array_sum(pre_release_sales)}) AS units_dropped",
        )
    )


def audit_inputs(
    sales: DataFrame, prices: DataFrame, calendar: Calendar, template: DataFrame
) -> DataFrame:
    """Count duplicate, missing and unmatched records within and across the four inputs, by store."""
    item_price_stats = (
        clean_prices(prices)
        .groupBy(*PRICE_KEY)
        .agg(
            *alias_expressions(
                copies="count(*)", usable="coalesce(bool_or(sell_price > 0), false)"
            )
        )
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            *alias_expressions(
                weeks="collect_list(wm_yr_wk)",
                extra_rows="sum(copies - 1)",
                unusable="count_if(NOT usable)",
            )
        )
    )
    price_audit = (
        item_price_stats.join(
            _distinct_keys_with_flag(sales, STORE_ITEM_KEY, "sold"),
            STORE_ITEM_KEY,
            "left",
        )
        .groupBy("store_id")
        .agg(
            *alias_expressions(
                extra_price_rows="sum(extra_rows)",
                orphan_items="count_if(sold IS NULL)",
                unusable_prices="sum(unusable)",
                off_calendar_prices=f"sum(array_size(array_except(weeks, {int_array(calendar.week_starts())})))",
            )
        )
    )
    series_audit = _audit_series(sales, item_price_stats, calendar, template)
    return (
        series_audit.join(price_audit, "store_id", "full")
        .select("store_id", *AUDIT_COUNTS)
        .fillna(0)
    )


def check_template_coverage(
    sales: DataFrame,
    prices: DataFrame,
    calendar: Calendar,
    trees: DataFrame,
    template: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Assign each series or requested id a ``status`` showing whether it gets a forecast and, if not, why."""
    first_horizon_week = max(
        (day.week for day in calendar.between(0, settings.last_day + 1)), default="NULL"
    )
    return (
        sales.select("id", *STORE_ITEM_KEY)
        .distinct()
        .join(find_release_weeks(prices), STORE_ITEM_KEY, "left")
        .join(
            _distinct_keys_with_flag(trees, ["store_id"], "modelled"),
            "store_id",
            "left",
        )
        .join(_distinct_keys_with_flag(template, ["id"], "requested"), "id", "full")
        .selectExpr(
            "id",
            "store_id",
            f"""CASE
                WHEN requested IS NULL THEN 'not_requested'
                WHEN store_id IS NULL THEN 'unknown_id'
                WHEN release_week IS NULL THEN 'never_priced'
                WHEN release_week > {first_horizon_week} THEN 'released_late'
                WHEN modelled IS NULL THEN 'no_model'
                ELSE 'forecast' END AS status""",
        )
    )


def _audit_series(
    sales: DataFrame,
    item_price_stats: DataFrame,
    calendar: Calendar,
    template: DataFrame,
) -> DataFrame:
    days = list(get_day_columns(sales))
    week_by_day = {day.d: day.week for day in calendar.timeline}
    selling_weeks = f"zip_with(history, {int_array(map(week_by_day.get, days))}, (cell, week) -> if(cell > 0, week, NULL))"
    # Unpriced weeks are rare, so remove their selling days instead of looking up the week of every selling day.
    priced_sales = "aggregate(array_except(selling, coalesce(weeks, array())), selling, (s, w) -> array_remove(s, w))"
    return (
        pack_days(sales, days)
        .join(_distinct_keys_with_flag(template, ["id"], "requested"), "id", "left")
        .join(item_price_stats.hint("merge"), STORE_ITEM_KEY, "left")
        .selectExpr("*", f"array_compact({selling_weeks}) AS selling")
        .groupBy("store_id")
        .agg(
            *alias_expressions(
                n_series="count(*)",
                extra_series_rows="sum(copies - 1)",
                missing_cells=f"sum({array_count('history', 'x IS NULL')})",
                negative_cells=f"sum({array_count('history', 'x < 0')})",
                unpriced_series="count_if(weeks IS NULL)",
                unrequested_series="count_if(requested IS NULL)",
                unpriced_sale_days=f"sum(array_size(selling) - array_size({priced_sales}))",
            )
        )
    )


def _distinct_keys_with_flag(
    df: DataFrame, keys: list[str], flag_column: str
) -> DataFrame:
    """Return the distinct keys with an indicator column for detecting matches after an outer join."""
    return df.select(*keys).distinct().selectExpr("*", f"true AS {flag_column}")
