"""Demand analysis: sales totals, intermittency, and the effects of events, benefit days and prices.

All metrics are computed on the grid's training days, so pre-release zeros are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.columns import ATTRIBUTE_COLUMNS, BENEFIT_FLAGS
from shelfcast.functions.arrays import array_sum, int_array
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.functions.numbers import sum_units
from shelfcast.operators.hierarchy import GROUP_KEY, aggregate_levels
from shelfcast.operators.panel import Panel


def aggregate_hierarchy_sales(panel: Panel) -> DataFrame:
    """Aggregate grid row counts, units and revenue by hierarchy group and week, using each week's shelf prices."""
    weekly_sales = panel.priced_weeks(last=panel.settings.last_day).selectExpr(
        *ATTRIBUTE_COLUMNS,
        "wm_yr_wk",
        "sell_price",
        "array_size(week_sales) AS n_days",
        f"{array_sum('week_sales')} AS sold",
    )
    revenue = "round(coalesce(sum(sold * sell_price), 0), 2)"
    return aggregate_levels(
        weekly_sales,
        ["wm_yr_wk"],
        n_rows="sum(n_days)",
        units=sum_units("sold"),
        revenue=revenue,
    )


def compute_hierarchy_quantiles(
    panel: Panel, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of series-level daily sales for each hierarchy group, up to the cutoff day.

    Unit counts have low cardinality, so a frequency table is both exact and smaller than a quantile sketch.
    """
    frequencies = (
        panel.grid(last=panel.settings.cutoff_day)
        .filter("sales IS NOT NULL")
        .groupBy("id", *ATTRIBUTE_COLUMNS, "sales")
        .agg(*alias_expressions(days="count(*)"))
    )
    partition_by = f"PARTITION BY {sql_column_list(GROUP_KEY)}"
    cumulative_counts = aggregate_levels(
        frequencies, ["sales"], n="sum(days)"
    ).selectExpr(
        "*",
        f"sum(n) OVER ({partition_by} ORDER BY sales) AS at_or_below",
        f"sum(n) OVER ({partition_by}) AS total",
    )
    quantile_exprs = {
        name: f"double(min(if(at_or_below >= {q} * total, sales, NULL)))"
        for name, q in quantiles.items()
    }
    return cumulative_counts.groupBy(*GROUP_KEY).agg(
        *alias_expressions(n_values="sum(n)", **quantile_exprs)
    )


def compute_event_lift(panel: Panel) -> DataFrame:
    """Compute sales lift by event, state and category, using the same weekday a week earlier as the baseline.

    Pairs whose baseline day also has an event are excluded. Only the two elements needed for each pair are
    extracted from the packed series.
    """
    event_names = "array_distinct(array_compact(array(event_name_1, event_name_2)))"
    event_days = {
        row.d
        for row in panel.calendar.days.filter(f"array_size({event_names}) > 0")
        .select("d")
        .collect()
    }
    training_days = {
        day.d for day in panel.calendar.between(panel.origin, panel.settings.last_day)
    }
    non_event_days = training_days - event_days
    eligible_days = sorted(
        day
        for day in event_days & training_days
        if day - DAYS_PER_WEEK in non_event_days
    )
    paired_sales = (
        panel.released()
        .selectExpr("*", f"explode({int_array(eligible_days)}) AS d")
        .filter(f"d - {DAYS_PER_WEEK} >= release_day")
        .selectExpr(
            "d",
            "state_id",
            "cat_id",
            f"get(history, d - {panel.origin}) AS on_event",
            f"get(history, d - {panel.origin + DAYS_PER_WEEK}) AS week_before",
        )
        .dropna()
    )
    return (
        panel.calendar.attach(paired_sales, f"explode({event_names}) AS event_name")
        .groupBy("event_name", "state_id", "cat_id")
        .agg(
            *alias_expressions(
                n_pairs="count(*)",
                event_units=sum_units("on_event"),
                plain_units=sum_units("week_before"),
            )
        )
        .selectExpr("*", "if(plain_units > 0, event_units / plain_units, NULL) AS lift")
    )


def compute_benefit_day_lift(panel: Panel) -> DataFrame:
    """Compute mean sales on the state's benefit days and on other days, and their ratio, by store and department."""
    state_cases = " ".join(
        f"WHEN '{state}' THEN {flag} = 1" for state, flag in BENEFIT_FLAGS.items()
    )
    return (
        panel.days(
            panel.weeks(last=panel.settings.last_day), list(BENEFIT_FLAGS.values())
        )
        .filter("sales IS NOT NULL")
        .selectExpr("*", f"CASE state_id {state_cases} ELSE false END AS benefit")
        .groupBy("store_id", "dept_id")
        .agg(
            *alias_expressions(
                benefit_rows="count_if(benefit)",
                other_rows="count_if(NOT benefit)",
                benefit_mean="avg(if(benefit, sales, NULL))",
                other_mean="avg(if(benefit, NULL, sales))",
            )
        )
        .selectExpr("*", "if(other_mean > 0, benefit_mean / other_mean, NULL) AS lift")
    )


def estimate_price_elasticity(panel: Panel) -> DataFrame:
    """Estimate each item's elasticity by regressing log weekly sales on log price, demeaned within each series.

    Only complete weeks with positive sales and a positive price are used. The elasticity is null if none of the
    item's series has a price change.
    """
    weekly_sales = (
        panel.priced_weeks(last=panel.settings.last_day)
        .selectExpr(
            "*",
            f"{' + '.join(f'double(get(week_sales, {day}))' for day in range(DAYS_PER_WEEK))} AS sold",
        )
        .filter("sold > 0 AND sell_price > 0")
    )
    price_varies = "min(sell_price) < max(sell_price)"
    series_stats = weekly_sales.groupBy("store_id", "id", "item_id").agg(
        *alias_expressions(
            weeks="count(*)",
            xy=f"if({price_varies}, count(*) * covar_pop(ln(sell_price), ln(sold)), NULL)",
            xx=f"if({price_varies}, count(*) * var_pop(ln(sell_price)), NULL)",
        )
    )
    return series_stats.groupBy("item_id").agg(
        *alias_expressions(
            n_series="count(*)",
            n_weeks="sum(weeks)",
            elasticity="round(try_divide(sum(xy), sum(xx)), 9)",
        )
    )


def zero_sales_runs(panel: Panel, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with exactly zero sales in each series.

    ``priced_days`` distinguishes a listed item with no demand from one that was unavailable.
    """
    last_day = panel.settings.last_day
    run_bounds = alias_expressions(first_day="min(d)", last_day="max(d)")
    return (
        panel.days(panel.priced_weeks(last=last_day))
        .filter("sales = 0")
        .selectExpr(
            "*", "d - row_number() OVER (PARTITION BY store_id, id ORDER BY d) AS run"
        )
        .groupBy("store_id", "id", "run")
        .agg(
            *run_bounds,
            *alias_expressions(
                n_days="int(count(*))", priced_days="int(count_if(sell_price > 0))"
            ),
        )
        .filter(f"n_days >= {min_days}")
        .selectExpr(
            "id",
            "first_day",
            "last_day",
            "n_days",
            "priced_days",
            f"last_day = {last_day} AS ongoing",
        )
    )


def compute_series_intermittency(panel: Panel) -> DataFrame:
    """Compute demand frequency and size variability per series, excluding null and negative sales (returns)."""
    demand_size = "if(sales > 0, sales, NULL)"
    day_counts = alias_expressions(
        n_days="int(count(*))", selling_days=f"int(count({demand_size}))"
    )
    return (
        panel.grid(last=panel.settings.last_day)
        .filter("sales >= 0")
        .groupBy("store_id", "id")
        .agg(
            *day_counts,
            *alias_expressions(
                mean_size=f"avg({demand_size})", variance=f"var_samp({demand_size})"
            ),
        )
        .selectExpr(
            "id",
            "n_days",
            "selling_days",
            "(n_days - selling_days) / n_days AS zero_share",
            "try_divide(n_days, selling_days) AS mean_interval",
            "mean_size",
            "variance / (mean_size * mean_size) AS size_cv2",
        )
    )
