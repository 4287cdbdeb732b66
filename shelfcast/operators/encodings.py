"""Target encodings: the mean and standard deviation of sales for each group of series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import ENCODING_KEYS, ROW_KEY, SERIES_COLUMNS, encoding_names
from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.functions.numbers import sample_std, cast_for_sum
from shelfcast.operators.keys import with_group_totals
from shelfcast.operators.panel import Panel

# The groupings that remain distinct within a single store, excluding the series-level grouping.
STORE_GROUPINGS = [("store_id",), ("store_id", "cat_id"), ("store_id", "dept_id")]
SERIES_GROUPING = ("item_id", "store_id")


def compute_series_encodings(
    panel: Panel, scope: Sequence[str] | None = None
) -> DataFrame:
    """Compute the ``encodings`` array for each released id, in ``encoding_names`` order.

    Encodings use the grid's sales up to the cutoff day. ``scope`` is added to every grouping's keys; it defaults to
    the model group, so that no aggregate spans multiple stores.
    Each series is pre-aggregated to a count, sum and sum of squares before any shuffle, and all
    groupings then share one aggregation and one salted join.
    """
    scope = [panel.settings.group] if scope is None else scope
    exact = panel.needs_exact_sums
    scoped_keys = [tuple(sorted({*keys, *scope})) for keys in ENCODING_KEYS]
    groupings = list(dict.fromkeys(scoped_keys))
    non_null_sales = (
        f"array_compact({panel.cells(panel.grid_start, panel.settings.cutoff_day)})"
    )
    memberships_df = (
        panel.released()
        .selectExpr(*SERIES_COLUMNS, f"{non_null_sales} AS known")
        .selectExpr(
            *SERIES_COLUMNS,
            "array_size(known) AS own_count",
            *(
                f"{_sum_non_null_sql(term, exact)} AS own_{name}"
                for name, term in _moment_terms_sql("x", exact).items()
            ),
        )
        .selectExpr(
            "*",
            f"posexplode({array_of(map(array_of, groupings))}) AS (grouping_no, group_key)",
        )
    )
    agg_exprs = {
        "n": "sum(own_count)",
        "total": "sum(own_total)",
        "squares": "sum(own_squares)",
    }
    group_totals_df = with_group_totals(
        memberships_df, ["grouping_no", "group_key"], spread_by="id", **agg_exprs
    )
    std_expr = sample_std("n", "total", "squares", exact)
    stats_expr = (
        f"struct(grouping_no, try_divide(double(total), n) AS mean, {std_expr} AS std)"
    )
    encoding_exprs = (
        f"by_grouping[{groupings.index(keys)}].{statistic}"
        for keys in scoped_keys
        for statistic in ("mean", "std")
    )
    return (
        group_totals_df.groupBy("id")
        .agg(*alias_expressions(by_grouping=f"sort_array(collect_list({stats_expr}))"))
        .selectExpr("id", f"{array_of(encoding_exprs)} AS encodings")
    )


def unpack_encodings_sql() -> list[str]:
    """Return SQL expressions that unpack the ``encodings`` array into named columns."""
    return [f"get(encodings, {i}) AS {name}" for i, name in enumerate(encoding_names())]


def compute_point_in_time_encodings(panel: Panel) -> DataFrame:
    """Compute each grid row's store, category, department and series encodings as of ``base_shift`` days earlier.

    A store's running sums use daily department totals, so the window size doesn't grow with the number of series.
    """
    shift = panel.settings.base_shift
    exact = panel.needs_exact_sums
    dept_day_keys = ["store_id", "cat_id", "dept_id", "d"]
    moment_exprs = [
        "int(sales IS NOT NULL) AS n",
        *(
            f"{term} AS {name}"
            for name, term in _moment_terms_sql("sales", exact).items()
        ),
    ]
    grid_df = panel.grid().selectExpr("id", *dept_day_keys, *moment_exprs)
    group_stats_df = grid_df.groupBy(*dept_day_keys).agg(
        *alias_expressions(n="sum(n)", total="sum(total)", squares="sum(squares)")
    )
    for keys in STORE_GROUPINGS:
        group_stats_df = _with_past_statistics(
            group_stats_df, keys, encoding_names([keys]), shift, exact
        )
    series_stats_df = _with_past_statistics(
        grid_df, ["store_id", "id"], encoding_names([SERIES_GROUPING]), shift, exact
    )
    return series_stats_df.join(
        group_stats_df.hint("shuffle_hash"), dept_day_keys
    ).select(*ROW_KEY, *encoding_names([*STORE_GROUPINGS, SERIES_GROUPING]))


def _moment_terms_sql(value_expr: str, exact: bool) -> dict[str, str]:
    widened_expr = f"{'bigint' if exact else 'double'}({value_expr})"
    return {
        "total": cast_for_sum(value_expr, exact),
        "squares": cast_for_sum(f"{widened_expr} * {value_expr}", exact),
    }


def _sum_non_null_sql(term: str, exact: bool) -> str:
    return f"aggregate(known, {cast_for_sum('0', exact)}, (so_far, x) -> {cast_for_sum(f'so_far + {term}', exact)})"


def _with_past_statistics(
    sums_df: DataFrame,
    keys: Sequence[str],
    output_cols: Sequence[str],
    shift: int,
    exact: bool,
) -> DataFrame:
    """Add each group's expanding mean and standard deviation, lagged by ``shift`` days, as the two ``output_cols``."""
    over_clause = f"OVER (PARTITION BY {sql_column_list(keys)} ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND {shift} PRECEDING)"
    running_sums = (
        f"sum({name}) {over_clause} AS past_{name}"
        for name in ("n", "total", "squares")
    )
    return sums_df.selectExpr("*", *running_sums).selectExpr(
        "* EXCEPT (past_n, past_total, past_squares)",
        f"try_divide(double(past_total), past_n) AS {output_cols[0]}",
        f"{sample_std('past_n', 'past_total', 'past_squares', exact)} AS {output_cols[1]}",
    )
