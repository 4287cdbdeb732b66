"""Aggregations at every level of the product and location hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import ATTRIBUTE_COLUMNS
from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import sql_column_list, alias_expressions

# The grouping columns for each hierarchy level.
LEVELS = {
    "total": (),
    "state": ("state_id",),
    "store": ("store_id",),
    "cat": ("cat_id",),
    "dept": ("dept_id",),
    "state_cat": ("state_id", "cat_id"),
    "state_dept": ("state_id", "dept_id"),
    "store_cat": ("store_id", "cat_id"),
    "store_dept": ("store_id", "dept_id"),
    "item": ("item_id",),
    "item_state": ("item_id", "state_id"),
    "item_store": ("item_id", "store_id"),
}
GROUP_KEY = ["level_name", "key_1", "key_2"]

# Arrays are summed in slices of this size, with one row per slice and one sum column per element.
ARRAY_SLICE_SIZE = 16


def aggregate_levels(
    df: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate every group at every hierarchy level, additionally grouping by ``group_cols``.

    A group is identified by ``level_name``, ``key_1`` and ``key_2``; unused keys are empty strings.
    All levels share one pass and are partially aggregated before the shuffle, so even the grand total causes no skew.
    """

    def build_case_expr(level_exprs: Sequence[str]) -> str:
        when_clauses = (
            f"WHEN {_grouping_id(keys)} THEN {expr}"
            for keys, expr in zip(LEVELS.values(), level_exprs)
        )
        return f"CASE grouping_id() {' '.join(when_clauses)} END"

    padded_keys = [(*keys, "''", "''") for keys in LEVELS.values()]
    select_exprs = [
        f"{build_case_expr([repr(name) for name in LEVELS])} AS level_name",
        f"{build_case_expr([keys[0] for keys in padded_keys])} AS key_1",
        f"{build_case_expr([keys[1] for keys in padded_keys])} AS key_2",
        *group_cols,
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items()),
    ]
    grouping_sets = ", ".join(
        f"({sql_column_list([*group_cols, *keys])})" for keys in LEVELS.values()
    )
    query = f"SELECT {', '.join(select_exprs)} FROM {{rows}} GROUP BY {sql_column_list([*group_cols, *ATTRIBUTE_COLUMNS])} GROUPING SETS ({grouping_sets})"
    return df.sparkSession.sql(query, rows=df)


def sum_arrays_by_level(series_df: DataFrame, array_col: str) -> DataFrame:
    """Sum the series' non-empty arrays element-wise per group. Nulls count as 0; results are right-padded with 0."""
    slices_df = series_df.selectExpr(
        "*",
        f"explode(sequence(0, array_size({array_col}) - 1, {ARRAY_SLICE_SIZE})) AS start",
    ).selectExpr(
        *ATTRIBUTE_COLUMNS,
        "start",
        f"slice({array_col}, start + 1, {ARRAY_SLICE_SIZE}) AS piece",
    )
    sums_expr = array_of(
        f"coalesce(sum(get(piece, {i})), 0)" for i in range(ARRAY_SLICE_SIZE)
    )
    concat_exprs = {
        array_col: "flatten(sort_array(collect_list(struct(start, sums))).sums)"
    }
    return (
        aggregate_levels(slices_df, ["start"], sums=sums_expr)
        .groupBy(*GROUP_KEY)
        .agg(*alias_expressions(**concat_exprs))
    )


def _grouping_id(keys: Sequence[str]) -> int:
    """Return Spark's ``grouping_id()`` bitmask for a grouping set, with a bit set for each excluded attribute."""
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(ATTRIBUTE_COLUMNS))
        if name not in keys
    )
