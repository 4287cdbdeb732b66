"""One-to-one joins of external feature blocks onto the modelling table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import ROW_KEY, SPINE_COLUMNS
from shelfcast.functions.names import alias_expressions, quoted
from shelfcast.operators.keys import require
from shelfcast.operators.panel import Panel
from shelfcast.operators.reshape import estimate_task_count

log = logging.getLogger(__name__)

# Takes the base table; returns ``id``, ``d`` and the new columns.
FeatureBlock = Callable[[DataFrame], DataFrame]
Blocks = Mapping[str, FeatureBlock]


def attach_block(df: DataFrame, block_df: DataFrame, block_name: str) -> DataFrame:
    """Inner-join a feature block on ``id`` and ``d``, dropping rows with no match in the block.

    The block's label and store columns are discarded. Any other column name collision raises an error.
    Duplicate keys in the block or in the join result fail the job.
    """
    # Aggregating by the join key reuses the join's shuffle, and collapses heavily duplicated keys before it.
    validated_df = _require_unique_keys(
        block_df, _get_added_columns(block_df, df.columns, block_name)
    )
    joined_df = df.join(validated_df.hint("merge"), ROW_KEY).selectExpr(
        "*", "count(*) OVER (PARTITION BY id, d) AS _copies"
    )
    return require(
        joined_df, "_copies = 1", "the modelling rows repeat a key", ROW_KEY
    ).drop("_copies")


def attach_block_to_series(
    panel: Panel, block_df: DataFrame, block_name: str, existing_cols: Collection[str]
) -> tuple[Panel, str, dict[str, str]]:
    """Like ``attach_block``, but for a panel that has yet to be exploded into a table with ``existing_cols``.

    The block is packed into one row per series, so only its few columns are shuffled, not the long-format table.
    Returns the extended panel, a SQL predicate for the days present in the block, and a mapping from each added
    column name to the daily column that stores it.
    """
    added_cols = _get_added_columns(block_df, existing_cols, block_name)
    first_day = panel.origin
    last_day = panel.settings.end_day
    presence_col, *value_cols = (
        f"_daily_{len(panel.daily) + i}" for i in range(len(added_cols) + 1)
    )
    keyed_df = block_df.filter("id IS NOT NULL AND d IS NOT NULL").selectExpr(
        *ROW_KEY, *map(quoted, added_cols)
    )
    partitioned_df = keyed_df.toDF(*ROW_KEY, *value_cols).repartition(
        estimate_task_count(block_df, panel.n_series * (last_day - first_day + 1)), "id"
    )
    on_grid = f"d BETWEEN {first_day} AND {last_day} AND d = try_cast(d AS int)"
    entry_expr = (
        f"struct({', '.join(['int(d) AS d', f'true AS {presence_col}', *value_cols])})"
    )
    entries_expr = f"array_sort(collect_list(if({on_grid}, {entry_expr}, NULL)), (a, b) -> a.d - b.d)"
    padding_expr = f"array_repeat(NULL, entry.d - coalesce(get(entries, at - 1).d + 1, {first_day}))"
    packed_df = (
        _require_unique_keys(partitioned_df, value_cols)
        .groupBy("id")
        .agg(*alias_expressions(entries=entries_expr))
        .selectExpr(
            "id",
            f"flatten(transform(entries, (entry, at) -> concat({padding_expr}, array(entry)))) AS days",
        )
        .selectExpr(
            "id",
            *(f"days.{column} AS {column}" for column in (presence_col, *value_cols)),
        )
    )
    return panel.with_daily(packed_df), presence_col, dict(zip(added_cols, value_cols))


def find_duplicate_keys(
    spine_df: DataFrame, block_df: DataFrame, value_col: str
) -> DataFrame:
    """Return the keys duplicated in the spine or the block, which prevent a one-to-one join.

    For each key, ``copies`` is its row count in the block, ``n_values`` is its distinct count of ``value_col``
    (including null), and ``in_spine`` indicates whether it appears in the spine.
    """
    block_counts_df = (
        block_df.groupBy(*ROW_KEY, value_col)
        .count()
        .selectExpr(*ROW_KEY, "count AS in_block", "0 AS in_spine")
    )
    return (
        block_counts_df.union(spine_df.selectExpr(*ROW_KEY, "0", "1"))
        .groupBy(*ROW_KEY)
        .agg(
            *alias_expressions(
                copies="sum(in_block)",
                n_values="count_if(in_block > 0)",
                spine_copies="sum(in_spine)",
            )
        )
        .filter("copies > 1 OR spine_copies > 1")
        .selectExpr(*ROW_KEY, "copies", "n_values", "spine_copies > 0 AS in_spine")
    )


def days_since_sale(base: DataFrame, shift: int) -> DataFrame:
    """Build a feature block of days since the last sale at least ``shift`` days ago. Rows without one are dropped."""
    window_spec = f"PARTITION BY store_id, id ORDER BY d RANGE BETWEEN UNBOUNDED PRECEDING AND {shift} PRECEDING"
    return (
        base.selectExpr(
            *ROW_KEY,
            "sales",
            f"max(if(sales > 0, d, NULL)) OVER ({window_spec}) AS __last_sale_day",
        )
        .filter("__last_sale_day IS NOT NULL")
        .selectExpr(
            *ROW_KEY,
            "sales",
            "d - __last_sale_day AS days_since_sale",
            "__last_sale_day",
        )
    )


def _get_added_columns(
    block_df: DataFrame, existing_cols: Collection[str], block_name: str
) -> list[str]:
    added_cols = [column for column in block_df.columns if column not in SPINE_COLUMNS]
    conflicting_cols = sorted(set(added_cols) & set(existing_cols))
    if conflicting_cols:
        raise ValueError(
            f"block {block_name!r} brings columns that the table already has: {conflicting_cols}"
        )
    log.info("block %s added the columns %s", block_name, ", ".join(added_cols))
    return added_cols


def _require_unique_keys(block_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    agg_exprs = {column: f"first({quoted(column)})" for column in columns}
    deduplicated_df = block_df.groupBy(*ROW_KEY).agg(
        *alias_expressions(_copies="count(*)", **agg_exprs)
    )
    return require(
        deduplicated_df, "_copies = 1", "a feature block repeats a key", ROW_KEY
    ).drop("_copies")
