"""Build the base table and the feature table from a panel.

Price profiles and encodings are joined to the packed series, window features are computed by array lookup, and the
calendar is broadcast. The long-format rows therefore need no shuffle or sort: the task that generates them also writes
or scores them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.columns import (
    ATTRIBUTE_COLUMNS,
    CALENDAR_FEATURES,
    PRICE_FEATURES,
    ROW_KEY,
    SERIES_COLUMNS,
    builtin_feature_names,
    feature_names_by_block,
    lag_names,
    recent_mean_windows,
    spine_columns,
)
from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import sql_column_list, quoted
from shelfcast.operators.blocks import Blocks, attach_block_to_series
from shelfcast.operators.calendar import day_features
from shelfcast.operators.encodings import compute_series_encodings, unpack_encodings_sql
from shelfcast.operators.packed import PackedFeatures
from shelfcast.operators.panel import MAX_ABS_COUNT_SQL, Panel
from shelfcast.operators.prices import packed_price_features_sql, with_price_features
from shelfcast.operators.reshape import get_series_partition_columns
from shelfcast.operators.windows import (
    RUNNING_SUMS,
    get_exact_count_limit,
    get_window_stat_builders,
    get_window_stat_slices,
    get_running_sum_slices,
    with_features_from_running_sums,
    with_features_from_window_stats,
    with_window_features,
)
from shelfcast.settings import Settings
from shelfcast.sources.scratch import distribute_package

GRID_COLUMNS = [*ROW_KEY, *ATTRIBUTE_COLUMNS, "sales", "release"]
ARRAY_BLOCKS = ["encodings", "lags", "rolling", "recent"]


def build_grid_table(panel: Panel) -> DataFrame:
    """Build the daily grid from each series' release through the end of the horizon."""
    return select_labelled(panel.grid(), [*GRID_COLUMNS, "wm_yr_wk"])


def build_base_table(panel: Panel) -> DataFrame:
    """Build the grid with price and calendar features."""
    df = _build_base_days(panel, panel.with_profiles().weeks()).select(
        "*", "price.*", "day.*"
    )
    return select_labelled(
        df, [*GRID_COLUMNS, *PRICE_FEATURES, *CALENDAR_FEATURES, "__date"]
    )


def build_calendar_table(panel: Panel) -> DataFrame:
    """Build the grid with calendar features."""
    return panel.days(panel.weeks(), day_features(panel.first_year))


def build_encoding_table(panel: Panel) -> DataFrame:
    """Build the grid with target encodings."""
    return (
        _with_encodings(panel.with_target())
        .grid()
        .selectExpr("*", *unpack_encodings_sql())
    )


def build_window_table(panel: Panel, first: int = 0, since: str = "NULL") -> DataFrame:
    """Build the grid with lag and rolling features, starting at the later of ``first`` and the per-series ``since``."""
    return _with_windows(panel.with_target(), Panel.days, first, since)


def build_feature_table(
    panel: Panel,
    first: int = 0,
    blocks: Blocks | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table: key, store, label, date and the model features in a fixed order.

    Args:
        first: First day to generate rows for. Feature values match those of the full table.
        blocks: Custom feature blocks by name. Each function takes the full base table and returns rows keyed by ``id``
            and ``d``; see ``attach_block``.
        carry: Extra series columns to pass through, such as ``state_id``.
    """
    settings = panel.settings
    columns = list(
        dict.fromkeys(
            [
                *spine_columns(settings),
                "__date",
                *builtin_feature_names(settings),
                *carry,
                settings.group,
            ]
        )
    )
    enriched, conditions, block_exprs = (
        _with_encodings(panel.with_profiles().with_target()),
        [],
        {},
    )
    for name, block in (blocks or {}).items():
        enriched, condition, exprs = attach_block_to_series(
            enriched, block(build_base_table(panel)), name, [*columns, *block_exprs]
        )
        conditions, block_exprs = [*conditions, condition], block_exprs | exprs
    df = _with_windows(enriched, _build_base_days, first).selectExpr(
        "*", "price.*", "day.*", *unpack_encodings_sql()
    )
    block_columns = (f"{expr} AS {quoted(name)}" for name, expr in block_exprs.items())
    return select_labelled(
        reduce(DataFrame.where, conditions, df),
        [*columns, *block_columns],
        settings.target,
    )


def build_packed_feature_table(
    panel: Panel, all_days: bool = False, carry: Sequence[str] = ()
) -> PackedFeatures | None:
    """Build the training rows of ``build_feature_table`` packed by series, or return None if no days are in range.

    Only series with a count too large for exact running sums are returned in long format, because they need sliding
    window frames.

    Args:
        all_days: Also include the horizon and days without a valid label.
        carry: Extra series columns to pass through.
    """
    settings = panel.settings
    calendar = panel.calendar
    calendar.require_unbroken(panel.origin, settings.end_day)
    if not (
        calendar_days := calendar.between(
            panel.origin, settings.end_day if all_days else settings.last_day
        )
    ):
        return None
    first = calendar_days[0].d
    last = calendar_days[-1].d
    series_columns = [*SERIES_COLUMNS, *carry]
    enriched = _with_encodings(panel.with_profiles().with_target())
    fallback_df = None
    limit = get_exact_count_limit(enriched)
    if limit is not None and panel.largest_count > limit:
        flagged = replace(
            panel,
            series=panel.series.selectExpr(
                "*", f"{MAX_ABS_COUNT_SQL} > {limit} AS __enormous"
            ),
        )
        fallback_df = build_feature_table(
            flagged, carry=[*series_columns, "__enormous"]
        ).filter("__enormous")
        fallback_df = (
            fallback_df if all_days else filter_training_rows(fallback_df, settings)
        )
        enriched = replace(
            enriched, series=enriched.series.filter(f"{MAX_ABS_COUNT_SQL} <= {limit}")
        )
    series = enriched.packed(first, last).selectExpr(
        *series_columns,
        "release",
        *unpack_encodings_sql(),
        "start",
        "past_sales",
        f"{packed_price_features_sql()} AS weeks",
    )
    days = calendar.days.selectExpr("d", "wm_yr_wk", *day_features(panel.first_year))
    sorted_days = days.filter(f"d BETWEEN {first} AND {last}").toArrow().sort_by("d")
    return PackedFeatures(
        series,
        pa.concat_batches(sorted_days.to_batches()),
        settings,
        fallback_df,
        all_days,
    )


def select_inference_tail(features: DataFrame, settings: Settings) -> DataFrame:
    """Select the last ``tail_days`` training days and the horizon for inference, dropping the recent means."""
    return features.filter(f"d > {settings.last_day - settings.tail_days}").drop(
        *recent_mean_windows(settings)
    )


def with_complete_history(tail: DataFrame, panel: Panel) -> DataFrame:
    """Union the tail's horizon rows with the grid's last ``tail_days`` training days.

    The recent means need every day, including any that a feature block filtered out.
    """
    settings = panel.settings
    days = panel.with_target().grid(
        settings.last_day - settings.tail_days + 1, settings.last_day
    )
    history = select_labelled(
        days,
        list(dict.fromkeys([*spine_columns(settings), settings.group])),
        settings.target,
    )
    return tail.filter(f"d > {settings.last_day}").unionByName(
        history, allowMissingColumns=True
    )


def filter_training_rows(features: DataFrame, settings: Settings) -> DataFrame:
    """Filter to training days with a valid label. The Tweedie loss does not allow null or negative labels."""
    return features.filter(f"d <= {settings.last_day} AND {settings.target} >= 0")


def build_validation_table(
    panel: Panel, carry: Sequence[str] = (), blocks: Blocks | None = None
) -> DataFrame:
    """Build the training rows for the last ``horizon`` training days."""
    return filter_training_rows(
        build_feature_table(panel, panel.settings.cutoff_day + 1, blocks, carry),
        panel.settings,
    )


def with_blocks_as_arrays(features: DataFrame, settings: Settings) -> DataFrame:
    """Collapse each wide numeric block of a feature table into a single array column."""
    available = set(features.columns)
    blocks = feature_names_by_block(settings)
    array_blocks = {
        name: blocks[name]
        for name in ARRAY_BLOCKS
        if blocks[name] and available.issuperset(blocks[name])
    }
    block_columns = [column for columns in array_blocks.values() for column in columns]
    return features.selectExpr(
        f"* EXCEPT ({sql_column_list(block_columns)})",
        *(f"{array_of(columns)} AS {name}" for name, columns in array_blocks.items()),
    )


def select_labelled(
    df: DataFrame, columns: Sequence[str], label: str = "sales"
) -> DataFrame:
    """Select ``columns``, casting the exploded ``sales`` values to double and aliasing them as ``label``."""
    return df.selectExpr(
        *(f"double(sales) AS {label}" if name == label else name for name in columns)
    )


def _with_encodings(panel: Panel) -> Panel:
    panel.calendar.require_unbroken(panel.origin, panel.settings.cutoff_day)
    return panel.lookup(compute_series_encodings(panel), ["id"])


def _build_base_days(panel: Panel, weeks: DataFrame) -> DataFrame:
    """Explode weeks into days, nesting features in ``price`` and ``day`` structs so that each is copied as a unit."""
    price_columns = sql_column_list(PRICE_FEATURES)
    priced_weeks = with_price_features(weeks).selectExpr(
        f"* EXCEPT ({price_columns})", f"struct({price_columns}) AS price"
    )
    return panel.days(
        priced_weeks, [f"struct({', '.join(day_features(panel.first_year))}) AS day"]
    )


def _with_windows(
    panel: Panel,
    explode_days: Callable[[Panel, DataFrame], DataFrame],
    first: int,
    since: str = "NULL",
) -> DataFrame:
    """Explode the panel into daily rows with window features.

    Only series with a count too large for exact running sums fall back to the slower window frames, which need a sort.
    """
    settings = panel.settings
    panel.calendar.require_unbroken(panel.origin, settings.end_day)

    def build_from_running_sums(subset: Panel) -> DataFrame:
        weeks = subset.weeks(
            first,
            since=since,
            past=RUNNING_SUMS,
            stretches=get_running_sum_slices(settings),
        )
        return with_features_from_running_sums(explode_days(subset, weeks), settings)

    def build_from_window_stats(subset: Panel) -> DataFrame:
        distribute_package(subset.series.sparkSession)
        weeks = subset.weeks(
            first,
            since=since,
            past=get_window_stat_builders(settings),
            stretches=get_window_stat_slices(settings),
        )
        return with_features_from_window_stats(explode_days(subset, weeks), settings)

    def build_from_window_frames(subset: Panel) -> DataFrame:
        days = explode_days(
            subset,
            subset.weeks(
                first - settings.reach, since=f"int({since}) - {settings.reach}"
            ),
        )
        df = with_window_features(
            days, settings, get_series_partition_columns(settings.group)
        )
        lag_renames = dict(zip(lag_names(settings, "sales"), lag_names(settings)))
        return df.withColumnsRenamed(lag_renames).filter(
            f"d >= greatest({first}, {since})"
        )

    limit = get_exact_count_limit(panel)
    if limit is None:
        return build_from_window_stats(panel)
    if panel.largest_count <= limit:
        return build_from_running_sums(panel)
    within_limit, over_limit = (
        panel.series.filter(f"{MAX_ABS_COUNT_SQL} {op} {limit}") for op in ("<=", ">")
    )
    fallback_df = build_from_window_frames(
        replace(panel, series=over_limit, n_series=over_limit.count())
    )
    return build_from_running_sums(replace(panel, series=within_limit)).unionByName(
        fallback_df
    )
