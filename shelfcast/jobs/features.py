"""Jobs that build the daily grid, the feature blocks and the modelling tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast import columns
from shelfcast.columns import ROW_KEY, SPINE_COLUMNS
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import categories, encodings, prices, profile
from shelfcast.operators.blocks import FeatureBlock, days_since_sale
from shelfcast.operators.densify import build_daily_panel
from shelfcast.operators.windows import with_window_features
from shelfcast.plans import features as plan
from shelfcast.plans.saving import features_to_save
from shelfcast.plans.training_sets import encode_rows_for_write
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.encoded import EncodedRows

log = logging.getLogger(__name__)


def build_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpivot wide sales into the daily grid, adding the forecast horizon and dropping pre-release days.

    Writes the grid and its spine (row key, store and label).
    """
    workspace = Workspace(spark, data_dir, out_dir)
    grid_df = (
        workspace.store_table("grid")
        .write(plan.build_grid_table(workspace.inputs.panel(settings)))
        .read()
    )
    workspace.table("spine").write(grid_df.select(*SPINE_COLUMNS))
    return grid_df


def price_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the weekly price, price statistics, distinct counts and momentum for each grid row."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _save_feature_block(
        workspace,
        "price_features",
        plan.build_base_table(workspace.modelling_panel(settings)),
        columns.PRICE_FEATURES,
    )


def calendar_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the events, SNAP benefit flags, date parts and date for each grid row."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = plan.build_calendar_table(workspace.inputs.panel(settings))
    return _save_feature_block(
        workspace,
        "calendar_features",
        features_df,
        [*columns.CALENDAR_FEATURES, "__date"],
    )


def base_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the grid with price and calendar features, and write it partitioned by store."""
    workspace = Workspace(spark, data_dir, out_dir)
    base_df = (
        workspace.store_table("base")
        .write(plan.build_base_table(workspace.modelling_panel(settings)))
        .read()
    )
    log.info("the base table has %d rows", base_df.count())
    return base_df


def target_encodings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Target-encode 11 product and location groupings per store, using sales before the validation period."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = plan.build_encoding_table(workspace.inputs.panel(settings))
    return _save_feature_block(
        workspace, "target_encodings", features_df, columns.encoding_names()
    )


def lag_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute 28- to 42-day sales lags for each grid row. These lags are available for the whole horizon."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = plan.build_window_table(workspace.inputs.panel(settings))
    return _save_feature_block(
        workspace, "lag_features", features_df, columns.lag_names(settings)
    )


def rolling_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the rolling mean and standard deviation of sales over 7- to 180-day windows, lagged by 28 days."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = plan.build_window_table(workspace.inputs.panel(settings))
    return _save_feature_block(
        workspace, "rolling_features", features_df, columns.rolling_names(settings)
    )


def shifted_rolling_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the 12 shifted rolling sales means that the recursive forecast recomputes at each step."""
    workspace = Workspace(spark, data_dir, out_dir)
    features_df = plan.build_window_table(workspace.inputs.panel(settings))
    return _save_feature_block(
        workspace,
        "recent_means",
        features_df,
        list(columns.recent_mean_windows(settings)),
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the modelling table (a label and 88 features per series and day) and write it partitioned by store.

    The ordered feature names are saved as metadata. In the returned DataFrame, each wide numeric feature
    block is packed into one array column.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return _save_feature_table(
        workspace,
        "features",
        features_to_save(workspace.modelling_panel(settings)),
        settings,
    )


def recent_history_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    training_days: int = 560,
) -> DataFrame:
    """Build the modelling table from the last ``training_days`` days, to reduce cost or favour recent data."""
    panel = Workspace(spark, data_dir).modelling_panel(
        settings.last_days(training_days)
    )
    return plan.with_blocks_as_arrays(plan.build_feature_table(panel), settings)


def training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each store's numeric training and validation sets, using a shared category encoding.

    The validation set is a subset of the training set, so validation error is in-sample.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    codes_df = (
        workspace.table("category_codes")
        .write(categories.build_category_codes(panel, columns.PRODUCT_COLUMNS))
        .read()
    )
    metadata = {
        "inputs": columns.builtin_feature_names(settings),
        "settings": asdict(settings),
    }
    training_df = (
        workspace.store_table("training")
        .write(encode_rows_for_write(panel, codes_df), **metadata)
        .read()
    )
    workspace.store_table("validation").write(
        training_df.filter(f"d > {settings.cutoff_day}"), **metadata
    )
    return plan.with_blocks_as_arrays(training_df, settings)


def inference_tail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the inference features for the last 100 training days and the forecast horizon.

    Excludes the rolling means that the forecast recomputes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tail_df = plan.build_feature_table(
        workspace.modelling_panel(settings),
        first=settings.last_day - settings.tail_days + 1,
    )
    return _save_feature_table(
        workspace, "tail", plan.select_inference_tail(tail_df, settings), settings
    )


def horizon_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, span: int = 30
) -> DataFrame:
    """Return sales and their rolling mean and standard deviation, lagged by 28 days, per series and horizon day.

    The rolling window covers ``span`` days.
    """
    snapshot_settings = replace(
        settings, n_lags=1, rolling_spans=(span,), recent_shifts=()
    )
    panel = Workspace(spark, data_dir).inputs.panel(
        snapshot_settings.last_days(snapshot_settings.reach)
    )
    horizon_df = plan.build_window_table(panel, first=settings.last_day + 1)
    return horizon_df.select(
        *ROW_KEY,
        "item_id",
        "store_id",
        *columns.window_feature_names(snapshot_settings),
    )


def custom_feature_block(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    blocks: Mapping[str, FeatureBlock] | None = None,
) -> DataFrame:
    """Extend the modelling table with custom feature blocks (by default, days since the last known sale).

    Returns the spine, two built-in features, the added columns and ``n_inputs``, the model's feature count.
    """
    blocks = (
        {"days_since_sale": partial(days_since_sale, shift=settings.base_shift)}
        if blocks is None
        else blocks
    )
    features_df = plan.build_feature_table(
        Workspace(spark, data_dir).inputs.panel(settings), blocks=blocks
    )
    builtin_columns = {
        *SPINE_COLUMNS,
        "__date",
        *columns.builtin_feature_names(settings),
    }
    custom_columns = [
        name for name in features_df.columns if name not in builtin_columns
    ]
    output_columns = [
        *SPINE_COLUMNS,
        *columns.lag_names(settings)[:1],
        *columns.rolling_names(settings)[:1],
        *custom_columns,
    ]
    return features_df.select(*output_columns).selectExpr(
        "*", f"{len(columns.model_feature_names(features_df.columns))} AS n_inputs"
    )


def weekly_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, distinct counts and momentum for every priced week.

    Includes items and weeks without sales.
    """
    inputs = Workspace(spark, data_dir).inputs
    return prices.compute_weekly_price_features(inputs.prices(), inputs.calendar())


def point_in_time_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price features as of each week, so that future prices can't leak into a backtest."""
    return prices.compute_point_in_time_price_features(
        Workspace(spark, data_dir).inputs.prices()
    )


def encodings_across_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' target encodings from sales pooled across all stores."""
    encodings_df = encodings.compute_series_encodings(
        Workspace(spark, data_dir).inputs.panel(settings), scope=()
    )
    return encodings_df.selectExpr("id", *encodings.unpack_encodings_sql())


def point_in_time_encodings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each day's target encodings from earlier sales only, to prevent target leakage."""
    return encodings.compute_point_in_time_encodings(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def category_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the lookup table that maps series keys, series attributes and events to integer codes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return (
        workspace.table("category_codes")
        .write(categories.build_category_codes(workspace.inputs.panel(settings)))
        .read()
    )


def narrow_numeric(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the base table, downcasting each numeric column to the smallest type that strictly contains its range.

    Returns each numeric column's range and its data type in the saved table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    base_df = plan.build_base_table(workspace.modelling_panel(settings))
    ranges_df = (
        workspace.table("ranges")
        .write(profile.profile_columns(base_df).drop("n_rows", "n_null"))
        .read()
    )
    downcast_df = profile.narrow_numeric(
        base_df, {name: (low, high) for name, low, high in ranges_df.collect()}
    )
    saved_df = workspace.store_table("narrow_base").write(downcast_df).read()
    dtype_entries = ", ".join(f"'{name}', '{dtype}'" for name, dtype in saved_df.dtypes)
    return ranges_df.selectExpr("*", f"map({dtype_entries})[column_name] AS new_type")


def supplier_panel_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    series: str = "l_suppkey",
    time: str = "l_shipdate",
    target: str = "l_quantity",
) -> DataFrame:
    """Aggregate order lines into a dense daily panel of shipped quantity per supplier, with lag and rolling features."""
    lineitem_df = Workspace(spark, data_dir).inputs.table("lineitem")
    panel_df = build_daily_panel(
        lineitem_df, series, time, target, settings.horizon
    ).toDF(series, "ship_date", "quantity")
    window_settings = replace(
        settings, n_lags=1, rolling_spans=(30,), recent_shifts=(1,), recent_spans=(7,)
    )
    return with_window_features(
        panel_df, window_settings, [series], "ship_date", "quantity"
    )


def _save_feature_block(
    workspace: Workspace, table_name: str, rows: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Write features without the label, partitioned by store, and read them back keyed by ``id`` and ``d`` only."""
    return (
        workspace.store_table(table_name)
        .write(rows.selectExpr(*ROW_KEY, "store_id", *feature_names))
        .read()
        .drop("store_id")
    )


def _save_feature_table(
    workspace: Workspace,
    table_name: str,
    rows: DataFrame | EncodedRows,
    settings: Settings,
) -> DataFrame:
    """Write modelling rows partitioned by store, and read them back with feature blocks packed into arrays.

    The ordered feature names and the settings are saved as metadata.
    """
    table = workspace.store_table(table_name).write(
        rows,
        inputs=columns.model_feature_names(rows.columns),
        settings=asdict(settings),
    )
    return plan.with_blocks_as_arrays(table.read(), settings)
