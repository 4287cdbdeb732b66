"""Column names and ordering for the grid and the modelling table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from shelfcast.settings import TARGETS, Settings

ROW_KEY = ["id", "d"]
STORE_ITEM_KEY = ["store_id", "item_id"]
PRICE_KEY = [*STORE_ITEM_KEY, "wm_yr_wk"]

PRODUCT_COLUMNS = ["item_id", "dept_id", "cat_id"]
ATTRIBUTE_COLUMNS = [*PRODUCT_COLUMNS, "store_id", "state_id"]
SERIES_COLUMNS = ["id", *ATTRIBUTE_COLUMNS]
SPINE_COLUMNS = [*ROW_KEY, "store_id", "sales"]

PRICE_FEATURES = [
    "sell_price",
    "price_max",
    "price_min",
    "price_std",
    "price_mean",
    "price_norm",
    "price_nunique",
    "item_nunique",
    "price_momentum",
    "price_momentum_m",
    "price_momentum_y",
]

EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
# Maps each state to the calendar column that flags its food benefit (SNAP) days.
BENEFIT_FLAGS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
DATE_PARTS = ["tm_d", "tm_w", "tm_m", "tm_y", "tm_wm", "tm_dw", "tm_w_end"]
CALENDAR_FEATURES = [*EVENT_COLUMNS, *BENEFIT_FLAGS.values(), *DATE_PARTS]

CATEGORICAL_FEATURES = [*PRODUCT_COLUMNS, *EVENT_COLUMNS]

# Product and location grouping keys used for target encoding.
ENCODING_KEYS = [
    ("state_id",),
    ("store_id",),
    ("cat_id",),
    ("dept_id",),
    ("state_id", "cat_id"),
    ("state_id", "dept_id"),
    ("store_id", "cat_id"),
    ("store_id", "dept_id"),
    ("item_id",),
    ("item_id", "state_id"),
    ("item_id", "store_id"),
]

# Columns with this prefix are passed through but are not used as model features.
PASSTHROUGH_PREFIX = "__"
NON_FEATURE_COLUMNS = {*SPINE_COLUMNS, *TARGETS, "state_id", "wm_yr_wk", "date"}


def spine_columns(settings: Settings) -> list[str]:
    """Return the row key, store and target columns of the modelling table."""
    return [*ROW_KEY, "store_id", settings.target]


def encoding_names(key_sets: Iterable[Sequence[str]] = ENCODING_KEYS) -> list[str]:
    """Return the mean and standard deviation encoding column names for each key set."""
    return [
        f"enc_{'_'.join(keys)}_{statistic}"
        for keys in key_sets
        for statistic in ("mean", "std")
    ]


def lag_names(settings: Settings, target: str | None = None) -> list[str]:
    """Return the lag column names for ``target`` (default ``settings.target``), shortest lag first."""
    return [f"{target or settings.target}_lag_{lag}" for lag in settings.lags]


def rolling_names(settings: Settings) -> list[str]:
    """Return the mean and standard deviation column names for each rolling window."""
    return [
        f"rolling_{statistic}_{span}"
        for span in settings.rolling_spans
        for statistic in ("mean", "std")
    ]


def recent_mean_windows(settings: Settings) -> dict[str, tuple[int, int]]:
    """Map each rolling mean column that is recomputed on every forecast day to its shift and span."""
    return {
        f"rolling_mean_tmp_{shift}_{span}": (shift, span)
        for shift, span in settings.recent_windows
    }


def window_feature_names(settings: Settings, target: str | None = None) -> list[str]:
    """Return the names of all lag and rolling features computed from a series' history."""
    return [
        *lag_names(settings, target),
        *rolling_names(settings),
        *recent_mean_windows(settings),
    ]


def feature_names_by_block(settings: Settings) -> dict[str, list[str]]:
    """Return the built-in feature names grouped by feature block."""
    return {
        "product": [*PRODUCT_COLUMNS, "release"],
        "price": PRICE_FEATURES,
        "calendar": CALENDAR_FEATURES,
        "encodings": encoding_names(),
        "lags": lag_names(settings),
        "rolling": rolling_names(settings),
        "recent": list(recent_mean_windows(settings)),
    }


def builtin_feature_names(settings: Settings) -> list[str]:
    """Return the built-in feature names in the order they are saved."""
    return [
        name for block in feature_names_by_block(settings).values() for name in block
    ]


def numeric_feature_names(settings: Settings) -> list[str]:
    """Return the names of the built-in numeric features."""
    return [
        name
        for name in builtin_feature_names(settings)
        if name not in CATEGORICAL_FEATURES
    ]


def model_feature_names(columns: Iterable[str]) -> list[str]:
    """Return the columns that can be used as model features, preserving their order."""
    return [
        name
        for name in columns
        if name not in NON_FEATURE_COLUMNS and not name.startswith(PASSTHROUGH_PREFIX)
    ]
