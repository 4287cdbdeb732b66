"""Lag and rolling-window features computed from each series' history.

A statistic is null unless every day in its window exists and is non-null. Two implementations produce the same
columns: window functions over any long table, and array lookups in packed series, which need no sort. Integer lookups
use running sums, so their cost is independent of window length. Floating-point values would lose precision that way,
so each of their windows is summed separately, once per series.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import lag_names, recent_mean_windows
from shelfcast.functions.arrays import long_running_sums
from shelfcast.functions.dates import DAYS_PER_WEEK
from shelfcast.functions.names import sql_column_list, quoted
from shelfcast.operators.panel import Panel, LookbackSlice
from shelfcast.settings import Settings

# Replaces null in a running total. Large enough that a window containing it cannot be mistaken for a real sales sum.
NULL_SENTINEL = 2**46
# Number of windows per vectorized batch, sized to fit in the CPU cache.
WINDOWS_PER_SLICE = 1 << 13

# Builders for the running-sum lookup arrays, each derived from a series' sales array.
RUNNING_SUMS = {
    "past_totals": partial(
        long_running_sums,
        term=lambda value: f"coalesce(bigint({value}), {NULL_SENTINEL})",
    ),
    "past_squares": partial(
        long_running_sums, term=lambda value: f"coalesce(bigint({value}) * {value}, 0)"
    ),
}


def with_window_features(
    df: DataFrame,
    settings: Settings,
    series: Sequence[str] = ("store_id", "id"),
    time: str = "d",
    target: str = "sales",
) -> DataFrame:
    """Add lags, rolling means and standard deviations, and recent means to a long table without gaps.

    All columns share one sort. Each window is aggregated independently, so values outside it cannot affect the result.
    """
    window_spec = f"PARTITION BY {sql_column_list(series)} ORDER BY {quoted(time)}"
    value = f"double({quoted(target)})"
    features = [
        f"lag({value}, {lag}) OVER ({window_spec}) AS {quoted(name)}"
        for name, lag in zip(lag_names(settings, target), settings.lags)
    ]
    for name, aggregate, shift, span in _iter_rolling_specs(settings):
        frame = f"OVER ({window_spec} ROWS BETWEEN {shift + span - 1} PRECEDING AND {shift} PRECEDING)"
        features.append(
            f"if(count({value}) {frame} = {span}, {aggregate}({value}) {frame}, NULL) AS {name}"
        )
    return df.selectExpr("*", *features)


def get_exact_count_limit(panel: Panel) -> int | None:
    """Return the largest count whose running sums of squares fit a bigint, or None if running sums can't be used."""
    n_days = panel.settings.end_day - panel.origin + 1 + panel.settings.reach
    if panel.largest_count is None or n_days * NULL_SENTINEL >= 2**62:
        return None
    return math.isqrt((2**63 - 1) // max(n_days, panel.settings.reach**2))


def get_running_sum_slices(settings: Settings) -> list[LookbackSlice]:
    """Return the slices of sales and ``RUNNING_SUMS`` that a week needs. They are copied to each of its daily rows."""
    lookbacks = []
    for _, aggregate, shift, span in _iter_rolling_specs(settings):
        arrays = ["past_totals"] if aggregate == "avg" else RUNNING_SUMS
        lookbacks += [
            (array, back) for array in arrays for back in (shift - 1, shift + span - 1)
        ]
    return _build_lookback_slices(lookbacks, settings)


def with_features_from_running_sums(days: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``with_window_features`` columns to daily rows built with the slices from ``get_running_sum_slices``."""
    slices = get_running_sum_slices(settings)
    lookup_sql = partial(_lookback_sql, slices)

    def window_sum_sql(array: str, shift: int, span: int) -> str:
        return (
            f"({lookup_sql(array, shift - 1)} - {lookup_sql(array, shift + span - 1)})"
        )

    features = _lag_features_sql(slices, settings)
    for name, aggregate, shift, span in _iter_rolling_specs(settings):
        total = window_sum_sql("past_totals", shift, span)
        if aggregate == "avg":
            result = f"{total} / {span}"
        else:
            variance_numerator = f"{span} * {window_sum_sql('past_squares', shift, span)} - {total} * {total}"
            result = f"sqrt(try_divide({variance_numerator}, {span * (span - 1)}))"
        features.append(f"if({total} < {NULL_SENTINEL // 2}, {result}, NULL) AS {name}")
    return days.selectExpr("*", *features).drop(
        *(lookback_slice.name for lookback_slice in slices)
    )


def get_window_stat_builders(settings: Settings) -> dict[str, Callable[[str], Column]]:
    """Return lookup array builders for floating-point sales. Each array holds a trailing statistic per position."""

    def make_rolling_udf(aggregate: str, span: int) -> Callable[[str], Column]:
        def compute_rolling_stat(series: pa.Array) -> pa.Array:
            return _rolling_aggregate(series, aggregate, span)

        return F.arrow_udf(compute_rolling_stat, "array<double>")

    return {
        f"past_{aggregate}_{span}": make_rolling_udf(aggregate, span)
        for _, aggregate, _, span in _iter_rolling_specs(settings)
    }


def get_window_stat_slices(settings: Settings) -> list[LookbackSlice]:
    """Return the slices of sales and of the ``get_window_stat_builders`` arrays that a week needs."""
    lookbacks = (
        (f"past_{aggregate}_{span}", shift)
        for _, aggregate, shift, span in _iter_rolling_specs(settings)
    )
    return _build_lookback_slices(lookbacks, settings)


def with_features_from_window_stats(days: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``with_window_features`` columns to daily rows built with the slices from ``get_window_stat_slices``."""
    slices = get_window_stat_slices(settings)
    features = _lag_features_sql(slices, settings)
    for name, aggregate, shift, span in _iter_rolling_specs(settings):
        features.append(
            f"{_lookback_sql(slices, f'past_{aggregate}_{span}', shift)} AS {name}"
        )
    return days.selectExpr("*", *features).drop(
        *(lookback_slice.name for lookback_slice in slices)
    )


def iter_window_arrays(
    series: pa.ListArray, settings: Settings
) -> Iterator[tuple[pa.Array, dict[str, int]]]:
    """Yield arrays for the ``with_window_features`` columns from sales lists with ``settings.reach`` days of lookback.

    Columns that differ only in their shift share one array, aligned with the flattened lists and yielded with a
    mapping from column name to shift. Counts must not exceed ``get_exact_count_limit``.
    """
    values = series.flatten()
    yield values, dict(zip(lag_names(settings), settings.lags))
    shifts: dict[tuple[str, int], dict[str, int]] = {}
    for name, aggregate, shift, span in _iter_rolling_specs(settings):
        shifts.setdefault((aggregate, span), {})[name] = shift
    if pa.types.is_integer(values.type):
        counts = values.fill_null(0).to_numpy().astype(np.int64)
        terms = [
            values.is_valid().to_numpy(zero_copy_only=False),
            counts,
            counts * counts,
        ]
        # These sums may overflow across many series, but wraparound does not affect their differences.
        compute_stat = partial(
            _aggregate_from_running_sums, [term.cumsum() for term in terms]
        )
    else:
        compute_stat = partial(_rolling_aggregate_flat, series)
    yield from (
        (compute_stat(aggregate, span), shift_by_name)
        for (aggregate, span), shift_by_name in shifts.items()
    )


def _aggregate_from_running_sums(
    running: Sequence[np.ndarray], aggregate: str, span: int
) -> pa.Array:
    """Aggregate the trailing window at each position from the running count, sum and sum of squares."""

    def sum_windows(sums: np.ndarray) -> np.ndarray:
        return np.concatenate([sums[:span], sums[span:] - sums[:-span]])

    n_valid = sum_windows(running[0])
    total = sum_windows(running[1])
    if aggregate == "avg":
        return pa.array(total / span, mask=n_valid < span)
    with np.errstate(invalid="ignore"):
        stddev = np.sqrt(
            (span * sum_windows(running[2]) - total * total) / (span * (span - 1))
        )
    return pa.array(stddev, mask=n_valid < max(span, 2))


def _rolling_aggregate_flat(
    series: pa.ListArray, aggregate: str, span: int
) -> pa.Array:
    return _rolling_aggregate(series, aggregate, span).flatten()


def _build_lookback_slices(
    lookbacks: Iterable[tuple[str, int]], settings: Settings
) -> list[LookbackSlice]:
    """Build slices covering the lags and the given (array, days back) pairs, merging adjacent or overlapping ones."""
    slices: list[LookbackSlice] = []
    for array, back in sorted(
        {*lookbacks, *(("past_sales", lag) for lag in settings.lags)}
    ):
        if (
            slices
            and slices[-1].array == array
            and back - slices[-1].farthest <= DAYS_PER_WEEK
        ):
            slices[-1] = slices[-1]._replace(farthest=back)
        else:
            slices.append(LookbackSlice(array, back, back))
    return slices


def _lookback_sql(stretches: Sequence[LookbackSlice], array: str, back: int) -> str:
    return next(
        s for s in stretches if s.array == array and s.nearest <= back <= s.farthest
    ).at(back)


def _lag_features_sql(
    stretches: Sequence[LookbackSlice], settings: Settings
) -> list[str]:
    lags = zip(lag_names(settings), settings.lags)
    return [
        f"double({_lookback_sql(stretches, 'past_sales', lag)}) AS {name}"
        for name, lag in lags
    ]


def _rolling_aggregate(series: pa.ListArray, aggregate: str, span: int) -> pa.ListArray:
    """Aggregate the trailing window at each position of each list. Windows with missing values yield null."""
    sizes = series.value_lengths().fill_null(0).to_numpy()
    offsets = np.append(0, sizes.cumsum())
    values = np.append(
        np.full(span - 1, np.nan), series.flatten().to_numpy(zero_copy_only=False)
    )
    results = np.empty(offsets[-1])
    with np.errstate(invalid="ignore"):
        for start in range(0, len(results), WINDOWS_PER_SLICE):
            windows = np.lib.stride_tricks.sliding_window_view(
                values[start : start + WINDOWS_PER_SLICE + span - 1], span
            )
            results[start : start + len(windows)] = (
                sum(windows.T) / span
                if aggregate == "avg"
                else _sample_stddev(windows.T)
            )
    is_partial_window = (
        np.arange(len(results)) - np.repeat(offsets[:-1], sizes) < span - 1
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(results, mask=is_partial_window | np.isnan(results))
    )


def _sample_stddev(samples: np.ndarray) -> np.ndarray:
    """Compute each column's sample standard deviation with Welford's algorithm, matching ``stddev_samp`` rounding."""
    mean, m2 = np.zeros((2, samples.shape[1]))
    for count, values in enumerate(samples, 1):
        delta = values - mean
        mean_delta = delta / count
        mean += mean_delta
        m2 += delta * (delta - mean_delta)
    return np.sqrt(m2 / (len(samples) - 1))


def _iter_rolling_specs(settings: Settings) -> Iterator[tuple[str, str, int, int]]:
    """Yield the name, aggregate, shift and window length of each rolling column."""
    for span in settings.rolling_spans:
        yield f"rolling_mean_{span}", "avg", settings.base_shift, span
        yield f"rolling_std_{span}", "stddev_samp", settings.base_shift, span
    for name, (shift, span) in recent_mean_windows(settings).items():
        yield name, "avg", shift, span
