"""Modelling data packed into one row per series, for columnar processing.

Most feature values repeat: within a series, within a week, across all series on a day, or as a lag of another feature.
The packed format stores each value once, and rows reference it by index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.columns import (
    CALENDAR_FEATURES,
    PRICE_FEATURES,
    PRODUCT_COLUMNS,
    encoding_names,
)
from shelfcast.operators.windows import iter_window_arrays
from shelfcast.settings import Settings

SERIES_INPUTS = [*PRODUCT_COLUMNS, "release", *encoding_names()]
PACKED_COLUMNS = [*SERIES_INPUTS, "start", "past_sales", "weeks"]


@dataclass(frozen=True)
class PackedFeatures:
    """A modelling table in packed format, covering either the training days or all days.

    Attributes:
        series: One row per series with its keys, ``SERIES_INPUTS``, first day ``start``, ``past_sales`` beginning
            ``settings.reach`` days before that, and priced ``weeks`` with their features, in ascending week order.
        days: ``d``, ``wm_yr_wk`` and the calendar features of the covered days, sorted and contiguous.
        rest: Long-format rows for any series not included in ``series``.
        all_days: Whether the forecast horizon and days unusable for training are also included.
    """

    series: DataFrame
    days: pa.RecordBatch
    settings: Settings
    rest: DataFrame | None = None
    all_days: bool = False


class TrainingDays:
    """The daily rows of a batch of packed series, filtered to non-negative labels unless ``all_days`` is set.

    Attributes:
        kept: Indices of the selected rows among all daily rows in the batch.
        labels: Labels of the selected rows.
    """

    def __init__(
        self,
        series: pa.RecordBatch,
        days: pa.RecordBatch,
        settings: Settings,
        all_days: bool = False,
    ):
        self._series = series
        self._days = days
        self._settings = settings
        day_counts = series["past_sales"].value_lengths().to_numpy() - settings.reach
        series_indices = np.repeat(np.arange(len(series)), day_counts)
        sales_indices = (
            np.arange(len(series_indices)) + (series_indices + 1) * settings.reach
        )
        sales = (
            series["past_sales"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .take(sales_indices)
        )
        self.kept = np.flatnonzero((sales >= 0) | all_days)
        self.labels = sales.take(self.kept).astype(float)
        self._series_of, self._cells = series_indices.take(
            self.kept
        ), sales_indices.take(self.kept)
        start_offsets = series["start"].to_numpy() - days["d"][0].as_py()
        self._day_of = self.kept + (
            start_offsets - (day_counts.cumsum() - day_counts)
        ).take(self._series_of)

    def inputs(self) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
        """Yield each value array with a mapping from feature name to per-row indices into that array."""
        yield from (
            (self._series[name], {name: self._series_of}) for name in SERIES_INPUTS
        )
        yield from (
            (self._days[name], {name: self._day_of}) for name in CALENDAR_FEATURES
        )
        weeks, week_indices = self._weeks()
        yield from ((weeks[name], {name: week_indices}) for name in PRICE_FEATURES)
        for values, shifts in iter_window_arrays(
            self._series["past_sales"], self._settings
        ):
            yield values, {name: self._cells - shift for name, shift in shifts.items()}

    def rows(
        self, schema: pa.Schema, split_day: int
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the long-format rows through ``split_day``, and those after it. Strings are dictionary-encoded.

        The schema may include the label, the features, and any other series or day column.
        """
        sources = {
            name: (self._series[name], self._series_of)
            for name in self._series.column_names
        }
        sources |= {
            name: (self._days[name], self._day_of) for name in self._days.column_names
        }
        sources[self._settings.target] = (
            self._series["past_sales"].flatten(),
            self._cells,
        )
        sources |= {
            name: (values, indices)
            for values, feature_indices in self.inputs()
            for name, indices in feature_indices.items()
        }
        is_after_split = self._days["d"].to_numpy().take(self._day_of) > split_day
        before, after = {}, {}
        splits = (~is_after_split, before), (is_after_split, after)
        for field in schema:
            values, indices = sources[field.name]
            values = values.cast(field.type)
            if pa.types.is_string(field.type):
                values = values.dictionary_encode()
            for mask, columns in splits:
                columns[field.name] = pc.take(values, indices[mask], boundscheck=False)
        return pa.record_batch(before), pa.record_batch(after)

    def _weeks(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return all series' priced weeks plus a null row for unpriced weeks, and each daily row's index into them."""
        week_lists = self._series["weeks"]
        weeks = week_lists.flatten()
        series_indices = np.repeat(
            np.arange(len(week_lists)), week_lists.value_lengths().to_numpy()
        )
        calendar_weeks, day_to_week = np.unique(
            self._days["wm_yr_wk"].to_numpy(), return_inverse=True
        )
        priced_weeks = weeks.field("wm_yr_wk").to_numpy()
        matched_indices = np.flatnonzero(np.isin(priced_weeks, calendar_weeks))
        week_lookup = np.full((len(week_lists), len(calendar_weeks)), len(weeks))
        week_lookup[
            series_indices[matched_indices],
            calendar_weeks.searchsorted(priced_weeks[matched_indices]),
        ] = matched_indices
        columns = [
            pa.concat_arrays([column, pa.nulls(1, column.type)])
            for column in weeks.flatten()
        ]
        return (
            pa.record_batch(columns, weeks.type.names),
            week_lookup[self._series_of, day_to_week.take(self._day_of)],
        )
