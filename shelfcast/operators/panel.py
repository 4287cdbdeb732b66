"""The panel of sales series and its expansion into a daily grid."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY, SERIES_COLUMNS
from shelfcast.functions.arrays import array_count, int_array
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.prices import (
    price_lists,
    build_price_profiles,
    find_release_weeks,
)
from shelfcast.operators.reshape import get_day_columns, pack_days, repartition_series
from shelfcast.settings import Settings
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import digest

MAX_ABS_COUNT_SQL = "greatest(array_max(history), -1L * array_min(history), 0)"
# Up to this count, a standard deviation computed from sums of squares loses at most half of a double's digits.
SMALL_COUNT_LIMIT = 10_000


class LookbackSlice(NamedTuple):
    """The slice of a series array that covers lookbacks of ``nearest`` to ``farthest`` days for each day of a week."""

    array: str
    nearest: int
    farthest: int

    @property
    def name(self) -> str:
        """The name of the column that holds this slice in the weekly rows."""
        return f"{self.array}_back_{self.farthest}"

    def at(self, days_back: int) -> str:
        """Return SQL for the element ``days_back`` days before the current row's day."""
        return f"get({self.name}, day_no + {self.farthest - days_back})"


@dataclass(frozen=True)
class Panel:
    """The validated inputs of a run, with one packed row per series.

    The daily grid has about two thousand rows per series, so series-level data is joined to the packed rows
    instead. After the last shuffle, these are exploded into ``weeks``, where prices are looked up, and only
    then into ``days``.

    Attributes:
        series: The id, its attributes, ``history``, ``release_week`` and ``release_day``, the first calendar
            day in or after that week. Both release columns are null for a series that was never priced.
        origin: The day of the first element of ``history``.
        n_series: The number of series, used to choose the partition count.
        first_release: The earliest release week across all stores, the baseline for ``release``.
        largest_count: The maximum absolute sales value if sales are integers, otherwise None.
        daily: Additional array columns with one element per day from the origin, exploded along with the sales.
    """

    series: DataFrame
    prices: DataFrame
    calendar: Calendar
    settings: Settings
    origin: int
    n_series: int
    first_release: int
    largest_count: int | None
    daily: tuple[str, ...] = ()

    @classmethod
    def from_wide(
        cls,
        sales: DataFrame,
        prices: DataFrame,
        calendar: Calendar,
        settings: Settings,
        profiled: bool = False,
    ) -> Panel:
        """Build a panel from wide sales in a single scan. Day columns outside the training period are pruned.

        ``profiled`` stores the price profile with each series, which saves a join whenever price features are built.
        """
        origin = min(
            get_day_columns(sales, settings.first_day, settings.last_day),
            default=settings.last_day + 1,
        )
        series = _with_releases(
            pack_days(sales, range(origin, settings.last_day + 1)),
            prices,
            calendar,
            profiled,
        )
        return cls(
            prices=prices,
            calendar=calendar,
            settings=settings,
            origin=origin,
            **_checkpoint_with_stats(series),
        )

    @property
    def first_year(self) -> int:
        """The year of the first grid day across all stores, the baseline for ``tm_y``."""
        days = self.calendar.between(self.origin, self.settings.end_day)
        years = [day.date.year for day in days if day.week >= self.first_release]
        return min(
            years or [day.date.year for day in self.calendar.timeline], default=0
        )

    @property
    def needs_exact_sums(self) -> bool:
        """Whether sales are integers too large to compute their standard deviation accurately with doubles."""
        return (self.largest_count or 0) > SMALL_COUNT_LIMIT

    def as_of(self, last_day: int) -> Panel:
        """Return the panel with a new training cutoff. Later sales are masked; days beyond the history are null."""
        return replace(self, settings=self.settings.as_of(last_day))

    def with_prices(self, prices: DataFrame) -> Panel:
        """Return the panel with a new price table and the releases recomputed from it."""
        series = _with_releases(self.series, prices, self.calendar, profiled=True)
        return replace(self, prices=prices, **_checkpoint_with_stats(series))

    def with_profiles(self) -> Panel:
        """Return the panel with each series' price profile in the ``pair`` column."""
        if "pair" in self.series.columns:
            return self
        return self.lookup(
            build_price_profiles(self.prices, self.calendar), STORE_ITEM_KEY
        )

    def with_history(self, series: DataFrame) -> Panel:
        """Return the panel with a new sales history for the same series."""
        return replace(
            self,
            **_checkpoint_with_stats(series) | {"first_release": self.first_release},
        )

    def with_target(self) -> Panel:
        """Return the panel with the configured target in ``history``. Revenue is null if sales or price is missing."""
        if self.settings.target == "sales":
            return self
        week_by_day = {day.d: day.week for day in self.calendar.timeline}
        weeks = (
            week_by_day.get(day)
            for day in range(self.origin, self.settings.last_day + 1)
        )
        week_runs = [(week, len(list(days))) for week, days in groupby(weeks)]
        price = "get(pair.prices, int(array_position(pair.weeks, week)) - 1)"
        weeks_and_lengths = f"{int_array(run[0] for run in week_runs)}, {int_array(run[1] for run in week_runs)}"
        daily_prices = f"flatten(zip_with({weeks_and_lengths}, (week, n_days) -> array_repeat({price}, n_days)))"
        revenue = f"zip_with(history, {daily_prices}, (sold, price) -> sold * price) AS history"
        series = self.with_profiles().series.selectExpr("* EXCEPT (history)", revenue)
        return replace(self, series=series, largest_count=None)

    def of_stores(self, stores: Collection[str]) -> Panel:
        """Filter to the given stores (or other model groups), keeping the global release and year baselines."""
        group_filter = F.col(self.settings.group).isin(list(stores))
        series = self.series.filter(group_filter)
        prices = (
            self.prices.filter(group_filter)
            if self.settings.group == "store_id"
            else self.prices
        )
        return replace(self, series=series, prices=prices, n_series=series.count())

    def stores(self) -> list[str]:
        """Return the stores (or other model groups) that have grid rows, sorted in byte order."""
        return sorted(
            row[0]
            for row in self.released().select(self.settings.group).distinct().collect()
        )

    def versions(self) -> dict[str, str]:
        """Return a hash of all feature inputs for each of ``stores``, independent of row order."""
        price_fields = "pair.weeks, pair.prices, sort_array(map_entries(pair.items_by_price)) AS price_points"
        group_hashes = (
            self.with_profiles()
            .series.groupBy(self.settings.group)
            .agg(
                *alias_expressions(
                    version=f"bit_xor(xxhash64(to_json(struct({sql_column_list(SERIES_COLUMNS)}, history, {price_fields}))))",
                    has_rows=f"min(release_day) <= {self.settings.end_day}",
                )
            )
        )
        (calendar_hash,) = self.calendar.days.selectExpr(
            "bit_xor(xxhash64(to_json(struct(*))))"
        ).first()
        shared_inputs = calendar_hash, self.origin, self.first_release
        return {
            store: digest(version, shared_inputs)
            for store, version, has_rows in group_hashes.collect()
            if has_rows
        }

    def released(self, by_day: int | None = None) -> DataFrame:
        """Return the series released on or before ``by_day``, which defaults to the end of the horizon."""
        return self.series.filter(
            f"release_day <= {self.settings.end_day if by_day is None else by_day}"
        )

    def lookup(self, table: DataFrame, on: Sequence[str]) -> Panel:
        """Left join a lookup table to the series, and thus to all their grid rows. Its join keys must be unique."""
        # Avoid a broadcast: these tables grow with the series and hold arrays, whose size Spark underestimates.
        return replace(
            self, series=self.series.join(table.hint("merge"), list(on), "left")
        )

    def with_daily(self, table: DataFrame) -> Panel:
        """Add ``daily`` arrays from a table with at most one row per id. The arrays may end before the grid does."""
        array_columns = (name for name in table.columns if name != "id")
        return replace(self.lookup(table, ["id"]), daily=(*self.daily, *array_columns))

    def cells(self, first: int | str, last: int) -> str:
        """Return SQL for a series' sales array from day ``first`` (no earlier than the origin) to day ``last``."""
        n_known = f"least(array_size(history), {max(self.settings.last_day - self.origin + 1, 0)})"
        padded = f"concat(slice(history, 1, {n_known}), array_repeat(NULL, {last - self.origin + 1} - {n_known}))"
        return f"slice({padded}, {first} - {self.origin} + 1, greatest({last} - ({first}) + 1, 0))"

    @property
    def grid_start(self) -> str:
        """SQL for a released series' first grid day."""
        return f"greatest(release_day, {self.origin})"

    def weeks(
        self,
        first: int = 0,
        last: int | None = None,
        since: str = "NULL",
        past: Mapping[str, Callable[[str], str | Column]] | None = None,
        stretches: Sequence[LookbackSlice] = (),
    ) -> DataFrame:
        """Return one row per series and week since release, from day ``first`` to ``last`` (default: horizon end).

        Each row has the series columns, ``release``, ``wm_yr_wk``, and ``week_sales``, the week's daily sales
        starting at day ``week_start``. Weeks before the release are excluded because their zeros only mean that
        the item was not yet on sale.

        Args:
            since: SQL for an additional per-series lower bound on the first day.
            past: Array builders keyed by column name, each applied once per series to its array of grid sales.
            stretches: Slices of these arrays, or of the sales array ``past_sales``, to add to each week. None may
                look back more than ``settings.reach`` days.
        """
        last = self.settings.end_day if last is None else last
        starts = self.calendar.week_starts(max(first, self.origin), last)
        bounds = [*starts.values(), last + 1]
        lookback = 0 if past is None else self.settings.reach
        series = self._trimmed(bounds[0], last, since, lookback)
        if past:
            derived = {name: builder("past_sales") for name, builder in past.items()}
            series = series.withColumns(
                {
                    name: F.expr(x) if isinstance(x, str) else x
                    for name, x in derived.items()
                }
            )

        # Week n runs from bounds[n], or the series' start if later, up to but excluding bounds[n + 1].
        first_week = f"{array_count(int_array(bounds), 'x <= start')} - 1"
        week_start = f"greatest({int_array(bounds)}[week_no], start)"
        n_days = f"{int_array(bounds)}[week_no + 1] - {week_start}"
        offset = f"{week_start} - start + 1"
        array_columns = ["past_sales", *(past or ())]
        slice_exprs = (
            f"slice({array}, {offset} + {lookback - far}, {n_days} + {far - near})"
            for array, near, far in stretches
        )
        return series.selectExpr(
            "*", f"explode(sequence({first_week}, {len(starts) - 1})) AS week_no"
        ).selectExpr(
            f"* EXCEPT (start, week_no, release_week, {sql_column_list([*array_columns, *self.daily])})",
            f"release_week - {self.first_release} AS release",
            f"{int_array(starts)}[week_no] AS wm_yr_wk",
            f"{week_start} AS week_start",
            f"slice(past_sales, {offset} + {lookback}, {n_days}) AS week_sales",
            *(
                f"{expr} AS {lookback_slice.name}"
                for expr, lookback_slice in zip(slice_exprs, stretches)
            ),
            *(
                f"slice({name}, {week_start} - {self.origin} + 1, {n_days}) AS {name}"
                for name in self.daily
            ),
        )

    def priced_weeks(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return ``weeks`` with each week's ``sell_price``, without forward filling."""
        weeks = self.lookup(price_lists(self.prices), STORE_ITEM_KEY).weeks(first, last)
        return weeks.selectExpr(
            "* EXCEPT (price_by_week)",
            "try_element_at(price_by_week, wm_yr_wk) AS sell_price",
        )

    def days(self, weeks: DataFrame, calendar_exprs: Sequence[str] = ()) -> DataFrame:
        """Explode ``weeks`` into one row per calendar day ``d``. ``sales`` is null in the forecast horizon.

        ``day_no`` is the zero-based row index within each week.
        ``calendar_exprs`` adds SQL expressions over the calendar, evaluated once per day rather than per row.
        """
        # Weeks are never empty. The outer variant only stops Spark from slicing each one again to check for that.
        exploded = weeks.selectExpr(
            "* EXCEPT (week_sales)", "posexplode_outer(week_sales) AS (day_no, sales)"
        )
        weekly_columns = sql_column_list(["week_start", *self.daily])
        daily_exprs = (f"get({name}, day_no) AS {name}" for name in self.daily)
        days = exploded.selectExpr(
            f"* EXCEPT ({weekly_columns})", "week_start + day_no AS d", *daily_exprs
        )
        return self.calendar.attach(days, *calendar_exprs)

    def grid(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return one row per series and day since release, from day ``first`` to ``last`` (default: horizon end)."""
        return self.days(self.weeks(first, last))

    def packed(self, first: int, last: int) -> DataFrame:
        """Return the packed series that ``weeks`` would explode for this day range, with ``release`` and past sales.

        ``start`` is a series' first day in the range. ``past_sales`` covers ``start - settings.reach`` to ``last``.
        """
        series = self._trimmed(first, last, "NULL", self.settings.reach)
        return series.selectExpr(
            "* EXCEPT (release_week)", f"release_week - {self.first_release} AS release"
        )

    def _trimmed(self, first: int, last: int, since: str, lookback: int) -> DataFrame:
        """Return the series that overlap the day range, repartitioned ahead of the explode.

        ``start`` is a series' first day in the range. ``past_sales`` covers ``start - lookback`` to ``last``,
        and is null-padded before the series' first grid day.
        """
        first_known_day = f"greatest({self.grid_start}, start - {lookback})"
        padded_sales = f"concat(array_repeat(NULL, {first_known_day} - start + {lookback}), {self.cells(first_known_day, last)})"
        return (
            repartition_series(
                self.released(last),
                self.n_series * (last - first + 1),
                self.settings.group,
            )
            .selectExpr("*", f"greatest(release_day, {first}, {since}) AS start")
            .filter(f"start <= {last}")
            .selectExpr(
                "* EXCEPT (history, release_day)", f"{padded_sales} AS past_sales"
            )
        )


def _with_releases(
    packed: DataFrame, prices: DataFrame, calendar: Calendar, profiled: bool
) -> DataFrame:
    """Add the release week and day to packed series. If ``profiled``, join price profiles and derive both from them."""
    if profiled:
        releases = (
            build_price_profiles(prices, calendar)
            .selectExpr("*", "pair.weeks[0] AS release_week")
            .hint("merge")
        )
    else:
        releases = find_release_weeks(prices)
    series = packed.select(*SERIES_COLUMNS, "history").join(
        releases, STORE_ITEM_KEY, "left"
    )
    return series.selectExpr(
        "*", f"{calendar.first_day_from('release_week')} AS release_day"
    )


def _checkpoint_with_stats(series: DataFrame) -> dict:
    """Checkpoint packed series and collect the panel's summary statistics in the same pass."""
    observation = Observation()
    metrics = alias_expressions(
        n_series="count(*)",
        first_release="coalesce(min(release_week), 0)",
        largest_count=f"max({MAX_ABS_COUNT_SQL})",
    )
    fields = {
        "series": checkpoint(series.observe(observation, *metrics))
    } | observation.get
    return (
        fields
        if dict(series.dtypes)["history"] == "array<int>"
        else fields | {"largest_count": None}
    )
