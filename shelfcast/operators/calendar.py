"""The calendar dimension: typed days, trading weeks and per-day features."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import BENEFIT_FLAGS, EVENT_COLUMNS
from shelfcast.functions.arrays import array_count, int_array
from shelfcast.functions.dates import date_parts, parse_date, parse_day

# Over a century of days. Enforcing this limit makes the calendar safe to broadcast.
MAX_DAYS = 45_000


class Day(NamedTuple):
    """A day number with its date and trading week."""

    d: int
    date: date
    week: int


@dataclass(frozen=True)
class Calendar:
    """A validated calendar with one row per day, small enough to broadcast.

    Attributes:
        days: Numeric ``d``, ``__date``, the week, month and year, the events and the benefit flags.
        timeline: The same days, sorted and held on the driver for query planning.
    """

    days: DataFrame
    timeline: tuple[Day, ...]

    @classmethod
    def check(cls, raw_df: DataFrame) -> Calendar:
        """Parse a raw calendar and validate its size, required fields, day uniqueness and week order."""
        days_df = raw_df.selectExpr(
            f"{parse_day('d')} AS d",
            f"{parse_date('date_text')} AS __date",
            "wm_yr_wk",
            "month_no",
            "year_no",
            *EVENT_COLUMNS,
            *BENEFIT_FLAGS.values(),
        )
        timeline = [
            Day(*row)
            for row in days_df.select("d", "__date", "wm_yr_wk").take(MAX_DAYS + 1)
        ]
        if len(timeline) > MAX_DAYS:
            raise ValueError(f"the calendar has more than {MAX_DAYS} rows")
        for day in timeline:
            if None in day:
                raise ValueError(
                    f"the calendar has a missing or unreadable day label, date or week: {day}"
                )
        timeline.sort()
        for earlier, later in pairwise(timeline):
            if earlier.d == later.d:
                raise ValueError(f"the calendar repeats day {later.d}")
            if earlier.week > later.week:
                raise ValueError(f"the calendar's week code falls on day {later.d}")
        return cls(days_df, tuple(timeline))

    def between(self, first_day: int, last_day: float) -> list[Day]:
        """Return the calendar days from ``first_day`` to ``last_day``, inclusive."""
        return [day for day in self.timeline if first_day <= day.d <= last_day]

    def require_unbroken(self, first_day: int, last_day: int) -> None:
        """Raise if the days in this range are not contiguous, since row offsets would not match day offsets."""
        for earlier, later in pairwise(self.between(first_day, last_day)):
            if later.d != earlier.d + 1:
                raise ValueError(
                    f"the calendar has no days between {earlier.d} and {later.d}"
                )

    def week_starts(
        self, first_day: int = 0, last_day: float = math.inf
    ) -> dict[int, int]:
        """Map each week to its first day within the given range, in ascending week order."""
        return dict(
            sorted(
                {
                    day.week: day.d
                    for day in reversed(self.between(first_day, last_day))
                }.items()
            )
        )

    def first_day_from(self, week_expr: str) -> str:
        """Return SQL for the first day in or after the given week, which need not be in the calendar."""
        start_days = self.week_starts()
        n_earlier_weeks = array_count(int_array(start_days), f"x < {week_expr}")
        return f"if({week_expr} IS NULL, NULL, get({int_array(start_days.values())}, {n_earlier_weeks}))"

    def attach(self, df: DataFrame, *exprs: str, how: str = "inner") -> DataFrame:
        """Select SQL expressions from the calendar and broadcast-join them to ``df`` on ``d``."""
        return df.join(F.broadcast(self.days.selectExpr("d", *exprs)), "d", how)

    def attach_week_period(self, df: DataFrame) -> DataFrame:
        """Add ``week_month`` and ``week_year`` from each week's first day; null for weeks outside the calendar."""
        week_starts_df = self.days.filter(
            f"array_contains({int_array(self.week_starts().values())}, d)"
        )
        periods_df = week_starts_df.selectExpr(
            "wm_yr_wk", "month_no AS week_month", "year_no AS week_year"
        )
        return df.join(F.broadcast(periods_df), "wm_yr_wk", "left")


def day_features(first_year: int) -> list[str]:
    """Return SQL expressions that select the date, events, benefit flags and date parts from the calendar."""
    return [
        "__date",
        *EVENT_COLUMNS,
        *BENEFIT_FLAGS.values(),
        *date_parts("__date", first_year),
    ]
