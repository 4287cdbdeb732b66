"""Helpers for day labels, date parsing and date part extraction."""

from __future__ import annotations

import re

DAYS_PER_WEEK = 7
DAY_LABEL_PATTERN = "^d_([0-9]{1,9})$"


def parse_day_column(name: str) -> int | None:
    """Return the day number of a column named ``d_<n>``, or None for any other column."""
    match = re.match(DAY_LABEL_PATTERN, name)
    return int(match.group(1)) if match else None


def parse_day(label: str) -> str:
    """Parse a label such as ``d_17`` into its day number. Invalid labels yield null."""
    return f"try_cast(regexp_extract({label}, '{DAY_LABEL_PATTERN}', 1) AS int)"


def format_label(prefix: str, number: str) -> str:
    """Format a number as a prefixed label, such as ``d_17`` or ``F3``."""
    return f"concat('{prefix}', cast({number} AS string))"


def parse_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` string as a date. Any other input yields null."""
    return f"if(cast({text} AS string) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', try_cast({text} AS date), NULL)"


def date_parts(date: str, first_year: int) -> list[str]:
    """Build aliased expressions for the date part features.

    In order: day of month, ISO week, month, years since ``first_year``, week of month,
    day of week (Monday = 0), and a weekend flag.
    """
    parts = {
        "tm_d": f"dayofmonth({date})",
        "tm_w": f"weekofyear({date})",
        "tm_m": f"month({date})",
        "tm_y": f"year({date}) - {first_year}",
        "tm_wm": f"ceil(dayofmonth({date}) / 7)",
        "tm_dw": f"weekday({date})",
        "tm_w_end": f"weekday({date}) >= 5",
    }
    return [f"cast({part} AS tinyint) AS {name}" for name, part in parts.items()]
