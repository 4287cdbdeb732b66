"""Store sales reports. Each holds a series' total for one day, and later reports supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.columns import ROW_KEY
from shelfcast.functions.names import alias_expressions
from shelfcast.operators.keys import get_latest_per_key
from shelfcast.operators.panel import Panel

# Sort columns that determine the latest report for a series and day.
REPORT_ORDER = ["reported_at", "report_id"]
HAS_KEY = "id IS NOT NULL AND d IS NOT NULL"


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each id and day, even if its sales are null. Reports with a null key are ignored."""
    valid_reports = reports.filter(HAS_KEY).select(
        *ROW_KEY, "store_id", "sales", *REPORT_ORDER
    )
    return get_latest_per_key(valid_reports, ROW_KEY, REPORT_ORDER)


def with_reported_sales(panel: Panel, reports: DataFrame) -> Panel:
    """The panel with standing reports in the place of its training days' cells. Other reports have no effect.

    Each series gets ``reported_days``, the days that were replaced; null if there are none.
    """
    first = panel.origin
    last = panel.settings.last_day
    reports_by_series = (
        get_latest_reports(reports.filter(f"d BETWEEN {first} AND {last}"))
        .groupBy("id")
        .agg(
            *alias_expressions(
                reported="map_from_entries(collect_list(struct(d, sales)))",
                first_reported="min(d)",
            )
        )
    )
    day = f"{first} + position"
    updated_sales = f"if({day} >= first_reported AND map_contains_key(reported, {day}), reported[{day}], old)"
    series = panel.lookup(reports_by_series, ["id"]).series.selectExpr(
        "* EXCEPT (history, reported, first_reported)",
        f"transform({panel.cells(first, last)}, (old, position) -> {updated_sales}) AS history",
        "map_keys(reported) AS reported_days",
    )
    return panel.with_history(series)
