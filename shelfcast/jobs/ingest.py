"""Jobs that ingest raw files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis.inputs import summarize_series
from shelfcast.columns import (
    ATTRIBUTE_COLUMNS,
    BENEFIT_FLAGS,
    EVENT_COLUMNS,
    ROW_KEY,
    SERIES_COLUMNS,
)
from shelfcast.functions.arrays import array_of
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.reshape import (
    get_day_columns,
    pack_days,
    unpivot_days,
    widen_days,
)
from shelfcast.plans.features import select_labelled
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.uploads import (
    get_accepted_lines,
    parse_price_lines,
    rejected_lines,
)


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the wide sales CSV into a typed table and return a summary of each series.

    Day columns are inferred from the header. Identical rows are deduplicated, with their count stored in
    ``copies``. The load fails on a missing or null key, or on conflicting rows with the same id.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    raw_df = workspace.inputs.as_csv(workspace.path("raw"), "sales_wide").sales()
    day_columns = get_day_columns(raw_df)
    days = list(day_columns)
    saved_df = (
        workspace.table("sales_wide")
        .write(widen_days(pack_days(raw_df, days), days, keep=["copies"]))
        .read()
    )
    packed_df = saved_df.selectExpr(
        *SERIES_COLUMNS,
        "copies",
        f"cast({array_of(day_columns.values())} AS array<int>) AS history",
    )
    return summarize_series(packed_df, days)


def ingest_price_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded price lines and write accepted and rejected records to separate tables.

    Returns the status of every line, with typed fields for the accepted ones.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    parsed_df = parse_price_lines(workspace.inputs.uploads())
    accepted_df = (
        workspace.table("accepted_prices").write(get_accepted_lines(parsed_df)).read()
    )
    rejected_df = (
        workspace.table("rejected_lines").write(rejected_lines(parsed_df)).read()
    )
    return accepted_df.selectExpr(
        "line_id", "'ok' AS status", *schemas.PRICES_SCHEMA
    ).unionByName(
        rejected_df.selectExpr("line_id", "reason AS status"), allowMissingColumns=True
    )


def ingest_calendar_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the calendar CSV into a typed daily table, adding each week's month and year.

    The load fails on a null or duplicate day label, or on an unparseable date.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    calendar = workspace.inputs.as_csv(workspace.path("raw"), "day_calendar").calendar()
    days_df = calendar.attach_week_period(calendar.days).select(
        "d",
        "__date",
        "wm_yr_wk",
        "week_month",
        "week_year",
        *EVENT_COLUMNS,
        *BENEFIT_FLAGS.values(),
    )
    return workspace.table("calendar").write(days_df).read()


def unpivot_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot the wide sales history into one row per series and day, including pre-release days."""
    wide_df = Workspace(spark, data_dir).inputs.sales()
    long_df = unpivot_days(wide_df, settings.first_day, settings.last_day)
    return select_labelled(long_df, [*ROW_KEY, "d_label", *ATTRIBUTE_COLUMNS, "sales"])
