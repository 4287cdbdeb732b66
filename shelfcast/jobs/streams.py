"""Jobs that backfill a streaming table by replaying the saved sales reports through its inbox directory.

Reports are written to the inbox in batches, in arrival order. After each batch the stream resumes from its checkpoint,
processes the new data and stops, just as a scheduled stream does. Rerunning a job on the same output directory writes
only the reports that are not yet in the inbox.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.keys import split_into_batches
from shelfcast.plans.features import build_feature_table, select_inference_tail
from shelfcast.plans.forecast import forecast
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import files, schemas
from shelfcast.sources.scratch import materialize_to_parquet
from shelfcast.sources.tables import Table
from shelfcast.streaming.arrivals import EnrichedReports, LatestCounts, ReportDelays
from shelfcast.streaming.corrections import (
    ForecastErrors,
    RollingMeans,
    Reforecast,
    StoreDayTotals,
)
from shelfcast.streaming.inbox import run_available_now, read_report_stream


class StreamingView(Protocol):
    """A saved table and the streaming queries that maintain it."""

    table: Table

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        """Return the stream writers, configured but not started."""


def stream_sales_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Maintain the latest sales count per series and day, handling redeliveries, corrections and restarts."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _replay_deliveries(
        workspace, LatestCounts(spark, workspace.out_dir), deliveries
    )


def stream_store_day_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Maintain each store's daily unit totals, with corrections replacing earlier counts."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _replay_deliveries(
        workspace, StoreDayTotals(spark, workspace.out_dir), deliveries
    )


def stream_rolling_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the rolling sales means for the next day of each series."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _replay_deliveries(
        workspace, RollingMeans(spark, workspace.out_dir, settings), deliveries
    )


def stream_enrich_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Enrich each incoming report with its date, event, price and revenue, and append it to a table exactly once."""
    workspace = Workspace(spark, data_dir, out_dir)
    view = EnrichedReports(
        spark, workspace.out_dir, workspace.inputs.calendar(), workspace.inputs.prices()
    )
    return _replay_deliveries(workspace, view, deliveries)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Forecast once, then track the error by store and day as actual sales are reported and corrected."""
    workspace = Workspace(spark, data_dir, out_dir)
    predictions_table = workspace.table("predictions")
    if not predictions_table.exists():
        predictions_table.write(
            forecast(workspace.modelling_panel(settings), workspace.stored_models)
        )
    return _replay_deliveries(
        workspace,
        ForecastErrors(spark, workspace.out_dir, predictions_table.read()),
        deliveries,
    )


def stream_report_delays(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
) -> DataFrame:
    """Monitor reporting delays per store, to determine when a day's data is complete enough to forecast from."""
    workspace = Workspace(spark, data_dir, out_dir)
    return _replay_deliveries(
        workspace,
        ReportDelays(
            spark, workspace.out_dir, workspace.inputs.calendar(), settings.last_day
        ),
        deliveries,
    )


def stream_reforecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the recursive forecast: replace fed-back predictions with reported sales and reforecast later days."""
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    tail_table = workspace.table("tail")
    if not tail_table.exists():
        recent_features = build_feature_table(
            workspace.modelling_panel(settings),
            first=settings.last_day - settings.recent_reach + 1,
        )
        tail_table.write(select_inference_tail(recent_features, settings))
    return _replay_deliveries(
        workspace,
        Reforecast(
            spark,
            workspace.out_dir,
            tail_table.read(),
            workspace.stored_models,
            settings,
        ),
        deliveries,
    )


def _replay_deliveries(
    workspace: Workspace, view: StreamingView, deliveries: int
) -> DataFrame:
    inbox_dir = workspace.path("inbox")
    reports = workspace.inputs.reports()
    if files.exists(workspace.spark, inbox_dir):
        run_available_now(*view.writers(read_report_stream(workspace.spark, inbox_dir)))
        delivered_ids = (
            workspace.spark.read.schema(schemas.to_ddl(schemas.REPORTS_SCHEMA))
            .parquet(inbox_dir)
            .select("report_id")
            .distinct()
        )
        reports = materialize_to_parquet(
            reports.join(delivered_ids, "report_id", "left_anti")
        )
        if reports.isEmpty():
            return view.table.read()
    for batch in split_into_batches(reports, "report_id", deliveries):
        batch.write.mode("append").parquet(inbox_dir)
        run_available_now(*view.writers(read_report_stream(workspace.spark, inbox_dir)))
    return view.table.read()
