"""Streams that use only the latest report per series and day, so that corrections supersede earlier counts.

Spark's streaming aggregations do not support retractions. Each micro-batch is therefore upserted into a table of
the latest reports, and only the affected results are recomputed from that table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.analysis.accuracy import forecast_errors
from shelfcast.columns import ROW_KEY, recent_mean_windows
from shelfcast.functions.names import alias_expressions
from shelfcast.functions.numbers import sum_units
from shelfcast.model.models import Models
from shelfcast.model.recursive import recursive_forecast
from shelfcast.operators.keys import covering
from shelfcast.operators.reports import REPORT_ORDER, get_latest_reports
from shelfcast.settings import Settings
from shelfcast.sources.tables import UpsertTable, Table
from shelfcast.streaming.inbox import build_foreach_batch_writer


class LatestReportsView(ABC):
    """A materialized view over the latest reports, stored in ``table``."""

    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.standing = UpsertTable(
            spark, f"{folder}/standing", ["d", "id"], REPORT_ORDER
        )

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that maintains the view."""
        return [
            build_foreach_batch_writer(
                reports, f"{self.folder}/checkpoint", lambda batch, _: self.apply(batch)
            )
        ]

    def apply(self, batch: DataFrame) -> None:
        """Upsert a micro-batch of reports and refresh the view. Idempotent, even after a partial failure."""
        latest = get_latest_reports(batch).persist()
        try:
            days = covering(latest, "d")
            self.standing.merge(latest, within=days)
            self.update(latest, days)
        finally:
            latest.unpersist()

    @abstractmethod
    def update(self, latest: DataFrame, days: str) -> None:
        """Refresh the view after a batch is merged. ``days`` is a SQL predicate covering the batch's days."""


class DailyView(LatestReportsView):
    """A view with one row per store and day, small enough to rewrite in full after each micro-batch."""

    def update(self, latest: DataFrame, days: str) -> None:
        """Recompute and replace the rows for the affected days."""
        updates = self.summarize(self.standing.read().filter(days))
        self.table.write(
            updates.union(self.table.read().filter(f"NOT {days}"))
            if self.table.exists()
            else updates
        )

    @abstractmethod
    def summarize(self, standing: DataFrame) -> DataFrame:
        """Aggregate reports into view rows. ``standing`` holds all the latest reports for each affected day."""


class StoreDayTotals(DailyView):
    """Series counts (reported, with null sales and with positive sales) and total units per store and day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/totals")

    def summarize(self, standing: DataFrame) -> DataFrame:
        """Aggregate daily totals, using the ``store_id`` from each report."""
        counts = alias_expressions(
            n_series="count(*)",
            n_missing="count_if(sales IS NULL)",
            n_selling="count_if(sales > 0)",
        )
        return standing.groupBy("store_id", "d").agg(
            *counts, *alias_expressions(units=sum_units())
        )


class ForecastErrors(DailyView):
    """Forecast errors per store and day, measured against the sales reported so far."""

    def __init__(self, spark: SparkSession, folder: str, predictions: DataFrame):
        super().__init__(spark, folder)
        self.predictions = predictions
        self.table = Table(spark, f"{folder}/errors")

    def summarize(self, standing: DataFrame) -> DataFrame:
        """Aggregate daily errors, using the ``store_id`` from the forecast rather than from the report."""
        return forecast_errors(
            self.predictions.join(standing.select(*ROW_KEY, "sales"), ROW_KEY),
            ["store_id", "d"],
        )


class RollingMeans(LatestReportsView):
    """Rolling mean features per ID, for forecasting the day after its last reported day."""

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        super().__init__(spark, folder)
        self.settings = settings
        self.table = UpsertTable(spark, f"{folder}/means", ["id"])

    def update(self, latest: DataFrame, days: str) -> None:
        """Recompute the series whose lookback window the batch affects, reading only the days in those windows."""
        lookback = self.settings.recent_reach
        window_ends = latest.groupBy("id").agg(*alias_expressions(last_day="max(d)"))
        if self.table.exists():
            with_next_day = window_ends.join(
                self.table.read().select("id", "next_day"), "id", "left"
            )
            affected = with_next_day.filter(
                f"next_day IS NULL OR last_day >= next_day - {lookback}L"
            )
            window_ends = affected.selectExpr(
                "id", "greatest(last_day, next_day - 1) AS last_day"
            )
        bounds = window_ends.selectExpr(
            "id", "last_day", f"last_day - {lookback - 1}L AS first_needed"
        )
        required_days = (
            bounds.drop("id")
            .distinct()
            .selectExpr("explode(sequence(first_needed, last_day)) AS d")
        )
        recent_sales = (
            self.standing.read()
            .filter(covering(required_days, "d"))
            .join(bounds, "id")
            .filter("d >= first_needed")
            .selectExpr(
                "id",
                "sales",
                "max(d) OVER (PARTITION BY id) + 1 AS next_day",
                "bigint(d) AS day",
            )
        )
        mean_exprs = {}
        for name, (lag, window_size) in recent_mean_windows(self.settings).items():
            sales_expr = f"if(next_day - day BETWEEN {lag} AND {lag + window_size - 1}, sales, NULL)"
            mean_exprs[name] = (
                f"if(count({sales_expr}) = {window_size}, sum({sales_expr}) / {window_size}, NULL)"
            )
        self.table.merge(
            recent_sales.groupBy("id", "next_day").agg(*alias_expressions(**mean_exprs))
        )


class Reforecast(LatestReportsView):
    """A recursive forecast that feeds back reported sales, where available, instead of predictions.

    ``tail`` is a materialized table of the feature rows that the forecast starts from. If the folder has no
    forecast yet, the constructor writes an initial one that uses no reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tail: DataFrame,
        models: Models,
        settings: Settings,
    ):
        super().__init__(spark, folder)
        self.tail = tail
        self.models = models
        self.settings = settings
        self.table = UpsertTable(spark, f"{folder}/forecast", ROW_KEY)
        if not self.table.exists():
            self.table.merge(self._forecast(tail))

    def update(self, latest: DataFrame, days: str) -> None:
        """Reforecast the series that have a report in the forecast horizon or its lookback window."""
        day_filter = f"d BETWEEN {self.settings.last_day - self.settings.recent_reach + 1} AND {self.settings.end_day}"
        affected_ids = latest.filter(day_filter).select("id")
        reports = (
            self.standing.read()
            .filter(day_filter)
            .selectExpr(*ROW_KEY, "sales AS reported", "report_id")
        )
        rows = self.tail.join(affected_ids, "id", "left_semi").join(
            reports, ROW_KEY, "left"
        )
        self.table.merge(
            self._forecast(
                rows.withColumn(
                    "sales", F.expr("if(report_id IS NULL, sales, reported)")
                )
            )
        )

    def _forecast(self, rows: DataFrame) -> DataFrame:
        predictions = recursive_forecast(
            rows, self.models, self.settings, keep=["sales"]
        )
        return predictions.selectExpr(
            *ROW_KEY, self.settings.group, "int(sales) AS reported_sales", "prediction"
        )
