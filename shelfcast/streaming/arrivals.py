"""Streams that process each distinct report exactly once, even if a later report supersedes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import PRICE_KEY, ROW_KEY
from shelfcast.functions.names import sql_column_list, alias_expressions
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.keys import covering, salted_lookup
from shelfcast.operators.prices import distinct_prices
from shelfcast.operators.reports import HAS_KEY, REPORT_ORDER
from shelfcast.sources.tables import UpsertTable, Table
from shelfcast.streaming.inbox import build_foreach_batch_writer, deduplicate_reports


class LatestCounts:
    """The latest report and the report count per ID and day. Reports with a missing key are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/counts", ["d", "id"])
        self.rejected = f"{folder}/rejected"

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writers for the counts table and the rejected reports."""
        latest_report_expr = f"max_by(struct(report_id, store_id, sales), struct({sql_column_list(REPORT_ORDER)}))"
        counts = (
            deduplicate_reports(reports.filter(HAS_KEY).drop("item_id", "note"))
            .groupBy(*ROW_KEY)
            .agg(*alias_expressions(standing=latest_report_expr, n_reports="count(*)"))
            .select(*ROW_KEY, "standing.*", "n_reports")
        )
        rejected_writer = deduplicate_reports(
            reports.filter(f"NOT ({HAS_KEY})")
        ).writeStream.format("parquet")
        return [
            build_foreach_batch_writer(
                counts,
                f"{self.folder}/checkpoint",
                lambda updates, _: self.table.merge(updates),
            ),
            rejected_writer.options(
                path=self.rejected,
                checkpointLocation=f"{self.folder}/rejected_checkpoint",
            ),
        ]


class ReportDelays:
    """Report counts (total, undated, late and recounts) and the maximum delay per store and sent date."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar, last_day: int
    ):
        self.folder = folder
        self.calendar = calendar
        self.last_day = last_day
        self.table = UpsertTable(spark, f"{folder}/delays", ["sent_date", "store_id"])

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer for the delays table. A report is on time if sent by the end of the next day."""
        deduplicated = deduplicate_reports(
            reports.select("report_id", "store_id", "d", "reported_at")
        )
        delays = (
            self.calendar.attach(deduplicated, "__date", how="left")
            .selectExpr(
                "*",
                "date(reported_at) AS sent_date",
                "datediff(date(reported_at), __date) AS delay",
            )
            .groupBy("store_id", "sent_date")
            .agg(
                *alias_expressions(
                    n_reports="count(*)",
                    n_undated="count_if(delay IS NULL)",
                    n_late="count_if(delay > 1)",
                    n_recounts=f"count_if(d <= {self.last_day})",
                    max_delay="max(delay)",
                )
            )
        )
        return [
            build_foreach_batch_writer(
                delays,
                f"{self.folder}/checkpoint",
                lambda updates, _: self.table.merge(updates),
            )
        ]


class EnrichedReports:
    """Deduplicated reports enriched with the date, week, event, weekly sell price and revenue."""

    OF_DAY = ("__date", "wm_yr_wk", "event_name_1")

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar, prices: DataFrame
    ):
        self.folder = folder
        self.calendar = calendar
        self.prices = prices
        self.table = Table(spark, f"{folder}/reports")

    def writers(self, reports: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer that appends to the table."""
        deduplicated = deduplicate_reports(reports.drop("reported_at", "note"))
        with_calendar = self.calendar.attach(deduplicated, *self.OF_DAY, how="left")
        return [
            build_foreach_batch_writer(
                with_calendar, f"{self.folder}/checkpoint", self.apply
            )
        ]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch to the prices for its weeks and append it, unless it has already been committed."""
        batch.persist()
        try:
            # Counting consumes the whole batch, which the state store requires even if the append is skipped.
            batch.count()
            if batch_id <= self.table.notes().get("batch_id", -1):
                return
            prices = distinct_prices(self.prices.filter(covering(batch, "wm_yr_wk")))
            enriched = salted_lookup(
                batch, prices, PRICE_KEY, spread_by="report_id"
            ).selectExpr(
                "report_id",
                *ROW_KEY,
                "sales",
                *self.OF_DAY,
                "sell_price",
                "sales * sell_price AS revenue",
            )
            self.table.append(enriched, batch_id=batch_id)
        finally:
            batch.unpersist()
