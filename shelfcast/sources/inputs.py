"""Readers for input tables stored as Parquet or CSV."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.names import sql_column_list
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.panel import Panel
from shelfcast.settings import Settings
from shelfcast.sources import csv, files, schemas
from shelfcast.sources.scratch import materialize_to_parquet

APPENDABLE_TABLES = ("sales_wide", "weekly_prices", "sales_reports", "price_uploads")


@dataclass(frozen=True)
class ParquetInputs:
    """Input tables stored as ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def table(self, name: str, column_types: dict[str, str] | None = None) -> DataFrame:
        """Read a table by name, using ``column_types`` as the schema if given and reading all columns otherwise."""
        reader = (
            self.spark.read.schema(schemas.to_ddl(column_types))
            if column_types
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def sales(self) -> DataFrame:
        """Read daily unit sales, with one row per series and one column per day."""
        return self.table("sales_wide")

    def prices(self) -> DataFrame:
        """Read shelf prices by store, item and week."""
        return self.table("weekly_prices", schemas.PRICES_SCHEMA)

    def calendar(self) -> Calendar:
        """Read and validate the calendar."""
        return Calendar.check(self.table("day_calendar", schemas.CALENDAR_SCHEMA))

    def template(self) -> DataFrame:
        """Read the ids to include in the forecast output."""
        return self.table("forecast_template", schemas.TEMPLATE_SCHEMA)

    def reports(self) -> DataFrame:
        """Read the daily sales reports and corrections sent by stores."""
        return self.table("sales_reports", schemas.REPORTS_SCHEMA)

    def uploads(self) -> DataFrame:
        """Read the raw lines of uploaded price files."""
        return self.table("price_uploads", schemas.UPLOADS_SCHEMA)

    def trees(self) -> DataFrame:
        """Read the tree nodes of the current models."""
        return self.table("store_trees", schemas.TREES_SCHEMA)

    def size(self) -> int:
        """Return the total size in bytes of the tables that scale with the size of the retail chain."""
        return sum(
            files.get_size_bytes(self.spark, f"{self.folder}/{name}.parquet")
            for name in APPENDABLE_TABLES
        )

    def panel(
        self,
        settings: Settings,
        profiled: bool = False,
        stores: Collection[str] | None = None,
    ) -> Panel:
        """Build a validated panel from sales, prices and calendar, pushing the ``stores`` filter down to the scans."""
        store_filter = (
            F.lit(True) if stores is None else F.col("store_id").isin(list(stores))
        )
        sales = self.sales().filter(store_filter)
        prices = self.prices().filter(store_filter)
        return Panel.from_wide(sales, prices, self.calendar(), settings, profiled)

    def as_csv(self, export_folder: str, *names: str) -> CsvInputs:
        """Return the named tables as raw CSV inputs.

        Uses the ``<name>.csv`` files in the input directory if they all exist. Otherwise exports each table once.
        """
        csv_paths = {name: f"{self.folder}/{name}.csv" for name in names}
        if all(files.exists(self.spark, path) for path in csv_paths.values()):
            return CsvInputs(self.spark, csv_paths)
        exports = {
            name: csv.CsvTable(self.spark, f"{export_folder}/{name}") for name in names
        }
        for name, export in exports.items():
            if not export.exists():
                df = self.table(name)
                string_columns = sql_column_list(
                    column for column, dtype in df.dtypes if dtype == "string"
                )
                export.write(
                    df,
                    multiline=not df.filter(
                        f"concat_ws('', {string_columns}) RLIKE '[\\r\\n]'"
                    ).isEmpty(),
                )
        multiline = any(
            export.notes().get("multiline", True) for export in exports.values()
        )
        return CsvInputs(
            self.spark,
            {name: export.folders()[0] for name, export in exports.items()},
            multiline,
        )


@dataclass(frozen=True)
class CsvInputs:
    """The four raw inputs as CSV with headers, each a single file or a directory.

    Attributes:
        paths: Paths to ``sales_wide``, ``weekly_prices``, ``day_calendar`` and ``forecast_template``.
        multiline: Allow line breaks inside quoted fields. Each file is then read by a single task.
        cell_type: Data type of the sales values: ``int`` for goods sold by unit, ``double`` for goods sold by weight.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    multiline: bool = False
    cell_type: str = "int"

    def sales(self) -> DataFrame:
        """Read daily unit sales, with one row per series and one column per day."""
        return csv.read_sales(
            self.spark, self.paths["sales_wide"], self.multiline, self.cell_type
        )

    def prices(self) -> DataFrame:
        """Read shelf prices by store, item and week."""
        return csv.read_prices(self.spark, self.paths["weekly_prices"], self.multiline)

    def calendar(self) -> Calendar:
        """Read and validate the calendar."""
        return Calendar.check(
            csv.read_calendar(self.spark, self.paths["day_calendar"], self.multiline)
        )

    def template(self) -> DataFrame:
        """Read the ids to include in the forecast output."""
        return csv.read_template(
            self.spark, self.paths["forecast_template"], self.multiline
        )

    def size(self) -> int:
        """Return the total size of the input files in bytes."""
        return sum(
            files.get_size_bytes(self.spark, path) for path in self.paths.values()
        )

    def panel(self, settings: Settings, profiled: bool = False) -> Panel:
        """Build a validated panel from sales, prices and calendar. Prices are materialized to parse them only once."""
        return Panel.from_wide(
            self.sales(),
            materialize_to_parquet(self.prices()),
            self.calendar(),
            settings,
            profiled,
        )
