"""CSV I/O for the four raw inputs and the forecast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.columns import PRICE_KEY, SERIES_COLUMNS
from shelfcast.functions.dates import parse_day_column
from shelfcast.operators.keys import require
from shelfcast.sources import schemas
from shelfcast.sources.tables import Table

# RFC 4180 with a header. Whitespace is preserved, and quotes inside a field are escaped by doubling.
DIALECT = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new directory. Nulls are written as empty fields."""
    df.write.options(**DIALECT).csv(folder)


def read_sales(
    spark: SparkSession, path: str, multiline: bool = False, cell_type: str = "int"
) -> DataFrame:
    """Read wide-format sales, detecting the day columns from the header."""
    header = _read_header(spark, path, multiline)
    day_types = {
        name: cell_type for name in header if parse_day_column(name) is not None
    }
    return _read_by_name(
        spark,
        path,
        header,
        dict.fromkeys(SERIES_COLUMNS, "string") | day_types,
        multiline,
    )


def read_prices(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read weekly prices.

    Prices are cast from strings because the CSV parser accepts only one of the common spellings of NaN and infinity.
    """
    column_types = schemas.PRICES_SCHEMA | {"sell_price": "string"}
    df = _read_by_name(
        spark, path, _read_header(spark, path, multiline), column_types, multiline
    )
    is_parseable = "sell_price IS NULL OR try_cast(sell_price AS double) IS NOT NULL"
    validated_df = require(
        df, is_parseable, "the price file has an unreadable price", list(column_types)
    )
    return validated_df.selectExpr(
        *PRICE_KEY, "try_cast(sell_price AS double) AS sell_price"
    )


def read_calendar(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the calendar. Empty event fields are read as null."""
    header = _read_header(spark, path, multiline)
    source_columns = [
        name if name in header else schemas.CALENDAR_COLUMN_ALIASES.get(name, name)
        for name in schemas.CALENDAR_SCHEMA
    ]
    df = _read_by_name(
        spark,
        path,
        header,
        dict(zip(source_columns, schemas.CALENDAR_SCHEMA.values())),
        multiline,
    )
    return df.select(*source_columns).toDF(*schemas.CALENDAR_SCHEMA)


def read_template(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read the ids to include in the forecast output."""
    return _read_by_name(
        spark,
        path,
        _read_header(spark, path, multiline),
        schemas.TEMPLATE_SCHEMA,
        multiline,
    )


class CsvTable(Table):
    """A table stored as CSV, for results consumed outside Spark."""

    def read(self) -> DataFrame:
        """Read the table's current files."""
        schema = StructType.fromJson(self._manifest()["schema"])
        return self.spark.read.options(**DIALECT, multiLine=True, mode="FAILFAST").csv(
            self.folders(), schema
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder)


def _read_header(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    return [
        name.lower()
        for name in spark.read.options(**DIALECT, multiLine=multiline).csv(path).columns
    ]


def _read_by_name(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    column_types: Mapping[str, str],
    multiline: bool,
) -> DataFrame:
    """Read the declared columns by header name, in any order, and fail on malformed values.

    ``multiline`` allows line breaks inside quoted fields, but prevents splitting a file across tasks.
    """
    missing = sorted(set(column_types) - set(header))
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    file_schema = {name: column_types.get(name, "string") for name in header}
    # Spark validates each file's header against this one, unless it had to generate a name for an unnamed column.
    has_unnamed_column = any(
        name == f"_c{position}" for position, name in enumerate(header)
    )
    reader = spark.read.options(
        **DIALECT,
        multiLine=multiline,
        mode="FAILFAST",
        enforceSchema=has_unnamed_column,
    )
    return reader.csv(path, schemas.to_ddl(file_schema)).drop(
        *(name for name in header if name not in column_types)
    )
