"""Single-pass profiling of numeric columns, and downcasting based on their value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import alias_expressions, quoted

INTEGER_RANGES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
    "bigint": np.iinfo(np.int64),
}
NUMERIC_TYPES = {*INTEGER_RANGES, "float", "double"}
UNBOUNDED_PARTITIONS = 10_000_000


def aggregate_columns(
    rows: DataFrame,
    columns: Sequence[str],
    name_column: str,
    by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Return one row of aggregates per column and ``by`` group. The expressions refer to the column as ``value``.

    The columns are unpivoted first, which keeps the generated code as small for a hundred columns as for one.
    """
    values = array_of(f"double({quoted(name)})" for name in columns)
    return (
        rows.selectExpr("*", f"{values} AS stacked")
        # This coalesce merges no partitions. It adds a whole-stage codegen boundary after the wide projection, which
        # is too large to fuse, so the small loop over the values is compiled separately and runs three times as fast.
        .coalesce(UNBOUNDED_PARTITIONS)
        .selectExpr("*", "posexplode_outer(stacked) AS (column_no, value)")
        .groupBy(*by, "column_no")
        .agg(*alias_expressions(**aggregates))
        .selectExpr(
            *by,
            f"{array_of(map(repr, columns))}[column_no] AS {name_column}",
            *aggregates,
        )
    )


def fill_missing_column_stats(
    stats: DataFrame,
    columns: Sequence[str],
    name_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Add rows for columns missing from ``stats`` (e.g. for an empty table): ``count_columns`` are 0, the rest null."""
    column_names = stats.sparkSession.sql(
        f"SELECT explode({array_of(map(repr, columns))}) AS {name_column}"
    )
    return column_names.join(stats, name_column, "left").fillna(0, list(count_columns))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the row count, null count, minimum and maximum of each numeric column."""
    columns = [name for name, dtype in rows.dtypes if dtype in NUMERIC_TYPES]
    counts = {"n_rows": "count(*)", "n_null": "count(*) - count(value)"}
    stats = aggregate_columns(
        rows,
        columns,
        "column_name",
        **counts,
        min_value="min(value)",
        max_value="max(value)",
    )
    return fill_missing_column_stats(stats, columns, "column_name", list(counts))


def narrowest_type(dtype: str, low: float | None, high: float | None) -> str:
    """Return the narrowest type of the same family that strictly contains the range, or ``dtype`` if there is no data."""
    if low is None or dtype in ("tinyint", "float"):
        return dtype
    if dtype == "double":
        limit = float(np.finfo(np.float32).max)
        return "float" if -limit < low and high < limit else dtype
    return next(
        (
            name
            for name, limits in INTEGER_RANGES.items()
            if limits.min < low and high < limits.max
        ),
        "bigint",
    )


def narrow_numeric(
    rows: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Downcast each column in ``ranges`` to the narrowest type that fits its range."""
    types = {
        name: narrowest_type(dtype, *ranges[name]) if name in ranges else dtype
        for name, dtype in rows.dtypes
    }
    return rows.selectExpr(
        *(
            f"cast({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in types.items()
        )
    )
