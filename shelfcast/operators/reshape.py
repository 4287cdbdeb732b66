"""Conversions between the three layouts of a sales history.

*Wide* has a column per day and *long* a row per day. *Packed* has one row per series with the days in an
array, ``history``. It is as compact as wide, and cheap to plan, join and shuffle, so series stay packed
until after the last shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.functions.arrays import array_of, int_array
from shelfcast.functions.dates import parse_day_column
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.keys import drop_exact_duplicates, require_non_null

INTEGRAL_TYPES = {"tinyint", "smallint", "int", "bigint", "void"}
# Target number of output rows per task when exploding packed series.
ROWS_PER_TASK = 1_000_000


def get_day_columns(
    wide: DataFrame, first: int = 0, last: float = math.inf
) -> dict[int, str]:
    """Return the day column names from ``first`` to ``last``, keyed by day in ascending order."""
    days = ((parse_day_column(name), name) for name in wide.columns)
    return dict(
        sorted(
            (day, name)
            for day, name in days
            if day is not None and first <= day <= last
        )
    )


def find_largest_store(wide: DataFrame) -> list[str]:
    """Return the store with the most series as a list, empty if there are no series. Ties are broken by byte order."""
    series_counts = wide.select("store_id", "id").distinct().groupBy("store_id").count()
    return [
        row.store_id
        for row in series_counts.orderBy(-series_counts["count"], "store_id").take(1)
    ]


def pack_days(wide: DataFrame, days: Sequence[int]) -> DataFrame:
    """Convert wide to packed: one row per id, with the given days' sales and its source row count in ``copies``.

    Missing day columns and NaN values become null. A null key or conflicting rows for an id fail the job.
    """
    types = dict(wide.dtypes)
    missing = [name for name in SERIES_COLUMNS if name not in types]
    if missing:
        raise ValueError(f"the sales table lacks the columns {missing}")
    columns = get_day_columns(wide)
    sales_array = array_of(columns.get(day, "NULL") for day in days)
    if all(types[columns[day]] in INTEGRAL_TYPES for day in days if day in columns):
        history = f"cast({sales_array} AS array<int>)"
    else:
        history = f"transform(cast({sales_array} AS array<double>), x -> {finite_or_null('x')})"
    packed = require_non_null(
        wide.selectExpr(*SERIES_COLUMNS, f"{history} AS history"),
        SERIES_COLUMNS,
        "the sales table",
    )
    return drop_exact_duplicates(packed, ["id"], "the sales table")


def widen_days(
    packed: DataFrame, days: Sequence[int], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert packed to wide: the series columns, any ``keep`` columns, and one ``d_<n>`` per day of ``history``."""
    day_exprs = (
        f"get(history, {position}) AS d_{day}" for position, day in enumerate(days)
    )
    return packed.sparkSession.sql(
        f"SELECT {', '.join([*SERIES_COLUMNS, *keep, *day_exprs])} FROM {{packed}}",
        packed=packed,
    )


def estimate_task_count(packed: DataFrame, n_long_rows: int) -> int:
    """Estimate the task count from the exploded row count. Spark would use the packed size, which is far smaller."""
    return max(
        packed.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_long_rows / ROWS_PER_TASK),
    )


def repartition_series(
    packed: DataFrame, n_long_rows: int, group: str = "store_id"
) -> DataFrame:
    """Repartition packed series based on the number of rows they will explode into.

    Range partitioning by store and id colocates a store's series, so each task writes to few store directories,
    while still splitting a large store across tasks. Later windows and aggregates by store and id need no shuffle.
    """
    keys = get_series_partition_columns(group)
    return packed.repartitionByRange(
        estimate_task_count(packed, n_long_rows), *keys
    ).sortWithinPartitions(*keys)


def get_series_partition_columns(group: str) -> list[str]:
    """Return the partition columns, with the model group first so that its series are colocated."""
    return list(dict.fromkeys([group, "store_id", "id"]))


def unpivot_days(wide: DataFrame, first: int, last: int) -> DataFrame:
    """Convert wide to long: one row per id and existing day column, with ``d``, ``d_label`` and ``sales``."""
    columns = get_day_columns(wide, first, last)
    labels = f"split('{','.join(columns.values())}', ',')"
    days = int_array(columns)
    packed = pack_days(wide, list(columns)).repartition(
        estimate_task_count(wide, wide.count() * len(columns)), "id"
    )
    exploded = packed.selectExpr(
        *SERIES_COLUMNS, "posexplode(history) AS (position, sales)"
    )
    return exploded.selectExpr(
        *SERIES_COLUMNS,
        f"{days}[position] AS d",
        f"{labels}[position] AS d_label",
        "sales",
    )
