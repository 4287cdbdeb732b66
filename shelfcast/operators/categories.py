"""Ordinal encoding of string categories as contiguous integer codes, in byte order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import EVENT_COLUMNS, PRODUCT_COLUMNS, SERIES_COLUMNS
from shelfcast.functions.names import alias_expressions
from shelfcast.operators.keys import salted_lookup
from shelfcast.operators.panel import Panel
from shelfcast.sources.scratch import checkpoint

CATEGORY_KEY = ["column_name", "category"]


def build_category_codes(
    panel: Panel, series_columns: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Return the ``code`` and grid row count ``n_rows`` for each ``column_name`` and ``category``.

    Series columns take their values from all series, priced or not; event columns from the days with grid rows.
    Series with the same release day share their grid days, so rows are counted without exploding the full grid.
    """
    cohorts_df = (
        panel.released()
        .groupBy("release_day")
        .agg(*alias_expressions(n_series="count(*)"))
    )
    cohort_days_df = cohorts_df.selectExpr(
        "*", f"explode(sequence({panel.grid_start}, {panel.settings.end_day})) AS d"
    )
    days_df = panel.calendar.attach(cohort_days_df, *EVENT_COLUMNS)
    # Safe to broadcast: the number of release days is bounded by the calendar size.
    day_counts_df = F.broadcast(
        days_df.groupBy("release_day").agg(*alias_expressions(n_rows="count(*)"))
    )
    series_values_df = panel.series.join(day_counts_df, "release_day", "left").unpivot(
        "n_rows", list(series_columns), *CATEGORY_KEY
    )
    event_values_df = days_df.withColumnRenamed("n_series", "n_rows").unpivot(
        "n_rows", EVENT_COLUMNS, *CATEGORY_KEY
    )
    categories_df = series_values_df.union(event_values_df).filter(
        "category IS NOT NULL"
    )
    counts_df = categories_df.groupBy(*CATEGORY_KEY).agg(
        *alias_expressions(n_rows="coalesce(sum(n_rows), 0)")
    )
    return with_codes(counts_df).select(*CATEGORY_KEY, "code", "n_rows")


def get_input_categories(panel: Panel) -> DataFrame:
    """Return the distinct values of the built-in categorical features across all stores.

    Passing them to ``with_codes`` gives the same codes as ``build_category_codes``.
    """
    release_day = next(
        (day.d for day in panel.calendar.timeline if day.week >= panel.first_release),
        "NULL",
    )
    days_df = panel.calendar.days.filter(
        f"d >= {release_day} AND d BETWEEN {panel.origin} AND {panel.settings.end_day}"
    )
    categories_df = panel.series.unpivot([], PRODUCT_COLUMNS, *CATEGORY_KEY).union(
        days_df.unpivot([], EVENT_COLUMNS, *CATEGORY_KEY)
    )
    return categories_df.filter("category IS NOT NULL").distinct()


def with_codes(categories_df: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to the distinct ``category`` values of each ``column_name``, in byte order.

    A column's cardinality can reach the number of series, so sorting it in a single task is avoided. Values are
    range-partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    """
    partitioned_df = checkpoint(
        categories_df.repartitionByRange(*CATEGORY_KEY).selectExpr(
            "*", "spark_partition_id() AS part"
        )
    )
    offset_expr = "sum(size) OVER (PARTITION BY column_name ORDER BY part) - size"
    partition_sizes_df = partitioned_df.groupBy("column_name", "part").agg(
        *alias_expressions(size="count(*)")
    )
    return (
        partitioned_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY column_name, part ORDER BY category) AS place",
        )
        .join(
            partition_sizes_df.selectExpr(
                "column_name", "part", f"{offset_expr} AS earlier"
            ),
            ["column_name", "part"],
        )
        .selectExpr(
            "* EXCEPT (part, place, earlier)", "int(earlier + place - 1) AS code"
        )
    )


def attach_codes(
    df: DataFrame, key_col: str, codes_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each categorical column. Null and unknown categories map to null.

    ``key_col`` must be unique. Only the key and its categories go through the lookup, which is salted because
    one category may account for most of the rows.
    """
    encoded_df = salted_lookup(
        df.unpivot(key_col, list(columns), *CATEGORY_KEY),
        codes_df,
        CATEGORY_KEY,
        spread_by=key_col,
    )
    pivot_exprs = {
        f"{column}_code": f"max(if(column_name = '{column}', code, NULL))"
        for column in columns
    }
    return df.join(
        encoded_df.groupBy(key_col).agg(*alias_expressions(**pivot_exprs)),
        key_col,
        "left",
    )
