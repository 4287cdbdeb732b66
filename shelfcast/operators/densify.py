"""Resample arbitrary dated transactions into a dense daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.names import alias_expressions, quoted
from shelfcast.functions.numbers import finite_or_null


def build_daily_panel(
    transactions_df: DataFrame,
    series_col: str,
    time_col: str,
    target_col: str,
    horizon: int,
) -> DataFrame:
    """Return one row per series and date, from its first transaction to ``horizon`` days past the global last date.

    The target is the daily sum: 0 on dates without transactions, and null in the forecast horizon. Transactions
    with a null series, a null time, or a null or non-finite target are ignored.
    """
    valid_df = transactions_df.selectExpr(
        f"{quoted(series_col)} AS series",
        f"cast({quoted(time_col)} AS date) AS day",
        f"{finite_or_null(quoted(target_col))} AS amount",
    ).dropna()
    next_date_expr = "lead(day) OVER (PARTITION BY series ORDER BY day)"
    return (
        valid_df.groupBy("series", "day")
        .agg(*alias_expressions(amount="sum(amount)"))
        .withColumn("last_day", valid_df.agg(F.max("day")).scalar())
        .selectExpr(
            "*", f"coalesce({next_date_expr} - 1, last_day + {horizon}) AS quiet_until"
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, day))) AS days_after"
        )
        .selectExpr(
            f"series AS {quoted(series_col)}",
            f"day + days_after AS {quoted(time_col)}",
            f"CASE WHEN days_after = 0 THEN amount WHEN day + days_after <= last_day THEN 0D END AS {quoted(target_col)}",
        )
    )
