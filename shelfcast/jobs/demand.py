"""Jobs that report on historical demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis import accuracy, demand
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators import prices
from shelfcast.settings import DEFAULTS, Settings


def hierarchy_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weekly units and revenue at every level of the product and location hierarchy."""
    return demand.aggregate_hierarchy_sales(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each group's median and upper quantiles of daily sales, as encodings robust to bulk purchases."""
    panel = Workspace(spark, data_dir).inputs.panel(settings)
    return demand.compute_hierarchy_quantiles(
        panel, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_price_point_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct item count for each store and price across all weeks, using fixed memory per price."""
    return prices.estimate_items_per_price(Workspace(spark, data_dir).inputs.prices())


def event_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each calendar event's sales lift by state and category, relative to the same weekday a week earlier."""
    return demand.compute_event_lift(Workspace(spark, data_dir).inputs.panel(settings))


def benefit_day_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare sales on the state's benefit days with sales on other days, by store and department."""
    return demand.compute_benefit_day_lift(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each item's price elasticity from weekly sales, pooled across stores."""
    return demand.estimate_price_elasticity(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def zero_sales_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_days: int = 28,
) -> DataFrame:
    """Find long runs of zero sales after release, which suggest an item was unavailable rather than lacking demand."""
    return demand.zero_sales_runs(
        Workspace(spark, data_dir).inputs.panel(settings), min_days
    )


def series_intermittency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each series' demand intermittency and variability to guide the choice of loss function and baseline."""
    return demand.compute_series_intermittency(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-series errors for four baseline forecasts that a trained model should outperform."""
    panel = Workspace(spark, data_dir).inputs.panel(
        settings.last_days(2 * settings.horizon)
    )
    return accuracy.baseline_backtest(panel)
