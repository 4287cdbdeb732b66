"""Data quality jobs that validate inputs and features before training or forecasting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.analysis import inputs as checks
from shelfcast.analysis.features import (
    compute_horizon_drift,
    compute_target_correlation,
)
from shelfcast.columns import SPINE_COLUMNS, numeric_feature_names, recent_mean_windows
from shelfcast.jobs.workspace import Workspace
from shelfcast.model.binning import compute_quantile_edges
from shelfcast.operators import profile
from shelfcast.operators.blocks import attach_block, find_duplicate_keys
from shelfcast.operators.reports import HAS_KEY
from shelfcast.plans.features import (
    build_feature_table,
    build_grid_table,
    filter_training_rows,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.tables import repartition_by_store

log = logging.getLogger(__name__)


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing and unmatched records per store across the four input tables."""
    inputs = Workspace(spark, data_dir).inputs
    return checks.audit_inputs(
        inputs.sales(), inputs.prices(), inputs.calendar(), inputs.template()
    )


def release_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each series' release week and the number of pre-release days and units dropped from the grid."""
    return checks.build_release_report(
        Workspace(spark, data_dir).inputs.panel(settings)
    )


def template_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each series and requested id will be forecast, or why it is zero-filled or omitted."""
    inputs = Workspace(spark, data_dir).inputs
    return checks.check_template_coverage(
        inputs.sales(),
        inputs.prices(),
        inputs.calendar(),
        inputs.trees(),
        inputs.template(),
        settings,
    )


def validate_block_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    table: str = "sales_reports",
) -> DataFrame:
    """Join an external table to the spine only if the join is one-to-one, and return any duplicate join keys.

    ``n_values`` counts the distinct sales values per duplicate key, so 1 means the duplicates don't conflict.
    If any duplicate key is found, the combined table is not written.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spine_df = build_grid_table(workspace.inputs.panel(settings)).select(*SPINE_COLUMNS)
    block_df = workspace.inputs.table(table).filter(HAS_KEY)
    violations_df = (
        workspace.table("key_violations")
        .write(find_duplicate_keys(spine_df, block_df, "sales"))
        .read()
    )
    if violations_df.isEmpty():
        workspace.store_table("combined").write(attach_block(spine_df, block_df, table))
    else:
        log.warning(
            "%s was not attached: it does not match the modelling rows one to one",
            table,
        )
    return violations_df


def profile_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the row count, null count and range of each numeric column in the modelling table."""
    return profile.profile_columns(
        build_feature_table(Workspace(spark, data_dir).modelling_panel(settings))
    )


def feature_target_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's correlation with sales over all training rows."""
    features_df = build_feature_table(
        Workspace(spark, data_dir).modelling_panel(settings)
    )
    return compute_target_correlation(
        filter_training_rows(features_df, settings), numeric_feature_names(settings)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each store's features between the horizon and the last training days to detect drift and nulls."""
    features_df = build_feature_table(
        Workspace(spark, data_dir).modelling_panel(settings),
        first=settings.cutoff_day + 1,
    )
    non_recursive_features = [
        name
        for name in numeric_feature_names(settings)
        if name not in recent_mean_windows(settings)
    ]
    return compute_horizon_drift(features_df, non_recursive_features, settings)


def approx_feature_bins(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    bins: int = 100,
) -> DataFrame:
    """Compute quantile bin edges per store and numeric feature, and write them partitioned by store."""
    workspace = Workspace(spark, data_dir, out_dir)
    training_df = filter_training_rows(
        build_feature_table(workspace.modelling_panel(settings)), settings
    )
    edges_df = compute_quantile_edges(
        training_df, numeric_feature_names(settings), bins
    )
    return (
        workspace.store_table("bin_edges").write(repartition_by_store(edges_df)).read()
    )
