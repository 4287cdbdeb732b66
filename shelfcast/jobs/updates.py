"""Jobs that update saved tables incrementally, without a full rebuild."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PRICE_KEY, ROW_KEY, window_feature_names
from shelfcast.functions.names import alias_expressions
from shelfcast.functions.numbers import sum_units
from shelfcast.jobs.workspace import Workspace
from shelfcast.operators.keys import covering, split_into_batches
from shelfcast.operators.prices import distinct_prices
from shelfcast.operators.reports import (
    REPORT_ORDER,
    get_latest_reports,
    with_reported_sales,
)
from shelfcast.operators.reshape import find_largest_store, unpivot_days
from shelfcast.plans.features import select_labelled, build_window_table
from shelfcast.plans.refresh import find_changed_rows, recompute_affected_rows
from shelfcast.plans.run import FeatureRun, bring_up_to_date
from shelfcast.plans.saving import features_to_save
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources import schemas
from shelfcast.sources.scratch import materialize_to_parquet
from shelfcast.sources.tables import UpsertTable
from shelfcast.sources.uploads import (
    get_accepted_lines,
    parse_price_lines,
    rejected_lines,
    get_latest_lines,
)


def upsert_sales_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert reports and corrections into the long-format sales history, keeping the latest count per series and day.

    The history is initialized from the wide sales table if it doesn't exist in the output directory.
    """
    history_table = _merge_sales_history(
        Workspace(spark, data_dir, out_dir), settings, n_batches
    )
    return history_table.read().select(*ROW_KEY, "sales", "report_id")


def compact_sales_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert all reports into the sales history, then compact its change sets into one base with the same rows.

    Each row keeps its report's ordering columns, so an older report that arrives late still can't overwrite it.
    """
    history_table = _merge_sales_history(
        Workspace(spark, data_dir, out_dir), settings, n_batches
    )
    return history_table.compact().read().select(*ROW_KEY, "sales", "report_id")


def upsert_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert uploaded price files into the saved weekly prices, keeping the latest accepted line per key.

    The table is initialized from the weekly prices if it doesn't exist in the output directory. Rejected lines are
    saved separately. Each returned row includes its store-item pair's release week, which an upload may have changed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    prices_table = workspace.keyed_table("prices", PRICE_KEY, ["line_id"])
    if not prices_table.exists():
        prices_table.write(
            distinct_prices(workspace.inputs.prices()).selectExpr(
                "*", "cast(NULL AS bigint) AS line_id"
            )
        )
    parsed_lines = materialize_to_parquet(parse_price_lines(workspace.inputs.uploads()))
    workspace.keyed_table("rejected_lines", ["line_id"]).merge(
        rejected_lines(parsed_lines)
    )
    for batch in split_into_batches(
        get_accepted_lines(parsed_lines), "line_id", n_batches
    ):
        prices_table.merge(get_latest_lines(batch))
    return prices_table.read().selectExpr(
        "*", "min(wm_yr_wk) OVER (PARTITION BY store_id, item_id) AS release_week"
    )


def refresh_window_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extend the saved lag and rolling features by one horizon, and recompute rows affected by sales corrections.

    The features as of ``settings`` are built first if they don't exist in the output directory. Only affected rows
    are computed and returned, and only those that differ from the saved rows are written.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.inputs.panel(settings)
    features_table = workspace.keyed_table("window_features", ROW_KEY)
    if not features_table.exists():
        features_table.write(
            select_labelled(
                build_window_table(panel),
                [*ROW_KEY, "sales", *window_feature_names(settings)],
            )
        )
    affected_rows = materialize_to_parquet(
        recompute_affected_rows(
            panel.as_of(settings.end_day), workspace.inputs.reports()
        )
    )
    changed_rows = materialize_to_parquet(
        find_changed_rows(affected_rows, features_table.read())
    )
    if not changed_rows.isEmpty():
        features_table.merge(changed_rows)
    return affected_rows


def rebuild_one_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Rebuild one store's feature partition from its corrected sales, leaving all other partitions untouched.

    ``store`` defaults to the store with the most series. The feature table is built first if it doesn't exist in the
    output directory; otherwise only that store's sales and prices are read. Returns a summary of every series in the
    updated table, with features for the last horizon day. The next run on the directory recomputes downstream outputs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    run = FeatureRun(workspace.inputs, workspace.out_dir, settings)
    features_table = run.table("features")
    features_table.require_notes(**run.made_with)
    if not features_table.has_notes(complete=True):
        run.finish("features")
    stores = find_largest_store(workspace.inputs.sales()) if store is None else [store]
    store_panel = replace(
        workspace.inputs.panel(settings, True, stores),
        first_release=features_table.notes()["first_release"],
    )
    rebuilt_features = features_to_save(
        with_reported_sales(store_panel, workspace.inputs.reports()),
        features_table.column,
    )
    all_features = features_table.replace_stores(stores, rebuilt_features).read()
    summary_cols = [
        "enc_dept_id_mean",
        "enc_item_id_std",
        "sales_lag_28",
        "rolling_mean_60",
    ]
    last_day_exprs = {
        name: f"max(if(d = {settings.end_day}, {name}, NULL))"
        for name in summary_cols
        if name in all_features.columns
    }
    return all_features.groupBy(
        "id", "store_id", F.col("store_id").isin(stores).alias("rebuilt")
    ).agg(
        *alias_expressions(n_rows="count(*)", total_sales=sum_units(), **last_day_exprs)
    )


def update_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh an output directory's features, predictions and forecast file, recomputing only stale stores.

    Detects which inputs, models or settings have changed since the last run on that directory. Returns all
    predictions, with a ``redone`` flag marking those that this run recomputed.
    """
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    return bring_up_to_date(
        FeatureRun(workspace.inputs, workspace.out_dir, settings),
        workspace.stored_models,
    )


def _merge_sales_history(
    workspace: Workspace, settings: Settings, n_batches: int
) -> UpsertTable:
    history_table = workspace.keyed_table("sales_history", ["d", "id"], REPORT_ORDER)
    if not history_table.exists():
        daily_sales = unpivot_days(
            workspace.inputs.sales(), settings.first_day, settings.last_day
        )
        null_order_exprs = (
            f"cast(NULL AS {schemas.REPORTS_SCHEMA[name]}) AS {name}"
            for name in REPORT_ORDER
        )
        history_table.write(
            daily_sales.selectExpr(*ROW_KEY, "sales", *null_order_exprs)
        )
    for batch in split_into_batches(workspace.inputs.reports(), "report_id", n_batches):
        history_table.merge(get_latest_reports(batch), within=covering(batch, "d"))
    return history_table
