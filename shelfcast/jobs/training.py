"""Jobs that train models.

They default to ``FULL_BOOSTING``, the slow but accurate production configuration, and save their settings with the
models. The ``trials`` module provides the same jobs with a few small trees.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.analysis.accuracy import forecast_errors, with_actual_sales
from shelfcast.columns import (
    ROW_KEY,
    SPINE_COLUMNS,
    builtin_feature_names,
    lag_names,
    recent_mean_windows,
    spine_columns,
)
from shelfcast.functions.names import alias_expressions
from shelfcast.jobs import forecasts
from shelfcast.jobs import models as model_jobs
from shelfcast.jobs.workspace import Workspace
from shelfcast.model.diagnostics import with_row_counts
from shelfcast.model.linear import fit_linear, predict_linear
from shelfcast.model.scoring import predict
from shelfcast.model.training import ModelFolder, compare_powers, train_models
from shelfcast.model.training_set import TrainingSet
from shelfcast.model.tuning import choose_settings, compute_baseline_rmse
from shelfcast.operators.blocks import Blocks, days_since_sale
from shelfcast.operators.categories import get_input_categories
from shelfcast.plans.features import (
    build_feature_table,
    build_grid_table,
    filter_training_rows,
    build_validation_table,
)
from shelfcast.plans.forecast import forecast
from shelfcast.plans.run import FeatureRun, run_forecast
from shelfcast.plans.training_sets import build_training_set
from shelfcast.settings import DEFAULTS, FULL_BOOSTING, Boosting, Settings
from shelfcast.sources import schemas
from shelfcast.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# SQL literal for the group name under which the global model is saved.
ALL_STORES_GROUP = "'all'"
REVENUE_BY_DEPARTMENT = Settings(target="revenue", group="dept_id")


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Run the full pipeline: read four raw CSVs, build features, train a model per store and write the forecast."""
    workspace = Workspace(spark, data_dir, out_dir)
    raw_inputs = workspace.inputs.as_csv(
        workspace.path("raw"),
        "sales_wide",
        "weekly_prices",
        "day_calendar",
        "forecast_template",
    )
    return run_forecast(raw_inputs, workspace.out_dir, settings, boosting)


def forecast_with_custom_block(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Run the full pipeline with custom feature blocks, by default the days since the last known sale.

    Returns each prediction with its custom features and ``n_inputs``, the saved model's feature count.
    """
    blocks = (
        {"days_since_sale": partial(days_since_sale, shift=settings.base_shift)}
        if blocks is None
        else blocks
    )
    workspace = Workspace(spark, data_dir, out_dir)
    run = FeatureRun(workspace.inputs, workspace.out_dir, settings, blocks)
    models = run.train(boosting)
    run.predict(models)
    run.forecast_file()
    custom_features = [
        name
        for name in models.saved_inputs
        if name not in builtin_feature_names(settings)
    ]
    n_inputs = F.lit(len(models.saved_inputs)).alias("n_inputs")
    return _join_predictions_with_features(run, custom_features).select(
        *ROW_KEY, settings.group, *custom_features, n_inputs, "prediction"
    )


def forecast_other_target(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = REVENUE_BY_DEPARTMENT,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Run the full pipeline for another target and model group, by default daily revenue with a model per department.

    Returns each prediction with a few of its features.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    run = FeatureRun(workspace.inputs, workspace.out_dir, settings)
    run.predict(run.train(boosting))
    candidate_features = [
        *lag_names(settings)[:1],
        "rolling_mean_30",
        "enc_store_id_mean",
        "enc_item_id_mean",
    ]
    output_features = [
        name for name in candidate_features if name in builtin_feature_names(settings)
    ]
    return _join_predictions_with_features(run, output_features).select(
        *ROW_KEY, settings.group, *output_features, "prediction"
    )


def forecast_from_model_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Train new models and refit the stored ones, forecast from each folder in a separate job, and compare the results.

    A prediction is null if the store has no corresponding model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    prediction_dfs = []
    training_jobs = {
        "trained": partial(train_store_models, boosting=boosting),
        "refitted": model_jobs.refit_leaf_values,
    }
    for name, job in training_jobs.items():
        job(spark, data_dir, workspace.path(name), settings)
        model_dir = workspace.path(f"{name}/models")
        forecasts.forecast_from_stored_models(
            spark, data_dir, workspace.path(f"{name}_forecast"), settings, model_dir
        )
        saved_df = workspace.table(f"{name}_forecast/predictions").read()
        prediction_dfs.append(
            saved_df.selectExpr(
                *ROW_KEY, settings.group, f"prediction AS {name}_prediction"
            )
        )
    return prediction_dfs[0].join(prediction_dfs[1], [*ROW_KEY, settings.group], "full")


def train_store_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    blocks: Blocks | None = None,
    stores: Collection[str] | None = None,
) -> DataFrame:
    """Train and save a Tweedie boosted-tree model per store, and return its in-sample validation predictions."""
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    models = train_models(
        build_training_set(panel, blocks, stores), boosting, workspace.model_folder()
    )
    return predict(
        build_validation_table(panel, blocks=blocks),
        models,
        spine_columns(settings),
        settings.group,
    )


def retrain_chosen_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    model_dir: str | None = None,
    stores: Collection[str] | None = None,
    state: str = "CA",
) -> DataFrame:
    """Retrain the selected stores' models and save them as one set with the other stores' unchanged models.

    ``stores`` defaults to the stores in ``state`` plus any without a model. Returns the predictions of the old and
    new model sets for the validation period.
    """
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    panel = workspace.modelling_panel(settings)
    old_models = workspace.stored_models
    if stores is None:
        state_stores_df = panel.series.filter(F.col("state_id") == state).select(
            "store_id"
        )
        stores_without_model_df = panel.series.select("store_id").subtract(
            old_models.trees.select("store_id")
        )
        stores = [
            row.store_id
            for row in state_stores_df.union(stores_without_model_df)
            .distinct()
            .collect()
        ]
    new_models = train_models(
        build_training_set(panel, stores=stores),
        boosting,
        workspace.model_folder(),
        others=old_models,
    )
    validation_df = materialize_to_parquet(build_validation_table(panel))
    comparison_df = validation_df.select(
        *SPINE_COLUMNS, F.col("store_id").isin(list(stores)).alias("retrained")
    )
    old_predictions_df = predict(validation_df, old_models, ROW_KEY).withColumnRenamed(
        "prediction", "old_prediction"
    )
    return comparison_df.join(old_predictions_df, ROW_KEY, "left").join(
        predict(validation_df, new_models, ROW_KEY), ROW_KEY, "left"
    )


def grow_leafwise_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Train and save a model per store, and return each node's row counts, gradient and Hessian sums, and gain.

    The output is for audit and reuse. ``split_no`` is the split order within a tree, which is grown best-first by gain.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    training_set = build_training_set(workspace.modelling_panel(settings))
    nodes_df = with_row_counts(
        training_set.rows,
        train_models(training_set, boosting, workspace.model_folder()),
    )
    return nodes_df.selectExpr(
        *dict.fromkeys(["store_id", "tree_no", *schemas.TREES_SCHEMA]),
        *("n_rows", "n_sampled", "sum_g", "sum_h", "gain", "split_no"),
        f"{boosting.learning_rate}D AS rate",
        f"{boosting.max_leaves} AS max_leaves",
        f"{boosting.min_leaf_rows} AS min_leaf_rows",
    )


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Backtest the pipeline out of sample: train without the validation period, then forecast it recursively.

    Saves the predictions with the actual sales, and their errors by store and by horizon step.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    training_panel = panel.as_of(settings.cutoff_day)
    models = train_models(
        build_training_set(training_panel, blocks), boosting, workspace.model_folder()
    )
    comparison_df = with_actual_sales(
        forecast(training_panel, models, blocks=blocks), panel, settings.cutoff_day + 1
    )
    metadata = {
        "settings": asdict(training_panel.settings),
        "boosting": asdict(boosting),
    }
    saved_df = workspace.table("predictions").write(comparison_df, **metadata).read()
    workspace.table("errors_by_store").write(forecast_errors(saved_df, ["store_id"]))
    workspace.table("errors_by_step").write(forecast_errors(saved_df, ["step"]))
    return saved_df.select(*SPINE_COLUMNS, "prediction")


def train_global_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Train one global model, so small and new stores benefit from pooled data, and evaluate it on held-out days.

    Store and state are added as features. Saves the model, its validation predictions and their errors by store.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    features_df = filter_training_rows(
        build_feature_table(panel, carry=["state_id"]), settings
    )
    feature_names = [*builtin_feature_names(settings), "store_id", "state_id"]
    holdout_filter = f"d > {settings.cutoff_day}"
    training_set = TrainingSet(
        features_df,
        feature_names,
        owner=ALL_STORES_GROUP,
        train=f"NOT {holdout_filter}",
        valid=holdout_filter,
    )
    training_set = replace(
        training_set,
        owners=[ALL_STORES_GROUP.strip("'")],
        categories=get_input_categories(panel),
    )
    model = train_models(
        training_set, boosting, ModelFolder(spark, workspace.path("model"))
    )
    predictions_df = predict(
        build_validation_table(panel, carry=["state_id"]), model, owner=ALL_STORES_GROUP
    )
    saved_df = workspace.table("predictions").write(predictions_df).read()
    workspace.table("errors_by_store").write(forecast_errors(saved_df, ["store_id"]))
    return saved_df


def direct_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
) -> DataFrame:
    """Forecast all days at once using only features known a full horizon ahead, so errors don't propagate."""
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    non_recursive_features = [
        name
        for name in builtin_feature_names(settings)
        if name not in recent_mean_windows(settings)
    ]
    models = train_models(
        replace(build_training_set(panel), inputs=non_recursive_features),
        boosting,
        workspace.model_folder(),
    )
    horizon_df = build_feature_table(panel, first=settings.last_day + 1)
    return (
        workspace.table("predictions")
        .write(predict(horizon_df, models, [*ROW_KEY, "store_id"]))
        .read()
    )


def continue_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    model_dir: str | None = None,
    stores: Collection[str] | None = None,
) -> DataFrame:
    """Warm-start from the stored models by adding trees, and compare both versions on the validation period.

    The extended models are saved in the output folder; the stored models are left unchanged.
    """
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    panel = workspace.modelling_panel(settings)
    training_set = replace(
        build_training_set(panel, stores=stores), start=workspace.stored_models
    )
    extended_models = train_models(training_set, boosting, workspace.model_folder())
    old_predictions_df = predict(
        build_validation_table(panel),
        workspace.stored_models.covering_all(),
        [*SPINE_COLUMNS, *extended_models.inputs],
    )
    return predict(
        old_predictions_df.withColumnRenamed("prediction", "old_prediction"),
        extended_models,
        [*SPINE_COLUMNS, "old_prediction"],
    )


def tune_tweedie_power(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    boosting: Boosting = FULL_BOOSTING,
    powers: Sequence[float] = (1.1, 1.3, 1.5),
) -> DataFrame:
    """Select each store's Tweedie power and number of trees by holdout error.

    Saves each candidate's error after every boosting round, and each store's selected settings.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    holdout_filter = f"d > {settings.cutoff_day}"
    training_set = replace(
        build_training_set(panel), train=f"NOT {holdout_filter}", valid=holdout_filter
    )
    errors_df = compare_powers(
        training_set, boosting, powers, ModelFolder(spark, workspace.path("candidates"))
    )
    baseline_rmse = compute_baseline_rmse(
        filter_training_rows(build_grid_table(panel), settings), holdout_filter
    )
    comparison_df = (
        workspace.table("comparison")
        .write(choose_settings(errors_df, baseline_rmse))
        .read()
    )
    best_settings_df = comparison_df.filter("chosen").selectExpr(
        "store_id", "tweedie_power AS power", "best_round AS rounds"
    )
    workspace.table("chosen_settings").write(
        best_settings_df, boosting=asdict(boosting)
    )
    return comparison_df


def tweedie_linear_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    power: float = 1.1,
) -> DataFrame:
    """Fit one small log-linear Tweedie model for all stores, and predict the held-out validation period."""
    workspace = Workspace(spark, data_dir, out_dir)
    panel = workspace.modelling_panel(settings)
    coefficients = fit_linear(
        filter_training_rows(build_feature_table(panel), settings).filter(
            f"d <= {settings.cutoff_day}"
        ),
        power,
    )
    literals = alias_expressions(
        **{name: f"{value!r}D" for name, value in coefficients.items()}
    )
    workspace.table("coefficients").write(
        spark.range(1, numPartitions=1).select(*literals), power=power
    )
    predictions_df = predict_linear(build_validation_table(panel), coefficients).select(
        *SPINE_COLUMNS, "prediction"
    )
    saved_df = workspace.table("predictions").write(predictions_df).read()
    log.info(
        "held-out RMSE of the linear model: %s",
        forecast_errors(saved_df, []).first().rmse,
    )
    return saved_df


def _join_predictions_with_features(
    run: FeatureRun, inputs: Sequence[str]
) -> DataFrame:
    horizon_df = (
        run.table("tail")
        .read()
        .filter(f"d > {run.settings.last_day}")
        .select(*ROW_KEY, *inputs)
    )
    return run.table("predictions").read().join(horizon_df, ROW_KEY)
