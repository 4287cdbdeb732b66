"""Tests for the training jobs, using a small retail dataset with a learnable sales pattern."""

import inspect
from collections import Counter
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.cli import JOBS
from shelfcast.columns import PRODUCT_COLUMNS
from shelfcast.jobs import training
from shelfcast.model.training import ModelFolder
from shelfcast.operators.categories import build_category_codes
from shelfcast.settings import FULL_BOOSTING
from shelfcast.sources import schemas
from shelfcast.sources.tables import Table
from tests import brute_force, shop
from tests.compare import assert_same_rows, get_file_mtimes

TWO_TREE_PARAMS = replace(shop.BOOSTING, rounds=2)


@pytest.fixture(scope="module")
def labelled(shop_features):
    return shop_features.where("sales >= 0").toArrow().to_pandas()


@pytest.fixture
def run(spark, shop_dir, tmp_path):
    def run_job(
        job,
        data_dir=shop_dir,
        out_dir=tmp_path,
        boosting=shop.BOOSTING,
        settings=shop.SETTINGS,
        **options,
    ):
        result = (
            job(spark, data_dir, str(out_dir), settings, boosting, **options)
            .toArrow()
            .to_pandas()
        )
        return result.sort_values(list(result.columns[:2]), ignore_index=True)

    return run_job


def keys(df):
    return sorted(zip(df.id, df.d))


def assert_beats_the_store_means(scored, labelled):
    eval_df = scored[scored.sales >= 0]
    store_means = eval_df.store_id.map(labelled.groupby("store_id").sales.mean())
    assert np.isfinite(scored.prediction).all() and (scored.prediction > 0).all()
    assert brute_force.mean_tweedie_deviance(
        eval_df.sales, eval_df.prediction
    ) < 0.5 * brute_force.mean_tweedie_deviance(eval_df.sales, store_means)


def assert_totals_follow_recent_sales(forecast_totals, labelled):
    recent_totals = (
        labelled[labelled.d > 133]
        .groupby("id")
        .sales.sum()
        .reindex(forecast_totals.index)
        .dropna()
    )
    assert forecast_totals[recent_totals.index].sum() == pytest.approx(
        recent_totals.sum(), rel=0.25
    )
    assert forecast_totals[recent_totals.index].rank().corr(recent_totals.rank()) > 0.75


def test_store_models_beat_baseline_on_validation_set(
    spark, run, labelled, shop_panel, tmp_path
):
    scored = run(training.train_store_models)
    assert keys(scored) == keys(labelled[labelled.d > 133])
    assert_beats_the_store_means(scored, labelled)
    model_folder = ModelFolder(spark, str(tmp_path / "models"))
    assert model_folder.trees.stores() == set(shop.STORES)
    training_config = {
        "boosting": asdict(shop.BOOSTING),
        "settings": asdict(shop.SETTINGS),
    }
    assert model_folder.trees.has_notes(
        inputs=list(labelled.columns[5:]), **training_config
    )
    assert_same_rows(
        model_folder.codes.read(),
        build_category_codes(shop_panel, PRODUCT_COLUMNS).drop("n_rows"),
    )


def test_holdout_backtest_beats_baseline_without_leakage(
    spark, run, labelled, make_inputs, tmp_path
):
    scored = run(training.holdout_backtest)
    assert len(scored) == 12 * 7 and scored.sales.isna().sum() == 1
    assert_beats_the_store_means(scored, labelled)
    assert Table(spark, str(tmp_path / "errors_by_step")).read().count() == 7

    tables = shop.make_retail_tables()
    sales_wide = tables["sales_wide"]
    perturbed_rows = [
        row | {f"d_{d}": 99 for d in range(134, 141)} for row in sales_wide.to_pylist()
    ]
    inputs = make_inputs(
        **tables
        | {"sales_wide": pa.Table.from_pylist(perturbed_rows[::-1], sales_wide.schema)}
    )
    assert run(
        training.holdout_backtest, inputs.folder, tmp_path / "again"
    ).prediction.equals(scored.prediction)


def test_global_model_covers_all_stores(spark, run, labelled, tmp_path):
    scored = run(training.train_global_model)
    assert keys(scored) == keys(labelled[labelled.d > 133])
    assert_beats_the_store_means(scored, labelled)
    model_folder = ModelFolder(spark, str(tmp_path / "model"))
    assert len(model_folder.trees.stores()) == 1 and model_folder.trees.notes()[
        "inputs"
    ][-2:] == ["store_id", "state_id"]
    assert model_folder.error_history().first().n_train == (labelled.d <= 133).sum()


def test_direct_forecast_excludes_recursive_features(spark, run, labelled, tmp_path):
    forecast = run(training.direct_forecast)
    assert len(forecast) == 13 * 7
    assert_totals_follow_recent_sales(forecast.groupby("id").prediction.sum(), labelled)
    assert not any(
        "_tmp_" in name
        for name in ModelFolder(spark, str(tmp_path / "models")).trees.notes()["inputs"]
    )


def test_continued_training_preserves_existing_trees_and_reduces_deviance(
    spark, run, labelled, shop_features, tmp_path
):
    original_nodes = shop.make_retail_tables()["store_trees"].to_pylist()
    scored = run(training.continue_training, boosting=replace(shop.BOOSTING, rounds=3))
    validation_rows = (
        shop_features.where("sales >= 0 AND d > 133").toArrow().to_pylist()
    )
    old_predictions = {
        (row["id"], row["d"]): np.exp(brute_force.score(original_nodes, row))
        for row in validation_rows
    }
    assert dict(zip(zip(scored.id, scored.d), scored.old_prediction)) == pytest.approx(
        old_predictions
    )
    for _, store_df in scored.groupby("store_id"):
        assert brute_force.mean_tweedie_deviance(
            store_df.sales, store_df.prediction
        ) < brute_force.mean_tweedie_deviance(store_df.sales, store_df.old_prediction)

    extended_nodes = (
        ModelFolder(spark, str(tmp_path / "models"))
        .trees.read()
        .select(*schemas.TREES_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    assert all(node in extended_nodes for node in original_nodes)
    assert len({node["node_id"] for node in extended_nodes}) == len(extended_nodes)
    assert {
        node["tree_no"] for node in extended_nodes if node["store_id"] == "north"
    } == set(range(1, 8))


def test_tuning_selects_lowest_validation_rmse(spark, run, labelled, tmp_path):
    candidates = run(training.tune_tweedie_power)
    history = (
        ModelFolder(spark, str(tmp_path / "candidates"))
        .error_history()
        .toArrow()
        .to_pandas()
    )
    assert len(candidates) == 3 * 3 and len(history) == 3 * 3 * shop.BOOSTING.rounds
    for row in candidates.itertuples():
        candidate_history = history[
            (history.store_id == row.store_id)
            & (history.tweedie_power == row.tweedie_power)
        ]
        assert (row.valid_rmse, row.best_round) == min(
            zip(candidate_history.valid_rmse, candidate_history.tree_no)
        )
        store_df = labelled[labelled.store_id == row.store_id]
        y_train = store_df[store_df.d <= 133].sales
        y_valid = store_df[store_df.d > 133].sales
        assert (row.n_train, row.n_valid) == (len(y_train), len(y_valid))
        assert (
            row.valid_rmse
            < row.constant_rmse
            == pytest.approx(np.sqrt(np.mean((y_valid - y_train.mean()) ** 2)))
        )
    assert list(candidates[candidates.chosen].index) == list(
        candidates.groupby("store_id").valid_rmse.idxmin()
    )
    assert candidates.valid_rmse.is_unique


def test_linear_baseline_coefficients_match_newtons_method(
    spark, shop_dir, labelled, tmp_path
):
    complete_df = labelled.dropna(
        subset=["rolling_mean_tmp_1_7", "rolling_mean_30", "price_norm"]
    ).sort_values(["id", "d"])
    log_means = np.log(
        0.1 + complete_df[["rolling_mean_tmp_1_7", "rolling_mean_30"]].clip(lower=0)
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(complete_df)),
            log_means,
            complete_df.price_norm,
            complete_df.tm_w_end,
        ]
    )
    x = design_matrix[complete_df.d <= 133]
    y = complete_df.sales[complete_df.d <= 133].to_numpy()
    coefficients = np.array([0, 0.5, 0.5, 0, 0])
    for _ in range(30):
        mean_term = np.exp(0.9 * x @ coefficients)
        label_term = y * np.exp(-0.1 * x @ coefficients)
        coefficients -= np.linalg.solve(
            x.T * (0.9 * mean_term + 0.1 * label_term) @ x,
            x.T @ (mean_term - label_term),
        )

    scored = training.tweedie_linear_baseline(
        spark, shop_dir, str(tmp_path), shop.SETTINGS
    )
    predictions = [row.prediction for row in sorted(scored.collect())]
    assert predictions == pytest.approx(
        np.exp(design_matrix[complete_df.d > 133] @ coefficients), rel=1e-9
    )
    assert list(
        Table(spark, str(tmp_path / "coefficients")).read().first()
    ) == pytest.approx(coefficients)


def test_end_to_end_forecast_fills_template_and_rerun_is_noop(run, labelled, tmp_path):
    forecast_wide = run(training.forecast_end_to_end)
    assert sorted(forecast_wide.id) == sorted(
        shop.make_retail_tables()["forecast_template"]["id"].to_pylist()
    )
    forecast_by_id = forecast_wide.set_index("id")
    assert list(forecast_by_id.columns) == [f"f{step}" for step in range(1, 8)]
    zero_filled_ids = [
        "TEA_north",
        "line\nbreak",
        "never priced_north",
        "next cycle_007",
        "tea_opening",
    ]
    assert (forecast_by_id.loc[zero_filled_ids] == 0).all(axis=None) and (
        forecast_by_id.drop(zero_filled_ids) > 0
    ).all(axis=None)
    assert_totals_follow_recent_sales(forecast_by_id.sum(axis=1), labelled)

    mtimes_before = get_file_mtimes(tmp_path)
    assert run(training.forecast_end_to_end).equals(forecast_wide)
    assert get_file_mtimes(tmp_path) == mtimes_before


def read_saved_nodes(spark, out_dir):
    return (
        ModelFolder(spark, str(out_dir / "models")).trees.read().toArrow().to_pylist()
    )


def index_by_id_and_day(df, column="prediction"):
    non_null_df = df.dropna(subset=column)
    return dict(zip(zip(non_null_df.id, non_null_df.d), non_null_df[column]))


def test_jobs_default_to_full_boosting_params():
    job_params = [inspect.signature(job).parameters for job in JOBS.values()]
    assert {
        params["boosting"].default for params in job_params if "boosting" in params
    } == {FULL_BOOSTING}


def test_trained_and_refitted_forecasts_match_their_saved_models(
    spark, run, shop_features, tmp_path
):
    actual = run(training.forecast_from_model_folder, boosting=TWO_TREE_PARAMS)
    feature_rows = shop_features.toArrow().to_pylist()
    for name in ("trained", "refitted"):
        expected = brute_force.forecast(
            read_saved_nodes(spark, tmp_path / name), feature_rows, shop.SETTINGS
        )
        assert index_by_id_and_day(actual, f"{name}_prediction") == pytest.approx(
            expected
        )


def test_retrains_only_selected_stores(spark, run, labelled, tmp_path):
    scored = run(training.retrain_chosen_stores)
    assert keys(scored) == keys(labelled[labelled.d > 133])
    assert set(scored[scored.retrained].store_id) == {"north", "Zürich a/b=50%"}
    assert set(scored[scored.old_prediction.isna()].store_id) == {"Zürich a/b=50%"}
    assert ((scored.prediction == scored.old_prediction) == ~scored.retrained).all()
    assert_beats_the_store_means(scored[scored.retrained], labelled)
    nodes = read_saved_nodes(spark, tmp_path)
    assert len({node["node_id"] for node in nodes}) == len(nodes) and "closed" in {
        node["store_id"] for node in nodes
    }


def test_leafwise_nodes_have_consistent_row_counts_sums_and_gains(run, shop_features):
    nodes = pa.Table.from_pandas(
        run(training.grow_leafwise_trees, boosting=TWO_TREE_PARAMS)
    ).to_pylist()
    rows = shop_features.where("sales >= 0").toArrow().to_pylist()
    leaf_row_counts = Counter(
        leaf["node_id"] for row in rows for leaf in brute_force.leaves(nodes, row)
    )
    nodes_by_id = {node["node_id"]: node for node in nodes}
    for node in nodes:
        if node["feature"] is None:
            assert (
                node["n_rows"]
                == leaf_row_counts[node["node_id"]]
                >= node["n_sampled"]
                >= 10
            )
            assert node["leaf_value"] == pytest.approx(
                -0.6 * node["sum_g"] / node["sum_h"]
            )
            continue
        children = [nodes_by_id[node["left_id"]], nodes_by_id[node["right_id"]]]
        for name in ("n_rows", "n_sampled", "sum_g", "sum_h"):
            assert node[name] == sum(child[name] for child in children)
        scores = [stats["sum_g"] ** 2 / stats["sum_h"] for stats in (*children, node)]
        assert 0 < node["gain"] == pytest.approx(scores[0] + scores[1] - scores[2])


def test_forecasts_revenue_with_per_department_models(
    spark, run, shop_features, tmp_path
):
    actual = run(
        training.forecast_other_target,
        settings=replace(shop.SETTINGS, target="revenue", group="dept_id"),
    )
    df = (
        shop_features.selectExpr("*", "sales * sell_price AS revenue")
        .toArrow()
        .to_pandas()
        .sort_values(["id", "d"])
    )
    lagged_revenue = df.groupby("id").revenue.shift(7)
    train_revenue = df.revenue.where(df.d <= 133)
    expected = {
        "revenue_lag_7": lagged_revenue,
        "rolling_mean_30": lagged_revenue.groupby(df.id).transform(
            lambda series: series.rolling(30).mean()
        ),
        "enc_store_id_mean": train_revenue.groupby([df.dept_id, df.store_id]).transform(
            "mean"
        ),
        "enc_item_id_mean": train_revenue.groupby([df.dept_id, df.item_id]).transform(
            "mean"
        ),
    }
    assert keys(actual) == keys(df[df.d > 140])
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values[df.d > 140], err_msg=name)
    revenue_history = df.assign(sales=df.revenue).dropna(subset="sales")
    assert_totals_follow_recent_sales(
        actual.groupby("id").prediction.sum(), revenue_history
    )
    trees = ModelFolder(spark, str(tmp_path / "models")).trees
    assert trees.stores() == {"dept0", "dept1"} and not {"sales", "revenue"} & set(
        trees.notes()["inputs"]
    )
