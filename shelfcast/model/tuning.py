"""Hyperparameter selection by validation error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions


def compute_baseline_rmse(df: DataFrame, validation_predicate: str) -> DataFrame:
    """Compute ``constant_rmse`` per store: the validation RMSE of predicting the mean of its non-validation rows."""
    actual = f"if({validation_predicate}, sales, NULL)"
    bias = f"avg({actual}) - avg(if({validation_predicate}, NULL, sales))"
    variance = f"greatest(avg({actual} * {actual}) - pow(avg({actual}), 2), 0)"
    return df.groupBy("store_id").agg(
        *alias_expressions(constant_rmse=f"sqrt({variance} + pow({bias}, 2))")
    )


def choose_settings(errors_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return the earliest boosting round with the lowest validation RMSE for each store and Tweedie power.

    ``chosen`` flags each store's power with the lowest RMSE, with ties going to the lower power. Stores without
    validation rows are excluded.
    """
    best_rounds_df = (
        errors_df.filter("n_valid > 0")
        .groupBy("store_id", "tweedie_power", "n_train", "n_valid")
        .agg(
            *alias_expressions(
                best_round="min(struct(valid_rmse, tree_no)).tree_no",
                valid_rmse="min(valid_rmse)",
            )
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY store_id ORDER BY valid_rmse, tweedie_power)"
    )
    return best_rounds_df.join(baseline_df, "store_id").selectExpr(
        "*", f"{rank_expr} = 1 AS chosen"
    )
