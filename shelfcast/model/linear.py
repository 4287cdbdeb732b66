"""A small log-linear Tweedie model used as a baseline for the boosted trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.functions.names import alias_expressions
from shelfcast.sources.scratch import materialize_to_parquet

TERMS = {
    "log_recent_mean": "ln(0.1D + greatest(rolling_mean_tmp_1_7, 0))",
    "log_rolling_mean": "ln(0.1D + greatest(rolling_mean_30, 0))",
    "relative_price": "price_norm",
    "weekend": "double(tm_w_end)",
}
USABLE_ROW_FILTER = "rolling_mean_tmp_1_7 IS NOT NULL AND rolling_mean_30 IS NOT NULL AND price_norm IS NOT NULL"

MAX_ITERATIONS = 100
TOLERANCE = 1e-10
MIN_MEAN = 1e-16
# Relative singular value cutoff. Linear combinations of terms below it are rounding noise and get no coefficient.
COLLINEARITY_TOLERANCE = 1e-12


def fit_linear(train_df: DataFrame, power: float) -> dict[str, float]:
    """Fit the ``intercept`` and term coefficients by minimizing total deviance on rows matching ``USABLE_ROW_FILTER``.

    Constant terms are collinear with the intercept and get a coefficient of 0. Uses iteratively reweighted
    least squares (IRLS), where each iteration aggregates about twenty sums over all rows.
    """
    coefficients = dict.fromkeys(["intercept", *TERMS], 0.0)
    df = materialize_to_parquet(
        train_df.filter(USABLE_ROW_FILTER).select(
            *alias_expressions(label="sales", **TERMS)
        )
    )
    stats = df.agg(
        *alias_expressions(
            mean="avg(label)", **{name: f"min({name}) < max({name})" for name in TERMS}
        )
    ).first()
    terms = [name for name in TERMS if stats[name]]
    if not terms:
        return coefficients | {"intercept": math.log(stats.mean) if stats.mean else 0.0}
    design = ["1D", *terms]
    beta = _solve_weighted_least_squares(
        df.selectExpr(
            "*", "1D AS weight", "ln(if(label = 0, 0.1D, label)) AS response"
        ),
        design,
    )
    for _ in range(MAX_ITERATIONS):
        score_expr = " + ".join(
            f"{value!r}D * {term}" for value, term in zip(beta.tolist(), design)
        )
        scored_df = df.selectExpr(
            "*", f"greatest({score_expr}, {math.log(MIN_MEAN)!r}D) AS score"
        )
        irls_columns = alias_expressions(
            weight=f"exp({2 - power!r}D * score)", response="label * exp(-score) - 1"
        )
        step = _solve_weighted_least_squares(
            scored_df.select("*", *irls_columns), design
        )
        beta += step
        if np.abs(step).max() < TOLERANCE:
            break
    return coefficients | dict(zip(["intercept", *terms], beta.tolist()))


def predict_linear(df: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Return the rows matching ``USABLE_ROW_FILTER`` with a ``prediction`` column added."""
    terms = [
        f"{coefficients['intercept']!r}D",
        *(f"{coefficients[name]!r}D * {term}" for name, term in TERMS.items()),
    ]
    return df.filter(USABLE_ROW_FILTER).selectExpr(
        "*", f"exp({' + '.join(terms)}) AS prediction"
    )


def _solve_weighted_least_squares(df: DataFrame, design: Sequence[str]) -> np.ndarray:
    """Regress ``response`` on ``design``, weighted by ``weight``, building the normal equations in one aggregation."""
    pairs = list(combinations_with_replacement(range(len(design) + 1), 2))[:-1]
    columns = [*design, "response"]
    sums = df.selectExpr(
        *(f"sum(weight * {columns[i]} * {columns[j]})" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = total
    return np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=COLLINEARITY_TOLERANCE
    )[0]
