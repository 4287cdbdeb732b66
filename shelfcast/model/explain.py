"""Forecast explanations based on exact SHAP values of a forest's raw score.

When a feature is left out of a coalition, a row follows both branches of each split on that feature, weighted by the
fraction of historical rows in each branch (Lundberg et al., 2020). If each feature is included with probability t, the
expected score is a polynomial in t, and a feature's Shapley value is its marginal contribution integrated over t.
Gauss-Legendre quadrature evaluates that integral exactly with a few points and one traversal per tree.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.model.batches import MODEL_KEY
from shelfcast.model.diagnostics import with_row_counts
from shelfcast.model.forest import Forest
from shelfcast.model.models import Models
from shelfcast.model.recursive import HorizonForecast, apply_to_horizon
from shelfcast.settings import Settings

BASE_FEATURE = "(base)"
ROWS_PER_TRAVERSAL = 4096


def explain_forecast(
    tail_df: DataFrame, history_df: DataFrame, models: Models, settings: Settings
) -> DataFrame:
    """Decompose each recursive prediction into a ``factor`` per ``feature`` its model uses, plus ``BASE_FEATURE``.

    A prediction is the product of its factors. Branch weights are computed from ``history_df``.
    """

    def kernel(
        forest: Forest, series: pa.RecordBatch, horizon: HorizonForecast
    ) -> dict:
        chunks = np.array_split(
            horizon.inputs, len(horizon.inputs) // ROWS_PER_TRAVERSAL + 1
        )
        shap_values = np.concatenate(
            [compute_shapley_values(forest, chunk) for chunk in chunks]
        )
        row_indices, feature_indices = np.divmod(
            np.arange(shap_values.size), shap_values.shape[1]
        )
        return {
            "id": series["id"].take(horizon.series_of[row_indices]),
            "d": horizon.rows["d"].take(row_indices),
            "feature": pa.array([*forest.inputs, BASE_FEATURE]).take(feature_indices),
            settings.group: series[MODEL_KEY].take(horizon.series_of[row_indices]),
            "factor": np.exp(shap_values.ravel()),
        }

    weighted_models = replace(models, trees=with_row_counts(history_df, models))
    schema = f"id string, d int, feature string, {settings.group} string, factor double"
    return apply_to_horizon(tail_df, weighted_models, settings, kernel, schema)


def compute_shapley_values(forest: Forest, matrix: np.ndarray) -> np.ndarray:
    """Return each row's Shapley values, with one column per feature and the base value in the last column."""
    points, weights = np.polynomial.legendre.leggauss(
        min(forest.levels, len(forest.inputs)) // 2 + 1
    )
    # Append a zero-weight point at t = 0 (the empty coalition) to compute the base value.
    inclusion_probs, weights = np.append((points + 1) / 2, 0), np.append(weights / 2, 0)
    shap_values = np.zeros((len(matrix), len(forest.inputs) + 1))
    initial_state = 1.0, np.ones((len(matrix), 1), bool)

    def compute_factor_and_effect(
        cover_fraction: float, on_path: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's factor in the path weight and the relative effect of including that feature."""
        factor = cover_fraction + (on_path - cover_fraction) * inclusion_probs
        return factor, _safe_divide(on_path - cover_fraction, factor)

    def traverse(
        node: int,
        path_weight: np.ndarray,
        path_states: dict[int, tuple[float, np.ndarray]],
    ) -> np.ndarray:
        """Accumulate a subtree's SHAP values and return its contribution to the expected score.

        ``path_states`` maps each feature on the path to its cover fraction and a mask of the rows matching its splits.
        """
        if not forest.is_split[node]:
            return forest.value[node] * path_weight
        feature, total = forest.tested[node], 0
        cover_fraction, on_path = path_states.get(feature, initial_state)
        prev_factor, prev_effect = compute_factor_and_effect(cover_fraction, on_path)
        left_mask = forest.goes_left(np.full(len(matrix), node), matrix[:, feature])[
            :, None
        ]
        branches = (1 - forest.left_share[node], ~left_mask), (
            forest.left_share[node],
            left_mask,
        )
        for child, (branch_fraction, branch_mask) in zip(
            forest.children[2 * node : 2 * node + 2], branches
        ):
            state = cover_fraction * branch_fraction, on_path & branch_mask
            factor, effect = compute_factor_and_effect(*state)
            score = traverse(
                child,
                path_weight * _safe_divide(factor, prev_factor),
                path_states | {feature: state},
            )
            shap_values[:, feature] += (score * (effect - prev_effect)) @ weights
            total = total + score
        return total

    for root in forest.roots:
        shap_values[:, -1] += traverse(
            root, np.ones((len(matrix), len(inclusion_probs))), {}
        )[:, -1]
    return shap_values


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 for a zero denominator because such a path is unreachable."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=denominator != 0
    )
