"""The Tweedie loss with a log link, for a variance power between 1 and 2.

It suits sales that are often exactly zero and otherwise skewed. A model's score is the log of its prediction.
"""

from __future__ import annotations

import numpy as np

FIXED_POINT_SCALE = 2.0**20


def derivatives(
    label: np.ndarray, score: np.ndarray, power: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and hessian of the loss with respect to each row's score."""
    observed = label * np.exp((1 - power) * score)
    expected = np.exp((2 - power) * score)
    return expected - observed, (2 - power) * expected + (power - 1) * observed


def round_to_fixed_point(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-20 so sums are exact in any order, up to 2^33 in a double or 2^44 in a long double.

    This prevents row partitioning from affecting the choice between two splits with equal gain.
    """
    return np.rint(values * FIXED_POINT_SCALE) / FIXED_POINT_SCALE
