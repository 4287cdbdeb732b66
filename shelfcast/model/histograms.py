"""Sparse encoding and split finding for leaf histograms of gradient, hessian and count per feature and bin."""

from __future__ import annotations

import math

import numpy as np

from shelfcast.model.binned import MISSING_BIN
from shelfcast.model.tree import COUNT, GRADIENT, HESSIAN

# Minimum hessian sum per leaf for a stable Newton step, and minimum split gain to rule out noise.
MIN_HESSIAN = 1e-3
MIN_GAIN = 1e-9
# Categories are sorted by Newton step. Smoothing shrinks the steps so that rare categories sort near the middle.
CATEGORY_SMOOTHING = 10.0


def pack_histogram(histogram: np.ndarray) -> bytes:
    """Serialize an integer histogram as a bitmap of non-empty bins followed by the sums of those bins."""
    non_empty = histogram[COUNT] > 0
    return (
        np.packbits(non_empty).tobytes()
        + histogram.reshape(3, -1).compress(non_empty.ravel(), axis=1).tobytes()
    )


def add_packed_histogram(total: np.ndarray, packed: bytes) -> None:
    """Add a packed histogram in place to ``total``, which has one row each for gradient, hessian and count."""
    n_bytes = math.ceil(total.shape[1] / 8)
    non_empty = np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, n_bytes)))
    for bin_totals, sums in zip(
        total, np.frombuffer(packed[n_bytes:], np.int64).reshape(3, -1)
    ):
        bin_totals[non_empty] += sums


def find_best_split(histogram: np.ndarray, is_text: np.ndarray, min_rows: int) -> dict:
    """Return the highest-gain split for a leaf's histogram, or a result with gain 0 if no split qualifies.

    Numeric bins are scanned in their natural order, and categorical bins are sorted by Newton step.
    Missing values are evaluated on both sides of each split.
    """
    total = histogram[:, 0].sum(axis=1)
    missing = histogram[:, :, :1]
    non_missing = histogram[:, :, 1:].copy()
    order = np.tile(np.arange(non_missing.shape[2]), (len(is_text), 1))
    cat_hist = non_missing[:, is_text]
    steps = np.where(
        cat_hist[COUNT] > 0,
        cat_hist[GRADIENT] / (cat_hist[HESSIAN] + CATEGORY_SMOOTHING),
        np.inf,
    )
    order[is_text] = steps.argsort(axis=1, kind="stable")
    non_missing[:, is_text] = np.take_along_axis(cat_hist, order[is_text][None], axis=2)

    cumulative = non_missing.cumsum(axis=2)
    left = np.stack([cumulative, cumulative + missing], axis=-1)
    right = total[:, None, None, None] - left
    is_valid = (np.minimum(left[COUNT], right[COUNT]) >= min_rows) & (
        non_missing[COUNT, :, :, None] > 0
    )
    is_valid &= np.minimum(left[HESSIAN], right[HESSIAN]) >= MIN_HESSIAN
    result = {"sums": total, "gain": 0.0, "input": 0}
    if not is_valid.any():
        return result
    left = left[:, is_valid]
    right = right[:, is_valid]
    gains = _structure_score(left) + _structure_score(right) - _structure_score(total)
    best = gains.argmax()
    if gains[best] < MIN_GAIN:
        return result

    feature_idx, split_bin, missing_left = np.argwhere(is_valid)[best]
    left, right = left[:, best], right[:, best]
    goes_left = np.zeros(histogram.shape[2], bool)
    goes_left[1 + order[feature_idx, : split_bin + 1]] = True
    goes_left[MISSING_BIN] = missing_left
    if not histogram[COUNT, feature_idx, MISSING_BIN]:
        goes_left[MISSING_BIN] = left[COUNT] > right[COUNT]
    return result | {
        "gain": gains[best],
        "input": feature_idx,
        "goes_right": np.packbits(~goes_left).tobytes(),
        "left_sums": left,
    }


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return np.square(sums[GRADIENT]) / sums[HESSIAN]
