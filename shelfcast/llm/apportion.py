"""Budget allocation across sources: capped fractional targets, and integer block counts by the Sainte-Lague method."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

ROUNDING_TOLERANCE = 1e-14


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], budget: int
) -> list[float]:
    """Split the budget by weight, redistributing any excess over a cap to sources with spare capacity."""
    targets = [0.0] * len(weights)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        target = min(remaining_budget * positive_weights[i] / remaining_weight, caps[i])
        targets[i] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def apportion_sainte_lague(
    weights: Sequence[float], seats: int, caps: Sequence[int]
) -> np.ndarray:
    """Assign each seat to the highest quotient weight / (2 * allocated seats + 1) among entries below their caps.

    Ties go to the earlier entry. A binary search for the divisor allocates nearly all seats. Only the last few,
    where floating-point rounding could matter, are assigned individually using exact quotients.
    """
    weights = np.asarray(weights, float)
    caps = np.where(weights > 0, np.asarray(caps, np.int64), 0)
    if seats >= caps.sum():
        return caps

    def count_seats(scale: float) -> np.ndarray:
        return np.minimum(np.floor(weights * scale + 0.5), caps).astype(np.int64)

    low = 0.0
    high = (seats + 1) / weights[weights > 0].min()
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if count_seats(middle).sum() <= seats else (low, middle)
        )
    allocated = count_seats(low * (1 - ROUNDING_TOLERANCE))
    max_seats = count_seats(high * (1 + ROUNDING_TOLERANCE))
    candidates = [
        (i, seat)
        for i in np.flatnonzero(max_seats > allocated)
        for seat in range(allocated[i], max_seats[i])
    ]
    candidates.sort(
        key=lambda candidate: -Fraction(weights[candidate[0]]) / (2 * candidate[1] + 1)
    )
    for i, _ in candidates[: seats - allocated.sum()]:
        allocated[i] += 1
    return allocated


def allocate_shard_quotas(
    weights: Sequence[float], n_blocks: int, caps: Sequence[int], n_shards: int
) -> np.ndarray:
    """Return block counts by source and shard. Shards fill in allocation order, so any prefix is also proportional."""
    n_blocks = min(
        n_blocks,
        sum(cap for cap, weight in zip(caps, weights, strict=True) if weight > 0),
    )
    cumulative = [
        apportion_sainte_lague(weights, n_blocks * shard // n_shards, caps)
        for shard in range(n_shards + 1)
    ]
    return np.diff(np.stack(cumulative, axis=1), axis=1)
