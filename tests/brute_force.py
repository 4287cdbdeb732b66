"""Naive row-by-row reference implementations of the library's model operations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import permutations

import numpy as np

from shelfcast.columns import recent_mean_windows
from shelfcast.settings import Settings


def goes_left(node: dict, row: dict) -> bool:
    value = row[node["feature"]]
    if value is None:
        return node["missing_left"]
    if isinstance(value, str):
        return value in (node["left_values"] or [])
    return node["threshold"] is not None and value <= node["threshold"]


def leaves(nodes: Sequence[dict], row: dict) -> list[dict]:
    """Return the leaf that a row reaches in each of its store's trees, skipping trees where it reaches none."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    leaf_nodes = []
    for node in nodes:
        if node["store_id"] != row["store_id"] or node["node_depth"] > 0:
            continue
        while node is not None and node["feature"] is not None:
            node = nodes_by_id.get(
                node["left_id" if goes_left(node, row) else "right_id"]
            )
        leaf_nodes += [node] if node else []
    return leaf_nodes


def score(nodes: Sequence[dict], row: dict) -> float:
    return sum(leaf["leaf_value"] or 0 for leaf in leaves(nodes, row))


def forecast(
    nodes: Sequence[dict], rows: Sequence[dict], settings: Settings
) -> dict[tuple[str, int], float]:
    """Return the recursive predictions keyed by ID and day."""
    sales = {(row["id"], row["d"]): row["sales"] for row in rows}
    stores_with_model = {node["store_id"] for node in nodes}
    predictions = {}
    for row in sorted(rows, key=lambda row: row["d"]):
        if row["d"] <= settings.last_day or row["store_id"] not in stores_with_model:
            continue
        means = {}
        for name, (lag, window_size) in recent_mean_windows(settings).items():
            window = [
                sales.get((row["id"], row["d"] - lag - offset))
                for offset in range(window_size)
            ]
            means[name] = None if None in window else sum(window) / window_size
        key = row["id"], row["d"]
        predictions[key] = math.exp(score(nodes, row | means))
        sales[key] = predictions[key] if row["sales"] is None else row["sales"]
    return predictions


def refit_leaves(
    nodes: Sequence[dict], rows: Sequence[dict], rate: float
) -> dict[int, tuple[int, float]]:
    """Return each leaf's row count and updated value after one Newton step per tree, with Tweedie power 1.1."""
    nodes = [node | {"n_rows": 0} for node in nodes]
    for tree_no in sorted({node["tree_no"] for node in nodes}):
        leaf_stats = defaultdict(lambda: np.zeros(3))
        for row in rows:
            raw_score, y = score(nodes, row), row["sales"]
            gradient = math.exp(0.9 * raw_score) - y * math.exp(-0.1 * raw_score)
            hessian = 0.9 * math.exp(0.9 * raw_score) + 0.1 * y * math.exp(
                -0.1 * raw_score
            )
            for leaf in leaves(nodes, row):
                leaf_stats[leaf["node_id"]] += gradient, hessian, 1
        for node in nodes:
            if node["tree_no"] == tree_no and node["node_id"] in leaf_stats:
                gradient, hessian, node["n_rows"] = leaf_stats[node["node_id"]]
                node["leaf_value"] -= rate * gradient / hessian
    return {
        node["node_id"]: (node["n_rows"], node["leaf_value"])
        for node in nodes
        if node["feature"] is None
    }


def shapley_values(nodes: Sequence[dict], row: dict, base_key: str) -> dict[str, float]:
    """Return each feature's mean marginal contribution over all feature permutations, plus the base value."""
    nodes_by_id = {node["node_id"]: node for node in nodes}

    def evaluate(node: dict | None, coalition: Sequence[str]) -> float:
        if node is None or node["feature"] is None:
            return (node and node["leaf_value"]) or 0
        p_left = (
            goes_left(node, row) if node["feature"] in coalition else node["left_share"]
        )
        return p_left * evaluate(nodes_by_id.get(node["left_id"]), coalition) + (
            1 - p_left
        ) * evaluate(nodes_by_id.get(node["right_id"]), coalition)

    def expected_score(coalition: Sequence[str]) -> float:
        return sum(
            evaluate(node, coalition) for node in nodes if node["node_depth"] == 0
        )

    contributions = defaultdict(list)
    for permutation in permutations({node["feature"] for node in nodes} - {None}):
        for i, feature in enumerate(permutation):
            contributions[feature].append(
                expected_score(permutation[: i + 1]) - expected_score(permutation[:i])
            )
    return {feature: np.mean(values) for feature, values in contributions.items()} | {
        base_key: expected_score([])
    }


def mean_tweedie_deviance(
    actual: np.ndarray, predicted: np.ndarray, power: float = 1.1
) -> float:
    """Compute the mean Tweedie deviance."""
    low, high = 1 - power, 2 - power
    return float(
        np.mean(
            2
            * (
                actual**high / (low * high)
                - actual * predicted**low / low
                + predicted**high / high
            )
        )
    )
