from types import SimpleNamespace

import numpy as np
import pytest

from shelfcast.model import splits
from shelfcast.model.binned import find_constant_runs
from shelfcast.settings import Boosting


@pytest.mark.parametrize("n_rows", [0, 5, 1500])
@pytest.mark.parametrize("run_lengths", [(1, 1000, 2, 600), (1, 3), (3000, 500)])
def test_histogram_aggregation_over_constant_runs_matches_row_wise_sums(
    n_rows, run_lengths
):
    rng = np.random.default_rng(n_rows)
    bins = np.stack(
        [
            rng.integers(0, 9, 3000 // length, np.uint8).repeat(length)
            for length in run_lengths
        ]
    )
    has_long_runs, run_starts = find_constant_runs(bins)
    assert (
        has_long_runs.tolist() == [length >= 500 for length in run_lengths]
        and len(run_starts) < 10
    )

    rows = np.sort(rng.permutation(3000)[:n_rows])
    leaves = rng.integers(0, 3, n_rows)
    gradients, hessians = rng.integers(-1000, 1000, (2, n_rows))
    expected = np.zeros((3, 3, len(bins), 9), np.int64)
    for row, leaf, gradient, hessian in zip(rows, leaves, gradients, hessians):
        for feature_index, bin_index in enumerate(bins[:, row]):
            expected[leaf, :, feature_index, bin_index] += gradient, hessian, 1

    boosting_round = splits.BoostingRound.draw(
        1, Boosting(max_bins=8, input_fraction=1), [1.1], np.zeros(len(bins), bool), []
    )
    histogram = splits._Histogram(boosting_round, SimpleNamespace(leaves=np.arange(3)))
    block = SimpleNamespace(bins=bins, steady=has_long_runs, run_starts=run_starts)
    histogram.add_block(block, rows, leaves, gradients + 1j * hessians)
    sums_by_leaf = {leaf: sums.tolist() for leaf, sums in histogram.by_leaf()}
    assert sums_by_leaf == {
        leaf: expected[leaf].tolist() for leaf in set(leaves.tolist())
    }
