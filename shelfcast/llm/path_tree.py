"""Task-local tree traversal for a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

A *bucket* holds the sets that share a *path* of signature tokens. It is split on tokens sampled by its path, so that
a pair at the threshold collides in one child on average. Splitting stops at a small bucket, which is compared
pairwise, or at a *dense cluster*: a bucket whose sets are all similar to one *hub* set, so that further splits would
barely shrink it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from shelfcast.llm.shingles import SIGNATURE_TOKENS, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for the similarity join."""

    threshold: float = 0.8
    shingle_words: int = 5
    fold_case: bool = True
    # Expected fraction of links found if all are exactly at the threshold. More similar pairs are found sooner.
    recall: float = 0.999
    # Buckets with at most this many sets are compared pairwise.
    small_bucket: int = 32
    # Buckets with at most this many sets are processed in one task. Larger ones are split in their current partitions.
    task_bucket: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if self.shingle_words < 1 or not 2 <= self.small_bucket <= self.task_bucket:
            raise ValueError(
                "shingles need a word, and buckets 2 <= small_bucket <= task_bucket"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def candidate_tokens(self) -> int:
        """Minimum matching tokens for a candidate pair. This filter uses 5% of the false negative budget."""
        return int(np.searchsorted(np.cumsum(self._token_odds), (1 - self.recall) / 20))

    @cached_property
    def crowd_tokens(self) -> int:
        """Minimum number of tokens that each set in a dense cluster shares with its hub."""
        return math.ceil(0.75 * self.candidate_tokens)

    def runs_for(
        self, pairs_by_depth: Mapping[int, int], completed_runs: int = 1
    ) -> int:
        """Estimate the total runs needed to reach the target recall from the pairs found so far at each leaf depth."""
        estimated_pairs = {
            depth: n / self._chance(depth, completed_runs)
            for depth, n in pairs_by_depth.items()
        }
        target_pairs, runs = self.recall * sum(estimated_pairs.values()), completed_runs
        while (
            sum(n * self._chance(depth, runs) for depth, n in estimated_pairs.items())
            < target_pairs
        ):
            runs += 1
        return runs

    def _chance(self, depth: int, runs: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any run and is not pruned."""
        match_rate = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        extra_branch_prob, full_branches = math.modf(1 / self.threshold)
        collision_prob = np.ones_like(match_rate)
        for _ in range(depth):
            collision_prob = 1 - (1 - match_rate * collision_prob) ** full_branches * (
                1 - extra_branch_prob * match_rate * collision_prob
            )
        return float(
            (self._token_odds * (1 - (1 - collision_prob) ** runs))[
                self.candidate_tokens :
            ].sum()
        )

    @cached_property
    def _token_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching tokens for a pair at the threshold."""
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def compute_root_paths(runs: range, similarity: SimilarityConfig) -> np.ndarray:
    """Return each run's root path, shared by all sets."""
    return mix64(mix64(np.array(runs, np.uint64)) ^ np.uint64(similarity.seed % 2**64))


def split(
    paths: np.ndarray,
    rows: np.ndarray,
    tokens: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return child paths and their row indices for ``rows`` of ``tokens``. Each path samples 1 / threshold tokens."""
    child_paths, child_rows = [], []
    branching_factor = 1 / similarity.threshold
    for branch in range(math.ceil(branching_factor)):
        hashes = mix64(paths + np.uint64(branch))
        is_sampled = hashes / 2.0**64 <= branching_factor - branch
        sampled_tokens = tokens[
            rows[is_sampled], hashes[is_sampled] % np.uint64(SIGNATURE_TOKENS)
        ]
        child_paths.append(mix64(hashes[is_sampled] ^ sampled_tokens))
        child_rows.append(rows[is_sampled])
    return np.concatenate(child_paths), np.concatenate(child_rows)


def search_buckets(
    paths: np.ndarray, tokens: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, bool, int]]:
    """Split complete buckets down to their leaves. ``tokens`` has one row per set.

    Yields two arrays of row indices, a flag that is true for dense cluster member-to-hub edges and false for
    candidate pairs, and the depth relative to the input buckets.
    """
    rows, depth = np.arange(len(paths)), 0
    fingerprints = tokens.sum(axis=1, dtype=np.uint64)
    while len(rows):
        order = np.lexsort((mix64(fingerprints[rows] ^ paths), paths))
        paths, rows = paths[order], rows[order]
        bucket_starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
        bucket_sizes = np.diff(bucket_starts, append=len(paths))
        is_small = np.repeat(bucket_sizes <= similarity.small_bucket, bucket_sizes)
        yield *_find_candidate_pairs(
            paths[is_small], rows[is_small], tokens, similarity
        ), False, depth

        hubs = np.repeat(rows[bucket_starts], bucket_sizes)
        is_near_hub = (
            _count_matching_tokens(tokens, rows, hubs) >= similarity.crowd_tokens
        )
        is_dense = (
            np.repeat(np.logical_and.reduceat(is_near_hub, bucket_starts), bucket_sizes)
            & ~is_small
        )
        yield rows[is_dense], hubs[is_dense], True, depth

        needs_split = ~is_small & ~is_dense
        paths, rows = split(paths[needs_split], rows[needs_split], tokens, similarity)
        depth += 1


def _find_candidate_pairs(
    paths: np.ndarray,
    rows: np.ndarray,
    tokens: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs within small, contiguous buckets and return those that pass the signature filter."""
    left_rows, right_rows = [rows[:0]], [rows[:0]]
    for offset in range(1, similarity.small_bucket):
        same_bucket = np.flatnonzero(paths[offset:] == paths[:-offset])
        left = rows[same_bucket]
        right = rows[same_bucket + offset]
        is_candidate = (
            _count_matching_tokens(tokens, left, right) >= similarity.candidate_tokens
        )
        left_rows.append(left[is_candidate])
        right_rows.append(right[is_candidate])
    return np.concatenate(left_rows), np.concatenate(right_rows)


def _count_matching_tokens(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return (tokens[left] == tokens[right]).sum(axis=1)
