"""A counting quotient filter with bulk construction and lossless merging (Pandey et al., SIGMOD 2017).

A fingerprint's high bits (the quotient) are stored as a single bit in ``occupied``. Remainders with the same quotient
form a sorted run, whose last entry is marked in ``run_ends``. The filter is immutable, so runs need no gaps for inserts.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class QuotientFilter:
    """Exact counts for a multiset of fingerprints, each ``quotient_bits + remainder_bits`` bits wide."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, width: int, counts: np.ndarray | None = None
    ) -> QuotientFilter:
        """Build a filter from unsigned ``width``-bit fingerprints, optionally weighted by ``counts``."""
        # A stable sort takes advantage of presorted runs, such as the fingerprints of filters being merged.
        order = np.argsort(fingerprints, kind="stable")
        is_run_end = _find_run_ends(fingerprints[order])
        cumulative_counts = (
            np.flatnonzero(is_run_end) + 1
            if counts is None
            else np.cumsum(counts[order])[is_run_end]
        )
        distinct = fingerprints[order[is_run_end]]
        quotient_bits = min(width, max(1, len(distinct).bit_length()))
        remainder_bits = width - quotient_bits
        quotients, remainders = np.divmod(distinct, np.uint64(1 << remainder_bits))
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        totals = np.diff(cumulative_counts, prepend=0)
        return cls(
            quotient_bits,
            remainder_bits,
            occupied,
            _find_run_ends(quotients),
            remainders,
            totals,
        )

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing their counts. The result is resized by moving remainder bits to the quotient."""
        (width,) = {qf.quotient_bits + qf.remainder_bits for qf in filters}
        fingerprints = np.concatenate([qf.fingerprints() for qf in filters])
        return cls.build(
            fingerprints, width, np.concatenate([qf.counts for qf in filters])
        )

    def fingerprints(self) -> np.ndarray:
        """Return the distinct fingerprints in ascending order, aligned with ``counts``."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run_indices]
        return quotients << np.uint64(self.remainder_bits) | self.remainders

    def to_bytes(self) -> bytes:
        """Serialise the filter as bit vectors, byte-aligned remainders, and counters only for counts above one."""
        is_repeated = self.counts > 1
        flags = np.packbits(np.concatenate([self.occupied, self.run_ends, is_repeated]))
        remainders = (
            self.remainders.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : (self.remainder_bits + 7) // 8]
        )
        header = _HEADER.pack(self.quotient_bits, self.remainder_bits, len(self.counts))
        return (
            header
            + flags.tobytes()
            + remainders.tobytes()
            + self.counts[is_repeated].astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> QuotientFilter:
        """Deserialise a filter written by ``to_bytes``."""
        quotient_bits, remainder_bits, n = _HEADER.unpack_from(content)
        n_slots = 1 << quotient_bits
        n_bytes = (remainder_bits + 7) // 8
        body = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        flags, packed, counters = np.split(
            body, np.cumsum([(n_slots + 2 * n + 7) // 8, n * n_bytes])
        )
        occupied, run_ends, is_repeated, _ = np.split(
            np.unpackbits(flags).astype(bool), np.cumsum([n_slots, n, n])
        )
        remainders = np.zeros((n, 8), np.uint8)
        remainders[:, :n_bytes] = packed.reshape(n, n_bytes)
        counts = np.ones(n, np.int64)
        counts[is_repeated] = np.frombuffer(counters.tobytes(), "<i8")
        return cls(
            quotient_bits,
            remainder_bits,
            occupied,
            run_ends,
            remainders.view("<u8").ravel(),
            counts,
        )


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    is_run_end = np.ones(len(values), bool)
    is_run_end[:-1] = values[1:] != values[:-1]
    return is_run_end
