"""Shingle sets (hashed word n-grams) and their MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfcast.llm.text import words

SIGNATURE_TOKENS = 128
# The low 16 bits of each token are enough to compare sets that already match on a full 32-bit token.
SHORT_SIGNATURE = f"substring(signature, 1, {2 * SIGNATURE_TOKENS})"
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SIZE = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _HASH_STEP
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_MINHASH_PERMUTATIONS = (
    mix64(np.arange(SIGNATURE_TOKENS, dtype=np.uint64)) | np.uint64(1)
)[:, None]


def word_hashes_sql(fold_case: bool) -> str:
    """Return SQL that hashes each word of the ``text`` column, preserving order."""
    return f"transform({words('lower(text)' if fold_case else 'text')}, word -> xxhash64(word))"


def build_shingle_sets(word_hashes: pa.ListArray, width: int) -> list[np.ndarray]:
    """Return sorted, distinct n-gram hashes per list of word hashes. Lists shorter than ``width`` form one shingle."""
    hashes = word_hashes.values.to_numpy().view(np.uint64)
    offsets = word_hashes.offsets.to_pylist()
    ngram_hashes = _hash_ngrams(hashes[offsets[0] : offsets[-1]], width)
    shingle_sets = []
    for start, stop in zip(offsets, offsets[1:], strict=False):
        if stop - start < width:
            shingle_sets.append(_hash_ngrams(hashes[start:stop], stop - start))
        else:
            shingles = np.sort(
                ngram_hashes[start - offsets[0] : stop - offsets[0] - width + 1]
            )
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
    return shingle_sets


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature with one 32-bit token for each of ``SIGNATURE_TOKENS`` random permutations.

    The probability that two signatures match at a given position equals the Jaccard similarity of their sets. The low
    16 bits of all tokens are stored first, so the ``SHORT_SIGNATURE`` prefix is also a valid signature.
    """
    block_minima = [
        (_MINHASH_PERMUTATIONS * shingles[i : i + _BLOCK_SIZE]).min(axis=1)
        for i in range(0, len(shingles), _BLOCK_SIZE)
    ]
    return (
        np.minimum.reduce(block_minima)
        .astype("<u4")
        .view("<u2")
        .reshape(-1, 2)
        .T.tobytes()
    )


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode signatures into a matrix with one row of tokens each. They must be all full-length or all short."""
    halves = np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(
        len(signatures), -1, SIGNATURE_TOKENS
    )
    return (
        halves[:, 0]
        if halves.shape[1] == 1
        else halves[:, 0] | halves[:, 1].astype(np.uint32) << 16
    )


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for offset in range(width):
        combined = combined * _HASH_STEP + hashes[offset : offset + len(combined)]
    return mix64(combined)
