"""Binned training data, scanned on every boosting pass: blocks of rows with one byte per feature."""

from __future__ import annotations

import json
import sys
from collections.abc import Collection, Container, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.model.batches import (
    as_floats,
    deserialize_array,
    is_text,
    index_in,
    serialize_array,
)

MISSING_BIN = 0
# Significant bits in a training bin edge, enough to distinguish values that differ by 0.8%.
EDGE_BITS = 8
# A feature counts as slowly changing in a block if it stays in one bin for at least this many rows on average.
MIN_AVG_RUN_LENGTH = 128


def round_up_to_bin_edge(values: np.ndarray) -> np.ndarray:
    """Round each value up to the nearest representable bin edge."""
    mantissas, exponents = np.frexp(values)
    return np.ldexp(np.ceil(np.ldexp(mantissas, EDGE_BITS)), exponents - EDGE_BITS)


def dictionary_encode_feature(column: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode a feature with compact codes. Numeric values are rounded up, but never across a bin edge."""
    encoded = column.dictionary_encode(null_encoding="encode")
    values = encoded.dictionary
    codes = np.arange(len(encoded.dictionary))
    if not is_text(column):
        values, codes = np.unique(
            round_up_to_bin_edge(as_floats(values)), return_inverse=True
        )
    compact_codes = codes.astype(np.min_scalar_type(len(values)))
    return pa.DictionaryArray.from_arrays(
        compact_codes.take(encoded.indices.to_numpy()), values, safe=False
    )


def find_constant_runs(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of slowly changing features and the start index of each run in which they are all constant."""
    changes = bins[:, 1:] != bins[:, :-1]
    slowly_changing = np.array(
        [
            np.count_nonzero(mask) * MIN_AVG_RUN_LENGTH <= bins.shape[1]
            for mask in changes
        ],
        bool,
    )
    return slowly_changing, np.flatnonzero(
        np.append(True, changes[slowly_changing].any(axis=0))
    )


@dataclass(frozen=True)
class Binning:
    """Bin definitions for one model.

    Bin 0 holds missing values. A categorical feature's last bin holds categories not seen during training.

    Attributes:
        edges: Upper bin edges for each numeric feature.
        categories: Distinct values of each categorical feature.
        category_bins: Bin index for each value in ``categories``.
    """

    inputs: tuple[str, ...]
    text_inputs: frozenset[str]
    max_bins: int
    edges: dict[str, np.ndarray] = field(default_factory=dict)
    categories: dict[str, pa.StringArray] = field(default_factory=dict)
    category_bins: dict[str, np.ndarray] = field(default_factory=dict)

    def apply(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the bin index of every feature and row in a batch encoded with ``dictionary_encode_feature``."""
        bins = np.empty((len(self.inputs), batch.num_rows), np.uint8)
        for idx, name in enumerate(self.inputs):
            dictionary = batch[name].dictionary
            if is_text(dictionary):
                category_indices = index_in(
                    dictionary, self.categories.get(name, dictionary[:0])
                )
                bin_ids = np.append(
                    self.category_bins.get(name, []), self.max_bins
                ).take(category_indices)
                missing = dictionary.is_null().to_numpy(zero_copy_only=False)
            else:
                values = as_floats(dictionary)
                bin_ids = np.searchsorted(self.edges.get(name, []), values) + 1
                missing = np.isnan(values)
            bins[idx] = (
                np.where(missing, MISSING_BIN, bin_ids)
                .astype(np.uint8)
                .take(batch[name].indices.to_numpy())
            )
        return bins

    def threshold(self, feature: str | None, goes_left: np.ndarray) -> float | None:
        """Convert a mask of left-child bins to an inclusive split threshold. Return None for non-numeric features."""
        if feature is None or feature in self.text_inputs:
            return None
        edges = self.edges.get(feature, [])
        edge_idx = int(goes_left[1:].sum()) - 1
        return float(edges[edge_idx]) if edge_idx < len(edges) else sys.float_info.max

    def left_values(
        self, feature: str | None, goes_left: np.ndarray
    ) -> list[str] | None:
        """Convert a mask of left-child bins to their categories. Return None for non-categorical features."""
        if feature not in self.text_inputs:
            return None
        return (
            self.categories[feature]
            .filter(goes_left[self.category_bins[feature]])
            .to_pylist()
        )


@dataclass(frozen=True)
class Block:
    """A block of binned training rows from a single store.

    Attributes:
        group: Index of the store among those trained together.
        bins: Bin indices of shape (features, rows). Features pruned by ``select_block_features`` are undefined.
        scores: Raw scores, with one row per candidate model of the store.
        ticket: Hash of each row's key, which determines the trees that sample the row.
        train: Mask of rows used for training.
        valid: Mask of rows included in the validation error.
        steady: Mask of features whose bin is constant within each run of rows, such as series-level attributes.
        run_starts: Index of the first row of each run.
    """

    group: int
    bins: np.ndarray
    scores: np.ndarray
    label: np.ndarray
    ticket: np.ndarray
    train: np.ndarray
    valid: np.ndarray
    steady: np.ndarray
    run_starts: np.ndarray

    ARRAYS = {"scores": "f8", "label": "f8", "ticket": "u4", "train": "?", "valid": "?"}
    ARRAYS |= {"steady": "?", "run_starts": "i4"}
    SCHEMA = ", ".join(
        ["group int", "bins array<binary>", *(f"{name} binary" for name in ARRAYS)]
    )

    def as_row(self) -> dict:
        """Serialize the block to the columns of a single-row batch, with a separate binary value per feature."""
        bins = pa.array(
            [[serialize_array(feature_bins) for feature_bins in self.bins]],
            pa.list_(pa.binary()),
        )
        blobs = {
            name: [serialize_array(getattr(self, name).astype(dtype, copy=False))]
            for name, dtype in self.ARRAYS.items()
        }
        return {"group": pa.array([self.group], pa.int32()), "bins": bins} | blobs

    @classmethod
    def read(
        cls, batches: Iterable[pa.RecordBatch], groups: Container[int] | None = None
    ) -> Iterator[Block]:
        """Deserialize the blocks in a task's batches, optionally filtering to the given groups."""
        for batch in batches:
            for row_idx, group in enumerate(batch["group"].to_pylist()):
                if groups is not None and group not in groups:
                    continue
                arrays = {
                    name: deserialize_array(batch[name][row_idx], dtype)
                    for name, dtype in cls.ARRAYS.items()
                }
                blobs = batch["bins"][row_idx].values
                n_rows = len(arrays["label"])
                arrays["scores"], bins = arrays["scores"].reshape(-1, n_rows), np.empty(
                    (len(blobs), n_rows), np.uint8
                )
                for feature_idx, blob in enumerate(blobs):
                    if blob.is_valid:
                        bins[feature_idx] = deserialize_array(blob, "u1")
                yield cls(group, bins, **arrays)


def select_block_features(
    blocks: DataFrame, features_by_group: Mapping[int, Collection[int]]
) -> DataFrame:
    """Filter blocks to the given groups and feature indices. Pruned features are never transferred to Python."""
    feature_indices = (
        features_by_group.get(group, ()) for group in range(max(features_by_group) + 1)
    )
    masks = [
        [int(idx in indices) for idx in range(max(indices, default=-1) + 1)]
        for indices in feature_indices
    ]
    mask_expr = f"from_json('{json.dumps(masks)}', 'array<array<int>>')[`group`]"
    pruned_bins = F.expr(
        f"zip_with(bins, {mask_expr}, (cell, wanted) -> if(wanted = 1, cell, NULL))"
    )
    return blocks.filter(F.col("group").isin(sorted(features_by_group))).withColumn(
        "bins", pruned_bins
    )
