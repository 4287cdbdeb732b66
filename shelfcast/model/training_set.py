"""Training data and its conversion to dictionary-encoded chunks and binned blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ROW_KEY, SERIES_COLUMNS, builtin_feature_names
from shelfcast.functions.names import sql_column_list, quoted
from shelfcast.model.batches import (
    MODEL_KEY,
    as_floats,
    map_chunks,
    pack_rows,
    unpack_rows,
)
from shelfcast.model.binned import (
    Binning,
    Block,
    dictionary_encode_feature,
    find_constant_runs,
)
from shelfcast.model.forest import Forest
from shelfcast.model.models import Models
from shelfcast.operators.packed import PACKED_COLUMNS, PackedFeatures, TrainingDays
from shelfcast.settings import Settings
from shelfcast.sources.scratch import checkpoint

LABEL = "_label"
TRAIN = "_train"
CHUNK_SCHEMA = f"{MODEL_KEY} string, chunk binary"
# Approximate maximum number of rows per chunk when expanding packed series.
ROWS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows and the roles of their columns. ``owner``, ``train`` and ``valid`` are SQL expressions.

    Attributes:
        rows: Modelling rows with ``id``, ``d`` and a non-negative ``label``.
        owner: The model key, which identifies the model that a row belongs to.
        train: Predicate that selects training rows.
        valid: Predicate that selects validation rows. These may overlap with the training rows.
        start: Warm-start models that provide initial scores. Rows without such a model start from 0.
        owners: Keys of the models to fit. Providing them avoids a pass over the data.
        rows_of: Builds the rows for the given model keys without reading the rest, distributed across all cores.
        categories: Extra ``column_name`` and ``category`` values to include in the saved category dictionary.
        notes: Extra metadata to save with the models.
        packed_of: Builds the same rows for the given model keys packed by series, which is far cheaper to encode.
    """

    rows: DataFrame
    inputs: Sequence[str]
    owner: str = "store_id"
    train: str = "true"
    valid: str = "false"
    start: Models | None = None
    label: str = "sales"
    owners: Sequence[str] | None = None
    rows_of: Callable[[Sequence[str]], DataFrame] | None = None
    categories: DataFrame | None = None
    notes: Mapping[str, object] = field(default_factory=dict)
    packed_of: Callable[[Sequence[str]], PackedFeatures | None] | None = None

    @cached_property
    def all_owners(self) -> list[str]:
        """The sorted keys of the models to fit. Some may have no training rows."""
        if self.owners is not None:
            return sorted(self.owners)
        return sorted(
            row[0] for row in self.rows.selectExpr(self.owner).distinct().collect()
        )

    def of(self, model_keys: Sequence[str]) -> TrainingSet:
        """Return the subset for the given model keys, repartitioned to use all cores."""
        if sorted(model_keys) == self.all_owners:
            return self
        if self.rows_of is not None:
            return replace(self, rows=self.rows_of(model_keys), owners=model_keys)
        key_col = F.expr(self.owner)
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        subset_df = self.rows.filter(key_col.isin(list(model_keys))).repartitionByRange(
            n_cores, key_col, *ROW_KEY
        )
        return replace(
            self, rows=subset_df.sortWithinPartitions(key_col), owners=model_keys
        )

    @cached_property
    def text_inputs(self) -> frozenset[str]:
        """The names of the categorical (string) features."""
        return frozenset(
            name
            for name, dtype in self.rows.dtypes
            if dtype == "string" and name in self.inputs
        )

    def binnings(self, bins_df: DataFrame, max_bins: int) -> dict[str, Binning]:
        """Collect ``compute_training_bins`` output into a ``Binning`` per model with training rows, sorted by key."""
        table = bins_df.selectExpr(
            "store_id", "feature", "edges", "categories.text", "categories.bin"
        ).toArrow()
        binnings: dict[str, Binning] = {}
        for row in zip(*table.sort_by("store_id").columns):
            owner, feature, edges, categories, category_bins = (
                scalar.as_py() for scalar in row
            )
            binning = binnings.get(owner) or Binning(
                tuple(self.inputs), self.text_inputs, max_bins
            )
            binnings[owner], binning.edges[feature] = binning, np.array(edges)
            if categories:
                binning.categories[feature], binning.category_bins[feature] = pa.array(
                    categories
                ), np.array(category_bins, np.uint8)
        return binnings

    def blocks(
        self, binnings: Broadcast[dict[str, Binning]], n_candidates: int
    ) -> DataFrame:
        """Bin the rows of the models in ``binnings`` into ``Block`` rows, with a score for each candidate model."""
        groups = {owner: group for group, owner in enumerate(binnings.value)}

        def bin_rows(owner: str, chunk: pa.RecordBatch) -> dict:
            bins = binnings.value[owner].apply(chunk)
            is_run_constant, run_starts = find_constant_runs(bins)
            block = Block(
                group=groups[owner],
                bins=bins,
                scores=np.tile(as_floats(chunk["_offset"]), (n_candidates, 1)),
                label=as_floats(chunk[LABEL]),
                ticket=chunk["_ticket"].to_numpy(),
                train=chunk[TRAIN].to_numpy(zero_copy_only=False),
                valid=chunk["_valid"].to_numpy(zero_copy_only=False),
                steady=is_run_constant,
                run_starts=run_starts,
            )
            return block.as_row()

        return self.map_chunks(bin_rows, Block.SCHEMA, list(groups))

    def map_chunks(
        self,
        func: Callable[[str, pa.RecordBatch], dict],
        schema: str,
        model_keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each chunk's model key and rows, optionally only for ``model_keys``.

        The feature columns passed to ``func`` are dictionary-encoded.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for owner, payload in zip(batch[MODEL_KEY].to_pylist(), batch["chunk"]):
                    yield pa.record_batch(func(owner, unpack_rows(payload)))

        chunks_df = (
            self._chunks
            if model_keys is None
            else self._chunks.filter(F.col(MODEL_KEY).isin(model_keys))
        )
        return chunks_df.mapInArrow(process_partition, schema)

    @cached_property
    def _chunks(self) -> DataFrame:
        """The data, computed once and checkpointed with one row per chunk. Features keep only what binning needs."""
        packed = (
            self.packed_of(self.all_owners)
            if self.packed_of and self.start is None
            else None
        )
        if packed is None or not self._is_served_by(packed):
            return checkpoint(self._chunks_of_rows(self.rows))
        chunks_df = self._chunks_of_series(packed)
        return checkpoint(
            chunks_df
            if packed.rest is None
            else chunks_df.union(self._chunks_of_rows(packed.rest))
        )

    @property
    def _roles(self) -> dict[str, str]:
        return {
            "_ticket": f"xxhash64({sql_column_list(ROW_KEY)})",
            TRAIN: self.train,
            "_valid": self.valid,
        }

    def _is_served_by(self, packed: PackedFeatures) -> bool:
        """Return whether ``packed`` has the label and all features, and the SQL uses only series keys and days."""
        key_tokens, predicate_tokens = (
            set(re.findall(r"\w+", sql.lower()))
            for sql in (self.owner, f"{self.train} {self.valid}")
        )
        required_columns = (key_tokens | (predicate_tokens - {"d"})).intersection(
            self.rows.columns
        )
        has_features = set(self.inputs).issubset(builtin_feature_names(packed.settings))
        return (
            has_features
            and self.label == packed.settings.target
            and required_columns.issubset(SERIES_COLUMNS)
        )

    def _chunks_of_rows(self, df: DataFrame) -> DataFrame:
        roles = {LABEL: self.label} | self._roles
        df = df.selectExpr(
            f"{self.owner} AS {MODEL_KEY}",
            *(f"{sql} AS {role}" for role, sql in roles.items()),
            *map(quoted, self.inputs),
        )
        if self.start is None:
            return map_chunks(
                df,
                self.inputs,
                partial(_pack_chunk_with_zero_scores, self.inputs),
                CHUNK_SCHEMA,
            )
        self.start.require_inputs(self.inputs)
        initial_models = self.start.covering_all()
        pack_chunk = partial(_pack_chunk_with_model_scores, self.inputs)
        return initial_models.apply(
            df, pack_chunk, CHUNK_SCHEMA, list(roles), self.inputs, MODEL_KEY
        )

    def _chunks_of_series(self, packed: PackedFeatures) -> DataFrame:
        days_expr = f"sequence(start, {packed.days['d'][-1]})"
        role_exprs = (
            f"transform({days_expr}, d -> {sql}) AS {role}"
            for role, sql in self._roles.items()
        )
        series_df = packed.series.selectExpr(
            f"{self.owner} AS {MODEL_KEY}", *role_exprs, *PACKED_COLUMNS
        )
        pack_chunk = partial(
            _pack_chunk_from_series,
            self.inputs,
            list(self._roles),
            packed.days,
            packed.settings,
        )
        return map_chunks(
            series_df,
            (),
            pack_chunk,
            CHUNK_SCHEMA,
            max(ROWS_PER_CHUNK // len(packed.days), 1),
        )


def _pack_chunk_with_zero_scores(
    inputs: Sequence[str], owner: str, chunk: pa.RecordBatch
) -> dict:
    return _pack_chunk(
        chunk[MODEL_KEY],
        {name: dictionary_encode_feature(chunk[name]) for name in inputs},
        chunk,
        np.zeros(len(chunk)),
    )


def _pack_chunk_with_model_scores(
    inputs: Sequence[str], forest: Forest, chunk: pa.RecordBatch
) -> dict:
    scores = forest.score(forest.matrix(chunk))
    return _pack_chunk(
        chunk[MODEL_KEY],
        {name: dictionary_encode_feature(chunk[name]) for name in inputs},
        chunk,
        scores,
    )


def _pack_chunk_from_series(
    inputs: Sequence[str],
    roles: Sequence[str],
    calendar: pa.RecordBatch,
    settings: Settings,
    owner: str,
    series: pa.RecordBatch,
) -> dict | None:
    """Expand packed series into a serialized chunk, or return ``None`` if they produce no rows.

    Each value is dictionary-encoded once, and only its code is repeated for the days and features that share it.
    """
    training_days = TrainingDays(series, calendar, settings)
    columns = {}
    if not len(training_days.kept):
        return None
    for values, indices_by_feature in training_days.inputs():
        encoded = dictionary_encode_feature(values)
        for name, indices in indices_by_feature.items():
            codes = encoded.indices.to_numpy().take(indices)
            columns[name] = pa.DictionaryArray.from_arrays(
                codes, encoded.dictionary, safe=False
            )
    batch = pa.record_batch(
        {LABEL: training_days.labels}
        | {role: series[role].flatten().take(training_days.kept) for role in roles}
    )
    return _pack_chunk(
        series[MODEL_KEY],
        {name: columns[name] for name in inputs},
        batch,
        np.zeros(len(batch)),
    )


def _pack_chunk(
    model_keys: pa.Array,
    inputs: dict[str, pa.DictionaryArray],
    batch: pa.RecordBatch,
    scores: np.ndarray,
) -> dict:
    columns = inputs | {name: batch[name] for name in (LABEL, TRAIN, "_valid")}
    columns |= {
        "_ticket": batch["_ticket"].to_numpy().astype(Block.ARRAYS["ticket"]),
        "_offset": scores,
    }
    return {
        MODEL_KEY: model_keys[:1],
        "chunk": [pack_rows(pa.record_batch(columns), "zstd")],
    }
