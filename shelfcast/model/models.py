"""Models stored as a table of tree nodes, with distributed inference by broadcast or sharding."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.names import sql_column_list, alias_expressions, quoted
from shelfcast.model.batches import MODEL_KEY, map_chunks, pack_rows, unpack_rows
from shelfcast.model.forest import Forest
from shelfcast.sources import schemas
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import StoreTable, repartition_by_store

log = logging.getLogger(__name__)

BROADCAST_BYTES = 64 << 20
NODE_BYTES = 100
ROWS_PER_SHARD = 500_000
NODES_PER_PACKET = 100_000
MAX_BROADCAST_MODEL_KEYS = 100_000
PACKET_SCHEMA = f"{MODEL_KEY} string, n_rows bigint, packet binary"

# Takes a model and a chunk of its rows, and returns the output columns keyed by name.
Kernel = Callable[[Forest, pa.RecordBatch], dict]


@dataclass(frozen=True)
class Models:
    """Boosted-tree models stored as one row per node. ``store_id`` identifies the model that a node belongs to.

    A node routes a row left if its feature value is at most ``threshold`` or is in ``left_values``. Nulls go
    left only if ``missing_left`` is set. A row's prediction is the exponential of the sum of its leaf values.

    Attributes:
        covers_all: Whether stores without nodes fall back to an empty model, which predicts 1, instead of no model.
        broadcast_bytes: Maximum combined size at which the models are broadcast.
        rows_per_shard: Approximate rows per shard when the models are too large to broadcast. Each shard has one model.
        saved_inputs: Ordered features saved with the models, including any that no split uses.
    """

    trees: DataFrame
    covers_all: bool = False
    broadcast_bytes: int = BROADCAST_BYTES
    rows_per_shard: int = ROWS_PER_SHARD
    saved_inputs: Sequence[str] = ()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, stores: Collection[str] | None = None
    ) -> Models:
        """Load the saved models for ``stores`` (all by default). Raise ValueError if training is incomplete."""
        table = StoreTable(spark, path)
        if not table.notes().get("complete", True):
            raise ValueError(f"the training of the models in {path} has not finished")
        return cls(table.read(stores), saved_inputs=table.notes()["inputs"])

    def save(self, path: str, inputs: Sequence[str], **metadata) -> Models:
        """Write the trees partitioned by store, along with the ordered feature list, and return the reloaded models."""
        self.require_inputs(inputs)
        spark = self.trees.sparkSession
        nodes = repartition_by_store(self.trees.select(*schemas.TREES_SCHEMA))
        StoreTable(spark, path).write(nodes, inputs=list(inputs), **metadata)
        return Models.load(spark, path)

    def of(self, stores: Collection[str]) -> Models:
        """Return the models filtered to the given stores."""
        return replace(
            self, trees=self.trees.filter(self.trees.store_id.isin(list(stores)))
        )

    def versions(self) -> dict[str, int]:
        """Return an order-independent hash of each store's nodes."""
        node_hash = (
            f"xxhash64(to_json(struct({sql_column_list(schemas.TREES_SCHEMA)})))"
        )
        return dict(
            self.trees.groupBy("store_id")
            .agg(*alias_expressions(version=f"bit_xor({node_hash})"))
            .collect()
        )

    def covering_all(self) -> Models:
        """Return a copy that predicts 1 for stores without a model."""
        return replace(self, covers_all=True)

    @property
    def inputs(self) -> list[str]:
        """The features used by at least one split. Only these are computed for scoring."""
        return sorted(self._summary.inputs)

    def require_inputs(
        self, available: Collection[str], untested: bool = False
    ) -> None:
        """Raise ValueError if a split feature is missing. With ``untested``, also require all saved features."""
        missing = sorted(
            {*self.inputs, *(self.saved_inputs if untested else ())} - set(available)
        )
        if missing:
            raise ValueError(f"the models need inputs that the table lacks: {missing}")

    def apply(
        self,
        df: DataFrame,
        kernel: Kernel,
        schema: str,
        columns: Sequence[str] = (),
        inputs: Sequence[str] | None = None,
        owner: str = "store_id",
        days_per_row: int = 1,
        max_rows: int | None = None,
    ) -> DataFrame:
        """Apply a kernel to each chunk of rows and its model. Rows without a model are dropped.

        If the models' estimated size is within ``broadcast_bytes``, they are broadcast and the rows are not shuffled.
        Otherwise each store's rows are hash-partitioned into shards of bounded size, and its model is replicated to
        each shard. Rows and models are shuffled together once, as compressed columnar batches.

        Args:
            schema: Schema of the kernel's output.
            columns: Columns passed to the kernel with their original types.
            inputs: Additional feature columns passed to the kernel. Defaults to the features used by the splits.
            owner: SQL expression for each row's model key.
            days_per_row: Number of days in each row, if the rows are packed series.
            max_rows: Maximum rows per kernel call, for kernels that greatly expand their input.
        """
        if inputs is None:
            self.require_inputs(df.columns)
            inputs = self.inputs
        inputs = [name for name in inputs if name not in columns]
        keyed_df = df.selectExpr(
            f"{owner} AS {MODEL_KEY}", *map(quoted, [*columns, *inputs])
        )
        if (self._summary.size or 0) <= self.broadcast_bytes:
            return self._apply_in_place(keyed_df, inputs, kernel, schema, max_rows)
        rows_per_shard = max(self.rows_per_shard // days_per_row, 1)
        return self._apply_by_shard(
            keyed_df, inputs, kernel, schema, max_rows, rows_per_shard
        )

    @cached_property
    def _summary(self) -> Row:
        size = f"sum({NODE_BYTES} + coalesce({array_sum('left_values', 'octet_length(x) + 8')}, 0))"
        invalid_split = "left_id IS NULL OR right_id IS NULL OR (threshold IS NULL AND left_values IS NULL)"
        invalid_count = (
            f"count_if(if(feature IS NULL, leaf_value IS NULL, {invalid_split}))"
        )
        (summary,) = self.trees.agg(
            *alias_expressions(
                size=size, inputs="collect_set(feature)", damaged=invalid_count
            )
        ).collect()
        if summary.damaged:
            log.warning(
                "%d nodes lack a child, a test or a value; audit_models shows the effect",
                summary.damaged,
            )
        return summary

    @property
    def _needed(self) -> DataFrame:
        """The nodes with the training-only columns dropped."""
        return self.trees.select(
            *(
                name
                for name in self.trees.columns
                if name in (*schemas.TREES_SCHEMA, "left_share")
            )
        )

    @cached_property
    def _forests(self) -> Broadcast[dict[str | None, Forest | None]]:
        """A broadcast mapping of store to model, with the fallback for all other stores under the key None."""
        nodes = self._needed.toArrow().sort_by("store_id")
        forests = {None: Forest(nodes.slice(0, 0)) if self.covers_all else None}
        offset = 0
        for store in pc.value_counts(nodes["store_id"]).to_pylist():
            forests[store["values"]] = Forest(nodes.slice(offset, store["counts"]))
            offset += store["counts"]
        return self.trees.sparkSession.sparkContext.broadcast(forests)

    def _apply_in_place(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        kernel: Kernel,
        schema: str,
        max_rows: int | None,
    ) -> DataFrame:
        forests = self._forests

        def process_chunk(owner: str, chunk: pa.RecordBatch) -> dict | None:
            forest = forests.value.get(owner, forests.value[None])
            return None if forest is None else kernel(forest, chunk)

        return map_chunks(df, inputs, process_chunk, schema, max_rows)

    def _apply_by_shard(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        kernel: Kernel,
        schema: str,
        max_rows: int | None,
        rows_per_shard: int,
    ) -> DataFrame:
        pack = partial(_build_packets, size=max(rows_per_shard // 8, 1))
        chunks = checkpoint(map_chunks(df, inputs, pack, PACKET_SCHEMA, max_rows))
        shards = checkpoint(
            chunks.groupBy(MODEL_KEY).agg(
                *alias_expressions(n_shards=f"ceil(sum(n_rows) / {rows_per_shard})")
            )
        )
        shards = shards.hint(
            "broadcast" if shards.count() <= MAX_BROADCAST_MODEL_KEYS else "merge"
        )
        nodes = self._needed.withColumnRenamed("store_id", MODEL_KEY)
        model_packets = map_chunks(
            nodes, (), partial(_build_packets, size=NODES_PER_PACKET), PACKET_SCHEMA
        ).join(shards, MODEL_KEY)
        model_replicas = model_packets.selectExpr(
            MODEL_KEY,
            "explode(sequence(0, n_shards - 1)) AS shard",
            "0 AS turn",
            "packet",
        )
        data_packets = chunks.join(shards, MODEL_KEY).selectExpr(
            MODEL_KEY, "pmod(xxhash64(packet), n_shards)", "1", "packet"
        )
        sharded_df = (
            model_replicas.union(data_packets)
            .repartition(MODEL_KEY, "shard")
            .sortWithinPartitions(MODEL_KEY, "shard", "turn")
        )
        fallback_model = (
            Forest(self._needed.limit(0).toArrow()) if self.covers_all else None
        )
        return sharded_df.mapInArrow(
            partial(_run_shards, kernel=kernel, no_model=fallback_model), schema
        )


def _build_packets(owner: str, chunk: pa.RecordBatch, size: int) -> dict:
    parts = [chunk.slice(start, size) for start in range(0, len(chunk), size)]
    return {
        MODEL_KEY: [owner] * len(parts),
        "n_rows": list(map(len, parts)),
        "packet": list(map(pack_rows, parts)),
    }


def _run_shards(
    batches: Iterator[pa.RecordBatch], kernel: Kernel, no_model: Forest | None
) -> Iterator[pa.RecordBatch]:
    """Build each shard's forest from its model packets, which sort first, then stream its data through the kernel."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns[:3]), batch[3])
    )
    for _, shard in groupby(rows, key=lambda row: row[:2]):
        forest = no_model
        for is_data, packets in groupby(shard, key=lambda row: row[2]):
            chunks = (unpack_rows(row[3]) for row in packets)
            if not is_data:
                forest = Forest(pa.Table.from_batches(chunks))
            elif forest is not None:
                yield from (pa.record_batch(kernel(forest, chunk)) for chunk in chunks)


def get_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the Spark SQL types of the given columns, for use in the schema of a kernel that passes them through."""
    types = dict(df.dtypes)
    return {name: types[name] for name in columns}
