"""Pass Spark rows to NumPy as size-bounded Arrow chunks, each containing rows for a single model."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.names import quoted
from shelfcast.sources.scratch import distribute_package

# Column identifying the model a row belongs to: its store ID, or a constant for a chain-wide model.
MODEL_KEY = "_owner"
CHUNK_BYTES = 16 << 20


def map_chunks(
    rows: DataFrame,
    feature_cols: Collection[str],
    func: Callable[[str, pa.RecordBatch], dict | None],
    schema: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Apply ``func(model_key, chunk)`` to each chunk without a shuffle and return its output columns as a DataFrame.

    Numeric ``feature_cols`` arrive as doubles with NaN for null. They are transferred to Python as a single array,
    which is three times as fast as separate columns. ``max_rows`` caps the chunk size, for functions that produce
    a lot of data per row.
    """
    numeric_cols = [
        name
        for name, dtype in rows.dtypes
        if name in feature_cols and dtype != "string"
    ]
    other_cols = [quoted(name) for name in rows.columns if name not in numeric_cols]
    packed_expr = f"cast({array_of(f'double({quoted(name)})' for name in numeric_cols)} AS array<double>) AS _numbers"

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for model_key, chunk in chunk_by_model_key(
            (_unpack_numeric_columns(batch, numeric_cols) for batch in batches),
            max_rows,
        ):
            for start in range(0, len(chunk), max_rows or len(chunk)):
                if (
                    columns := func(model_key, chunk.slice(start, max_rows))
                ) is not None:
                    yield pa.record_batch(columns)

    distribute_package(rows.sparkSession)
    return rows.selectExpr(*other_cols, packed_expr).mapInArrow(
        process_partition, schema
    )


def chunk_by_model_key(
    batches: Iterable[pa.RecordBatch], flush_rows: int | None = None
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Buffer a task's batches until they reach ``CHUNK_BYTES`` or ``flush_rows``, then yield a chunk per model key."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES or (
            flush_rows and sum(map(len, buffer)) >= flush_rows
        ):
            yield from _split_by_model_key(buffer)
            buffer, buffered_bytes = [], 0
    yield from _split_by_model_key(buffer)


def _unpack_numeric_columns(
    batch: pa.RecordBatch, numeric_cols: list[str]
) -> pa.RecordBatch:
    matrix = as_floats(batch.columns[-1].flatten()).reshape(
        len(batch), len(numeric_cols)
    )
    return pa.record_batch(
        [*batch.columns[:-1], *matrix.T.copy()],
        names=[*batch.schema.names[:-1], *numeric_cols],
    )


def _split_by_model_key(
    batches: list[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    if not batches:
        return
    rows = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
    model_keys = rows[MODEL_KEY].dictionary_encode()
    codes = model_keys.indices.to_numpy()
    if (np.diff(codes) < 0).any():
        rows = rows.take(np.argsort(codes, kind="stable"))
    sizes = np.bincount(codes)
    for model_key, start, size in zip(
        model_keys.dictionary.to_pylist(), sizes.cumsum() - sizes, sizes
    ):
        yield model_key, rows.slice(start, size)


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array to one compressed binary value that is cheap to cache and to transfer on every pass."""
    return array.nbytes.to_bytes(8) + pa.compress(
        array.tobytes(), "lz4_raw", asbytes=True
    )


def deserialize_array(blob: pa.BinaryScalar, dtype: str) -> np.ndarray:
    """Deserialize the output of ``serialize_array`` into a flat NumPy array of the given dtype."""
    buffer = blob.as_buffer()
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "lz4_raw"), dtype
    )


def pack_rows(rows: pa.RecordBatch | pa.Table, codec: str = "lz4") -> bytes:
    """Serialize rows to a compressed Arrow IPC stream that Spark can store, shuffle and return without conversion."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def unpack_rows(blob: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize the output of ``pack_rows`` into a single record batch."""
    batches = list(
        pa.ipc.open_stream(
            blob.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )
    )
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def is_text(column: pa.Array) -> bool:
    """Return whether a column has a string type, meaning it is categorical rather than numeric."""
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def as_floats(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a float64 array, with NaN for null."""
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def index_in(
    column: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each element's index in ``values``, or ``len(values)`` if it is not found."""
    indices = pc.index_in(column, values.cast(column.type), skip_nulls=True)
    return indices.fill_null(len(values)).to_numpy().astype(np.intp)
