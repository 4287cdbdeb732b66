"""Column-wise Parquet encoding inside Spark tasks.

Spark's built-in writer processes rows one value at a time, which dominates the cost of writing a wide table. Tasks
that hold columnar data encode it with Arrow instead. Spark still writes and commits the files, on any file system.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources import files

FILE_SCHEMA = "store string, content binary"
# The magic bytes that end every Parquet file. The text writer appends them to ``content`` as its line separator.
PARQUET_MAGIC = "PAR1"
# Each file is buffered in memory until it reaches roughly this size.
FILE_BYTES = 24 << 20


@dataclass(frozen=True)
class EncodedRows:
    """Rows pre-encoded as Parquet, ready to write to a ``StoreTable``.

    Attributes:
        contents: One row per file, with its ``store`` and its ``content`` from ``encode_parquet_files``.
        schema: The row schema. The files contain every column except the store partition column.
        rest: Optional additional rows that are not pre-encoded.
    """

    contents: DataFrame
    schema: StructType
    rest: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return self.schema.names

    def save(self, folder: str, partition_column: str) -> None:
        """Write a new Parquet directory partitioned by ``partition_column``, which identifies the store."""
        spark = self.contents.sparkSession
        writer = self.contents.selectExpr(
            f"store AS {partition_column}", "string(content)"
        ).write.partitionBy(partition_column)
        writer.option("maxRecordsPerFile", 1).text(
            folder, compression="none", lineSep=PARQUET_MAGIC
        )
        for partition in (
            name
            for name in files.list_names(spark, folder)
            if name.startswith(f"{partition_column}=")
        ):
            for name in files.list_names(spark, f"{folder}/{partition}"):
                if name.endswith(".txt"):
                    files.rename(
                        spark,
                        f"{folder}/{partition}/{name}",
                        f"{name.removesuffix('.txt')}.parquet",
                    )
        if self.rest is not None:
            self.rest.write.partitionBy(partition_column).parquet(folder, mode="append")


def encode_parquet_files(
    batch_pairs: Iterator[tuple[pa.RecordBatch, pa.RecordBatch]], keys: Sequence[str]
) -> Iterator[bytes]:
    """Encode pairs of batches as Parquet files of bounded size, each without its trailing ``PARQUET_MAGIC``.

    Within a file, the second batches of all pairs are combined into the last row group. Row groups store min/max
    statistics for ``keys``, so filters on those columns can skip row groups.
    """
    options = {
        "compression": "zstd",
        "compression_level": 1,
        "write_statistics": list(keys),
        "store_schema": False,
    }
    nonempty_pairs = (pair for pair in batch_pairs if any(map(len, pair)))
    while pair := next(nonempty_pairs, None):
        sink, buffered = pa.BufferOutputStream(), []
        with pq.ParquetWriter(sink, pair[0].schema, **options) as writer:
            while pair:
                if len(pair[0]):
                    writer.write_batch(pair[0])
                buffered.append(pair[1])
                is_full = (
                    max(
                        sink.tell(),
                        sum(batch.get_total_buffer_size() for batch in buffered),
                    )
                    >= FILE_BYTES
                )
                pair = None if is_full else next(nonempty_pairs, None)
            if any(map(len, buffered)):
                writer.write_batch(pa.concat_batches(buffered))
        yield sink.getvalue()[: -len(PARQUET_MAGIC)].to_pybytes()
