"""Streaming ingestion from the inbox, the landing directory for Parquet files of sales reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources import schemas

BYTES_PER_BATCH = 32 << 30


def read_report_stream(
    spark: SparkSession, inbox_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the reports as a stream, splitting any backlog into micro-batches of bounded size."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.REPORTS_SCHEMA))
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(inbox_dir)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by ``report_id`` across the entire history of the stream.

    Spark's streaming deduplication shuffles every row, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["report_id"].to_numpy(), return_index=True)[1]
            )

    return reports.mapInArrow(deduplicate_batches, reports.schema).dropDuplicates(
        ["report_id"]
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Resume the streams from their checkpoints, process all available data, and stop."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
