"""Spark session configuration tuned for this workload."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Settings that can be applied to a running session. They affect speed and memory use, never results.
RUNTIME_SETTINGS = {
    # The JVM JIT-compiles large methods poorly or not at all. Whole-stage codegen over the 90+ feature columns runs
    # several times slower than the split code that Spark falls back to above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "4000",
    # Each task generates rows for a few stores in sequence, so writes partitioned by store need no sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Packed series compress very well, so even a small shuffle partition is enough work for a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A packed series is about 15 kB, so the default Arrow batch of 10,000 rows is too large to send to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Reports can arrive years late, so streaming state never expires and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs share most of their generated code, but the default codegen cache is too small to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # Training checkpoints repeatedly and only needs the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Records the partition count last set by ``tune_session``, to distinguish it from a user override.
TUNED_PARTITIONS_KEY = "spark.shelfcast.shuffle.partitions"
# Sales data is highly compressed on disk and grows several times larger in a shuffle.
INPUT_BYTES_PER_PARTITION = 32 << 20
MAX_PARTITIONS = 200_000


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def tune_session(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` and scale shuffle partitions to the input size, preserving user overrides."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) in (
        None,
        spark.conf.get(TUNED_PARTITIONS_KEY, None),
    ):
        cores = spark.sparkContext.defaultParallelism
        partitions = max(
            cores if is_local(spark) else max(2 * cores, 200),
            input_bytes // INPUT_BYTES_PER_PARTITION,
        )
        for key in (SHUFFLE_PARTITIONS_KEY, TUNED_PARTITIONS_KEY):
            spark.conf.set(key, str(min(partitions, MAX_PARTITIONS)))
    return spark


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """A tuned session. The master, memory and ``spark.checkpoint.dir`` are left to the cluster or the overrides."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map=STARTUP_SETTINGS | (overrides or {})
    )
    return tune_session(builder.getOrCreate())
