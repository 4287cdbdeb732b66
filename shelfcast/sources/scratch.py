"""Intermediate results stored on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources import files

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_settings_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="shelfcast-")
    if checkpoint_dir is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint root."""
    return (
        output_dir
        or f"{get_checkpoint_root(spark)}/shelfcast-output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that is needed only until the application ends."""
    context = spark.sparkContext
    if context not in _scratch_roots:
        _scratch_roots[context] = files.create_temp_dir(
            spark, get_checkpoint_root(spark), "shelfcast-scratch"
        )
    return f"{_scratch_roots[context]}/{uuid.uuid4().hex}"


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so downstream reads benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint. Best when downstream reads need every column."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def cache_large_rows(df: DataFrame) -> DataFrame:
    """Cache multi-megabyte rows with a batch size of 1. By default, Spark puts thousands of rows in one buffer."""
    conf = df.sparkSession.conf
    key = "spark.sql.inMemoryColumnarStorage.batchSize"
    with _settings_lock:
        original_batch_size = conf.get(key)
        conf.set(key, "1")
        try:
            return df.persist()
        finally:
            conf.set(key, original_batch_size)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that Python tasks can import it."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # A package loaded from an archive was submitted with --py-files, so the executors already have it.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{new_scratch_path(spark)}.zip"
    files.publish_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)
