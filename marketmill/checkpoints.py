"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.files import child_path, resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, fall back to a temporary directory in local mode only: on a cluster,
    other nodes could not access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so all downstream steps see the same rows and partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return child_path(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory at a `new_scratch_path` and delete it on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    file_system, path = resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_bucketed_table(
    dfs: Iterable[DataFrame], path: str, key: str, num_buckets: int
) -> DataFrame:
    """Append one or more DataFrames to a table bucketed by `key`, for shuffle-free grouping.

    Bucketing metadata requires a catalog, so the table is registered for the duration of the write.
    """
    first_df, *other_dfs = dfs
    spark = first_df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        for df in (first_df, *other_dfs):
            writer = df.write.bucketBy(min(num_buckets, _MAX_BUCKETS), key)
            writer.saveAsTable(
                table_name, "parquet", "append", path=path, compression="zstd"
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"drop table if exists {table_name}")
