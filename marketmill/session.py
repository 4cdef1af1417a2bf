"""Spark session configuration tuned for the jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, which underestimates partitions dominated by one key.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 partitions Spark reports mean block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Prefer shuffled hash join to sort-merge join when all partitions fit this limit at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Most grouping keys are long IDs that miss the first-level hash map, so it only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # The reports share most of their stages, so let them reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state retains every row seen, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SKEW_JOIN_SETTINGS = {
    # Without this, skewed partitions are not split when several joins share one shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes one file per output partition, so small tasks would produce small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
}


def build_session(
    app_name: str = "marketmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session; `settings` override the defaults in `SETTINGS`.

    Leave `master` unset under `spark-submit`, which supplies it along with the resource settings.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def balanced_join_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune AQE to balance join partitions that are written without another shuffle."""
    original_settings = {key: spark.conf.get(key) for key in _SKEW_JOIN_SETTINGS}
    try:
        for key, value in _SKEW_JOIN_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
