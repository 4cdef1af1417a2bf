"""Deduplicate a streamed feed and append its rows to the staging table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.sources.feeds import DIGEST_COLUMN, Feed
from marketmill.sources.files import child_path
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob


def start_staging(
    spark: SparkSession,
    feed: Feed,
    feed_dir: str,
    target: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Stage `feed_dir` with the batch load's cleaning rules, keeping undeclared columns as JSON."""
    job = StreamingJob(spark, target, trigger)
    staged_df = (
        job.arrivals(feed, feed_dir).dropDuplicates([DIGEST_COLUMN]).drop(DIGEST_COLUMN)
    )
    table_path = child_path(target, feed.staging_table)
    return job.start(job.writer(staged_df).format("parquet").option("path", table_path))


def read_staged(spark: SparkSession, feed: Feed, target: str) -> DataFrame:
    """Read the staged rows from all completed batches, with only the declared columns."""
    return spark.read.schema(feed.staged_schema).parquet(
        child_path(target, feed.staging_table)
    )
