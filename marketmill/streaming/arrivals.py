"""Two-stage ingestion of feed files, shared by all streaming jobs.

A stateful query has a fixed schema, lacks adaptive query execution and shuffles all duplicates of
a row to one task. New files therefore first go through a stateless ingestion query whose
micro-batches are ordinary batch jobs: they use the batch readers, deduplicate before the shuffle
and perform static lookups. The job's stateful query then streams the ingested rows and drops any
duplicates appended by retried batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketmill.operators.cleaning import clean_values, dedupe_rows
from marketmill.sources import feeds, files
from marketmill.sources.csv import read_csv_files
from marketmill.sources.feeds import Feed
from marketmill.sources.tables import append_rows

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming job.

    `files_per_batch` limits the micro-batch size. With an `interval` such as `"1 minute"` the
    stream keeps running; without one it processes the available files and stops.
    """

    files_per_batch: int = 100
    interval: str | None = None


class StreamingJob:
    """A job's ingestion queries and stateful query; `queries` lists them in that order."""

    def __init__(self, spark: SparkSession, target: str, trigger: TriggerConfig):
        self._spark = spark
        self._target = target
        self._pace = trigger
        self._intakes: list[DataStreamWriter] = []
        self.queries: list[StreamingQuery] = []

    def arrivals(
        self,
        feed: Feed,
        feed_dir: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Register an ingestion query for `feed_dir` and return its output as a stream.

        Files are read as CSV if the directory name ends in `.csv`, and as Parquet otherwise.
        `transform` receives each micro-batch after `conform_to_schema`, deduplication and
        cleaning, with the digest of each raw row.
        """
        spark = self._spark
        table_name = f"arrived_{feed.name}"
        is_csv = str(feed_dir).rstrip("/").endswith(".csv")
        read_files = read_csv_files if is_csv else feeds.read_parquet_files

        def prepare_batch(raw_df: DataFrame) -> DataFrame:
            deduped_df = dedupe_rows(feeds.conform_to_schema(raw_df, feed))
            return transform(clean_values(feeds.with_digest(deduped_df, feed), feed))

        def ingest_batch(new_files: DataFrame, _batch_id: int) -> None:
            if paths := [path for (path,) in new_files.collect()]:
                append_rows(
                    prepare_batch(read_files(spark, paths, feed)),
                    self._target,
                    table_name,
                )

        file_stream = self._follow(
            files.escape_glob(feed_dir), "binaryFile", _FILE_SCHEMA
        )
        ingest_writer = self._writer(
            file_stream.select("path"), f"checkpoint_{feed.name}"
        )
        self._intakes.append(ingest_writer.foreachBatch(ingest_batch))
        files.write_marker(
            spark, files.child_path(self._target, table_name, "_created")
        )
        schema = prepare_batch(spark.range(0).select()).schema
        return self._follow(
            files.child_path(self._target, table_name), "parquet", schema.toDDL()
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Create a writer for the stateful query, checkpointed in the target directory."""
        return self._writer(df, "checkpoint")

    def start(self, writer: DataStreamWriter) -> StreamingJob:
        """Start ingestion and then `writer`. Without an interval, ingestion finishes first."""
        try:
            self.queries.extend(
                ingest_writer.start() for ingest_writer in self._intakes
            )
            if not self._pace.interval:
                self.wait()
            self.queries.append(writer.start())
        except BaseException:
            self.stop()
            raise
        return self

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def catch_up(self) -> None:
        """Block until all available files have been processed and written to the output."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def _follow(self, folder: str, source_format: str, schema: str) -> DataFrame:
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        return reader.load(folder, source_format, schema, recursiveFileLookup=True)

    def _writer(self, df: DataFrame, checkpoint_name: str) -> DataStreamWriter:
        checkpoint_path = files.child_path(self._target, checkpoint_name)
        writer = df.writeStream.option("checkpointLocation", checkpoint_path)
        if self._pace.interval:
            return writer.trigger(processingTime=self._pace.interval)
        return writer.trigger(availableNow=True)
