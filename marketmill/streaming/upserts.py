"""Idempotent upserts into plain Parquet from `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.operators.rows import union_all
from marketmill.sources import files
from marketmill.sources.tables import write_table

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated once per micro-batch.

    Reads select the latest row per key from a few runs, each sorted by key. Runs are compacted
    on a binary-counter schedule: every second batch merges the previous batch, every fourth the
    previous three, and so on. Over n batches, a row is rewritten at most log2(n) times, and the
    number of runs read or retained is also logarithmic. A run is committed only once its marker
    records the batch ID, so an interrupted batch stays invisible until it is retried.
    """

    name: str
    schema: str
    keys: Sequence[str]

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Return the table snapshot as of the last committed batch."""
        table_dir = files.child_path(target, self.name)
        markers = (
            files.read_marker(spark, files.child_path(table_dir, slot, _BATCH_COLUMN))
            for slot in files.list_names(spark, table_dir)
        )
        latest_batch = max((int(marker) for marker in markers if marker), default=-1)
        return self.before(spark, target, latest_batch + 1)

    def before(
        self,
        spark: SparkSession,
        target: str,
        batch: int,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the table snapshot before `batch`, even if that batch has already been written.

        `key_filter` (see `build_key_filter`) is applied before the runs are merged.
        """
        return self._newest(
            key_filter(self._scan(spark, target, _active_runs_before(batch)))
        ).drop(_BATCH_COLUMN)

    def upsert(self, updates_df: DataFrame, target: str, batch: int) -> None:
        """Insert or replace the rows in `updates_df`. Must be called for every batch, even if empty."""
        spark = updates_df.sparkSession
        run_df = updates_df.withColumn(_BATCH_COLUMN, F.lit(batch).cast("bigint"))
        if runs_to_compact := set(_active_runs_before(batch)) - set(
            _active_runs_before(batch + 1)
        ):
            run_df = self._newest(
                union_all([self._scan(spark, target, runs_to_compact), run_df])
            )
        table_dir = files.child_path(target, self.name)
        write_table(
            run_df.sortWithinPartitions(*self.keys), table_dir, _run_slot_name(batch)
        )
        files.write_marker(
            spark,
            files.child_path(table_dir, _run_slot_name(batch), _BATCH_COLUMN),
            str(batch),
        )

    def changed_in(self, spark: SparkSession, target: str, batch: int) -> DataFrame:
        """Return the rows inserted or replaced by `batch`."""
        return (
            self._scan(spark, target, [batch])
            .filter(F.col(_BATCH_COLUMN) == batch)
            .drop(_BATCH_COLUMN)
        )

    def _scan(
        self, spark: SparkSession, target: str, batches: Iterable[int]
    ) -> DataFrame:
        paths = (
            files.child_path(target, self.name, _run_slot_name(batch))
            for batch in batches
        )
        return spark.read.schema(f"{self.schema}, {_BATCH_COLUMN} bigint").parquet(
            *paths
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )


def _active_runs_before(batch: int) -> list[int]:
    """Return the batch IDs of the runs active before `batch`, one per set bit in `batch`."""
    return [
        (batch >> bit << bit) - 1
        for bit in range(batch.bit_length())
        if batch >> bit & 1
    ]


def _run_slot_name(batch: int) -> str:
    """Return the directory name for the run written by `batch`.

    Runs of the same length rotate through four directories, so a run that is still being read
    is not overwritten immediately.
    """
    run_length = (batch + 1) & -(batch + 1)
    return f"run-{run_length}-{batch // (2 * run_length) % 4}"
