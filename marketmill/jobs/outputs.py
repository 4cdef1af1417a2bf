"""CSV report definitions for the jobs, and the control totals used to reconcile them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.concurrency import run_concurrently
from marketmill.operators.joins import has_hot_key
from marketmill.operators.rows import union_all
from marketmill.sources.reports import read_report, save_report

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Report:
    """A CSV report definition: its name, schema, and the column summed for its control total."""

    name: str
    schema: str
    control_column: str | None = None

    def save(self, rows: DataFrame, folder: str) -> DataFrame:
        """Overwrite the report in `folder` and read it back."""
        save_report(rows, folder, self.name)
        return self.read(rows.sparkSession, folder)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the report from `folder`, or return an empty DataFrame if it was never saved."""
        return read_report(spark, folder, self.name, self.schema)

    def totals(self, rows: DataFrame, label: str = "report") -> DataFrame:
        """Compute `row_count` and the control `total`, with the report name in column `label`."""
        column = self.control_column
        total = F.sum(F.col(column).cast("decimal(28,4)")) if column else F.lit(None)
        return rows.agg(
            F.lit(self.name).alias(label),
            F.count("*").alias("row_count"),
            total.cast("double").alias("total"),
        )


@contextmanager
def cached_by_key(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Repartition stored `rows` by `key` and cache them, so reports grouping by it share a shuffle.

    If a hot key has too many rows for one task, yield `rows` unchanged and let each report
    aggregate them separately.
    """
    if has_hot_key(rows, key, _ROWS_PER_TASK):
        yield rows
        return
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    cached = rows.repartition(
        max(parallelism, 1 + rows.count() // _ROWS_PER_TASK), key
    ).persist()
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def save_reports(
    spark: SparkSession, reports: Mapping[Report, DataFrame], folder: str
) -> None:
    """Save several reports concurrently."""
    tasks = (
        partial(save_report, df, folder, report.name) for report, df in reports.items()
    )
    run_concurrently(spark, tasks)


def control_totals(
    spark: SparkSession, reports: Iterable[Report], folder: str, label: str = "report"
) -> DataFrame:
    """Read back each saved report and return its `row_count` and control column `total`."""
    return union_all(
        report.totals(report.read(spark, folder), label) for report in reports
    )
