"""Read and write Parquet tables, each stored as a subdirectory of a warehouse directory."""

from __future__ import annotations

import json
import logging
import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from marketmill.sources import files

logger = logging.getLogger(__name__)

# Most of the data is hexadecimal IDs, which zstd halves in size and snappy does not compress. Their
# cardinality is too high for dictionary encoding, and the fastest zstd level works best for them.
_WRITE_OPTIONS = {
    "format": "parquet",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_SUCCESS_MARKER = "_SUCCESS"
_REPLACING_MARKER = "_replacing"
_SCHEMA_FILE = "_schema"
# Matches part files, partition directories and hidden marker files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|[_.]")


def create_overwrite_writer(df: DataFrame, folder: str, name: str) -> DataFrameWriter:
    """Create a writer that overwrites the entire output `name` and writes a success marker.

    Raises `FileExistsError` if the path contains anything other than previous Spark output.
    """
    path = files.child_path(folder, name)
    for entry in files.list_names(df.sparkSession, path):
        if not _SPARK_OUTPUT_PATTERN.match(entry):
            raise FileExistsError(
                f"{path} holds {entry!r}, so it is not an output to replace"
            )
    return (
        df.write.mode("overwrite")
        .option("path", path)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the output `name` exists and its last write completed."""
    return files.exists(spark, files.child_path(folder, name, _SUCCESS_MARKER))


def write_table(
    df: DataFrame, warehouse: str, name: str, *partition_by: str
) -> DataFrame:
    """Create or overwrite the table `name` with `df`, and return the stored table.

    Partitioned output is rebalanced first: small partitions get one file and skewed ones are split.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    return write_without_rebalance(rebalanced_df, warehouse, name, *partition_by)


def write_without_rebalance(
    df: DataFrame, warehouse: str, name: str, *partition_by: str
) -> DataFrame:
    """Write like `write_table` but without the shuffle; use when each task writes few partitions.

    A partitioned table also gets a schema file, since an empty one has no data files to infer from.
    """
    create_overwrite_writer(df, warehouse, name).partitionBy(*partition_by).save(
        **_WRITE_OPTIONS
    )
    if partition_by:
        _write_schema_file(df, warehouse, name)
    logger.info("Stored table %s in %s", name, warehouse)
    return read_table(df.sparkSession, warehouse, name, df.schema)


def write_partition(
    df: DataFrame, warehouse: str, name: str, partition: str, *partition_by: str
) -> None:
    """Write `df` as one top-level `column=value` partition, adding new columns to the schema."""
    existing_df = read_table(df.sparkSession, warehouse, name)
    if not set(df.columns) <= set(existing_df.columns):
        _write_schema_file(
            existing_df.unionByName(df, allowMissingColumns=True), warehouse, name
        )
    write_table(df, files.child_path(warehouse, name), partition, *partition_by)


def append_rows(df: DataFrame, warehouse: str, name: str, *partition_by: str) -> None:
    """Append rows to a table. Readers must deduplicate so that failed writes are safe to retry."""
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("append")
        .partitionBy(*partition_by)
    )
    writer.save(files.child_path(warehouse, name), **_WRITE_OPTIONS)


def read_table(
    spark: SparkSession,
    warehouse: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table. Raise if it is missing or incomplete rather than return partial data."""
    path = files.child_path(warehouse, name)
    if not is_complete(spark, warehouse, name):
        raise FileNotFoundError(f"Table {name!r} is missing or incomplete at {path}")
    if files.read_marker(spark, files.child_path(path, _REPLACING_MARKER)):
        raise RuntimeError(f"An update of {path} was interrupted; run it again")
    if not schema and (
        schema_json := files.read_marker(spark, files.child_path(path, _SCHEMA_FILE))
    ):
        schema = StructType.fromJson(json.loads(schema_json))
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Register each complete warehouse table as a temporary view and return the view names."""
    names = [
        name
        for name in files.list_names(spark, warehouse)
        if name.isidentifier() and is_complete(spark, warehouse, name)
    ]
    for name in names:
        read_table(spark, warehouse, name).createOrReplaceTempView(name)
    return names


def replace_partitions(
    df: DataFrame, warehouse: str, name: str, partition_by: str
) -> None:
    """Overwrite the partitions present in `df`, which may be derived from the table itself.

    Dynamic partition overwrite is not atomic, so an interruption could lose a partition. The new
    rows are first written to a pending table, and a marker is set during the overwrite. Reads fail
    while the marker is set, and `finish_replacement` retries the overwrite from the pending table.
    """
    spark = df.sparkSession
    pending_df = write_table(df, warehouse, _pending_table_name(name))
    files.write_marker(
        spark, files.child_path(warehouse, name, _REPLACING_MARKER), partition_by
    )
    _overwrite_partitions(pending_df, warehouse, name, partition_by)


def finish_replacement(spark: SparkSession, warehouse: str, name: str) -> None:
    """Complete an interrupted `replace_partitions`; call before reading for the next update."""
    partition_by = files.read_marker(
        spark, files.child_path(warehouse, name, _REPLACING_MARKER)
    )
    if partition_by:
        _overwrite_partitions(
            read_table(spark, warehouse, _pending_table_name(name)),
            warehouse,
            name,
            partition_by,
        )


def _write_schema_file(df: DataFrame, warehouse: str, name: str) -> None:
    files.write_marker(
        df.sparkSession,
        files.child_path(warehouse, name, _SCHEMA_FILE),
        df.schema.json(),
    )


def _pending_table_name(name: str) -> str:
    return f"{name}.pending"


def _overwrite_partitions(
    df: DataFrame, warehouse: str, name: str, partition_by: str
) -> None:
    writer = df.write.mode("overwrite").partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "dynamic").save(
        files.child_path(warehouse, name), **_WRITE_OPTIONS
    )
    files.write_marker(
        df.sparkSession, files.child_path(warehouse, name, _REPLACING_MARKER)
    )
