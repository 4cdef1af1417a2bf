"""Helpers for paths, directory listings and marker files on Hadoop-compatible file systems."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def child_path(folder: str, *names: str) -> str:
    """Join path components onto `folder`.

    Components are validated so that an output path cannot resolve to `folder` itself or escape it.
    """
    if not folder:
        raise ValueError("The folder must not be empty")
    for name in names:
        if not name.strip(". ") or "/" in name or "\\" in name:
            raise ValueError(f"Not a plain file or folder name: {name!r}")
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str] | None:
    """Read column names from a Parquet footer without a Spark job; return `None` if not a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.isFile(hadoop_path):
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    footer = parquet.ParquetFileReader.readFooter(file_system.getConf(), hadoop_path)
    return [
        field.getName()
        for field in footer.getFileMetaData().getSchema().getFields().toArray()
    ]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a one-line marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(f"{text}\n".encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the line written by `write_marker`, or `None` if the file is missing or truncated."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    return content[:-1].decode() if content.endswith(b"\n") else None


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
