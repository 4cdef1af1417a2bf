"""Lossless CSV I/O: UTF-8 with a header row, doubled quotes and no backslash escapes."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.sources import files, records
from marketmill.sources.feeds import TEXT, Feed
from marketmill.sources.tables import create_overwrite_writer

# Feed values treated as null, in addition to the empty string.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Without `charToEscapeQuoteEscaping`, NUL would act as an escape character inside quotes.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# Gzip is not splittable, so write large tables as multiple files to allow parallel reads.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}


def write_csv(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: tuple[str, ...] = (),
    gzip: bool = False,
) -> None:
    """Write `df` as CSV to `folder/name`, preserving row order and overwriting existing output."""
    writer = create_overwrite_writer(df, folder, name).partitionBy(*partition_by)
    no_trim_writer = writer.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    no_trim_writer.save(format="csv", **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {}))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing on a header mismatch or malformed value."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.csv(
        path, schema, **_CSV_OPTIONS, **strict_options, multiLine=True
    )


def csv_name(feed: Feed) -> str:
    """Return the default CSV file or directory name for a feed."""
    return f"{feed.name}.csv"


def read_csv_feed(
    spark: SparkSession, folder: str, feed: Feed, file_name: str | None = None
) -> DataFrame:
    """Read a raw feed from a CSV file or directory; see `read_csv_files`."""
    path = files.child_path(folder, file_name or csv_name(feed))
    if not files.exists(spark, path):
        missing = (
            f"Feed {feed.name!r} at {path}" if files.exists(spark, folder) else folder
        )
        raise FileNotFoundError(f"{missing} does not exist")
    df = read_csv_files(spark, [path], feed)
    feed.require_columns(df.columns, path)
    return df


def read_csv_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Parse CSV files with the `records` module, using each file's header and skipping empty files.

    Declared columns are cast to their types; invalid or missing values become null.
    Undeclared columns are appended as strings, since they can distinguish otherwise identical rows.
    """
    lines = records.read_lines(spark, list(map(files.escape_glob, paths)))
    file_profiles = materialize(_profile_files(lines, feed))
    layouts = (
        file_profiles.groupBy("header")
        .agg(F.min("file"), F.bool_or("has_breaks"))
        .collect()
    )
    headers = sorted(header for header, _, _ in layouts)
    for header, file, _ in layouts:
        feed.require_columns(_parse_header(header), file)
    if not layouts:
        return lines.select()

    def with_layout(df: DataFrame) -> DataFrame:
        if len(headers) == 1:
            return df.withColumn("layout", F.lit(0))
        index = (F.array_position(F.lit(headers), F.col("header")) - 1).cast("int")
        return df.join(
            F.broadcast(file_profiles.select("file", index.alias("layout"))), "file"
        )

    layout_index = F.col("layout")
    if any(is_multiline for _, _, is_multiline in layouts):
        raw_records = with_layout(records.merge_multiline_records(lines))
    else:
        # A scan does not identify a file's first line, so drop all lines matching the header,
        # then restore the matches that were data rows.
        header_copies = F.explode(F.array_repeat("header", "echoes")).alias("value")
        repeated_headers = file_profiles.select("file", header_copies)
        tagged_lines = with_layout(lines.select("file", "value"))
        raw_records = tagged_lines.filter(
            F.col("value") != F.lit(headers)[layout_index]
        ).union(with_layout(repeated_headers))
    layout_columns = list(map(_parse_header, headers))
    parsed_records = records.with_fields(
        raw_records, F.lit(list(map(len, layout_columns)))[layout_index]
    )
    return parsed_records.select(_typed_columns(layout_columns, layout_index, feed))


def _profile_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's `header`, header repeat count (`echoes`) and multiline flag (`has_breaks`).

    Only lines containing a required column name get their own group, so each task emits just a
    few rows per file.
    """
    value = F.col("value")
    has_column_name = value.contains(feed.required[0]) | value.contains(
        feed.required[-1]
    )
    header_candidate = F.when(has_column_name, value).otherwise("")
    return (
        lines.groupBy("file", header_candidate.alias("header"))
        .agg(
            F.min(F.when(F.col("block") == 0, F.col("line"))).alias("first"),
            F.count("*").alias("count"),
            F.bool_or(records.has_unclosed_quote(value)).alias("has_breaks"),
        )
        .groupBy("file")
        .agg(
            F.min_by("header", "first").alias("header"),
            (F.min_by("count", "first") - 1).try_cast("int").alias("echoes"),
            F.bool_or("has_breaks").alias("has_breaks"),
        )
    )


def _parse_header(header: str) -> list[str]:
    """Parse a header into column names, replacing empty or duplicate names with `_c<index>`."""
    names = next(csv.reader([header]), [])
    lower_names = [name.lower() for name in names]
    return [
        f"_c{i}" if lower_names[i] in ["", *lower_names[:i]] else name
        for i, name in enumerate(names)
    ]


def _typed_columns(
    layout_columns: list[list[str]], layout_index: Column, feed: Feed
) -> list[Column]:
    """Build typed columns for the union of all headers, locating fields by each row's layout."""
    layout_positions = [
        {name.lower(): i for i, name in enumerate(names)} for names in layout_columns
    ]
    source_columns = {name.lower(): name for names in layout_columns for name in names}
    declared_columns = [name for name in feed.declared if name in source_columns]

    def parse_column(name: str) -> Column:
        position = F.lit(
            [positions.get(name.lower(), -1) for positions in layout_positions]
        )[layout_index]
        text = records.unquote_field(F.get("fields", position))
        data_type = feed.column_types.get(name, TEXT)
        return (
            F.when(~text.isin("", *MISSING_TOKENS), text)
            .try_cast(data_type)
            .alias(name)
        )

    return list(
        map(
            parse_column,
            declared_columns
            + [
                source_columns[key]
                for key in source_columns
                if key not in declared_columns
            ],
        )
    )
