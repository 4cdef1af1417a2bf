"""Read and write CSV reports and the per-category forecasts stored alongside them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.sources import files
from marketmill.sources.csv import read_csv, write_csv
from marketmill.sources.tables import is_complete

logger = logging.getLogger(__name__)

FORECASTS = "forecasts"
FORECAST_SCHEMA = "category string, week_start date, forecast double, lower_ci double, upper_ci double"
_KEY_COLUMN = "category_key"


def save_report(rows: DataFrame, folder: str, name: str) -> None:
    """Save a report as CSV with a header. Part files sorted by name preserve the row order."""
    double_columns = (column for column, dtype in rows.dtypes if dtype == "double")
    write_csv(
        rows.withColumns(
            {column: _format_plain_decimal(column) for column in double_columns}
        ),
        folder,
        name,
    )
    logger.info("Saved report %s in %s", name, folder)


def read_report(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read a report with `schema`. If it is missing, log a warning and return an empty DataFrame.

    Any other problem, such as an incomplete write, a header mismatch or a malformed value,
    raises an error.
    """
    path = files.child_path(folder, name)
    if not files.exists(spark, path):
        logger.warning(
            "Report %s was not found in %s and counts as empty", name, folder
        )
        return spark.createDataFrame([], schema).limit(0)
    if not is_complete(spark, folder, name):
        raise RuntimeError(f"Report {name!r} at {path} was not saved completely")
    return read_csv(spark, path, schema)


def category_key(category: Column) -> Column:
    """Build a category's forecast key by replacing slashes and spaces with underscores."""
    return F.translate(category, "/ ", "__")


def save_forecasts(forecast_df: DataFrame, folder: str) -> None:
    """Save CSV forecasts partitioned by `category_key`. Colliding keys share a partition."""
    keyed_df = forecast_df.withColumn(
        _KEY_COLUMN, _encode_path_key(category_key(F.col("category")))
    )
    write_csv(
        keyed_df.hint("rebalance", _KEY_COLUMN),
        folder,
        FORECASTS,
        partition_by=(_KEY_COLUMN,),
    )


def forecast_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List each `category_key` with a saved forecast, using only partition directory names."""
    entries = files.list_names(spark, files.child_path(folder, FORECASTS))
    encoded_keys = [
        entry.removeprefix(f"{_KEY_COLUMN}=")
        for entry in entries
        if entry.startswith(f"{_KEY_COLUMN}=")
    ]
    keys_df = spark.range(1).select(
        F.explode(F.lit(encoded_keys).cast("array<string>")).alias(_KEY_COLUMN)
    )
    return keys_df.withColumn(_KEY_COLUMN, _decode_path_key(F.col(_KEY_COLUMN)))


def read_forecasts(
    spark: SparkSession, folder: str, key: str | None = None
) -> DataFrame:
    """Read forecasts with their partition key. If `key` is given, read only that partition."""
    df = read_report(
        spark, folder, FORECASTS, f"{FORECAST_SCHEMA}, {_KEY_COLUMN} string"
    )
    if key is not None:
        df = df.filter(F.col(_KEY_COLUMN) == _encode_path_key(F.lit(key)))
    return df.select(
        F.coalesce("category", F.lit("")).alias("category"),
        "week_start",
        _decode_path_key(F.col(_KEY_COLUMN)).alias(_KEY_COLUMN),
        "forecast",
        "lower_ci",
        "upper_ci",
    )


def _format_plain_decimal(column: str) -> Column:
    """Format a double without the scientific notation Spark uses for magnitudes of 1e7 and up."""
    value = F.col(column)
    decimal_string = F.regexp_replace(
        value.try_cast("decimal(38,10)").cast("string"), "0{1,9}$", ""
    )
    return F.coalesce(F.when(F.abs(value) >= 1e7, decimal_string), value.cast("string"))


def _encode_path_key(key: Column) -> Column:
    """Encode a key as an ASCII directory name that is unique on any file system.

    Uses URL encoding with `~` as the escape character. `!` prefixes each uppercase letter, to avoid
    collisions on case-insensitive file systems, and also represents the empty key.
    """
    encoded = F.translate(F.url_encode(key), "%", "~")
    return F.regexp_replace(encoded, "(?<!~|~.)(?=[A-Z])|^$", "!")


def _decode_path_key(name: Column) -> Column:
    return F.url_decode(F.translate(name, "~!", "%"))
