"""Staging: convert a raw feed into a deduplicated, typed table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import UNKNOWN_CATEGORY
from marketmill.functions.times import parse_timestamp
from marketmill.operators.rows import union_all
from marketmill.sources.feeds import (
    DIGEST_COLUMN,
    Feed,
    quoted_col,
    compute_digest,
    cast_to_schema,
)

# Defaults for null text values, applied to any feed that has the column.
TEXT_DEFAULTS = {
    "product_category_name": UNKNOWN_CATEGORY,
    "review_comment_title": "",
    "review_comment_message": "",
}
_MAX_BROADCAST_HASHES = 2_000_000


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns.

    Partial aggregation runs before the shuffle, so heavily duplicated rows cause no skew. Rows
    are compared as one struct, which Spark hashes far faster than many separate string columns.
    """
    return rows.select(F.struct("*").alias("row")).distinct().select("row.*")


def dedupe_stored_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a table that is cheaper to scan three times than to shuffle once.

    Rows with a unique hash skip the shuffle; the rest are compared in full. Falls back to
    `dedupe_rows` on the whole table if there are too many duplicate hashes to broadcast.
    """
    hashed = rows.select(F.struct("*").alias("row")).withColumn(
        "hash", F.xxhash64("row")
    )
    dup_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if dup_hashes.count() > _MAX_BROADCAST_HASHES:
        return dedupe_rows(rows)
    unique, candidates = (
        hashed.join(F.broadcast(dup_hashes), "hash", how) for how in ("anti", "semi")
    )
    return unique.select("row.*").union(dedupe_rows(candidates.select("row.*")))


def coerce_timestamps(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as timestamps. Invalid values become null; missing columns are skipped."""
    present = set(rows.columns)
    return rows.withColumns(
        {name: parse_timestamp(F.col(name)) for name in columns if name in present}
    )


def fill_missing_text(
    rows: DataFrame, defaults: Mapping[str, str] = TEXT_DEFAULTS
) -> DataFrame:
    """Fill nulls with each column's default, skipping missing columns."""
    fill_values = {name: defaults[name] for name in rows.columns if name in defaults}
    return rows.fillna(fill_values) if fill_values else rows


def stage(raw: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate and clean a raw feed.

    Deduplication uses the raw values: two rows that differ only in unparseable or missing
    text remain separate records, even if they are identical after cleaning.
    """
    return clean_values(dedupe_rows(raw), feed)


def clean_values(deduped: DataFrame, feed: Feed) -> DataFrame:
    """Parse timestamps and fill missing text in deduplicated rows."""
    return fill_missing_text(coerce_timestamps(deduped, feed.time_columns))


def with_digest_if_needed(raw: DataFrame, feed: Feed) -> DataFrame:
    """Cast rows to the feed's schema and set `DIGEST_COLUMN` only where cleaning is lossy.

    `raw_digest` can recompute the other digests after cleaning. Digests do not compress, so
    storing them all would take about as much space as the rows themselves.
    """
    typed = cast_to_schema(raw, feed)
    time_cols = map(F.col, feed.time_columns)
    loss_conditions = [
        quoted_col(name).isNotNull()
        for name in typed.columns
        if name not in feed.declared
    ]
    loss_conditions += [
        F.col(name) == text
        for name, text in TEXT_DEFAULTS.items()
        if name in feed.declared
    ]
    loss_conditions += [
        col.isNotNull() & parse_timestamp(col).isNull() for col in time_cols
    ]
    digest = compute_digest([quoted_col(name) for name in typed.columns])
    return typed.withColumn(
        DIGEST_COLUMN, F.when(reduce(or_, loss_conditions, F.lit(False)), digest)
    )


def raw_digest(feed: Feed) -> Column:
    """Return the raw row's digest, stored or recomputed, for cleaned `with_digest_if_needed` output."""

    def restore_raw_value(name: str) -> Column:
        if name in feed.time_columns:
            return F.col(name).cast("string")
        return (
            F.nullif(name, F.lit(TEXT_DEFAULTS[name]))
            if name in TEXT_DEFAULTS
            else F.col(name)
        )

    return F.coalesce(
        DIGEST_COLUMN,
        compute_digest([restore_raw_value(name).alias(name) for name in feed.declared]),
    )


def staging_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `(table_name, row_count)` row per table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
