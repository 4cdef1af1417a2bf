"""Row key helpers for computing decisions on narrow tables and joining them back to the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import new_scratch_path, temporary_dir
from marketmill.operators.joins import null_safe_join
from marketmill.sources.files import child_path

ROW_KEY = "row_key"
MAX_ID = 2**63 - 1
HOT_ROW_THRESHOLD = 10_000


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null key that matches only for rows identical in every column."""
    non_text_cols = F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    )
    digest = F.xxhash64("text", non_text_cols.cast("string"))
    return F.struct(
        F.col("doc_id").cast("long").alias("id"), digest.alias("digest")
    ).alias(ROW_KEY)


def nulls_last(doc_id: Column | str) -> Column:
    """Return a sort key for `doc_id` that orders nulls last."""
    return F.coalesce(doc_id, F.lit(MAX_ID))


def wrap_row(rows: DataFrame) -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(quoted_col, rows.columns)).alias("row")


def unwrap_row(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the `row` struct into columns and add `result_cols`, replacing any of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in _get_row_field_names(rows)
    }
    columns.update(
        {name.lower(): value.alias(name) for name, value in result_cols.items()}
    )
    return rows.select(*columns.values())


def join_source_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join `decisions` to `docs` on the row key, adding each source row as a `row` struct.

    The join reuses the partitioning from deduplication, so the text is shuffled once. It is
    shuffled again only if there is a hot key, so that Spark can split the skewed partition.
    """
    decisions = stored(decisions, "decisions")
    join_key = row_key(docs).cast(decisions.schema[ROW_KEY].dataType).alias(ROW_KEY)
    distinct_docs = docs.select(join_key, wrap_row(docs)).dropDuplicates([ROW_KEY])
    if (
        decisions.groupBy(ROW_KEY)
        .count()
        .filter(F.col("count") > HOT_ROW_THRESHOLD)
        .isEmpty()
    ):
        return decisions.hint("merge").join(distinct_docs, ROW_KEY)
    return null_safe_join(decisions, distinct_docs, ROW_KEY)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory as Parquet, so later reads can be pruned."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def materialize_temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `stored`, but delete the files when the context exits."""
    with temporary_dir(rows.sparkSession, purpose) as temp_dir:
        yield _write_and_reload(rows, child_path(temp_dir, "rows"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_row_field_names(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.names
