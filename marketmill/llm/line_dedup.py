"""Deduplicate lines shared by many documents, keeping each line in a single document.

Only line hashes are sorted. They are range-partitioned with a secondary sort by document and
position, so a very common line is spread across many tasks, and each task streams through its runs
of equal hashes. A compressed bitmap of the lines to keep is then joined back to each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import text
from marketmill.llm.batches import run_starts
from marketmill.llm.rows import MAX_ID, stored, unwrap_row, wrap_row
from marketmill.operators.joins import join_aggregate

_HASH_COLUMNS = ["high", "low"]
_LOCATION_COLUMNS = ["precedence", "text_hash", "position"]
_DECISION_SCHEMA = (
    "high long, low long, precedence long, text_hash long, position int,"
    " is_settled boolean, is_witness boolean"
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for which lines count as duplicates and which document keeps them.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A normalized line
    with at least `min_chars` characters that occurs under at least `min_docs` ids is kept only in
    the document with the largest of those ids, or the smallest if `keep_in_largest` is false. That
    document keeps every occurrence of the line.
    """

    min_chars: int = 40
    min_docs: int = 5
    keep_in_largest: bool = True


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove shared lines from `text` in every row of `docs`, and add `n_lines` and `n_dropped`.

    A null text counts as one empty line and stays null. Rows with the same id, including null,
    count as one document, and a null id has the lowest priority for keeping a line. Texts and lines
    may be of any length. Other columns are passed through unless an output column has the same
    name. Empty input produces empty output.
    """
    original = text.null_to_empty("row.text")
    n_newlines = F.octet_length(original) - F.octet_length(
        F.replace(original, F.lit("\n"))
    )
    return unwrap_row(
        _apply_bitmaps(docs, config),
        {
            "text": F.col("kept"),
            "n_lines": n_newlines.cast("long") + 1,
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
        },
    )


def drop_shared_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like `dedup_lines`, but return only the input columns, recomputing `n_chars` if present."""
    updates = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    applicable_updates = {
        name: value for name, value in updates.items() if name in docs.columns
    }
    return unwrap_row(_apply_bitmaps(docs, config), applicable_updates)


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `document`, `keep_bitmap` and `n_dropped` for each document with lines to drop.

    Line `i` is kept if bit `i % 64` of word `i // 64` is set. The bitmap is a sparse map from word
    index to 64-bit word that omits words with all bits set.
    """
    sorted_hashes = (
        stored(_hash_lines(docs, config), "line-hashes")
        .repartitionByRange(*_HASH_COLUMNS, *_LOCATION_COLUMNS)
        .sortWithinPartitions(*_HASH_COLUMNS, *_LOCATION_COLUMNS)
    )
    scanned = sorted_hashes.mapInArrow(
        partial(_scan_duplicate_runs, min_docs=config.min_docs), _DECISION_SCHEMA
    )
    decisions = stored(scanned, "line-decisions")
    dropped = (
        decisions.filter("is_settled")
        .select(*_LOCATION_COLUMNS)
        .unionByName(
            _resolve_boundary_runs(decisions.filter("not is_settled"), config.min_docs)
        )
    )
    return (
        dropped.groupBy(
            F.struct("precedence", "text_hash").alias("document"),
            F.shiftright("position", 6).alias("word"),
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .groupBy("document")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("word", F.bitwise_not("bits")))
            ).alias("keep_bitmap"),
            F.sum(F.bit_count("bits")).alias("n_dropped"),
        )
    )


def filter_text_by_bitmap(original: Column, bitmap: Column) -> Column:
    """Return the lines of a text selected by its keep bitmap, joined with LF."""

    def filter_lines(lines: Column) -> Column:
        word_indices = text.index_range(F.shiftright(F.size(lines), 6) + 1)
        dense_bitmap = F.transform(
            word_indices, lambda index: F.coalesce(bitmap[index], F.lit(-1))
        )
        return text.let(
            dense_bitmap,
            lambda words: F.filter(
                lines,
                lambda _, pos: F.getbit(words[F.shiftright(pos, 6)], pos % 64) == 1,
            ),
        )

    return F.array_join(text.let(text.split_lines(original), filter_lines), "\n")


def _apply_bitmaps(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    original = F.col("row.text")
    bitmap = F.col("keep_bitmap")
    deduped = F.when(bitmap.isNull(), original).otherwise(
        filter_text_by_bitmap(original, bitmap)
    )
    rows = docs.select(_document_key(config), wrap_row(docs))
    return join_aggregate(
        rows, build_keep_bitmaps(docs, config), "document"
    ).withColumn("kept", deduped)


def _document_key(config: LineDedupConfig) -> Column:
    """Build a join key from id and text. The document with the lowest `precedence` keeps a line."""
    doc_id = F.col("doc_id").cast("long")
    precedence = F.bitwise_not(doc_id) if config.keep_in_largest else doc_id
    return F.struct(
        F.coalesce(precedence, F.lit(MAX_ID)).alias("precedence"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("document")


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Hash each normalized line that has at least `min_chars` characters.

    Uses 128 bits because 64-bit hashes would collide in a large corpus.
    """
    normalized_lines = F.transform(
        text.split_lines(text.ascii_lower("text")),
        lambda line: F.btrim(line, F.lit(text.WHITE_SPACE)),
    )
    return (
        docs.select(
            _document_key(config),
            F.posexplode(normalized_lines).alias("position", "key"),
        )
        .filter(F.length("key") >= config.min_chars)
        .select(
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            "document.*",
            "position",
        )
    )


def _scan_duplicate_runs(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop, plus all lines in runs that may cross a batch boundary.

    In those runs, one line from each of the first `min_docs` documents is flagged `is_witness`.
    """
    for batch in filter(len, batches):
        high, low, precedence = (
            batch[name].to_numpy() for name in [*_HASH_COLUMNS, "precedence"]
        )
        starts = np.union1d(run_starts(high), run_starts(low))
        lengths = np.diff(starts, append=len(batch))
        is_doc_start = np.zeros(len(batch), bool)
        is_doc_start[starts] = is_doc_start[run_starts(precedence)] = True
        cumulative_docs = np.cumsum(is_doc_start)
        doc_ranks = cumulative_docs - np.repeat(cumulative_docs[starts], lengths)
        n_docs = np.repeat(doc_ranks[starts + lengths - 1] + 1, lengths)
        is_settled = np.zeros(len(batch), bool)
        is_settled[lengths[0] : starts[-1]] = True
        is_witness = is_doc_start & (doc_ranks < min_docs)
        yield (
            batch.append_column("is_settled", pa.array(is_settled))
            .append_column("is_witness", pa.array(is_witness))
            .filter(~is_settled | ((doc_ranks > 0) & (n_docs >= min_docs)))
        )


def _resolve_boundary_runs(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the lines to drop from batch-boundary runs, aggregating only the `is_witness` rows."""
    lines = lines.withColumn("hash", F.struct(*_HASH_COLUMNS))
    hash_stats = (
        lines.filter("is_witness")
        .groupBy("hash")
        .agg(
            F.min("precedence").alias("keeper"),
            F.count_distinct("precedence").alias("n_docs"),
        )
    )
    is_dropped = (F.col("n_docs") >= min_docs) & (F.col("precedence") > F.col("keeper"))
    return (
        join_aggregate(lines, hash_stats, "hash")
        .filter(is_dropped)
        .select(*_LOCATION_COLUMNS)
    )
