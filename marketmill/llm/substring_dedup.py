"""Remove substrings that already occur in an earlier document, using sharded FM-indexes.

Querying every index with every document would be quadratic in the corpus size, so text is sharded
by content. The *anchor* of a word window is its minimizer: the smallest hash of the shorter n-grams
inside it. Consecutive windows with the same anchor form a *segment*. Identical windows have the
same anchor, so they are routed to the same shard:

1. Documents are hash-partitioned into blocks, and each block emits its anchors. An anchor that
   occurs only once cannot be part of a duplicate, so its segment is filtered out.
2. Each block's distinct segments are shuffled to shards by anchor. To limit skew, the windows of a
   hot anchor are routed individually, by their own hash.
3. Each shard indexes its segments, queries the index with them, and emits the intervals in which
   the matching statistics against earlier documents reach the window length.
4. Each block removes those intervals from its documents.

Hashes are used only for routing. Matching compares the words themselves, so it is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from marketmill.llm.batches import (
    lengths_to_bounds,
    chunk_ranges,
    concat_ranges,
    run_starts,
    split_words,
)
from marketmill.llm.fm_index import FMIndex
from marketmill.llm.rows import nulls_last, unwrap_row, wrap_row
from marketmill.llm.text import WHITE_SPACE, total

_ANCHOR_SCHEMA = "block int, anchor long, segments int"
_SEGMENT_SCHEMA = (
    "shard int, block int, starts array<int>, length int, owner long, words string"
)
_INTERVAL_SCHEMA = "block int, starts array<int>, offset int, length int"
_RESULT_SCHEMA = (
    "text string, n_words long, removed array<struct<start: long, length: long>>"
)
_SPAN_FIELDS = ["start", "length"]
_IS_SPACE = bytes(chr(byte) in WHITE_SPACE for byte in range(256))
_SHARDS_PER_BLOCK = 2
_WORDS_PER_SEARCH = 2**18
_ANCHOR_MASK = np.uint64(2**48 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 2**22,
    hot_segments: int = 10_000,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Matched words and their trailing whitespace are removed from `text`; the rest is unchanged. Adds
    `n_words`, `n_removed` and the word spans `removed`. Windows are matched on the original input.

    A null text has no words and stays null. Null ids sort last. Rows that share an id are not
    deduplicated against each other. Every row is kept, and empty input gives empty output. A task
    holds about `block_bytes` of text at a time, or one document if that is longer. Neither
    `block_bytes` nor `hot_segments` affects the result. Other columns are passed through unless an
    output column has the same name.
    """
    if window < 1:
        raise ValueError(f"Cannot match windows of {window} words")
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text")) + 64 * F.count("*")).first()[0] or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    # The partition id distributes even identical rows and, unlike a row number, is stable on retry.
    row_hash = F.xxhash64("doc_id", "text", F.spark_partition_id())
    blocked_docs = docs.select(
        F.pmod(row_hash, F.lit(n_blocks)).cast("int").alias("block"),
        nulls_last("doc_id").alias("owner"),
        "text",
        wrap_row(docs).withField("text", F.lit("")).alias("row"),
    )
    blocks = blocked_docs.groupBy("block")

    segment_count = F.sum("segments").over(Window.partitionBy("anchor"))
    repeated_anchors = (
        blocks.applyInArrow(
            lambda table: _BlockWindows(table, window).anchors(), _ANCHOR_SCHEMA
        )
        .withColumn("segments", segment_count)
        .filter(F.col("segments") > 1)
        .select("block", "anchor", (F.col("segments") > hot_segments).alias("is_hot"))
    )

    def route_segments(table: pa.Table, anchors: pa.Table) -> pa.Table:
        return _BlockWindows(table, window).segments(
            anchors, n_blocks * _SHARDS_PER_BLOCK
        )

    intervals = (
        blocks.cogroup(repeated_anchors.groupBy("block"))
        .applyInArrow(route_segments, _SEGMENT_SCHEMA)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _find_duplicate_intervals(table, window), _INTERVAL_SCHEMA
        )
    )
    results = blocks.cogroup(intervals.groupBy("block")).applyInArrow(
        _remove_intervals,
        StructType([blocked_docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
    return unwrap_row(
        results,
        {
            "text": F.col("text"),
            "n_words": F.col("n_words"),
            "n_removed": total(F.col("removed"), lambda span: span["length"]),
            "removed": F.col("removed"),
        },
    )


class _BlockWindows:
    """The sliding word windows of a block. Word positions run across all of its documents."""

    def __init__(self, table: pa.Table, window: int):
        table = _sort_block(table)
        self._number = table["block"][0]
        self._window = window
        self._owners = table["owner"].to_numpy()
        self._words = split_words(table["text"].combine_chunks())
        vocab_bytes = self._words.vocabulary.cast(pa.binary()).to_pylist()
        self._hashes = np.fromiter(map(xxh64_intdigest, vocab_bytes), np.uint64)[
            self._words.codes
        ]
        window_counts = np.maximum(np.diff(self._words.bounds) - window + 1, 0)
        self._starts = concat_ranges(self._words.bounds[:-1], window_counts)

        ngram_size = max(window // 2, 1)
        self._longest = window - ngram_size + 1
        ngram_hashes = np.append(self._hashes, np.zeros(window, np.uint64))
        for shifted in _shifted_views(ngram_hashes.copy(), ngram_size):
            ngram_hashes = _combine_hashes(ngram_hashes[: len(shifted)], shifted)
        min_hashes = np.minimum.reduce(_shifted_views(ngram_hashes, self._longest))
        self._anchors = (min_hashes[self._starts] & _ANCHOR_MASK).view(np.int64)

    def anchors(self) -> pa.Table:
        """Return the distinct anchors with their segment counts."""
        first_windows, _ = self._cut(np.zeros(len(self._starts), bool))
        anchors, counts = np.unique(self._anchors[first_windows], return_counts=True)
        block = pa.repeat(self._number, len(anchors))
        return pa.table(
            {"block": block, "anchor": anchors, "segments": counts.astype(np.int32)}
        )

    def segments(self, repeated: pa.Table, shards: int) -> pa.Table:
        """Return the distinct segments of the `repeated` anchors with their start positions.

        Duplicates in the block's later documents always match in full, regardless of the index. They
        are emitted separately with null `words`, so a group of duplicates costs one search per block.
        """
        is_hot = np.isin(
            self._anchors, repeated.filter(repeated["is_hot"])["anchor"].to_numpy()
        )
        first_windows, n_windows = self._cut(is_hot)
        is_repeated = pc.is_in(
            pa.array(self._anchors[first_windows]), repeated["anchor"].combine_chunks()
        )
        candidates = np.flatnonzero(is_repeated.to_numpy(zero_copy_only=False))
        first_windows = first_windows[candidates]
        lengths = n_windows[candidates] + self._window - 1
        starts = self._starts[first_windows]
        shard_keys = self._anchors[first_windows].view(np.uint64)
        hot_idx = np.flatnonzero(is_hot[first_windows])
        for offset in range(self._window):
            shard_keys[hot_idx] = _combine_hashes(
                shard_keys[hot_idx], self._hashes[starts[hot_idx] + offset]
            )

        decoded = self._words.vocabulary.take(
            self._words.codes[concat_ranges(starts, lengths)]
        )
        words = pc.binary_join(
            _build_list_array(lengths, decoded.cast(pa.string())), " "
        )
        segment_ids = words.dictionary_encode().indices.to_numpy()
        owners = self._owners[
            np.searchsorted(self._words.bounds, starts, side="right") - 1
        ]
        is_duplicate = (
            owners > owners[np.unique(segment_ids, return_index=True)[1]][segment_ids]
        )
        group_keys = np.where(is_duplicate, -lengths, segment_ids)
        sort_order = np.argsort(group_keys, kind="stable")
        group_starts = run_starts(group_keys[sort_order])
        first_idx = sort_order[group_starts]
        shard = np.where(
            is_duplicate[first_idx],
            self._number.as_py(),
            shard_keys[first_idx] % np.uint64(shards),
        )
        return pa.table(
            {
                "shard": shard.astype(np.int32),
                "block": pa.repeat(self._number, len(first_idx)),
                "starts": _build_list_array(
                    np.diff(group_starts, append=len(sort_order)),
                    starts[sort_order].astype(np.int32),
                ),
                "length": lengths[first_idx].astype(np.int32),
                "owner": owners[first_idx],
                "words": words.take(pa.array(first_idx, mask=is_duplicate[first_idx])),
            }
        )

    def _cut(self, force_split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the windows into segments; return each one's first window index and window count."""
        is_first = force_split.copy()
        is_first[run_starts(self._anchors)] = True
        is_first[1:] |= np.diff(self._starts) > 1
        starts = np.flatnonzero(is_first)
        n_chunks = -(-np.diff(starts, append=len(is_first)) // self._longest)
        starts = starts.repeat(n_chunks) + self._longest * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return starts, np.diff(starts, append=len(is_first))


def _find_duplicate_intervals(table: pa.Table, window: int) -> pa.Table:
    """Find the spans of each segment that also occur in a smaller owner, as word `offset` and `length`."""
    duplicates = table.filter(pc.is_null(table["words"]))
    intervals = [
        _build_interval_table(
            duplicates, np.zeros(len(duplicates)), duplicates["length"].to_numpy()
        )
    ]
    segments = table.filter(pc.is_valid(table["words"])).sort_by("owner")
    if len(segments):
        encoded = segments["words"].combine_chunks().dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        owners = segments["owner"].to_numpy()
        _, codes, code_bounds = split_words(encoded.dictionary)
        index = FMIndex(
            codes, code_bounds, owners[np.unique(segment_ids, return_index=True)[1]]
        )
        lengths = segments["length"].to_numpy()
        for start, end in chunk_ranges(lengths, _WORDS_PER_SEARCH):
            query_codes = codes[
                concat_ranges(code_bounds[segment_ids[start:end]], lengths[start:end])
            ]
            bounds = lengths_to_bounds(lengths[start:end])
            match_lengths = index.matching_statistics(
                query_codes, bounds, owners[start:end]
            )
            # A match one word shorter than the previous match is just its suffix, so skip it.
            is_new_match = np.diff(match_lengths, prepend=0) >= 0
            is_new_match[bounds[:-1]] = True
            positions = np.flatnonzero(is_new_match & (match_lengths >= window))
            segment_idx = np.searchsorted(bounds, positions, side="right") - 1
            matched = segments.take(start + segment_idx)
            intervals.append(
                _build_interval_table(
                    matched, positions - bounds[segment_idx], match_lengths[positions]
                )
            )
    return pa.concat_tables(intervals)


def _build_interval_table(
    segments: pa.Table, offsets: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    return (
        segments.select(["block", "starts"])
        .append_column("offset", pa.array(offsets.astype(np.int32)))
        .append_column("length", pa.array(lengths.astype(np.int32)))
    )


def _remove_intervals(table: pa.Table, intervals: pa.Table) -> pa.Table:
    """Remove the words covered by `intervals` from a block's documents."""
    table = _sort_block(table)
    texts = table["text"].cast(pa.binary()).to_pylist()
    # Prefix each text with a space so that words do not merge across document boundaries.
    content = b"".join(b" " + (text or b"") for text in texts)
    byte_bounds = lengths_to_bounds([len(text or b"") + 1 for text in texts])
    is_space = np.frombuffer(content.translate(_IS_SPACE), bool)
    word_offsets = np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1, len(content)
    )
    word_bounds = np.searchsorted(word_offsets, byte_bounds)

    doc_idx, starts, lengths = _merge_intervals(intervals, word_bounds)
    n_spans = np.bincount(doc_idx, minlength=len(texts))
    span_bounds = lengths_to_bounds(n_spans)
    for row in np.flatnonzero(n_spans):
        row_spans = slice(span_bounds[row], span_bounds[row + 1])
        keep_starts = [
            byte_bounds[row] + 1,
            *word_offsets[starts[row_spans] + lengths[row_spans]],
        ]
        keep_ends = [*word_offsets[starts[row_spans]], byte_bounds[row + 1]]
        texts[row] = b"".join(
            content[start:end] for start, end in zip(keep_starts, keep_ends)
        )
    spans = pa.StructArray.from_arrays(
        [starts - word_bounds[doc_idx], lengths], _SPAN_FIELDS
    )
    return pa.table(
        {
            "row": table["row"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": np.diff(word_bounds),
            "removed": _build_list_array(n_spans, spans),
        }
    )


def _merge_intervals(
    intervals: pa.Table, word_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping and adjacent intervals; return each span's document, first word and length."""
    n_starts = pc.list_value_length(intervals["starts"]).to_numpy()
    offsets, lengths = (
        intervals[name].to_numpy().repeat(n_starts) for name in ("offset", "length")
    )
    starts = pc.list_flatten(intervals["starts"]).to_numpy() + offsets
    start_counts = np.bincount(starts, minlength=word_bounds[-1] + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(start_counts))
    covered = np.flatnonzero(np.cumsum(start_counts - end_counts))
    doc_idx = np.searchsorted(word_bounds, covered, side="right") - 1
    span_starts = run_starts(covered - np.arange(len(covered)) + doc_idx)
    return (
        doc_idx[span_starts],
        covered[span_starts],
        np.diff(span_starts, append=len(covered)),
    )


def _sort_block(table: pa.Table) -> pa.Table:
    """Sort a block deterministically, regardless of input row order."""
    return table.sort_by([("owner", "ascending"), ("text", "ascending")])


def _shifted_views(values: np.ndarray, count: int) -> np.ndarray:
    """Return equal-length views of `values` at offsets 0, 1, ..., count - 1."""
    return np.lib.stride_tricks.sliding_window_view(values, len(values) - count + 1)


def _combine_hashes(state: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return state * _HASH_MULTIPLIER + hashes


def _build_list_array(
    lengths: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_bounds(lengths).astype(np.int32), values)
