"""Cluster documents by the Hamming distance of their SimHash fingerprints, with no missed matches.

Identical fingerprints are deduplicated first. The bits are then split into blocks, some of which
must match in any close pair, and fingerprints are bucketed on each such combination of blocks.
Buckets are sorted by Gray rank and split into pages, which form the top level of the index: Spark
only pairs pages whose shared bits are within the distance limit, and tasks search each page's tree.
A hot bucket simply produces more pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.checkpoints import materialize
from marketmill.llm import text
from marketmill.llm.batches import chunk_ranges
from marketmill.llm.components import connected_components
from marketmill.llm.gray_index import GrayIndex
from marketmill.llm.rows import ROW_KEY, join_source_rows, nulls_last, row_key, stored
from marketmill.operators.joins import join_aggregate

PAGE_SIZE = 2**14
_VALUES_PER_BATCH = 2**18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `row_key`, `doc_id`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum
    id in the connected component, and `is_first` marks the row with that id. Null texts and texts
    without words have fingerprint 0 and are matched normally. Null ids sort last, and sharing an id
    does not connect rows. All shingles contribute regardless of text length, and tied bits are 0.
    Duplicate rows get identical results, other columns only contribute to the row key, and empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "Shingles need a word, and the distance must be from 0 to 31 bits"
        )
    simhashes = stored(fingerprints(docs, shingle_words), "fingerprints").toDF(
        ROW_KEY, "node"
    )
    doc_id = F.col(ROW_KEY)["id"]
    nodes = simhashes.groupBy("node").agg(
        F.min(F.struct(nulls_last(doc_id), ROW_KEY)).alias("label")
    )
    edges = _find_edges(
        nodes, _build_bucket_masks(simhashes.count(), max_distance), max_distance
    )
    canonical_key = F.col("component")[ROW_KEY]
    return join_aggregate(simhashes, connected_components(nodes, edges), "node").select(
        ROW_KEY,
        doc_id.alias("doc_id"),
        F.col("node").alias("fingerprint"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == F.col(ROW_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` cluster, choosing the smallest id."""
    canonical_rows = near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    return join_source_rows(docs, canonical_rows.select(ROW_KEY).distinct()).select(
        "row.*"
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `row_key` and SimHash `fingerprint`.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Only ASCII
    letters are lowercased. A text shorter than `shingle_words` is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        hashes = text.map_sliding_windows(
            words, shingle_words, lambda shingle: F.xxhash64(F.concat_ws(" ", *shingle))
        )
        full_text_hash = F.array(F.xxhash64(F.array_join(words, " ")))
        return F.when(
            F.size(words).between(1, shingle_words), full_text_hash
        ).otherwise(hashes)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, hash_lists in (batch.columns for batch in batches):
            yield pa.record_batch(
                {ROW_KEY: keys, "fingerprint": _compute_fingerprints(hash_lists)}
            )

    hashed = docs.select(
        row_key(docs),
        text.let(text.split_words(text.ascii_lower("text")), hash_shingles),
    )
    schema = StructType([hashed.schema[ROW_KEY]]).add("fingerprint", "long")
    return hashed.toDF(ROW_KEY, "hashes").mapInArrow(fingerprint_batches, schema)


def _compute_fingerprints(hash_lists: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(hash_lists).to_numpy()
    fingerprint_bytes = np.zeros((len(sizes), 8), np.uint8)
    for start, end in chunk_ranges(sizes + 256, _VALUES_PER_BATCH):
        hash_bytes = (
            hash_lists[start:end].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        )
        bin_offsets = np.repeat(256 * np.arange(end - start), sizes[start:end])
        for byte in range(8):
            counts = np.bincount(
                bin_offsets + hash_bytes[:, byte], minlength=256 * (end - start)
            )
            majority_bits = (
                2 * (counts.reshape(-1, 256) @ _BYTE_TO_BITS) > sizes[start:end, None]
            )
            fingerprint_bytes[start:end, byte] = np.packbits(
                majority_bits, bitorder="little"
            )
    return pa.array(fingerprint_bytes.view(np.int64).ravel())


def _build_bucket_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that any pair within `max_distance` matches on at least one mask.

    Larger inputs use more and wider masks so that a typical bucket still fits in one page.
    """
    for n_matching_blocks in range(1, 4):
        n_blocks = max_distance + n_matching_blocks
        if count >> (64 * n_matching_blocks // n_blocks) <= PAGE_SIZE:
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    bucket_masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_matching_blocks)],
        np.uint64,
    )
    return bucket_masks.view(np.int64).tolist()


def _find_edges(nodes: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    fingerprint = F.col("node")
    ranked = nodes.select(fingerprint, fingerprint.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    pages = materialize(
        ranked.withColumn("bucket", F.explode(buckets))
        .repartitionByRange("bucket", "rank")
        .sortWithinPartitions("bucket", "rank")
        .withColumn("page", F.expr(f"monotonically_increasing_id() div {PAGE_SIZE}"))
        .groupBy("bucket", "page")
        .agg(
            F.bit_and(fingerprint).alias("ones"),
            F.bitwise_not(F.bit_or(fingerprint)).alias("zeros"),
            F.sort_array(F.collect_list("rank")).alias("ranks"),
        )
    )
    distance_lower_bound = F.expr("bit_count(a.ones & b.zeros | a.zeros & b.ones)")
    has_higher_rank = F.col("a.ranks")[0] < F.element_at("b.ranks", -1)
    return (
        pages.alias("a")
        .join(pages.alias("b"), "bucket")
        .filter(has_higher_rank & (distance_lower_bound <= max_distance))
        .select(F.col("a.ranks").alias("queries"), F.col("b.ranks").alias("indexed"))
        .mapInArrow(partial(_search_pages, max_distance=max_distance), "a long, b long")
    )


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query_sizes, index_sizes = (
            pc.list_value_length(ranks).to_numpy() for ranks in batch.columns
        )
        for start, end in chunk_ranges(query_sizes + index_sizes, _VALUES_PER_BATCH):
            query_ranks, index_ranks = (
                ranks[start:end].flatten().to_numpy() for ranks in batch.columns
            )
            page_ids = np.repeat(np.arange(end - start), query_sizes[start:end])
            a, b = GrayIndex(index_ranks, index_sizes[start:end]).spanning_links(
                query_ranks, page_ids, max_distance
            )
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})
