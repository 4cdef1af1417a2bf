"""Bin-pack document chunks into as few training sequences as possible, without splitting them.

Chunks of equal length are interchangeable, so bins are planned from a length histogram, which has
at most one row per token of capacity. Spark then assigns the n-th chunk of each length to the n-th
slot planned for that length. The packing is global and independent of input partitioning. Only
lengths and row IDs are ranked; the tokens are joined back at the end.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.bin_plan import best_fit_decreasing, reduce_by_dominance
from marketmill.llm.rows import stored, unwrap_row, wrap_row
from marketmill.operators.ranking import with_global_row_number

# A placement puts `each` adjacent chunks of `length` in every one of a range of sequences.
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["length", "first", "end", "each", "first_sequence", "first_offset"], pa.int64()
    )
    | {"is_fixed": pa.bool_()}
)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset` within it, based on `length`.

    Provably optimal groups of chunks are fixed first by dominance reduction and flagged `is_fixed`.
    The rest are packed with best-fit decreasing. Duplicate rows each get their own slot, and ties
    are broken by row hash for determinism. Empty input yields empty output. Raises `ValueError` if
    a length is null or not between 1 and `capacity`.
    """
    rows = chunks.select(wrap_row(chunks), F.col("length").cast("long")).withColumns(
        {
            "tie": F.xxhash64(F.col("row").cast("string")),
            "serial": F.monotonically_increasing_id(),
        }
    )
    rows = stored(rows, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    placements = chunks.sparkSession.createDataFrame(
        _plan_placements(length_counts, capacity)
    )
    ranked = with_global_row_number(rows.drop("row"), ["length", "tie"], "position")
    slot = F.col("position") - F.col("first")
    chunks_per_sequence = F.col("each")
    assignments = ranked.join(F.broadcast(placements), "length").filter(
        (slot >= 0) & (F.col("position") < F.col("end"))
    )
    return unwrap_row(
        rows.select("serial", "row").join(assignments.hint("shuffle_hash"), "serial"),
        {
            "sequence_id": F.col("first_sequence")
            + F.call_function("div", slot, chunks_per_sequence),
            "offset": F.col("first_offset")
            + slot % chunks_per_sequence * F.col("length"),
            "is_fixed": F.col("is_fixed"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id` with `ids`, `doc_ids` and `offsets`."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def _plan_placements(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Build the placement table, mapping ranges of length-sorted chunk positions to slots."""
    fixed_bins, remaining_counts = reduce_by_dominance(length_counts, capacity)
    lengths = sorted(length_counts)
    next_position = dict(
        zip(lengths, accumulate((length_counts[n] for n in lengths), initial=1))
    )
    placements, sequence_id = [], 0
    for index, bins in enumerate(
        fixed_bins + best_fit_decreasing(remaining_counts, capacity)
    ):
        offset = 0
        for length, chunks_per_sequence in bins.contents:
            start = next_position[length]
            end = next_position[length] = start + chunks_per_sequence * bins.count
            placements.append(
                (
                    length,
                    start,
                    end,
                    chunks_per_sequence,
                    sequence_id,
                    offset,
                    index < len(fixed_bins),
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += bins.count
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, placement)) for placement in placements],
        _PLACEMENT_SCHEMA,
    )
