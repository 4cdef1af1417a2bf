"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Rows in the same group stay in the same shard. A cumulative sum gives each group a byte range, and
binary search finds the minimum capacity at which greedy packing fits all groups. A greedy pass only
needs the group boundaries near its split points, so only those are loaded.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm import text
from marketmill.llm.rows import (
    join_source_rows,
    nulls_last,
    row_key,
    stored,
    unwrap_row,
    wrap_row,
)
from marketmill.operators.joins import join_aggregate
from marketmill.operators.ranking import with_cumulative_counts, with_global_row_number

PAGE_BYTES = 2**17
_PAGES_PER_READ = 32
_REMEMBERED_EDGES = 200_000


def shard_documents(docs: DataFrame, shards: int, *extra_cols: Column) -> DataFrame:
    """Assign documents to shards, grouping identical texts and ordering groups by minimum id.

    Returns `doc_id`, `size` (UTF-8 bytes plus 1), the `extra_cols` expressions, `shard` and `slot`.
    Null texts have size 1 and form one group. Null ids sort last, and each duplicate row gets its
    own slot. Groups are never split, so a very large group or text determines the capacity. Other
    columns are ignored regardless of name, and empty input returns no rows.
    """
    doc_sizes = docs.select(
        "doc_id",
        (F.octet_length(text.null_to_empty("text")).cast("long") + 1).alias("size"),
        F.unhex(F.sha2("text", 256)).alias("text_digest"),
        *extra_cols,
    )
    return assign_shards(doc_sizes, shards, "size", "text_digest", "doc_id").drop(
        "text_digest"
    )


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write a new Parquet table partitioned by `shard` and sorted by `slot` within each shard."""
    assigned = join_source_rows(docs, shard_documents(docs, shards, row_key(docs)))
    rows = unwrap_row(assigned, {"shard": F.col("shard"), "slot": F.col("slot")})
    rows.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def assign_shards(
    rows: DataFrame, shards: int, size: str, group: str, order: str
) -> DataFrame:
    """Add `shard` and a consecutive `slot` number to narrow rows with a positive integer `size`.

    Groups are sorted by their minimum integer `order`, then by group value. If there are too few
    groups, the trailing shards are empty. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError(f"Cannot cut {shards} shards")
    keyed_rows = stored(
        rows.select(
            wrap_row(rows),
            F.struct(F.col(group).alias("value")).alias("group"),
            nulls_last(order).alias("order"),
        ),
        "shard-rows",
    )
    groups = keyed_rows.groupBy("group").agg(
        F.struct(F.min("order").alias("first"), "group").alias("place"),
        F.sum(F.col("row")[size]).alias("count"),
    )
    start = F.col("rows_below")
    group_ranges = stored(
        with_cumulative_counts(groups, [], "place").select(
            "group", start.alias("start"), (start + F.col("count")).alias("end")
        ),
        "shard-axis",
    )
    shard_starts = _compute_shard_starts(_GroupBoundaryIndex(group_ranges), shards)
    with_offsets = join_aggregate(keyed_rows, group_ranges.drop("end"), "group").drop(
        "group"
    )
    assigned = with_global_row_number(
        with_offsets, ["start", "order"], "position"
    ).withColumn("shard", _find_floor_index(shard_starts, F.col("start")))
    first_positions = assigned.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    joined = assigned.join(F.broadcast(first_positions), "shard")
    return unwrap_row(joined, {"shard": F.col("shard"), "slot": slot})


class _GroupBoundaryIndex:
    """Index over materialized group boundaries that loads a bounded number of pages at a time."""

    def __init__(self, groups: DataFrame):
        self._groups = groups.select("start", "end")
        total_size, max_group_size = groups.agg(
            F.max("end"), F.max(F.col("end") - F.col("start"))
        ).first()
        self.length = total_size or 0
        self.largest_group = max_group_size or 0
        self._pages: set[int] = set()
        self._edges: list[int] = []

    def beside(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the nearest boundaries at or before `offset` and at or after it.

        `stride` is the expected distance to the next lookup and is used to prefetch pages.
        """
        if not 0 < offset < self.length:
            return (0, 0) if offset <= 0 else (self.length, self.length)
        if offset // PAGE_BYTES not in self._pages:
            self._read(
                {
                    (offset + step * stride) // PAGE_BYTES
                    for step in range(_PAGES_PER_READ)
                }
            )
        upper_index = bisect_right(self._edges, offset)
        lower_bound = self._edges[upper_index - 1]
        return lower_bound, (
            lower_bound if lower_bound == offset else self._edges[upper_index]
        )

    def _read(self, pages: set[int]) -> None:
        if len(self._edges) > _REMEMBERED_EDGES:
            self._pages, self._edges = set(), []
        pages = {
            page for page in pages - self._pages if 0 <= page * PAGE_BYTES < self.length
        }
        overlap_filters = (
            (F.col("end") > page * PAGE_BYTES)
            & (F.col("start") < (page + 1) * PAGE_BYTES)
            for page in pages
        )
        groups = self._groups.filter(reduce(or_, overlap_filters)).collect()
        self._edges = sorted(
            {*self._edges, *(boundary for group in groups for boundary in group)}
        )
        self._pages |= pages


def _find_min_capacity(axis: _GroupBoundaryIndex, shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for remaining_shards in range(shards, 0, -1):
            if offset + remaining_shards * capacity < axis.length:
                return False
            offset, _ = axis.beside(offset + capacity, capacity)
        return offset == axis.length

    avg_size = -(-axis.length // shards)
    low = max(avg_size, axis.largest_group)
    high = avg_size + axis.largest_group
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid + 1, high)
    return low


def _compute_shard_starts(axis: _GroupBoundaryIndex, shards: int) -> list[int]:
    """Return each shard's start offset at the minimum feasible capacity.

    A split point can fall anywhere between those of a backward and a forward greedy pass. The most
    balanced one is chosen so that the trailing shards are not underfilled.
    """
    capacity = _find_min_capacity(axis, shards)
    min_starts = [axis.length]
    for _ in range(shards - 1):
        min_starts.append(axis.beside(min_starts[-1] - capacity, -capacity)[1])
    starts = [0]
    for remaining_shards in range(shards, 1, -1):
        offset = starts[-1]
        target_size = -((offset - axis.length) // remaining_shards)
        candidates = [
            end
            for end in axis.beside(offset + target_size, target_size)
            if 0 < end - offset <= capacity
        ]
        best_split = min(
            candidates,
            key=lambda end: abs(end - offset - target_size),
            default=axis.length,
        )
        starts.append(max(best_split, min_starts[remaining_shards - 1]))
    return starts


def _find_floor_index(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last entry <= `value`, using binary search."""
    entries = F.split(F.lit(",".join(map(str, sorted_values))), ",").cast("array<long>")
    steps = F.lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(entries, i + step) <= value, i + step).otherwise(
            i
        ),
    )
