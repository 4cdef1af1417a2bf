"""Find near-duplicate embeddings by cosine similarity with an exact dual cover tree traversal.

Identical vectors are deduplicated first. Spark handles the top level of the tree: vectors are
partitioned into cells around sampled centres, and each cell has a measured covering radius and is
split into tiles of bounded size. Each pair of tiles whose cells are close enough to contain a match
goes to a task, which builds both subtrees and traverses them together. Sampling only affects the
partitioning, never the resulting links.

As with any metric tree, pruning relies on structure in the data. Uniformly distributed
high-dimensional vectors are nearly equidistant, in which case the cost is quadratic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import lengths_to_bounds
from marketmill.llm.components import connected_components, union_sets
from marketmill.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    normalize_vectors,
    find_linked_nodes,
)
from marketmill.llm.rows import stored
from marketmill.operators.joins import join_aggregate

MAX_CELLS = 1024
_MIN_TILE_SIZE = 512


def find_near_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, tile_size: int = 8192
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    `n_links` counts the other rows with a cosine similarity of at least `min_cosine`, computed in
    double precision. `component_id` is the smallest id in the row's connected component, and
    `kept` is true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other, while duplicate rows are. A null id
    never represents a component that has a non-null id. The threshold is inclusive. Other columns
    are ignored regardless of their names, and empty input produces empty output.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    rows = embeddings.select(
        "vec_id", F.when(is_valid, digest).alias("digest"), vector.alias("v")
    )
    nodes = stored(
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.first("v").alias("v"),
            F.min("vec_id").alias("label"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    edges = stored(
        _assign_tile_pairs(nodes.select("node", "copies", "v"), min_cosine, tile_size)
        .groupBy("meeting")
        .applyInArrow(
            lambda table: _join_tiles(table, min_cosine), "a long, b long, near long"
        ),
        "vector-links",
    )
    match_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("near").alias("near")
    )
    summary = (
        nodes.select("node", "digest")
        .join(match_counts, "node")
        .join(connected_components(nodes, edges), "node")
    )
    component = F.coalesce("component", "vec_id")
    return join_aggregate(rows, summary, "digest").select(
        "vec_id",
        F.coalesce(F.col("near") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_tile_pairs(
    nodes: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Replicate each vector once per candidate pair its tile belongs to, keyed by `meeting`.

    The tile size is reduced if there would be fewer tile pairs than shuffle partitions.
    """
    spark = nodes.sparkSession
    capacity = nodes.count() * 5 // 4
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tile_size = min(tile_size, max(capacity // isqrt(2 * n_partitions), _MIN_TILE_SIZE))
    n_cells = min(capacity // tile_size + 1, MAX_CELLS)
    sample = [
        row.v for row in nodes.orderBy(F.xxhash64("v")).limit(n_cells).collect()
    ] or [[1.0]]
    n_dims = max(map(len, sample))
    centres = normalize_vectors(
        np.array([vector + [0.0] * (n_dims - len(vector)) for vector in sample])
    )
    assigned = stored(
        nodes.mapInArrow(
            partial(_assign_nearest_centres, centres=centres),
            "node long, copies long, v array<double>, cell long, distance double",
        ),
        "vector-cells",
    )

    cell_stats = assigned.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    radii = np.zeros(len(centres))
    tile_counts = np.ones(len(centres), int)
    for cell, radius, count in cell_stats:
        radii[cell], tile_counts[cell] = radius + DISTANCE_TOLERANCE, -(
            -count // tile_size
        )
    min_distances = chord_distance(centres @ centres.T) - radii[:, None] - radii
    first, second = np.nonzero(min_distances <= chord_distance(min_cosine))
    neighbours = spark.createDataFrame(
        pa.table(
            {"cell": first.copy(), "other": second.copy(), "parts": tile_counts[second]}
        )
    )

    tile_index = F.pmod(F.xxhash64("node"), F.lit(tile_counts.tolist())[F.col("cell")])
    tile = F.struct("cell", tile_index.alias("part"))
    other = F.struct(F.col("other").alias("cell"), F.col("other_part").alias("part"))
    return (
        assigned.join(F.broadcast(neighbours), "cell")
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.struct(F.size("v"), F.least(tile, other), F.greatest(tile, other)).alias(
                "meeting"
            ),
            (tile <= other).alias("is_left"),
            *nodes.columns,
        )
    )


def _assign_nearest_centres(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest `cell` and `distance`, treating shorter vectors as zero-padded."""
    for batch in batches:
        lengths = pc.list_value_length(batch["v"]).to_numpy()
        for length in np.unique(lengths):
            group = batch.filter(lengths == length)
            n_dims = min(length, centres.shape[1])
            cosine = (
                normalize_vectors(_to_matrix(group["v"]))[:, :n_dims]
                @ centres[:, :n_dims].T
            )
            yield group.append_column(
                "cell", pa.array(cosine.argmax(axis=1))
            ).append_column("distance", pa.array(chord_distance(cosine.max(axis=1))))


def _join_tiles(table: pa.Table, min_cosine: float) -> pa.Table:
    """Run a similarity join between two tiles, or a self-join on one.

    For each linked vector `a`, returns the number of matching rows (`near`) and a vector `b` in the
    same component. Linked subtrees are counted and merged in bulk rather than point by point.
    """
    tiles = [table.filter(pc.equal(table["is_left"], side)) for side in (True, False)]
    trees = [CoverTree(_to_matrix(tile["v"])) for tile in tiles if len(tile)]
    ordered = pa.concat_tables(
        tile.take(tree.order) for tile, tree in zip(tiles, trees)
    )
    left, right = trees[0], trees[-1]
    right_offset = len(ordered) - len(right.order)
    row_offsets = lengths_to_bounds(ordered["copies"].to_numpy())

    roots = np.arange(len(ordered))
    count_deltas, merge_deltas = np.zeros((2, len(ordered) + 1), np.int64)

    def record_matches(spans: np.ndarray, matched_spans: np.ndarray) -> None:
        n_rows = row_offsets[matched_spans[1]] - row_offsets[matched_spans[0]]
        np.add.at(count_deltas, spans, [n_rows, -n_rows])
        np.add.at(merge_deltas, spans - [[0], [1]], [[1], [-1]])

    for a, b in find_linked_nodes(left, right, min_cosine):
        left_spans = np.stack([left.start[a], left.end[a]])
        right_spans = np.stack([right.start[b], right.end[b]]) + right_offset
        is_distinct = left_spans[0] != right_spans[0]
        record_matches(left_spans, right_spans)
        record_matches(right_spans[:, is_distinct], left_spans[:, is_distinct])
        union_sets(roots, left_spans[0], right_spans[0])
    merge_positions = np.flatnonzero(np.cumsum(merge_deltas))
    union_sets(roots, merge_positions, merge_positions + 1)
    counts = np.cumsum(count_deltas[:-1])
    node_ids = ordered["node"].to_numpy()
    return pa.table({"a": node_ids, "b": node_ids[roots], "near": counts}).filter(
        counts > 0
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
