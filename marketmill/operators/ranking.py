"""Exact order statistics that avoid sorting a table or a large group in a single task.

A window with `ORDER BY` shuffles each window partition to one task. These functions instead
range-partition the data, number the rows within each partition, and offset them by the row count
of the preceding partitions. The partitioned data is checkpointed because range boundaries are
sampled and could change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize

_RANGE_COLUMN = "_range"
_SERIAL_COLUMN = "_serial"


def top_k(df: DataFrame, n: int, by: str, tie_breaker: str) -> DataFrame:
    """Return the top `n` rows ordered by `by` descending (nulls last), then `tie_breaker` ascending."""
    return df.orderBy(F.desc(by), tie_breaker).limit(n)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number sorted by `order`, which should end in a unique column.

    Only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                _RANGE_COLUMN: F.spark_partition_id(),
                _SERIAL_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(_RANGE_COLUMN)
        .agg(F.count("*"), F.min(_SERIAL_COLUMN))
        .collect()
    )
    start_positions = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, min_row_id), start_position in zip(
        partition_stats, start_positions
    ):
        offsets[partition_id] = start_position - min_row_id
    row_number = F.col(_SERIAL_COLUMN) + F.get(F.lit(offsets), F.col(_RANGE_COLUMN))
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `rows_below` and `group_rows` to a histogram of distinct values with their `count`.

    `rows_below` counts the group's rows with a strictly lower value. Group keys must not be null.
    """
    partitioned_df = materialize(
        histogram.repartitionByRange(*group_cols, value_col).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )
    count = F.col("count")
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned_df.groupBy(_RANGE_COLUMN, *group_cols)
        .agg(F.sum(count).alias("count"))
        .select(
            _RANGE_COLUMN,
            *group_cols,
            (F.sum(count).over(group_window.orderBy(_RANGE_COLUMN)) - count).alias(
                "rows_below"
            ),
            F.sum(count).over(group_window).alias("group_rows"),
        )
    )
    local_rows_below = (
        F.sum(count).over(
            Window.partitionBy(_RANGE_COLUMN, *group_cols).orderBy(value_col)
        )
        - count
    )
    return partitioned_df.join(offsets, [_RANGE_COLUMN, *group_cols]).select(
        *histogram.columns,
        (F.col("rows_below") + local_rows_below).alias("rows_below"),
        "group_rows",
    )


def histogram_median(value_col: str) -> Column:
    """Return an aggregate expression for the median of `with_cumulative_counts` output.

    The two middle values are averaged when the row count is even.
    """
    midpoint = F.col("group_rows") / 2
    contains_midpoint = midpoint.between(
        F.col("rows_below"), F.col("rows_below") + F.col("count")
    )
    return F.avg(F.when(contains_midpoint, F.col(value_col)))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per group.

    Avoids Spark's built-in median, which holds an entire group in memory.
    """
    counts = with_cumulative_counts(
        df.groupBy(*group_cols, value_col).count(), group_cols, value_col
    )
    return counts.groupBy(*group_cols).agg(histogram_median(value_col).alias("median"))


def compute_ntile_boundaries(row_count: int, num_tiles: int) -> list[int]:
    """Return the last row number of every tile except the final one; earlier tiles get the remainder."""
    tile_size, remainder = divmod(row_count, num_tiles)
    return [tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)]


def exact_ntiles(
    df: DataFrame, row_count: int, measures: Sequence[str], key_col: str, num_tiles: int
) -> dict[str, Column]:
    """Map each numeric measure to a column equal to `ntile(num_tiles) over (order by measure, key_col)`.

    A single sort finds the tile boundaries for all measures. Each row is then compared with those
    boundaries, which avoids joining the ranks back to the input. `key_col` must be unique.
    """
    if not row_count:
        return dict.fromkeys(measures, F.lit(1))
    boundary_positions = {
        measure: [
            index * row_count + pos
            for pos in compute_ntile_boundaries(row_count, num_tiles)
        ]
        for index, measure in enumerate(sorted(measures))
    }
    unpivoted_df = df.unpivot(key_col, list(measures), "measure", "value")
    boundary_df = with_global_row_number(
        unpivoted_df, ["measure", "value", key_col], "position"
    ).filter(
        F.col("position").isin(
            [pos for measure in measures for pos in boundary_positions[measure]]
        )
    )
    boundaries = {
        row.position: (row.value, row[key_col]) for row in boundary_df.collect()
    }
    return {
        measure: sum(
            (
                _sorts_after(measure, key_col, *boundaries[pos]).cast("int")
                for pos in boundary_positions[measure]
            ),
            F.lit(1),
        )
        for measure in measures
    }


def _sorts_after(
    measure: str, key_col: str, boundary_value: object, boundary_key: object
) -> Column:
    value = F.col(measure)
    is_greater = (
        value.isNotNull()
        if boundary_value is None
        else value.isNotNull() & (value > boundary_value)
    )
    return is_greater | (
        value.eqNullSafe(boundary_value) & (F.col(key_col) > boundary_key)
    )
