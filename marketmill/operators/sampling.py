"""Deterministic, fixed-size uniform sampling of rows that have no unique key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize

_RANDOM_BITS = 52
# With this margin, the probability that too few rows pass the threshold filter is below 1e-30.
_SAFETY_MARGIN_STDDEVS = 12


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `min(size, df.count())` rows without replacement.

    The result is independent of row order and partitioning. Each row gets an exponentially
    distributed sort key from a hash of its values, and the rows with the smallest keys are
    selected. Duplicate rows are sampled individually: their keys are generated in ascending order,
    as cumulative sums of independent spacings (Renyi, 1953), so each distinct row is exploded
    into at most `size` copies.
    """
    columns = df.columns
    copy_count = F.col("_copies")
    copy_index = F.col("_copy")
    row_counts = materialize(df.groupBy(*columns).agg(F.count("*").alias("_copies")))
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns, copy_index), 64 - _RANDOM_BITS
    )
    spacing = -F.log((hash_bits + 0.5) / 2**_RANDOM_BITS) / (
        copy_count - copy_index + 1
    )
    sort_key = F.sum(spacing).over(Window.partitionBy(*columns).orderBy(copy_index))

    # Only rows whose first copy has a small key can be selected, so prune the rest before the top-k.
    fraction = (
        size + _SAFETY_MARGIN_STDDEVS * (math.sqrt(size) + _SAFETY_MARGIN_STDDEVS)
    ) / F.sum(copy_count)
    threshold = row_counts.agg(
        F.when(fraction < 1, -F.log1p(-fraction)).otherwise(math.inf)
    ).scalar()
    return (
        row_counts.withColumn("_copy", F.lit(1).cast("bigint"))
        .filter(spacing <= threshold)
        .withColumn(
            "_copy",
            F.explode(F.sequence(copy_index, F.least(copy_count, F.lit(max(size, 1))))),
        )
        .withColumn("_waiting_time", sort_key)
        .filter(F.col("_waiting_time") <= threshold)
        .orderBy("_waiting_time", *columns)
        .limit(size)
        .select(*columns)
    )
