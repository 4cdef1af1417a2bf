"""Skew-aware joins that let adaptive query execution (AQE) split a hot key across tasks.

Spark splits a skewed join partition only if both inputs come directly from a shuffle, and
never on the nullable side of an outer join. These helpers satisfy both conditions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import zero_if_null
from marketmill.operators.rows import filter_not_null, union_all

BROADCAST_LIMIT_BYTES = 512 * 2**20
MAX_PUSHDOWN_KEYS = 200
_BYTES_PER_HASHED_KEY = 64
_MATCHED_KEY_COLUMN = "_matched_key"
_HOT_KEY_THRESHOLD = 10_000
_KEY_BUCKETS = 2**12


def join_aggregate(df: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Left-join `df` to a table aggregated by `key`. Null keys never match.

    A plain join would reuse the aggregate's partitions, which AQE cannot split.
    """
    return null_safe_join(df, filter_not_null(aggregated, key), key, "left")


def has_hot_key(df: DataFrame, key: str, threshold: int = _HOT_KEY_THRESHOLD) -> bool:
    """Check whether any key has roughly `threshold` rows or more, shuffling only bucket counts."""
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS))).count()
    excess = F.max("count") - F.sum("count") / _KEY_BUCKETS
    return bool(bucket_counts.agg(excess > threshold).first()[0])


def find_childless_keys(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of `parents` with no matching child, including any null key.

    The key is grouped as a struct for speed, as in `cleaning.dedupe_rows`.
    """
    tagged_keys = union_all(
        [
            parents.select(key, F.lit(False).alias("is_child")),
            filter_not_null(children, key).select(key, F.lit(True).alias("is_child")),
        ]
    )
    return (
        tagged_keys.groupBy(F.struct(key).alias("row"))
        .agg(F.max("is_child").alias("has_child"))
        .filter(~F.col("has_child"))
        .select("row.*")
    )


def left_join_children(
    parents: DataFrame, children: DataFrame, key: str, childless_keys: DataFrame
) -> DataFrame:
    """Left-join a one-to-many child table that may be heavily skewed towards one parent.

    Adding a null-filled child row for each of the `childless_keys` allows an inner join, which AQE
    can split on either side. Run `find_childless_keys` on the cheapest tables with the same keys.
    """
    return null_safe_join(
        parents, union_all([filter_not_null(children, key), childless_keys]), key
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the left side's key column.

    Spark partitions a null-safe join on its own key expression, so both sides are reshuffled.
    """
    renamed = right.withColumnRenamed(key, _MATCHED_KEY_COLUMN)
    return left.join(
        renamed, F.col(key).eqNullSafe(F.col(_MATCHED_KEY_COLUMN)), how
    ).drop(_MATCHED_KEY_COLUMN)


def build_key_set(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of a string column, for filtering much larger tables.

    The keys are broadcast if their estimated size fits `BROADCAST_LIMIT_BYTES`, which avoids
    shuffling the tables joined to them. Larger sets use a shuffle join. `df` is read twice, so
    it should be stored or checkpointed.
    """
    estimated_bytes = F.sum(
        _BYTES_PER_HASHED_KEY + 2 * zero_if_null(F.octet_length(key))
    )
    can_broadcast = df.agg(
        zero_if_null(estimated_bytes) <= BROADCAST_LIMIT_BYTES
    ).first()[0]
    keys = df.select(key).distinct()
    return F.broadcast(keys) if can_broadcast else keys


def build_key_filter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the keys in `df`, including any null key.

    Up to `MAX_PUSHDOWN_KEYS` keys are pushed down as an IN predicate, so the scan skips most pages
    of a table sorted by that key. Larger sets use a semi join against `build_key_set`.
    """
    key_values = [
        value
        for (value,) in df.select(key).distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
    ]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        keys = build_key_set(df, key)
        return lambda table: null_safe_join(table, keys, key, "semi")
    in_predicate = F.col(key).isin([value for value in key_values if value is not None])
    predicate = (
        in_predicate | F.col(key).isNull() if None in key_values else in_predicate
    )
    return lambda table: table.filter(predicate)
