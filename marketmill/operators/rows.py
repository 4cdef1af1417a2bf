"""Row-level DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder_row(df: DataFrame, **values: object) -> DataFrame:
    """Append a row with `values` and nulls elsewhere, so its group exists even without data."""
    literals = (F.lit(value).alias(name) for name, value in values.items())
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select(*literals)])
