"""Compare Spark results with DuckDB over the same raw feeds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from marketmill.plans import sql
from marketmill.sources import feeds

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def query_duckdb(data_dir: str, query: str):
    """Return a DuckDB relation for `query` over the feeds in `data_dir`."""
    connection = duckdb.connect()
    for feed in feeds.FEEDS:
        path = Path(data_dir, feeds.parquet_name(feed))
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"create view raw_{feed.name} as select * from '{source}'")
    return connection.sql(sql.expand_subqueries(query))


def query_duckdb_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Run `query` in DuckDB and return the result as a pandas DataFrame."""
    relation = query_duckdb(data_dir, query)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def assert_matches_sql(
    actual: DataFrame, data_dir: str, query: str, ordered=False
) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    expected = query_duckdb(data_dir, query)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert actual.dtypes == list(
        zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
    )
    assert_same_rows(actual.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered=False
):
    """Assert that rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(expected)
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11) or repr(
            got
        ) == repr(wanted)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
