"""Tests for staging rules on edge-case rows."""

import pytest

from marketmill.operators import cleaning
from marketmill.sources.feeds import ORDERS
from tests.comparing import assert_same_rows


def test_dedupe_compares_nulls_and_numbers_by_value_and_strings_exactly(spark):
    nan = float("nan")
    expected = [
        ("a", 0.0),
        ("A", 0.0),
        ("a ", 0.0),
        (None, None),
        ("", None),
        ("a", nan),
    ]
    df = spark.createDataFrame(
        [*expected, *expected, ("a", -0.0)], "`odd.name` string, row double"
    )
    assert_same_rows(cleaning.dedupe_rows(df).collect(), expected)


@pytest.mark.parametrize("limit", [100, 0])
def test_dedupe_stored_rows_handles_hash_collisions(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "_MAX_BROADCAST_HASHES", limit)
    # Hashing skips nulls, so the first two rows collide.
    expected = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        (None, None, None),
        ("b", "", 1.0),
        ("", "", 2.0),
    ]
    with_duplicates = [*expected, *expected[2:4], ("a", None, -0.0)]
    df = spark.createDataFrame(
        with_duplicates, "`odd.name` string, hash string, row double"
    )
    assert_same_rows(cleaning.dedupe_stored_rows(df).collect(), expected)


def test_stage_keeps_rows_that_become_duplicates_after_cleaning(spark):
    raw = [("o1", "pending"), ("o1", "pending"), ("o1", "n/a"), ("o1", None)]
    df = spark.createDataFrame(raw, "order_id string, order_approved_at string")
    assert_same_rows(cleaning.stage(df, ORDERS).collect(), [("o1", None)] * 3)


def test_missing_columns_are_skipped(spark):
    df = spark.createDataFrame(
        [(None, None)], "review_comment_title string, note string"
    )
    cleaned = cleaning.fill_missing_text(
        cleaning.coerce_timestamps(df, ["order_approved_at"])
    )
    assert cleaned.dtypes == df.dtypes
    assert_same_rows(cleaned.collect(), [("", None)])
