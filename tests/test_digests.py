"""Tests that every staged row's raw digest is recoverable, even though few rows store one."""

from marketmill.operators import cleaning
from marketmill.sources import feeds


def test_digest_is_stored_only_when_cleaning_is_lossy(spark):
    # Synthetic reviews, some with unparseable timestamps.
    rows = [
        ("plain", "Fine", "2024-09-08 00:30:00", None),
        ("ancient", "Fine", "0001-01-01 00:00:00", None),
        ("blank", None, None, None),
        ("empty title", "", None, None),
        ("bad time", None, "2024-02-30 10:00:00", None),
        ("annotated", None, None, "seen"),
    ]
    schema = "review_id string, review_comment_title string, review_creation_date string, a string"
    raw = spark.createDataFrame(rows, schema)
    feed = feeds.REVIEWS
    staged = cleaning.clean_values(cleaning.with_digest_if_needed(raw, feed), feed)
    ids_with_digest = {
        row.review_id for row in staged.collect() if row[feeds.DIGEST_COLUMN]
    }
    assert ids_with_digest == {"empty title", "bad time", "annotated"}
    expected = (
        feeds.with_digest(raw, feed).select("review_id", feeds.DIGEST_COLUMN).collect()
    )
    assert dict(
        staged.select("review_id", cleaning.raw_digest(feed)).collect()
    ) == dict(expected)
