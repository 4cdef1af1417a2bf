"""Incrementally update seller ratings as reviews arrive, rescoring orders with new reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.numbers import ratio
from marketmill.operators.joins import build_key_filter
from marketmill.operators.rows import filter_not_null, union_all
from marketmill.sources.feeds import DIGEST_COLUMN, REVIEWS
from marketmill.sources.tables import is_complete, read_table, write_table
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob
from marketmill.streaming.upserts import UpsertTable

# Scores are fixed-point so that retracting an old score from a sum leaves no rounding error.
_SCORE_TYPE = "decimal(24,14)"
_SCORE_SUM_TYPE = "decimal(38,14)"

ORDER_SCORES_TABLE = UpsertTable(
    "order_scores", f"order_id string, score {_SCORE_TYPE}", keys=["order_id"]
)
RATINGS_TABLE = UpsertTable(
    "seller_ratings",
    f"seller_id string, scored_orders bigint, scored_rows bigint, score_sum {_SCORE_SUM_TYPE}",
    keys=["seller_id"],
)


def start_seller_ratings(
    spark: SparkSession,
    reviews_dir: str,
    fact_df: DataFrame,
    target: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Stream the reviews in `reviews_dir`, using `fact_df` to map orders to sellers.

    Each batch applies order score deltas to the seller totals, so a seller's history is never
    re-aggregated. Stored tables are filtered to the batch's keys before any shuffle.
    """
    order_sellers = _snapshot_order_sellers(fact_df, target)

    def update_ratings(batch_df: DataFrame, batch_id: int) -> None:
        ORDER_SCORES_TABLE.upsert(batch_df, target, batch_id)
        new_scores = ORDER_SCORES_TABLE.changed_in(spark, target, batch_id)
        order_filter = build_key_filter(new_scores, "order_id")
        old_scores = ORDER_SCORES_TABLE.before(spark, target, batch_id, order_filter)
        deltas = materialize(
            _sum_by_seller(
                _compute_seller_deltas(
                    new_scores, old_scores, order_filter(order_sellers)
                )
            )
        )
        previous_totals = RATINGS_TABLE.before(
            spark, target, batch_id, build_key_filter(deltas, "seller_id")
        )
        RATINGS_TABLE.upsert(
            _sum_by_seller(union_all([previous_totals, deltas])), target, batch_id
        )

    job = StreamingJob(spark, target, trigger)
    scores = (
        job.arrivals(REVIEWS, reviews_dir, _filter_scored_reviews)
        .dropDuplicates([DIGEST_COLUMN])
        .groupBy("order_id")
        .agg(F.avg("review_score").cast(_SCORE_TYPE).alias("score"))
    )
    return job.start(
        job.writer(scores).outputMode("update").foreachBatch(update_ratings)
    )


def read_seller_ratings(spark: SparkSession, target: str) -> DataFrame:
    """Return scored orders and item-weighted mean score by seller as of the last completed batch."""
    avg_score = ratio(F.col("score_sum"), F.col("scored_rows")).alias(
        "avg_review_score"
    )
    return RATINGS_TABLE.read(spark, target).select(
        "seller_id", "scored_orders", avg_score
    )


def _snapshot_order_sellers(fact_df: DataFrame, target: str) -> DataFrame:
    """Return fact row counts per order and seller, snapshotted on the first run.

    Restarts reuse the snapshot, because a score must be retracted with its original weight.
    """
    table_name = "order_sellers"
    counts = (
        filter_not_null(fact_df, "seller_id").groupBy("order_id", "seller_id").count()
    )
    if is_complete(fact_df.sparkSession, target, table_name):
        return read_table(fact_df.sparkSession, target, table_name, counts.schema)
    return write_table(counts.sortWithinPartitions("order_id"), target, table_name)


def _filter_scored_reviews(reviews: DataFrame) -> DataFrame:
    return filter_not_null(
        reviews[[DIGEST_COLUMN, "order_id", "review_score"]], "order_id", "review_score"
    )


def _compute_seller_deltas(
    new_scores: DataFrame, old_scores: DataFrame, order_sellers: DataFrame
) -> DataFrame:
    """Compute the deltas to seller totals from adding `new_scores` and retracting `old_scores`."""
    signed_scores = union_all(
        [
            new_scores.withColumn("sign", F.lit(1)),
            old_scores.withColumn("sign", F.lit(-1)),
        ]
    )
    signed_count = F.col("sign") * F.col("count")
    return signed_scores.join(order_sellers, "order_id").select(
        "seller_id",
        F.col("sign").alias("scored_orders"),
        signed_count.alias("scored_rows"),
        (F.col("score") * signed_count.cast("decimal(13,0)")).alias("score_sum"),
    )


def _sum_by_seller(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in df.columns if name != "seller_id")
    return df.groupBy("seller_id").agg(*sums)
