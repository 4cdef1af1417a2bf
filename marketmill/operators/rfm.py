"""Recency, frequency and monetary (RFM) scoring, segmentation and segment reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.concurrency import run_concurrently
from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    category,
    gmv,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.ids import pack_ids, sort_by_unpacked_id, unpack_ids
from marketmill.functions.numbers import zero_if_null, percent, rounded_percent
from marketmill.functions.times import calendar_days_between
from marketmill.operators.ranking import exact_ntiles, with_global_row_number

MEASURES = ("recency", "frequency", "monetary")
NUM_TILES = 5


def segment() -> Column:
    """Assign a segment from a row's three RFM scores, using the first matching rule."""
    r_score = F.col("r_score")
    f_score = F.col("f_score")
    min_score = F.least(r_score, f_score, F.col("m_score"))
    return (
        F.when(min_score >= 4, "Champions")
        .when(min_score >= 3, "Loyal")
        .when(r_score >= 3, "Potential")
        .when(f_score >= 3, "At-Risk")
        .otherwise("Lost")
    )


def distinct_spending(fact: DataFrame) -> DataFrame:
    """Deduplicate item amounts per buyer, order and day, so equal-priced units count once."""
    purchases = fact.filter(is_known_purchase())
    return purchases.select(
        CUSTOMER_UNIQUE_ID, "order_id", purchase_date(), "item_gmv_brl"
    ).distinct()


def compute_rfm_measures(fact: DataFrame) -> tuple[DataFrame, int]:
    """Return each buyer's recency in days, order count and spend (checkpointed), and the buyer count."""
    return _aggregate_measures(distinct_spending(fact))


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute each buyer's measures, exact quintile scores and segment, sorted by spend descending.

    Quintiles have equal sizes, so ties are broken by buyer id.
    """
    scores = _compute_exact_scores(distinct_spending(fact))
    return sort_by_unpacked_id(pack_ids(scores), F.desc("monetary"), CUSTOMER_UNIQUE_ID)


def approx_rfm_scores(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Score buyers like `rfm_metrics`, but use approximate quantile cutoffs to avoid a sort.

    Equal values always get equal scores. A cutoff's relative rank error is at most `1 / accuracy`.
    """
    buyers, _ = compute_rfm_measures(fact)
    quantiles = [tile / NUM_TILES for tile in range(1, NUM_TILES)]
    cutoffs = buyers.agg(
        *(
            F.percentile_approx(name, quantiles, accuracy).alias(name)
            for name in MEASURES
        )
    ).first()
    ntiles = {
        name: sum(
            (
                F.when(F.col(name) > cutoff, 1).otherwise(0)
                for cutoff in cutoffs[name] or []
            ),
            F.lit(1),
        )
        for name in MEASURES
    }
    return _with_scores(buyers, ntiles)


def rfm_segment_sizes(scores: DataFrame) -> DataFrame:
    """Return the buyer count and share for each of the (at most five) segments, largest first."""
    customer_count = F.col("customers")
    return (
        scores.groupBy("segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("everybody", F.sum(customer_count).over(Window.partitionBy()))
        .select(
            "segment",
            customer_count,
            rounded_percent(customer_count, F.col("everybody")).alias(
                "pct_of_customers"
            ),
        )
        .orderBy(customer_count.desc(), "segment")
    )


def customer_kpis(churned: DataFrame, segment_sizes: DataFrame) -> DataFrame:
    """Return one row with the churned buyer count, segment count and largest segment (or `N/A`)."""
    largest_segment = F.min_by("segment", F.struct(-F.col("customers"), "segment"))
    return segment_sizes.agg(
        F.count("*").alias("segment_count"),
        F.coalesce(largest_segment, F.lit("N/A")).alias("largest_segment"),
    ).select(churned.agg(F.count("*")).scalar().alias("churned_customers"), "*")


def reactivation_targets(
    scores: DataFrame, fact: DataFrame, min_m_score: int = 4
) -> DataFrame:
    """Rank high-value at-risk buyers by spend, with their latest state and top category by GMV."""
    targets = scores.filter(
        (F.col("segment") == "At-Risk") & (F.col("m_score") >= min_m_score)
    )
    targets = targets.select(CUSTOMER_UNIQUE_ID, *MEASURES)
    state = F.col("customer_state")
    negated_timestamp = F.lit("1970-01-01").cast("timestamp_ntz") - F.col(
        "order_purchase_timestamp"
    )
    latest_state_sort_key = F.struct(negated_timestamp, state.isNull(), state)
    profiles = (
        fact.filter(is_known_purchase())
        .join(targets, CUSTOMER_UNIQUE_ID)
        .groupBy(*targets.columns, category())
        .agg(
            zero_if_null(gmv()).alias("amount"),
            F.min(latest_state_sort_key).alias("address"),
        )
        .groupBy(*targets.columns)
        .agg(
            F.min("address")["customer_state"].alias("customer_state"),
            F.min_by("category", F.struct(-F.col("amount"), "category")).alias(
                "top_category"
            ),
        )
    )
    return with_global_row_number(
        profiles, [F.desc("monetary"), CUSTOMER_UNIQUE_ID], "priority"
    ).select(*targets.columns, "priority", "customer_state", "top_category")


def segment_category_mix(scores: DataFrame, fact: DataFrame) -> DataFrame:
    """Aggregate buyers, orders and GMV per segment and category, with the share of segment GMV."""
    gmv_brl = F.col("gmv_brl")
    share = percent(gmv_brl, F.sum(gmv_brl).over(Window.partitionBy("segment")))
    return (
        fact.filter(is_known_purchase())
        .join(scores.select(CUSTOMER_UNIQUE_ID, "segment"), CUSTOMER_UNIQUE_ID)
        .groupBy("segment", category())
        .agg(
            F.count_distinct(CUSTOMER_UNIQUE_ID).alias("customers"),
            F.count_distinct("order_id").alias("orders"),
            zero_if_null(gmv()).alias("gmv_brl"),
        )
        .withColumns({"gmv_brl": gmv_brl.cast("double"), "segment_share_pct": share})
    )


def rfm_segment_migration(fact: DataFrame, days: int = 90) -> DataFrame:
    """Count segment transitions over the last `days`; newly acquired buyers start from `New`."""
    spending = materialize(distinct_spending(fact))
    as_of_date = spending.agg(F.max("purchase_date")).scalar()
    prior_spending = spending.filter(
        calendar_days_between(F.col("purchase_date"), as_of_date) >= days
    )

    def assign_segments(df: DataFrame, output_column: str) -> DataFrame:
        return _compute_exact_scores(df).select(
            CUSTOMER_UNIQUE_ID, F.col("segment").alias(output_column)
        )

    prior_segments, current_segments = run_concurrently(
        fact.sparkSession,
        [
            lambda: assign_segments(prior_spending, "from_segment"),
            lambda: assign_segments(spending, "to_segment"),
        ],
    )
    customer_count = F.col("customers")
    share = percent(
        customer_count, F.sum(customer_count).over(Window.partitionBy("from_segment"))
    )
    return (
        current_segments.join(prior_segments, CUSTOMER_UNIQUE_ID, "left")
        .fillna({"from_segment": "New"})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("pct_of_from", share)
    )


def _aggregate_measures(spending: DataFrame) -> tuple[DataFrame, int]:
    totals = materialize(
        spending.groupBy(CUSTOMER_UNIQUE_ID).agg(
            F.max("purchase_date").alias("last_purchase_date"),
            F.count_distinct("order_id").alias("frequency"),
            gmv().cast("double").alias("monetary"),
        )
    )
    buyer_count, as_of_date = totals.agg(
        F.count("*"), F.max("last_purchase_date")
    ).first()
    recency = calendar_days_between(
        F.col("last_purchase_date"), F.lit(as_of_date)
    ).alias("recency")
    return (
        totals.select(CUSTOMER_UNIQUE_ID, recency, "frequency", "monetary"),
        buyer_count,
    )


def _compute_exact_scores(spending: DataFrame) -> DataFrame:
    buyers, buyer_count = _aggregate_measures(spending)
    # Unpack the ids so that ties are broken by their string order.
    buyers = unpack_ids(buyers)
    return _with_scores(
        buyers,
        exact_ntiles(buyers, buyer_count, MEASURES, CUSTOMER_UNIQUE_ID, NUM_TILES),
    )


def _with_scores(buyers: DataFrame, ntiles: Mapping[str, Column]) -> DataFrame:
    scores = {
        "r_score": NUM_TILES + 1 - ntiles["recency"],
        "f_score": ntiles["frequency"],
        "m_score": ntiles["monetary"],
    }
    return buyers.withColumns(
        {name: score.cast("bigint") for name, score in scores.items()}
    ).withColumn("segment", segment())
