"""Seller scorecards. Averages are over fact rows, so each order is weighted by its item count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import gmv, purchase_date
from marketmill.functions.ids import sort_by_unpacked_id
from marketmill.functions.numbers import ratio, rounded_mean
from marketmill.functions.regression import fit_trend_line
from marketmill.operators.ranking import top_k
from marketmill.operators.rows import filter_not_null


def seller_performance(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Aggregate GMV, order count, delivery time and rating per seller, highest GMV first.

    Sellers with fewer than `min_orders` orders are excluded.
    """
    return (
        filter_not_null(fact, "seller_id")
        .groupBy("seller_id")
        .agg(
            gmv().cast("double").alias("seller_gmv_brl"),
            F.count_distinct("order_id").alias("seller_orders"),
            rounded_mean(F.col("delivery_days")).alias("avg_delivery_days"),
            rounded_mean(F.col("avg_review_score")).alias("avg_review_score"),
        )
        .filter(F.col("seller_orders") >= min_orders)
        .transform(sort_by_unpacked_id, F.desc("seller_gmv_brl"), "seller_id")
    )


def delivery_time_vs_rating(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Compute seller scorecards over delivered and reviewed items, highest order count first."""
    delivered_and_reviewed = filter_not_null(fact, "delivery_days", "avg_review_score")
    return (
        seller_performance(delivered_and_reviewed, min_orders)
        .select(
            "seller_id",
            "avg_delivery_days",
            "avg_review_score",
            F.col("seller_orders").alias("order_count"),
        )
        .orderBy(F.desc("order_count"), "seller_id")
    )


def top_sellers(performance: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` rows of `seller_performance` by GMV."""
    return top_k(performance, n, "seller_gmv_brl", "seller_id")


def busiest_sellers(delivery_metrics: DataFrame, n: int = 30) -> DataFrame:
    """Return the top `n` rows of `delivery_time_vs_rating` by order count."""
    return top_k(delivery_metrics, n, "order_count", "seller_id")


def delivery_rating_trend(delivery_metrics: DataFrame) -> DataFrame:
    """Regress rating on delivery time over `delivery_time_vs_rating`, one point per seller."""
    return delivery_metrics.agg(
        *fit_trend_line("avg_delivery_days", "avg_review_score")
    )


def seller_rolling_scorecard(fact: DataFrame, days: int = 90) -> DataFrame:
    """Compute each seller's scorecard over the trailing `days`, for every date with a sale.

    The window runs over daily aggregates, so even the largest seller has at most one row per day.
    """
    daily_totals = (
        filter_not_null(fact, "seller_id", "order_purchase_timestamp")
        .groupBy("seller_id", purchase_date())
        .agg(
            gmv().alias("gmv_brl"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("delivery_days").alias("delivery_days"),
            F.count("delivery_days").alias("delivered_rows"),
            F.sum("avg_review_score").alias("scores"),
            F.count("avg_review_score").alias("scored_rows"),
        )
    )
    rolling_window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("purchase_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    keys = daily_totals.columns[:2]
    measures = daily_totals.columns[2:]
    rolling_totals = daily_totals.select(
        *keys, *(F.sum(name).over(rolling_window).alias(name) for name in measures)
    )
    return rolling_totals.select(
        *keys,
        F.col("gmv_brl").cast("double"),
        "orders",
        ratio(F.col("delivery_days"), F.col("delivered_rows")).alias(
            "avg_delivery_days"
        ),
        ratio(F.col("scores"), F.col("scored_rows")).alias("avg_review_score"),
    )
