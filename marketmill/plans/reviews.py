"""Queries relating review scores to sellers, pricing and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.marketplace import Marketplace
from marketmill.operators import (
    delivery,
    pricing,
    propensity,
    ratings,
    sellers,
    sketches,
)
from marketmill.operators.joins import join_aggregate
from marketmill.sources import feeds


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV, order count, delivery time and rating per seller with at least 20 orders."""
    return sellers.seller_performance(_load_reviewed_sales(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scorecards for the top 10 sellers by GMV."""
    return sellers.top_sellers(seller_performance(spark, data_dir))


def delivery_time_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delivery time and rating per seller, over items where both are non-null."""
    return sellers.delivery_time_vs_rating(_load_reviewed_sales(spark, data_dir))


def busiest_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 sellers by number of delivered and reviewed orders."""
    return sellers.busiest_sellers(delivery_time_vs_rating(spark, data_dir))


def delivery_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of seller rating on seller delivery time."""
    return sellers.delivery_rating_trend(delivery_time_vs_rating(spark, data_dir))


def seller_rolling_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling 90-day scorecard per seller to detect declining performance."""
    return sellers.seller_rolling_scorecard(_load_reviewed_sales(spark, data_dir))


def seller_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller ratings adjusted for category effects."""
    return ratings.seller_adjusted_rating(_load_reviewed_sales(spark, data_dir))


def pricing_distribution_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category, price and review score for items with a non-null price and score."""
    return pricing.pricing_distribution_by_category(
        _load_reviewed_sales(spark, data_dir)
    )


def price_review_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall correlation between item price and review score."""
    return pricing.price_review_correlation(
        pricing_distribution_by_category(spark, data_dir)
    )


def price_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of review score on item price."""
    return pricing.price_review_trend(pricing_distribution_by_category(spark, data_dir))


def price_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 15,000 items with a price and review score, for plotting."""
    return pricing.price_review_sample(
        pricing_distribution_by_category(spark, data_dir)
    )


def price_decile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by price decile within each category."""
    return pricing.price_decile_ratings(
        pricing_distribution_by_category(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per category."""
    return sketches.approx_price_quantiles(
        pricing_distribution_by_category(spark, data_dir)
    )


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of price, freight and delivery time on ratings per category."""
    return pricing.review_score_drivers(_load_reviewed_sales(spark, data_dir))


def late_delivery_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's late delivery rate and its impact on review scores."""
    market = Marketplace.from_folder(spark, data_dir)
    orders_with_reviews = join_aggregate(
        market.category_counts(), market.review_totals(), "order_id"
    )
    return delivery.late_delivery_review_impact(orders_with_reviews)


def order_fulfilment_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order approval, seller handling and transit times by month and state."""
    market = Marketplace.from_folder(spark, data_dir)
    customer_states = market.narrowed(feeds.CUSTOMERS, "customer_id", "customer_state")
    orders = market.narrowed(
        feeds.ORDERS, "order_id", "customer_id", *feeds.ORDERS.time_columns
    )
    return delivery.order_fulfilment_stages(
        orders.join(customer_states, "customer_id", "left")
    )


def shipping_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight, delivery time and rating by seller-customer distance in 250 km buckets."""
    market = Marketplace.from_folder(spark, data_dir)
    return delivery.shipping_distance_bands(
        market.reviewed_sales(),
        market.raw(feeds.CUSTOMERS),
        market.raw(feeds.SELLERS),
        market.staged(feeds.GEOLOCATION),
    )


def low_review_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a low review score for orders from the last 180 days."""
    return propensity.low_review_risk(_load_reviewed_sales(spark, data_dir))


def _load_reviewed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace.from_folder(spark, data_dir).reviewed_sales()
