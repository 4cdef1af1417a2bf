"""Start a streaming job by name on a directory of feeds."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketmill.marketplace import Marketplace
from marketmill.sources import feeds
from marketmill.sources.csv import csv_name
from marketmill.sources.files import child_path
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob
from marketmill.streaming.customer_activity import start_customer_activity
from marketmill.streaming.payment_totals import start_payment_totals
from marketmill.streaming.seller_ratings import start_seller_ratings
from marketmill.streaming.staging import start_staging
from marketmill.streaming.weekly_demand import start_weekly_demand

STREAMS = (
    "orders",
    "payment_totals",
    "weekly_demand",
    "seller_ratings",
    "customer_activity",
)


def start_stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Start the stream `name`. Each streamed feed must be a directory that receives new files."""
    marketplace = Marketplace.from_folder(spark, data_dir)
    orders_dir, items_dir, payments_dir, reviews_dir = (
        _resolve_feed_dir(spark, data_dir, feed)
        for feed in (feeds.ORDERS, feeds.ITEMS, feeds.PAYMENTS, feeds.REVIEWS)
    )
    match name:
        case "orders":
            return start_staging(spark, feeds.ORDERS, orders_dir, target, trigger)
        case "payment_totals":
            return start_payment_totals(spark, payments_dir, target, trigger)
        case "weekly_demand":
            return start_weekly_demand(
                spark, orders_dir, items_dir, marketplace, target, trigger
            )
        case "seller_ratings":
            return start_seller_ratings(
                spark, reviews_dir, marketplace.sales(), target, trigger
            )
        case "customer_activity":
            return start_customer_activity(
                spark, orders_dir, marketplace.raw(feeds.CUSTOMERS), target, trigger
            )
    raise ValueError(f"Unknown stream {name!r}; choose from {list(STREAMS)}")


def _resolve_feed_dir(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> str:
    is_parquet = feeds.is_parquet(spark, data_dir, feed)
    return child_path(
        data_dir, feeds.parquet_name(feed) if is_parquet else csv_name(feed)
    )
