"""Queries for staging tables, the dimensional model and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.marketplace import Marketplace
from marketmill.operators import cleaning, quality
from marketmill.sources import feeds


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the geolocation feed, which contains many exact duplicates."""
    return cleaning.dedupe_rows(
        Marketplace.from_folder(spark, data_dir).raw(feeds.GEOLOCATION)
    )


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders: deduplicate and parse the five timestamp columns, using null if invalid."""
    return Marketplace.from_folder(spark, data_dir).staged(feeds.ORDERS)


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage reviews: deduplicate, parse timestamps and fill null titles and messages."""
    return Marketplace.from_folder(spark, data_dir).staged(feeds.REVIEWS)


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine staging tables."""
    market = Marketplace.from_folder(spark, data_dir)
    return cleaning.staging_row_counts(
        {feed.staging_table: market.staged(feed) for feed in feeds.FEEDS}
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with source-language and English category names."""
    return Marketplace.from_folder(spark, data_dir).products()


def fct_order_item_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items with their category and GMV in BRL and USD."""
    return Marketplace.from_folder(spark, data_dir).items()


def fct_order_payment_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment total, payment count and maximum instalments per order."""
    return Marketplace.from_folder(spark, data_dir).payment_totals()


def fct_order_review_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean review score and review count per order."""
    return Marketplace.from_folder(spark, data_dir).review_totals()


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide, item-level fact table used by all reports."""
    return Marketplace.from_folder(spark, data_dir).fact()


def etl_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six reconciliation counts to detect orders dropped or duplicated during a load."""
    market = Marketplace.from_folder(spark, data_dir)
    return quality.etl_quality_checks(
        market.staged(feeds.ORDERS), market.category_counts()
    )


def feed_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity across feeds for null, orphaned and ambiguous foreign keys."""
    market = Marketplace.from_folder(spark, data_dir)
    return quality.feed_integrity_audit(
        {feed: market.raw(feed) for feed in quality.LINKED_FEEDS}
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total with its payment total."""
    market = Marketplace.from_folder(spark, data_dir)
    return quality.payment_reconciliation(
        market.raw(feeds.ORDERS),
        market.staged(feeds.ITEMS),
        market.staged(feeds.PAYMENTS),
    )
