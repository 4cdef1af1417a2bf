"""Customer cohort, churn and segmentation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.marketplace import Marketplace
from marketmill.operators import churn, clustering, cohorts, propensity, rfm


def order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to order level, with customer, date, month and GMV."""
    return cohorts.order_level(Marketplace.from_folder(spark, data_dir).sales())


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cohort by first purchase month."""
    return cohorts.customer_cohorts(
        Marketplace.from_folder(spark, data_dir).purchases()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly cohort's retention rate in each subsequent month."""
    return cohorts.cohort_retention(
        Marketplace.from_folder(spark, data_dir).purchases()
    )


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot retention into a matrix covering each cohort's first 12 months."""
    return cohorts.retention_matrix(cohort_retention(spark, data_dir))


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative GMV per customer by cohort and cohort age."""
    return cohorts.cohort_revenue_curve(
        Marketplace.from_folder(spark, data_dir).sales()
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise one-time customers and time to repeat purchase, overall and per cohort."""
    market = Marketplace.from_folder(spark, data_dir)
    return cohorts.repeat_purchase_rate(market.purchases("order_id"))


def churn_90_plus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no purchases for at least 90 days."""
    market = Marketplace.from_folder(spark, data_dir)
    return churn.churn_90_plus_days(market.purchases("order_id"))


def longest_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 churned customers who have been inactive the longest."""
    return churn.longest_churned(churn_90_plus_days(spark, data_dir))


def monthly_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known, new, churned and reactivated customers at each month end."""
    return churn.monthly_churn_history(
        Marketplace.from_folder(spark, data_dir).purchases()
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability, using the last 90 days as the test period."""
    return propensity.churn_propensity(Marketplace.from_folder(spark, data_dir).sales())


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) quintiles and segment."""
    return rfm.rfm_metrics(Marketplace.from_folder(spark, data_dir).spending())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM segments using approximate quantiles, so tied values get the same score."""
    return rfm.approx_rfm_scores(Marketplace.from_folder(spark, data_dir).spending())


def rfm_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of customers in each RFM segment."""
    return rfm.rfm_segment_sizes(rfm_metrics(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer KPIs, deriving churn from RFM recency (days since the last purchase)."""
    scores = rfm_metrics(spark, data_dir)
    churned = scores.filter(F.col("recency") >= churn.CHURN_DAYS)
    return rfm.customer_kpis(churned, rfm.rfm_segment_sizes(scores))


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer transitions between RFM segments over the last 90 days."""
    return rfm.rfm_segment_migration(
        Marketplace.from_folder(spark, data_dir).spending()
    )


def reactivation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank high-spending, at-risk customers by value for a win-back campaign."""
    market = Marketplace.from_folder(spark, data_dir)
    return rfm.reactivation_targets(rfm.rfm_metrics(market.spending()), market.sales())


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each RFM segment's purchases by category."""
    market = Marketplace.from_folder(spark, data_dir)
    return rfm.segment_category_mix(rfm.rfm_metrics(market.spending()), market.sales())


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value."""
    return clustering.rfm_clusters(Marketplace.from_folder(spark, data_dir).spending())
