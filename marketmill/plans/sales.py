"""Queries for revenue, conversion funnels and regional demand by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.marketplace import Marketplace
from marketmill.operators import categories, cube, geography, revenue, sketches
from marketmill.sources.feeds import ORDERS, PAYMENTS


def category_gmv_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GMV and month-over-month growth per category."""
    return revenue.category_gmv_by_month(_load_sales(spark, data_dir))


def top_categories_total_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lifetime GMV and order count per category, highest GMV first."""
    return revenue.top_categories_total_gmv(_load_sales(spark, data_dir))


def top_n_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by lifetime GMV."""
    return revenue.top_n_categories(top_categories_total_gmv(spark, data_dir))


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs for categories, GMV and orders."""
    return revenue.category_kpis(top_categories_total_gmv(spark, data_dir))


def category_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of total GMV and the cumulative share by rank."""
    return revenue.category_gmv_concentration(_load_sales(spark, data_dir))


def fastest_growing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest-growing categories in each month."""
    return revenue.fastest_growing_categories(category_gmv_by_month(spark, data_dir))


def category_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly GMV change into price, freight, volume and assortment."""
    return categories.category_growth_drivers(_load_sales(spark, data_dir))


def category_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment methods and instalments per category without double-counting payments."""
    market = Marketplace.from_folder(spark, data_dir)
    return categories.category_payment_mix(market.items(), market.staged(PAYMENTS))


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find other categories that each category's customers buy in the same or a later order."""
    market = Marketplace.from_folder(spark, data_dir)
    return categories.category_cross_sell(
        market.with_categories(market.purchases("order_id"))
    )


def monthly_trend_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV for the top 10 categories, reusing one aggregate for trend and ranking."""
    monthly_gmv = materialize(
        revenue.aggregate_monthly_gmv(_load_sales(spark, data_dir))
    )
    totals = monthly_gmv.groupBy("category").agg(
        F.sum("gmv_brl").alias("total_gmv_brl")
    )
    return revenue.monthly_trend_top_categories(
        revenue.with_monthly_growth(monthly_gmv), totals
    )


def conversion_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and cancellation rates for categories with at least 50 orders."""
    market = Marketplace.from_folder(spark, data_dir)
    orders = market.narrowed(ORDERS, "order_id", "order_status", "order_approved_at")
    return revenue.conversion_funnel_by_category(market.with_categories(orders))


def funnel_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval and cancellation rates for the top 10 categories by order count."""
    return revenue.funnel_top_categories(conversion_funnel_by_category(spark, data_dir))


def gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV, orders and customers by month, state and category, with all subtotals."""
    return cube.gmv_cube(_load_sales(spark, data_dir))


def geographic_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and GMV by state, city and category, for groups with at least 10 orders."""
    return geography.geographic_category_demand(_load_sales(spark, data_dir))


def top_states_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 states by GMV in the geographic demand report."""
    return geography.top_states_by_gmv(geographic_category_demand(spark, data_dir))


def state_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total GMV, GMV share, order count, customer count and top category per state."""
    return geography.state_demand_share(_load_sales(spark, data_dir))


def approx_geographic_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact GMV and approximate distinct orders and customers per state and category."""
    return sketches.approx_geographic_demand(_load_sales(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category for each week and over the trailing 13 weeks."""
    market = Marketplace.from_folder(spark, data_dir)
    return sketches.approx_active_customers(
        market.with_categories(market.purchases("order_id"))
    )


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace.from_folder(spark, data_dir).sales()
