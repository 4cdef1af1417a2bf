"""Category revenue, growth and order funnel metrics. All include cancelled orders.

Windows in this module run over aggregated rows, one per category or per category and month, so
their size is bounded by the number of categories and months regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import category, gmv, is_canceled, purchase_date
from marketmill.functions.numbers import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    percent,
    rounded_percent,
    sum_money,
)
from marketmill.functions.times import month_label, month_start
from marketmill.operators.ranking import top_k


def aggregate_monthly_gmv(fact: DataFrame) -> DataFrame:
    """Aggregate exact GMV per `order_month` and category; undated rows get a null month."""
    return (
        fact.groupBy(month_start(purchase_date()).alias("order_month"), category())
        .agg(gmv().alias("gmv_brl"), F.sum("item_gmv_usd").alias("gmv_usd"))
        .withColumn("order_month", month_label(F.col("order_month")))
    )


def with_monthly_growth(monthly_gmv: DataFrame) -> DataFrame:
    """Build the monthly report by adding month-over-month growth to `aggregate_monthly_gmv` output.

    Growth is relative to the category's previous month with data, which may not be the previous
    calendar month. It is null if either total is null or the previous total is zero.
    """
    current_gmv = F.col("gmv_brl").cast(MONEY_TOTAL_TYPE)
    previous_gmv = F.col("previous")
    category_window = Window.partitionBy("category").orderBy("order_month")
    return (
        monthly_gmv.filter(F.col("order_month").isNotNull())
        .withColumn("previous", F.lag(current_gmv).over(category_window))
        .select(
            "order_month",
            "category",
            F.col("gmv_brl").cast("double"),
            F.col("gmv_usd").cast("double"),
            rounded_percent(current_gmv - previous_gmv, previous_gmv).alias(
                "mom_growth_pct"
            ),
        )
        .orderBy("order_month", F.desc("gmv_brl"), "category")
    )


def category_gmv_by_month(fact: DataFrame) -> DataFrame:
    """Compute each category's monthly GMV in BRL and USD, with month-over-month growth."""
    return with_monthly_growth(aggregate_monthly_gmv(fact))


def top_categories_total_gmv(fact: DataFrame) -> DataFrame:
    """Compute lifetime GMV and distinct order count per category, sorted by GMV descending."""
    return (
        fact.groupBy(category())
        .agg(
            gmv().cast("double").alias("total_gmv_brl"),
            F.sum("item_gmv_usd").cast("double").alias("total_gmv_usd"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .orderBy(F.desc("total_gmv_brl"), "category")
    )


def conversion_funnel_by_category(fact: DataFrame, min_orders: int = 50) -> DataFrame:
    """Count approved and cancelled orders per category with at least `min_orders` orders.

    Results are sorted by order count descending. An order counts once per distinct combination
    of category, status and approval state in the input. It can be both approved and cancelled.
    """
    is_approved = F.col("order_approved_at").isNotNull().alias("is_approved")
    order_count = F.col("orders")
    return (
        fact.select("order_id", category(), "order_status", is_approved)
        .distinct()
        .groupBy("category")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_approved").alias("approved_orders"),
            F.count_if(is_canceled()).alias("canceled_orders"),
        )
        .filter(order_count >= min_orders)
        .withColumns(
            {
                "approval_rate_pct": rounded_percent(
                    F.col("approved_orders"), order_count
                ),
                "cancellation_rate_pct": rounded_percent(
                    F.col("canceled_orders"), order_count
                ),
            }
        )
        .orderBy(order_count.desc(), "category")
    )


def category_gmv_concentration(fact: DataFrame) -> DataFrame:
    """Compute each category's GMV rank, share of total GMV and cumulative share."""
    category_gmv = F.col("total_gmv_brl")
    rank_window = Window.orderBy(category_gmv.desc(), "category")
    grand_total = F.sum(category_gmv).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        fact.groupBy(category())
        .agg(zero_if_null(gmv()).alias("total_gmv_brl"))
        .select(
            "category",
            F.row_number().over(rank_window).cast("bigint").alias("gmv_rank"),
            category_gmv.cast("double"),
            percent(category_gmv, grand_total).alias("share_pct"),
            percent(F.sum(category_gmv).over(rank_window), grand_total).alias(
                "cumulative_share_pct"
            ),
        )
    )


def fastest_growing_categories(monthly_gmv: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` categories by growth for each month of `category_gmv_by_month`."""
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("mom_growth_pct"), "category"
    )
    rank = F.row_number().over(rank_window).cast("bigint").alias("growth_rank")
    return (
        monthly_gmv.filter(F.col("mom_growth_pct").isNotNull())
        .select("order_month", rank, "category", "gmv_brl", "mom_growth_pct")
        .filter(F.col("growth_rank") <= n)
    )


def top_n_categories(totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` rows of `top_categories_total_gmv` by GMV."""
    return top_k(totals, n, "total_gmv_brl", "category")


def monthly_trend_top_categories(
    monthly_gmv: DataFrame,
    totals: DataFrame,
    n: int = 10,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Filter the monthly report to the top `n` categories, or to `categories` (empty means all)."""
    if categories is None:
        top_categories = top_n_categories(totals, n)
        return monthly_gmv.join(top_categories, "category", "semi").select(
            *monthly_gmv.columns
        )
    return (
        monthly_gmv.filter(F.col("category").isin(list(categories)))
        if categories
        else monthly_gmv
    )


def funnel_top_categories(funnel: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` rows of `conversion_funnel_by_category` by order count."""
    return top_k(funnel, n, "orders", "category")


def category_kpis(totals: DataFrame) -> DataFrame:
    """Compute summary KPIs from `top_categories_total_gmv`; an order counts once per category."""
    return totals.agg(
        F.count("*").alias("tracked_categories"),
        zero_if_null(sum_money(F.col("total_gmv_brl"))).alias("total_gmv_brl"),
        zero_if_null(F.sum("order_count")).alias("orders"),
    )
