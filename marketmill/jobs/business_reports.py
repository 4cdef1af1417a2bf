"""Build and save the revenue, funnel, pricing, seller and geography reports from the fact table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketmill.functions.ids import pack_ids
from marketmill.jobs.outputs import Report, save_reports, cached_by_key
from marketmill.jobs.warehouse import read_fact
from marketmill.operators import geography, pricing, revenue, sellers

MONTHLY_GMV = Report(
    "category_gmv_by_month",
    "order_month string, category string, gmv_brl double, gmv_usd double, mom_growth_pct double",
    "gmv_brl",
)
CATEGORY_TOTALS = Report(
    "top_categories_total_gmv",
    "category string, total_gmv_brl double, total_gmv_usd double, order_count bigint",
    "total_gmv_brl",
)
FUNNEL = Report(
    "conversion_funnel_by_category",
    "category string, orders bigint, approved_orders bigint, canceled_orders bigint, "
    "approval_rate_pct double, cancellation_rate_pct double",
    "orders",
)
PRICING = Report(
    "pricing_distribution_by_category",
    "category string, item_price_brl double, avg_review_score double",
    "item_price_brl",
)
SELLERS = Report(
    "seller_performance",
    "seller_id string, seller_gmv_brl double, seller_orders bigint, avg_delivery_days double, "
    "avg_review_score double",
    "seller_gmv_brl",
)
DELIVERY = Report(
    "delivery_time_vs_rating",
    "seller_id string, avg_delivery_days double, avg_review_score double, order_count bigint",
    "order_count",
)
GEOGRAPHY = Report(
    "geographic_category_demand",
    "customer_state string, customer_city string, category string, orders bigint, gmv_brl double",
    "gmv_brl",
)
SUMMARY = Report("summary", "top_categories bigint, correlation double", "correlation")
REPORTS = (
    MONTHLY_GMV,
    CATEGORY_TOTALS,
    FUNNEL,
    PRICING,
    SELLERS,
    DELIVERY,
    GEOGRAPHY,
    SUMMARY,
)
# Columns required by the reports that count distinct orders.
_ORDER_COUNT_COLUMNS = (
    "order_id",
    "order_status",
    "order_approved_at",
    "customer_state",
    "customer_city",
    "seller_id",
    "product_category_name_english",
    "item_gmv_brl",
    "item_gmv_usd",
    "delivery_days",
    "avg_review_score",
)


def save_business_reports(
    spark: SparkSession, warehouse: str, output_dir: str, top_categories: int = 10
) -> None:
    """Overwrite all `REPORTS` in `output_dir`.

    `top_categories` does not limit the reports; it is recorded in the summary as the number of
    categories that charts should show.
    """
    # Safe to pack: order IDs are only counted, and the seller reports unpack their seller IDs.
    fact = pack_ids(read_fact(spark, warehouse), ["order_id", "seller_id"])
    reviewed_items = pricing.pricing_distribution_by_category(fact)
    summary = pricing.price_review_correlation(reviewed_items).select(
        F.lit(top_categories).alias("top_categories"), "correlation"
    )
    with cached_by_key(fact.select(*_ORDER_COUNT_COLUMNS), "order_id") as fact_by_order:
        reports = {
            MONTHLY_GMV: revenue.category_gmv_by_month(fact),
            CATEGORY_TOTALS: revenue.top_categories_total_gmv(fact_by_order),
            FUNNEL: revenue.conversion_funnel_by_category(fact_by_order),
            PRICING: reviewed_items,
            SELLERS: sellers.seller_performance(fact_by_order),
            DELIVERY: sellers.delivery_time_vs_rating(fact_by_order),
            GEOGRAPHY: geography.geographic_category_demand(fact_by_order),
            SUMMARY: summary,
        }
        save_reports(spark, reports, output_dir)
