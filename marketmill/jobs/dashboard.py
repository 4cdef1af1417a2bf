"""Build a small extract for each dashboard panel from the saved reports."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from marketmill.jobs import business_reports as business
from marketmill.jobs import customer_reports as customers
from marketmill.jobs.outputs import Report, save_reports
from marketmill.operators import churn, cohorts, pricing, revenue, rfm, sellers


@dataclass(frozen=True)
class PanelSizes:
    """Size limits for the dashboard panels."""

    top_categories: int = 10
    trend_categories: int = 5
    funnel_categories: int = 12
    retention_months: int = 12
    churned_buyers: int = 50
    top_sellers: int = 10
    busiest_sellers: int = 30
    sampled_items: int = 12_000


CATEGORY_KPIS = Report(
    "category_kpis",
    "tracked_categories bigint, total_gmv_brl double, orders bigint",
    "total_gmv_brl",
)
CUSTOMER_KPIS = Report(
    "customer_kpis",
    "churned_customers bigint, segment_count bigint, largest_segment string",
    "churned_customers",
)
TOP_CATEGORIES = replace(business.CATEGORY_TOTALS, name="top_n_categories")
TREND = replace(business.MONTHLY_GMV, name="monthly_trend_top_categories")
TOP_FUNNEL = replace(business.FUNNEL, name="funnel_top_categories")
TOP_SELLERS = replace(business.SELLERS, name="top_sellers")
BUSIEST_SELLERS = replace(business.DELIVERY, name="busiest_sellers")
SAMPLE = replace(business.PRICING, name="price_review_sample", control_column=None)
LONGEST_CHURNED = replace(customers.CHURN, name="longest_churned")


def retention_panel(months: int) -> Report:
    """Return the retention matrix report definition, with one column per month offset."""
    month_columns = ", ".join(f"m{index} double" for index in range(months + 1))
    return Report(
        "retention_matrix", f"cohort_month date, {month_columns}", f"m{min(1, months)}"
    )


def save_dashboard_extracts(
    spark: SparkSession,
    business_dir: str,
    customer_dir: str,
    output_dir: str,
    sizes: PanelSizes = PanelSizes(),
) -> list[Report]:
    """Overwrite one table per panel in `output_dir` and return their report definitions.

    Only saved reports are read. A missing report leaves only the panels that depend on it empty.
    """
    totals = business.CATEGORY_TOTALS.read(spark, business_dir)
    monthly_gmv = business.MONTHLY_GMV.read(spark, business_dir)
    funnel = business.FUNNEL.read(spark, business_dir)
    seller_metrics = business.SELLERS.read(spark, business_dir)
    delivery_metrics = business.DELIVERY.read(spark, business_dir)
    reviewed_items = business.PRICING.read(spark, business_dir)
    retention = customers.RETENTION.read(spark, customer_dir)
    churned = customers.CHURN.read(spark, customer_dir)
    segments = customers.SEGMENTS.read(spark, customer_dir)
    months = sizes.retention_months
    panels = {
        CATEGORY_KPIS: revenue.category_kpis(totals),
        TOP_CATEGORIES: revenue.top_n_categories(totals, sizes.top_categories),
        TREND: revenue.monthly_trend_top_categories(
            monthly_gmv, totals, sizes.trend_categories
        ),
        TOP_FUNNEL: revenue.funnel_top_categories(funnel, sizes.funnel_categories),
        CUSTOMER_KPIS: rfm.customer_kpis(churned, segments),
        retention_panel(months): cohorts.retention_matrix(retention, months),
        customers.SEGMENTS: segments.orderBy(segments.customers.desc(), "segment"),
        LONGEST_CHURNED: churn.longest_churned(churned, sizes.churned_buyers),
        TOP_SELLERS: sellers.top_sellers(seller_metrics, sizes.top_sellers),
        BUSIEST_SELLERS: sellers.busiest_sellers(
            delivery_metrics, sizes.busiest_sellers
        ),
        SAMPLE: pricing.price_review_sample(reviewed_items, sizes.sampled_items),
    }
    save_reports(spark, panels, output_dir)
    return list(panels)
