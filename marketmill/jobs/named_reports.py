"""Compute a single report from the stored fact table, without reading feeds or saved reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.ids import pack_ids, unpack_ids
from marketmill.jobs import business_reports as business
from marketmill.jobs import customer_reports as customers
from marketmill.jobs.forecast_reports import WEEKLY
from marketmill.jobs.outputs import Report
from marketmill.jobs.warehouse import read_fact
from marketmill.operators import (
    churn,
    cohorts,
    demand,
    geography,
    pricing,
    revenue,
    rfm,
    sellers,
)

DEMAND_RANKING = Report(
    "top_categories_by_gmv", "category string, total_gmv_brl double", "total_gmv_brl"
)
_REPORT_BUILDERS: dict[Report, Callable[[DataFrame], DataFrame]] = {
    business.MONTHLY_GMV: revenue.category_gmv_by_month,
    business.CATEGORY_TOTALS: revenue.top_categories_total_gmv,
    business.FUNNEL: revenue.conversion_funnel_by_category,
    business.PRICING: pricing.pricing_distribution_by_category,
    business.SELLERS: sellers.seller_performance,
    business.DELIVERY: sellers.delivery_time_vs_rating,
    business.GEOGRAPHY: geography.geographic_category_demand,
    customers.ORDERS: lambda fact: cohorts.order_level(pack_ids(fact)),
    customers.COHORTS: cohorts.customer_cohorts,
    customers.RETENTION: lambda fact: cohorts.cohort_retention(pack_ids(fact)),
    customers.CHURN: churn.churn_90_plus_days,
    customers.SCORES: rfm.rfm_metrics,
    customers.SEGMENTS: lambda fact: rfm.rfm_segment_sizes(rfm.rfm_metrics(fact)),
    WEEKLY: demand.weekly_category_gmv,
    DEMAND_RANKING: lambda fact: demand.top_categories_by_gmv(
        demand.weekly_category_gmv(fact)
    ),
}
NAMED_REPORTS = {report.name: report for report in _REPORT_BUILDERS}


def run_named_report(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Compute one of `NAMED_REPORTS` and return all rows in the report's sort order."""
    if name not in NAMED_REPORTS:
        raise ValueError(f"Unknown report {name!r}; choose from {list(NAMED_REPORTS)}")
    # Pack only order ids: no report sorts by them, but some sort by customer and seller ids.
    fact = pack_ids(read_fact(spark, warehouse), ["order_id"])
    return unpack_ids(_REPORT_BUILDERS[NAMED_REPORTS[name]](fact))
