"""Build and save the cohort, retention, churn and segment reports from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.concurrency import run_concurrently
from marketmill.functions.fact import CUSTOMER_UNIQUE_ID, is_known_purchase
from marketmill.functions.ids import pack_ids, unpack_ids
from marketmill.jobs.outputs import Report, save_reports, cached_by_key
from marketmill.jobs.warehouse import read_fact
from marketmill.operators import churn, cohorts, rfm

ORDERS = Report(
    "order_level",
    "order_id string, customer_unique_id string, purchase_date date, purchase_month date, "
    "order_gmv_brl double",
    "order_gmv_brl",
)
COHORTS = Report("customer_cohorts", "customer_unique_id string, cohort_month date")
RETENTION = Report(
    "cohort_retention",
    "cohort_month date, cohort_index bigint, cohort_size bigint, retained_customers bigint, "
    "retention_rate_pct double",
    "retained_customers",
)
CHURN = Report(
    "churn_90_plus_days",
    "customer_unique_id string, last_purchase_date date, days_since_last_order bigint, "
    "lifetime_orders bigint",
    "days_since_last_order",
)
SCORES = Report(
    "rfm_metrics",
    "customer_unique_id string, recency bigint, frequency bigint, monetary double, "
    "r_score bigint, f_score bigint, m_score bigint, segment string",
    "monetary",
)
SEGMENTS = Report(
    "rfm_segment_sizes",
    "segment string, customers bigint, pct_of_customers double",
    "customers",
)
SUMMARY = Report(
    "summary", "churned_customers bigint, largest_segment string", "churned_customers"
)
REPORTS = (ORDERS, COHORTS, RETENTION, CHURN, SCORES, SEGMENTS, SUMMARY)


def save_customer_reports(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Overwrite all `REPORTS` in `output_dir`.

    Segment sizes and the summary are computed from the saved files to keep the reports consistent.
    """
    valid_fact = read_fact(spark, warehouse).filter(is_known_purchase())
    purchases = valid_fact.select(
        CUSTOMER_UNIQUE_ID, "order_id", "order_purchase_timestamp", "item_gmv_brl"
    )
    with cached_by_key(pack_ids(purchases), CUSTOMER_UNIQUE_ID) as fact_by_customer:
        _build_and_save_reports(spark, fact_by_customer, output_dir)


def _build_and_save_reports(
    spark: SparkSession, fact: DataFrame, output_dir: str
) -> None:
    def save_lifecycle_reports() -> DataFrame:
        reports = {
            ORDERS: unpack_ids(cohorts.order_level(fact)),
            COHORTS: cohorts.customer_cohorts(fact),
            RETENTION: cohorts.cohort_retention(fact),
            CHURN: churn.churn_90_plus_days(fact),
        }
        save_reports(spark, reports, output_dir)
        return CHURN.read(spark, output_dir)

    def save_segment_reports() -> DataFrame:
        scores = SCORES.save(rfm.rfm_metrics(fact), output_dir)
        return SEGMENTS.save(rfm.rfm_segment_sizes(scores), output_dir)

    churned, segment_sizes = run_concurrently(
        spark, [save_lifecycle_reports, save_segment_reports]
    )
    SUMMARY.save(
        rfm.customer_kpis(churned, segment_sizes).drop("segment_count"), output_dir
    )
