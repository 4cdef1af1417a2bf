"""Run jobs directly from the raw feeds and return their saved output.

If `target` is omitted, output goes to a new path under the session's shared checkpoint directory.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize, new_scratch_path
from marketmill.concurrency import run_concurrently
from marketmill.functions.fact import gmv, purchase_date
from marketmill.functions.numbers import MONEY_TYPE
from marketmill.jobs import (
    business_reports,
    charts,
    customer_reports,
    dashboard,
    forecast_reports,
)
from marketmill.jobs.layout import FACT
from marketmill.jobs.named_reports import NAMED_REPORTS, run_named_report
from marketmill.jobs.outputs import Report, control_totals
from marketmill.jobs.quarantine import quarantine_orders
from marketmill.jobs.warehouse import read_fact, read_period, read_undated, store_fact
from marketmill.marketplace import Marketplace
from marketmill.operators.rows import union_all
from marketmill.plans import forecasts, sales
from marketmill.sources.feeds import ORDERS
from marketmill.sources.files import child_path
from marketmill.sources.reports import read_forecasts, save_forecasts
from marketmill.sources.tables import write_table


def table_sink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the order fact table as Parquet, partitioned by purchase year."""
    fact = Marketplace.from_folder(spark, data_dir).fact()
    fact_with_year = fact.withColumn("order_year", F.year(purchase_date()))
    target = target or new_scratch_path(spark, "warehouse")
    return write_table(fact_with_year, target, FACT, "order_year").drop("order_year")


def report_csv_sink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the monthly category report as sorted CSV."""
    report = sales.category_gmv_by_month(spark, data_dir)
    return business_reports.MONTHLY_GMV.save(
        report, target or new_scratch_path(spark, "reports")
    )


def forecast_partitioned_sink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write category forecasts; return category count, row count and first week per partition."""
    target = target or new_scratch_path(spark, "forecast")
    save_forecasts(forecasts.future_forecast(spark, data_dir), target)
    return (
        read_forecasts(spark, target)
        .groupBy("category_key")
        .agg(
            F.count_distinct("category").alias("categories"),
            F.count("*").alias("row_count"),
            F.min("week_start").alias("first_week"),
        )
    )


def order_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid order rows and return them with their raw text and rejection reason."""
    target = target or new_scratch_path(spark, "quarantine")
    _, quarantined = quarantine_orders(
        Marketplace.from_folder(spark, data_dir).raw(ORDERS), target
    )
    return quarantined


def business_insight_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the seven business reports and their summary; return row counts and control totals."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    business_dir = child_path(target, "business")
    business_reports.save_business_reports(spark, warehouse_dir, business_dir)
    return control_totals(spark, business_reports.REPORTS, business_dir)


def cohort_rfm_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the six customer reports and their summary; return row counts and control totals."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    customers_dir = child_path(target, "customers")
    customer_reports.save_customer_reports(spark, warehouse_dir, customers_dir)
    return control_totals(spark, customer_reports.REPORTS, customers_dir)


def demand_forecast_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write forecasts for the top 3 categories and return them with their holdout errors."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    forecast_dir = child_path(target, "forecast")
    forecast_reports.save_forecast_reports(spark, warehouse_dir, forecast_dir)
    return forecast_reports.read_scored_forecasts(spark, forecast_dir)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write reports and dashboard extracts; return row counts and control totals per panel."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    business_dir = child_path(target, "business")
    customers_dir = child_path(target, "customers")
    run_concurrently(
        spark,
        [
            lambda: business_reports.save_business_reports(
                spark, warehouse_dir, business_dir
            ),
            lambda: customer_reports.save_customer_reports(
                spark, warehouse_dir, customers_dir
            ),
        ],
    )
    dashboard_dir = child_path(target, "dashboard")
    panels = dashboard.save_dashboard_extracts(
        spark, business_dir, customers_dir, dashboard_dir
    )
    return control_totals(spark, panels, dashboard_dir, label="panel")


def forecast_page_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write forecasts and extract the forecast page's error metrics, options and first forecast."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    forecast_dir = child_path(target, "forecast")
    page_dir = child_path(target, "forecast_page")
    forecast_reports.save_forecast_reports(spark, warehouse_dir, forecast_dir)
    charts.save_forecast_page(spark, forecast_dir, page_dir)
    return charts.read_forecast_page(spark, page_dir)


def chart_trend_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the business reports and fit the price and delivery chart trend lines to them."""
    target, warehouse_dir = _write_fact_table(spark, data_dir, target)
    business_dir = child_path(target, "business")
    business_reports.save_business_reports(spark, warehouse_dir, business_dir)
    return charts.save_trend_lines(spark, business_dir, child_path(target, "charts"))


def warehouse_named_query(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run each named report on the warehouse; return its row count, columns and control total."""
    _, warehouse_dir = _write_fact_table(spark, data_dir, target)

    def summarize_report(report: Report) -> DataFrame:
        df = run_named_report(spark, warehouse_dir, report.name)
        column_names = F.lit(",".join(df.columns)).alias("column_names")
        return materialize(
            report.totals(df).select("report", "row_count", column_names, "total")
        )

    return union_all(
        run_concurrently(
            spark,
            (partial(summarize_report, report) for report in NAMED_REPORTS.values()),
        )
    )


def fact_period_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute daily totals from separate scans: previous month, last 90 days, undated, all rows."""
    _, warehouse_dir = _write_fact_table(spark, data_dir, target)
    fact = read_fact(spark, warehouse_dir)
    period_dfs = {"all": fact, "undated": read_undated(spark, warehouse_dir)}
    if latest_ts := fact.agg(F.max("order_purchase_timestamp")).first()[0]:
        month_start = datetime(latest_ts.year, latest_ts.month, 1)
        date_ranges = {
            "previous_month": (
                (month_start - timedelta(days=1)).replace(day=1),
                month_start,
            ),
            "trailing_90_days": (latest_ts - timedelta(days=90), latest_ts),
        }
        period_dfs |= {
            name: read_period(spark, warehouse_dir, *bounds)
            for name, bounds in date_ranges.items()
        }
    return (
        union_all(
            df.withColumn("period", F.lit(name)) for name, df in period_dfs.items()
        )
        .groupBy("period", purchase_date())
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders"),
            gmv().cast(MONEY_TYPE).alias("gmv_brl"),
        )
    )


def _write_fact_table(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[str, str]:
    target = target or new_scratch_path(spark, "reports")
    warehouse_dir = child_path(target, "warehouse")
    store_fact(Marketplace.from_folder(spark, data_dir).packed_fact(), warehouse_dir)
    return target, warehouse_dir
