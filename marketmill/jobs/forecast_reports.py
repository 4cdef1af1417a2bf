"""Backtest and forecast the top categories in the fact table, and save the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.concurrency import run_concurrently
from marketmill.jobs.outputs import Report, save_reports
from marketmill.jobs.warehouse import read_fact
from marketmill.operators import demand, forecasting
from marketmill.sources.reports import read_forecasts, save_forecasts

WEEKLY = Report(
    "weekly_category_gmv",
    "week_start date, category string, weekly_gmv_brl double",
    demand.VALUE_COLUMN,
)
METRICS = Report("forecast_metrics", "category string, mape_pct double")
SUMMARY = Report("summary", "categories string, avg_mape_pct double")
REPORTS = (WEEKLY, METRICS, SUMMARY)


def save_forecast_reports(
    spark: SparkSession,
    warehouse: str,
    output_dir: str,
    categories: int = demand.TOP_CATEGORY_COUNT,
    test_weeks: int = demand.TEST_WEEKS,
    future_weeks: int = forecasting.FUTURE_WEEKS,
) -> None:
    """Overwrite `REPORTS` and the per-category forecasts in `output_dir`.

    Each model is evaluated on a holdout of the last `test_weeks` weeks, then refitted on the full
    series. If any selected series is too short, the job fails before writing any output.
    """
    weekly_gmv = materialize(demand.weekly_category_gmv(read_fact(spark, warehouse)))
    top_categories, series = demand.select_top_series(weekly_gmv, categories)
    series = materialize(series)
    demand.validate_series_length(series, test_weeks)

    def save_backtest_reports() -> None:
        mape_scores = materialize(forecasting.forecast_mape(series, test_weeks))
        metrics = forecasting.forecast_metrics(mape_scores)
        summary = forecasting.forecast_summary(metrics, top_categories)
        save_reports(spark, {METRICS: metrics, SUMMARY: summary}, output_dir)

    def save_future_forecasts() -> None:
        min_weeks = test_weeks + demand.MIN_TRAINING_WEEKS
        save_forecasts(
            forecasting.future_forecast(series, future_weeks, min_weeks), output_dir
        )

    run_concurrently(
        spark,
        [
            save_backtest_reports,
            save_future_forecasts,
            lambda: WEEKLY.save(weekly_gmv, output_dir),
        ],
    )


def read_scored_forecasts(
    spark: SparkSession, output_dir: str, key: str | None = None
) -> DataFrame:
    """Read saved forecasts with per-category and mean holdout MAPE, optionally filtered by `key`."""
    avg_mape = SUMMARY.read(spark, output_dir).agg(F.max("avg_mape_pct")).scalar()
    metrics = METRICS.read(spark, output_dir).fillna({"category": ""})
    forecasts = read_forecasts(spark, output_dir, key)
    return forecasts.join(metrics, "category").withColumn("avg_mape_pct", avg_mape)
