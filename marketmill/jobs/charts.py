"""Build the forecast page panels and chart trend lines from saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.functions.regression import fit_trend_line
from marketmill.jobs.business_reports import DELIVERY, PRICING
from marketmill.jobs.forecast_reports import METRICS
from marketmill.jobs.outputs import Report, save_reports
from marketmill.operators.rows import union_all
from marketmill.sources.reports import FORECAST_SCHEMA, forecast_keys, read_forecasts

ACCURACY = Report("accuracy", "position bigint, category string, mape_pct double")
CATEGORY_OPTIONS = Report("choices", "position bigint, category_key string")
SELECTED_FORECAST = Report(
    "forecast", f"position bigint, category_key string, {FORECAST_SCHEMA}"
)
TREND_LINES = Report(
    "chart_trend_lines",
    "chart string, n bigint, slope double, intercept double, r2 double, "
    "x_min double, x_max double, y_at_min double, y_at_max double",
)
# Chart name -> (source report, x-axis column). The y-axis is always the review score.
_CHARTS = {
    "price_vs_review": (PRICING, "item_price_brl"),
    "delivery_vs_rating": (DELIVERY, "avg_delivery_days"),
}


def save_forecast_page(
    spark: SparkSession,
    forecast_dir: str,
    output_dir: str,
    category_key: str | None = None,
) -> None:
    """Overwrite the accuracy, category options and selected forecast panels.

    Only the forecast files for `category_key` (default: the first key) are read. Missing metrics or
    forecasts leave only their own panels empty, and an unknown key yields an empty forecast.
    """
    keys = forecast_keys(spark, forecast_dir)
    if category_key is None:
        category_key = keys.agg(F.min("category_key")).first()[0] or ""
    metrics = METRICS.read(spark, forecast_dir)
    forecast = read_forecasts(spark, forecast_dir, category_key).select(
        "category_key", "category", "week_start", "forecast", "lower_ci", "upper_ci"
    )
    panels = {
        ACCURACY: _with_position(metrics, "mape_pct", "category"),
        CATEGORY_OPTIONS: _with_position(keys, "category_key"),
        SELECTED_FORECAST: _with_position(forecast, "category", "week_start"),
    }
    save_reports(spark, panels, output_dir)


def read_forecast_page(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the union of the three saved panels, with nulls in columns a `panel` does not use."""
    panels = union_all(
        panel.read(spark, output_dir).fillna("").withColumn("panel", F.lit(panel.name))
        for panel in (ACCURACY, CATEGORY_OPTIONS, SELECTED_FORECAST)
    )
    label_columns = ("panel", "position", "category_key", "category", "week_start")
    return panels.select(*label_columns, "mape_pct", "forecast", "lower_ci", "upper_ci")


def save_trend_lines(
    spark: SparkSession, business_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite and return each chart's least-squares line and endpoints, fitted on all points.

    If a chart's report is missing or empty, `n` is 0 and the other statistics are null.
    """
    trend_lines = union_all(
        report.read(spark, business_dir).agg(
            F.lit(chart).alias("chart"),
            *fit_trend_line(x, "avg_review_score"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
        for chart, (report, x) in _CHARTS.items()
    )
    endpoints = {
        f"y_at_{bound}": F.col("intercept") + F.col("slope") * F.col(f"x_{bound}")
        for bound in ("min", "max")
    }
    return TREND_LINES.save(trend_lines.withColumns(endpoints), output_dir)


def _with_position(panel: DataFrame, *order: str) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return panel.select(position.alias("position"), "*").orderBy("position")
