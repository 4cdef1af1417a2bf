"""Queries for weekly demand, seasonal models, backtests and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.checkpoints import materialize
from marketmill.marketplace import Marketplace
from marketmill.operators import demand, forecasting


def weekly_category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly GMV per category, excluding cancelled orders."""
    return demand.weekly_category_gmv(Marketplace.from_folder(spark, data_dir).sales())


def top_categories_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by GMV to select which ones to forecast."""
    return demand.top_categories_by_gmv(weekly_category_gmv(spark, data_dir))


def weekly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's gap-filled weekly demand series."""
    return demand.weekly_series_filled(weekly_category_gmv(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series longer than 22 weeks, with the last 12 weeks marked as the test set."""
    return demand.holdout_split(weekly_series_filled(spark, data_dir))


def sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal ARIMA model per category and return its coefficients."""
    return forecasting.sarima_fit(weekly_series_filled(spark, data_dir))


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's 12-week holdout period from the preceding weeks."""
    return forecasting.holdout_forecast(weekly_series_filled(spark, data_dir))


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's holdout MAPE with a naive baseline."""
    return forecasting.forecast_mape(weekly_series_filled(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's holdout MAPE rounded to two decimal places, lowest first."""
    return forecasting.forecast_metrics(forecast_mape(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 categories and their mean holdout MAPE; raise if a series is too short."""
    weekly_gmv = materialize(weekly_category_gmv(spark, data_dir))
    top_categories, series = demand.select_top_series(weekly_gmv)
    demand.validate_series_length(series)
    metrics = forecasting.forecast_metrics(forecasting.forecast_mape(series))
    return forecasting.forecast_summary(metrics, top_categories)


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors and interval coverage per category over four rolling origins."""
    return forecasting.forecast_rolling_backtest(weekly_series_filled(spark, data_dir))


def future_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 weeks per category, with 95% prediction intervals."""
    return forecasting.future_forecast(weekly_series_filled(spark, data_dir))


def state_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 weeks with a separate model for each state and category pair."""
    sales = Marketplace.from_folder(spark, data_dir).sales()
    weekly_gmv = demand.weekly_gmv(sales, ["customer_state", "category"])
    return forecasting.forecast_with_history(demand.weekly_series_filled(weekly_gmv))
