"""Seasonal ARIMA fitting, backtesting and forecasting for many weekly series in parallel.

Spark packs each gap-filled series into one row, slices the training windows, distributes the rows
across the cluster and scores the results. Only the per-window model fit runs in Python. A packed
series holds one value per calendar week, regardless of order volume.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions import sarima
from marketmill.functions.numbers import sum_money
from marketmill.functions.times import add_weeks
from marketmill.operators.demand import (
    MIN_TRAINING_WEEKS,
    TEST_WEEKS,
    VALUE_COLUMN,
    WEEK_COLUMN,
    get_series_keys,
)

FUTURE_WEEKS = 12
MIN_SERIES_WEEKS = TEST_WEEKS + MIN_TRAINING_WEEKS
Z_95 = 1.959964
# Minimum MAPE denominator. A week with no sales is divided by this, so it dominates the score.
MAPE_FLOOR = 1e-6

_COEFFICIENT_COLUMNS = (
    "seasonal_period",
    "model",
    "ar",
    "ma",
    "seasonal_ar",
    "seasonal_ma",
    "sigma2",
)
_FIT_SCHEMA = (
    "seasonal_period bigint, model string, ar double, ma double, seasonal_ar double, "
    "seasonal_ma double, sigma2 double, forecast array<double>, standard_error array<double>"
)

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sarima)


def sarima_fit(series: DataFrame, min_weeks: int = MIN_SERIES_WEEKS) -> DataFrame:
    """Return the fitted coefficients for each series with at least `min_weeks` observations."""
    keys = get_series_keys(series)
    fits = _fit_models(
        _pack_series(series).where(F.col("n_obs") >= min_weeks), horizon=1
    )
    return fits.select(
        *keys, "n_obs", *(f"fit.{name}" for name in _COEFFICIENT_COLUMNS)
    )


def forecast_with_history(
    series: DataFrame,
    future_weeks: int = FUTURE_WEEKS,
    min_weeks: int = MIN_SERIES_WEEKS,
) -> DataFrame:
    """Forecast from each series' last week, with 95% intervals, history length and total GMV.

    Nothing is rounded or clipped, so forecasts and bounds can be negative.
    """
    keys = get_series_keys(series)
    fits = _fit_models(
        _pack_series(series).where(F.col("n_obs") >= min_weeks), future_weeks
    )
    return _explode_forecasts(fits).select(
        *keys,
        WEEK_COLUMN,
        "n_obs",
        "history_gmv_brl",
        "forecast",
        "lower_ci",
        "upper_ci",
    )


def future_forecast(
    series: DataFrame,
    future_weeks: int = FUTURE_WEEKS,
    min_weeks: int = MIN_SERIES_WEEKS,
) -> DataFrame:
    """Return `forecast`, `lower_ci` and `upper_ci` for the weeks after each series ends."""
    return forecast_with_history(series, future_weeks, min_weeks).drop(
        "n_obs", "history_gmv_brl"
    )


def backtest(
    series: DataFrame, test_weeks: int = TEST_WEEKS, folds: int = 1
) -> DataFrame:
    """Return `actual`, `forecast` and a `naive` baseline per series, `fold` and held-out week.

    Fold 1 holds out the last `test_weeks`, and each further fold moves back by `test_weeks`. The
    model trains only on earlier weeks, and `naive` repeats the last training value. Folds with
    too few training weeks are skipped.
    """
    keys = get_series_keys(series)
    n_obs = F.col("n_obs").cast("int")
    history = F.col("history")
    splits = (
        _pack_series(series)
        .withColumn(
            "fold", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(folds)))
        )
        .withColumn("n_obs", n_obs - F.col("fold") * test_weeks)
        .where(n_obs >= MIN_TRAINING_WEEKS)
        .withColumns(
            {
                "history": F.slice(history, 1, n_obs),
                "held_out": F.slice(history, n_obs + 1, test_weeks),
                "naive": F.element_at(history, n_obs),
            }
        )
    )
    actual = F.get("held_out", F.col("step")).alias("actual")
    return _explode_forecasts(_fit_models(splits, test_weeks)).select(
        *keys, "fold", WEEK_COLUMN, actual, "forecast", "lower_ci", "upper_ci", "naive"
    )


def holdout_forecast(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Return the `actual` and `predicted` values for each series' last `test_weeks`."""
    return backtest(series, test_weeks).select(
        *get_series_keys(series),
        WEEK_COLUMN,
        "actual",
        F.col("forecast").alias("predicted"),
    )


def mape(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute percentage error."""
    denominator = F.greatest(F.abs(actual), F.lit(MAPE_FLOOR))
    return 100 * F.avg(F.abs(actual - predicted) / denominator)


def forecast_mape(series: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """Compute each series' holdout `mape` and its baseline `naive_mape`."""
    actual = F.col("actual")
    return (
        backtest(series, test_weeks)
        .groupBy(*get_series_keys(series))
        .agg(
            mape(actual, F.col("forecast")).alias("mape"),
            mape(actual, F.col("naive")).alias("naive_mape"),
        )
    )


def forecast_rolling_backtest(
    series: DataFrame, test_weeks: int = TEST_WEEKS, folds: int = 4
) -> DataFrame:
    """Compute mean absolute errors and interval coverage (in weeks) per series and fold."""
    actual = F.col("actual")
    return (
        backtest(series, test_weeks, folds)
        .groupBy(*get_series_keys(series), "fold")
        .agg(
            F.min(WEEK_COLUMN).alias("first_test_week"),
            sum_money(actual).alias("actual_gmv_brl"),
            F.avg(F.abs(actual - F.col("naive"))).alias("naive_mae"),
            F.avg(F.abs(actual - F.col("forecast"))).alias("model_mae"),
            F.count_if(actual.between(F.col("lower_ci"), F.col("upper_ci"))).alias(
                "covered_weeks"
            ),
        )
    )


def forecast_metrics(scores: DataFrame) -> DataFrame:
    """Return each category's `forecast_mape` rounded to two decimal places, lowest first."""
    rounded = F.round("mape", 2).alias("mape_pct")
    return scores.select("category", rounded).orderBy("mape_pct", "category")


def forecast_summary(metrics: DataFrame, top_categories: DataFrame) -> DataFrame:
    """Return one row with the few `top_categories` in GMV order and their mean rounded MAPE."""
    sorted_by_gmv = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("total_gmv_brl"), -F.col("total_gmv_brl"), "category")
        )
    )
    avg_mape = F.round(F.avg(F.col("mape_pct").cast("decimal(32,2)")), 2).cast("double")
    return top_categories.join(metrics, "category").agg(
        F.array_join(sorted_by_gmv["category"], ", ").alias("categories"),
        avg_mape.alias("avg_mape_pct"),
    )


def _pack_series(series: DataFrame) -> DataFrame:
    """Aggregate each series into one row. Array positions map to weeks, so gaps raise an error."""
    n_obs = F.count(VALUE_COLUMN)
    is_gap_free = (n_obs == F.count("*")) & (
        add_weeks(F.min(WEEK_COLUMN), n_obs - 1) == F.max(WEEK_COLUMN)
    )
    gap_error = F.raise_error(
        "A series has missing weeks; pass it through weekly_series_filled"
    )
    return series.groupBy(*get_series_keys(series)).agg(
        F.min(WEEK_COLUMN).alias("first_week"),
        F.when(is_gap_free, n_obs).otherwise(gap_error).alias("n_obs"),
        sum_money(F.col(VALUE_COLUMN)).alias("history_gmv_brl"),
        F.sort_array(F.collect_list(F.struct(WEEK_COLUMN, VALUE_COLUMN)))[
            VALUE_COLUMN
        ].alias("history"),
    )


def _fit_models(packed: DataFrame, horizon: int) -> DataFrame:
    """Fit a model to each row's `history` and add the result as `fit`.

    The rows are small but expensive to fit, so they are repartitioned across all cores; size-based
    coalescing would put them in one task. The UDF is deterministic, but is marked nondeterministic
    to keep the optimiser from re-evaluating it inside filters.
    """
    if horizon < 1:
        raise ValueError(f"Cannot forecast {horizon} weeks")

    @F.pandas_udf(_FIT_SCHEMA)
    def fit_batch(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [sarima.fit_and_forecast(history, horizon) for history in histories]
        )

    num_partitions = packed.sparkSession.sparkContext.defaultParallelism
    fit = fit_batch.asNondeterministic()("history")
    return packed.repartition(num_partitions).withColumn("fit", fit)


def _explode_forecasts(fits: DataFrame) -> DataFrame:
    step, forecast = F.col("step"), F.col("forecast")
    margin = Z_95 * F.get("fit.standard_error", step)
    return fits.select(
        "*", F.posexplode("fit.forecast").alias("step", "forecast")
    ).withColumns(
        {
            WEEK_COLUMN: add_weeks(F.col("first_week"), F.col("n_obs") + step),
            "lower_ci": forecast - margin,
            "upper_ci": forecast + margin,
        }
    )
