"""Tests that compare forecasting jobs with per-series reference loops and check holdout accuracy."""

from datetime import date, timedelta

import numpy as np
import pytest

from marketmill.checkpoints import materialize
from marketmill.functions.sarima import fit_and_forecast
from marketmill.operators import demand, forecasting
from marketmill.plans import forecasts
from tests.comparing import assert_same_rows

HISTORY_LENGTHS = (22, 23, 35, 155, 156, 167, 168)
HISTORIES = {
    f"{weeks} weeks": np.random.default_rng(weeks).choice(
        [0, 0, 19.9, 250.05, 800], weeks
    )
    for weeks in HISTORY_LENGTHS
}
ELIGIBLE_HISTORIES = {
    name: values for name, values in HISTORIES.items() if len(values) > 22
}


def week_start_date(week):
    return date(2020, 12, 28) + timedelta(weeks=week)


def make_series_df(spark, histories):
    rows = [
        (name, week_start_date(week), float(value))
        for name, values in histories.items()
        for week, value in enumerate(values)
    ]
    schema = "category string, week_start date, weekly_gmv_brl double"
    return spark.createDataFrame(rows[::-1], schema).repartition(5)


@pytest.fixture(scope="module")
def series(spark):
    return materialize(make_series_df(spark, HISTORIES))


@pytest.fixture(scope="module")
def real_series(spark, small_dir):
    return materialize(forecasts.weekly_series_filled(spark, small_dir))


def values_by_category(df, column):
    ordered = df.toPandas().sort_values("week_start")
    return {
        name: group[column].to_numpy() for name, group in ordered.groupby("category")
    }


def test_short_series_is_skipped_or_raises(series):
    test_weeks = (
        demand.holdout_split(series).where("is_test").groupBy("category").count()
    )
    assert dict(test_weeks.collect()) == dict.fromkeys(ELIGIBLE_HISTORIES, 12)
    with pytest.raises(demand.ShortSeriesError, match="22 weeks"):
        demand.holdout_split(series, on_short="fail")
    assert demand.holdout_split(series, test_weeks=11, on_short="fail").count() == sum(
        HISTORY_LENGTHS
    )


def test_series_with_missing_weeks_raises(series):
    with pytest.raises(Exception, match="missing weeks"):
        forecasting.future_forecast(
            series.where(series.week_start != week_start_date(5))
        ).collect()


def test_sarima_fit_matches_per_series_fit(series):
    fits = forecasting.sarima_fit(series)
    expected = [
        (
            name,
            len(values),
            *(fit_and_forecast(values, 1)[column] for column in fits.columns[2:]),
        )
        for name, values in ELIGIBLE_HISTORIES.items()
    ]
    assert_same_rows(fits.collect(), expected)


def test_forecast_starts_after_last_week_of_each_series(series):
    expected = []
    for name, values in ELIGIBLE_HISTORIES.items():
        fit = fit_and_forecast(values, 12)
        for step, (mean, std_error) in enumerate(
            zip(fit["forecast"], fit["standard_error"])
        ):
            margin = 1.959964 * std_error
            expected.append(
                (
                    name,
                    week_start_date(len(values) + step),
                    mean,
                    mean - margin,
                    mean + margin,
                )
            )
    assert_same_rows(forecasting.future_forecast(series).collect(), expected)


def test_holdout_forecast_uses_only_training_weeks(series):
    predictions, errors = [], []
    for name, values in ELIGIBLE_HISTORIES.items():
        training, actual = values[:-12], values[-12:]
        predicted = fit_and_forecast(training, 12)["forecast"]
        weeks = map(week_start_date, range(len(training), len(values)))
        predictions += zip([name] * 12, weeks, actual, predicted)
        scale = np.maximum(np.abs(actual), 1e-6)
        estimates = (predicted, training[-1])
        errors.append(
            (
                name,
                *(
                    100 * np.mean(abs(actual - estimate) / scale)
                    for estimate in estimates
                ),
            )
        )
    assert_same_rows(forecasting.holdout_forecast(series).collect(), predictions)
    assert_same_rows(forecasting.forecast_mape(series).collect(), errors)


def test_rolling_backtest_matches_reference_loop(series):
    expected = []
    for name, values in HISTORIES.items():
        for fold, origin in enumerate(range(len(values) - 12, 10, -12)[:4], start=1):
            fit = fit_and_forecast(values[:origin], 12)
            actual = values[origin : origin + 12]
            abs_errors = np.abs(actual - fit["forecast"])
            covered_weeks = int(np.sum(abs_errors <= 1.959964 * fit["standard_error"]))
            maes = (np.abs(actual - values[origin - 1]).mean(), abs_errors.mean())
            expected.append(
                (
                    name,
                    fold,
                    week_start_date(origin),
                    actual.sum(),
                    *maes,
                    covered_weeks,
                )
            )
    assert_same_rows(forecasting.forecast_rolling_backtest(series).collect(), expected)


def test_summary_orders_by_gmv_and_averages_rounded_mape(spark):
    scores = spark.createDataFrame(
        [("a", 1.014), ("b", 1.004)], "category string, mape double"
    )
    totals = spark.createDataFrame(
        [("a", 9.0), ("b", None)], ["category", "total_gmv_brl"]
    )
    metrics = forecasting.forecast_metrics(scores)
    assert_same_rows(metrics.collect(), [("b", 1.0), ("a", 1.01)], ordered=True)
    assert_same_rows(
        forecasting.forecast_summary(metrics, totals).collect(), [("a, b", 1.01)]
    )


def test_model_outperforms_seasonal_differencing_baseline_on_holdout(real_series):
    histories = values_by_category(real_series, "weekly_gmv_brl")
    predictions = values_by_category(
        forecasting.holdout_forecast(real_series), "predicted"
    )
    ratios = []
    for name, predicted in predictions.items():
        training = histories[name][:-12]
        actual = histories[name][-12:]
        if len(training) >= 156:
            baseline = training[-52:-40] + training[-1] - training[-53]
            ratios.append(
                np.abs(predicted - actual).sum() / np.abs(baseline - actual).sum()
            )
    assert len(ratios) >= 20
    assert np.median(ratios) < 1


def test_prediction_interval_coverage_on_holdout(real_series):
    folds = forecasting.forecast_rolling_backtest(real_series).toPandas()
    assert folds.covered_weeks.mean() / 12 > 0.85
