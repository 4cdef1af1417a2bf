"""Test the SARIMA model against known series and a reference implementation of its equation."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from marketmill.functions import sarima
from marketmill.functions.sarima import fit_and_forecast

COEFFICIENT_NAMES = ("ar", "ma", "seasonal_ar", "seasonal_ma")


def lag_polynomial(lag, coefficient):
    return np.r_[1, np.zeros(lag - 1), coefficient]


def build_sarima_polynomials(period, ar, ma, seasonal_ar, seasonal_ma):
    return (
        np.convolve(lag_polynomial(1, -ar), lag_polynomial(period, -seasonal_ar)),
        np.convolve(lag_polynomial(1, ma), lag_polynomial(period, seasonal_ma)),
        np.convolve(lag_polynomial(1, -1), lag_polynomial(period, -1)),
    )


def solve_recursion(lhs, rhs, inputs):
    """Solve `lhs(B) x = rhs(B) inputs` for `x` week by week, where B is the backshift operator."""
    x = np.convolve(inputs, rhs)[: len(inputs)]
    for week in range(len(x)):
        x[week] -= sum(
            lhs[k] * x[week - k] for k in np.flatnonzero(lhs[: week + 1])[1:]
        )
    return x


def simulate(seed, weeks, period, coefficients):
    ar_poly, ma_poly, diff_poly = build_sarima_polynomials(period, *coefficients)
    innovations = np.random.default_rng(seed).normal(scale=3, size=weeks)
    return solve_recursion(np.convolve(ar_poly, diff_poly), ma_poly, innovations)


def compute_residuals(series, period, coefficients):
    ar_poly, ma_poly, diff_poly = build_sarima_polynomials(period, *coefficients)
    return solve_recursion(ma_poly, ar_poly, np.convolve(series, diff_poly, "valid"))


def test_known_coefficients_are_recovered():
    expected = (0.5, 0.3, -0.3, -0.4)
    fit = fit_and_forecast(simulate(1, 5000, 52, expected), 1)
    assert [fit[name] for name in COEFFICIENT_NAMES] == pytest.approx(
        expected, abs=0.06
    )
    assert fit["sigma2"] == pytest.approx(9, rel=0.06)


@pytest.mark.parametrize(
    ("weeks", "period"), [(60, 12), (155, 12), (156, 52), (207, 52)]
)
def test_fit_is_local_optimum_and_forecast_has_zero_residuals(weeks, period):
    series = simulate(weeks, weeks, period, (0.2, -0.6, 0.1, -0.5))
    fit = fit_and_forecast(series, 12)
    coefficients = np.array([fit[name] for name in COEFFICIENT_NAMES])
    assert (fit["model"], fit["seasonal_period"]) == ("sarima", period)
    assert fit["sigma2"] == pytest.approx(
        np.mean(compute_residuals(series, period, coefficients) ** 2)
    )
    for delta in np.r_[np.eye(4), -np.eye(4)] * 0.01:
        assert (
            np.mean(compute_residuals(series, period, coefficients + delta) ** 2)
            > fit["sigma2"]
        )
    residuals = compute_residuals(np.r_[series, fit["forecast"]], period, coefficients)
    assert residuals[-12:] == pytest.approx(0, abs=1e-8)


def test_long_series_falls_back_to_arima_when_seasonal_fit_fails(monkeypatch):
    original_least_squares = sarima._least_squares

    def fail_if_seasonal(differenced, lags, start):
        return (
            original_least_squares(differenced, lags, start) if len(lags) == 1 else None
        )

    monkeypatch.setattr(sarima, "_least_squares", fail_if_seasonal)
    fit = fit_and_forecast(simulate(3, 207, 52, (0.2, -0.6, 0.1, -0.5)), 12)
    assert (fit["model"], fit["seasonal_ar"], fit["seasonal_ma"]) == (
        "arima",
        None,
        None,
    )


def test_prediction_interval_coverage_is_about_95_percent():
    covered = []
    for seed in range(150):
        series = simulate(seed, 162, 12, (0.3, -0.6, 0.0, -0.5))
        fit = fit_and_forecast(series[:-12], 12)
        covered.append(
            np.abs(fit["forecast"] - series[-12:]) <= 1.96 * fit["standard_error"]
        )
    assert np.mean(covered) == pytest.approx(0.95, abs=0.03)


@pytest.mark.parametrize(("weeks", "period"), [(36, 12), (100, 12), (156, 52)])
def test_trend_and_seasonality_are_extrapolated_exactly(weeks, period):
    pattern = np.random.default_rng(0).uniform(0, 900, period).round(2)
    series = 1000.1 + 7.3 * np.arange(weeks + 60) + np.resize(pattern, weeks + 60)
    forecast = fit_and_forecast(series[:weeks], 60)["forecast"]
    assert forecast == pytest.approx(series[weeks:], abs=1e-6)


@pytest.mark.parametrize("weeks", [11, 23, 200])
def test_constant_series_stays_constant(weeks):
    fit = fit_and_forecast(np.full(weeks, 0.1), 12)
    assert list(fit["forecast"]) == [0.1] * 12
    assert fit["sigma2"] == 0


def test_seasonal_terms_are_dropped_for_short_series():
    series = np.random.default_rng(2).uniform(size=18)
    fit = fit_and_forecast(series[:17], 12)
    assert (fit["model"], fit["seasonal_ar"], fit["seasonal_ma"]) == (
        "arima",
        None,
        None,
    )
    assert fit_and_forecast(series, 12)["model"] == "sarima"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.just(0) | strategies.integers(-(10**4), 10**13),
        min_size=11,
        max_size=220,
    )
)
def test_any_series_gives_finite_estimates_and_nondecreasing_standard_errors(cents):
    fit = fit_and_forecast(np.array(cents) / 100, 12)
    assert np.isfinite(
        [*fit["forecast"], *fit["standard_error"], fit["ar"], fit["ma"]]
    ).all()
    assert (np.diff(fit["standard_error"]) >= 0).all()
