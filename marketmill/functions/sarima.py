"""Fit a (1,1,1)(1,1,1) seasonal ARIMA model to a single weekly series and forecast it.

    (1 - ar B)(1 - seasonal_ar B^s)(1 - B)(1 - B^s) y = (1 + ma B)(1 + seasonal_ma B^s) e

`B` is the one-week backshift operator. The coefficients maximise the conditional Gaussian
likelihood, i.e. they minimise the sum of squared residuals `e` (Box and Jenkins, 1970). NumPy is
the only dependency on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np

YEARLY_PERIOD = 52
SHORT_PERIOD = 12
MIN_WEEKS_FOR_YEARLY = 3 * YEARLY_PERIOD

_SEASONAL_COEFFICIENTS = 4
# (AR, MA) starting values for the optimiser, most promising first.
_INITIAL_GUESSES = (
    (0.0, 0.0),
    (0.0, -0.8),
    (-0.6, 0.0),
    (0.7, -0.9),
    (-0.8, 0.7),
    (0.5, 0.5),
)
_PERTURBATION = 0.01
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-9


def fit_and_forecast(history: np.ndarray, horizon: int) -> dict:
    """Return the fitted parameters, plus the `forecast` and `standard_error` for `horizon` weeks.

    Falls back to non-seasonal ARIMA if seasonal differencing leaves too few observations or the
    seasonal fit does not converge. If that also fails to converge, falls back to a random walk.
    """
    period = YEARLY_PERIOD if len(history) >= MIN_WEEKS_FOR_YEARLY else SHORT_PERIOD
    is_long_enough = len(history) - 1 - period > _SEASONAL_COEFFICIENTS
    for lags in [(1, period), (1,)] if is_long_enough else [(1,)]:
        changes = np.asarray(history, dtype=float)
        tails = []
        for lag in lags:
            tails.append(changes[-lag:])
            changes = changes[lag:] - changes[:-lag]
        if (coefficients := _estimate_coefficients(changes, lags)) is not None:
            break

    is_seasonal = len(lags) == 2
    ar, ma = np.zeros((2, 1)) if coefficients is None else coefficients
    residuals = _apply_lag_filter(changes, lags, -ar, ma)
    sigma2 = residuals @ residuals / len(residuals)

    forecast = _apply_lag_filter(
        np.append(residuals, np.zeros(horizon)), lags, ma, -ar
    )[len(residuals) :]
    impulse_response = _apply_lag_filter(np.eye(1, horizon)[0], lags, ma, -ar)
    for lag, tail in zip(reversed(lags), reversed(tails)):
        forecast = _apply_inverse_filter(np.append(tail, forecast), lag, -1.0)[lag:]
        impulse_response = _apply_inverse_filter(impulse_response, lag, -1.0)
    return {
        "seasonal_period": period,
        "model": "sarima" if is_seasonal else "arima",
        "ar": ar[0],
        "ma": ma[0],
        "seasonal_ar": ar[1] if is_seasonal else None,
        "seasonal_ma": ma[1] if is_seasonal else None,
        "sigma2": sigma2,
        "forecast": forecast,
        "standard_error": np.sqrt(sigma2 * np.cumsum(impulse_response**2)),
    }


def _estimate_coefficients(
    changes: np.ndarray, lags: Sequence[int]
) -> np.ndarray | None:
    """Estimate the AR (row 0) and MA (row 1) coefficients per lag; `None` if no fit converges.

    Coefficients are unconstrained, but a fit with an explosive lag-1 AR term is only a fallback.
    """
    explosive_fit = None
    with np.errstate(over="ignore", invalid="ignore"):
        for initial_guess in product(_INITIAL_GUESSES, repeat=len(lags)):
            fit = _least_squares(changes, lags, np.transpose(initial_guess))
            if fit is not None and abs(fit[0, 0]) <= 1:
                return fit
            explosive_fit = fit if explosive_fit is None else explosive_fit
    return explosive_fit


def _least_squares(
    changes: np.ndarray, lags: Sequence[int], coefficients: np.ndarray
) -> np.ndarray | None:
    """Find a local minimum with Levenberg-Marquardt (Marquardt, 1963); `None` on failure."""

    def compute_residuals(candidate: np.ndarray) -> np.ndarray:
        return _apply_lag_filter(changes, lags, -candidate[0], candidate[1])

    residuals = compute_residuals(coefficients)
    damping = 0.1
    for _ in range(_MAX_ITERATIONS):
        sse = residuals @ residuals
        if sse <= _CONVERGENCE_TOLERANCE * (changes @ changes):
            return coefficients
        neg_jacobian = _negative_jacobian(residuals, lags, coefficients)
        neg_gradient = neg_jacobian @ residuals / sse
        hessian = neg_jacobian @ neg_jacobian.T / sse
        step = np.linalg.solve(
            hessian + damping * np.diag(1 + np.diag(hessian)), neg_gradient
        )
        if step @ neg_gradient < _CONVERGENCE_TOLERANCE:
            deltas = _PERTURBATION * np.eye(coefficients.size).reshape(
                -1, *coefficients.shape
            )
            perturbed = (
                compute_residuals(coefficients + delta) for delta in (*deltas, *-deltas)
            )
            return (
                None
                if any(resid @ resid < sse for resid in perturbed)
                else coefficients
            )

        candidate = coefficients + step.reshape(2, -1)
        candidate_residuals = compute_residuals(candidate)
        gain = 1 - candidate_residuals @ candidate_residuals / sse
        if gain > 0:
            coefficients, residuals = candidate, candidate_residuals
        damping = (
            max(damping / 3, 1e-9) if gain > step @ neg_gradient / 2 else damping * 4
        )
    return None


def _negative_jacobian(
    residuals: np.ndarray, lags: Sequence[int], coefficients: np.ndarray
) -> np.ndarray:
    """Return the negative Jacobian of the residuals, with one row per coefficient."""
    ar, ma = coefficients
    neg_jacobian = np.zeros((coefficients.size, len(residuals)))
    for row, lag, weight in zip(neg_jacobian, [*lags, *lags], [*-ar, *ma]):
        row[lag:] = _apply_inverse_filter(residuals[:-lag], lag, weight)
    return neg_jacobian


def _apply_lag_filter(
    values: np.ndarray,
    lags: Sequence[int],
    numerators: np.ndarray,
    denominators: np.ndarray,
) -> np.ndarray:
    """Apply `(1 + numerator B^lag) / (1 + denominator B^lag)` per lag, with zero initial state."""
    for lag, numerator, denominator in zip(lags, numerators, denominators):
        values = _apply_inverse_filter(values, lag, denominator)
        values[lag:] += numerator * values[:-lag]
    return values


def _apply_inverse_filter(values: np.ndarray, lag: int, weight: float) -> np.ndarray:
    """Apply `1 / (1 + weight B^lag)` using recursive doubling."""
    result, factor = values.copy(), -weight
    while lag < len(result):
        result[lag:] += factor * result[:-lag]
        lag, factor = 2 * lag, factor * factor
    return result
