"""Estimators of seasonal ARIMA coefficients."""

from collections.abc import Callable
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lanecast.models.arima import ArimaOrder, LagFactor, impulse, undo_all
from lanecast.models.solver import solve_least_squares

COEFFICIENT_LIMIT = 0.98

# Candidates for the first AR and MA coefficients; the optimizer starts from the best pair. The terms cancel along
# AR = -MA, which often leaves a separate local minimum at each end of that ridge.
_INITIAL_GUESSES = tuple(product((0.0, -0.5, 0.5, 0.9), (0.0, -0.9, -0.5, 0.5)))

# Seasonal differencing usually over-differences the series, which a strongly negative seasonal MA term offsets.
_SEASONAL_MA_INITIAL_GUESS = -0.8

# Prior standard deviation of an exogenous input's effect, in km/h per unit.
_EFFECT_PRIOR_SCALE = 3.0


class FitResult(NamedTuple):
    """Model coefficients, one-step-ahead errors, Gaussian log-likelihood and whether the optimizer converged."""

    coefficients: np.ndarray
    errors: np.ndarray
    log_likelihood: float
    converged: bool


def _log_likelihood(sum_of_squares: float, n_obs: int) -> float:
    return -0.5 * n_obs * (np.log(2 * np.pi * max(sum_of_squares / n_obs, 1e-9)) + 1)


def evaluate_coefficients(
    series: np.ndarray,
    order: ArimaOrder,
    coefficients: np.ndarray,
    converged: bool = True,
) -> FitResult:
    """Compute the errors and log-likelihood of the given coefficients on a series."""
    errors = order.errors(series, coefficients)
    return FitResult(
        coefficients, errors, _log_likelihood(errors @ errors, len(errors)), converged
    )


def least_squares(series: np.ndarray, order: ArimaOrder) -> FitResult:
    """Minimise the conditional sum of squared errors, with all coefficients within ±0.98."""
    guesses = np.zeros(
        (len(_INITIAL_GUESSES) if order.p and order.q else 1, order.coefficient_count)
    )
    if len(guesses) > 1:
        guesses[:, [0, order.p]] = _INITIAL_GUESSES
    if order.seasonal_d and order.seasonal_q:
        guesses[:, -order.seasonal_q] = _SEASONAL_MA_INITIAL_GUESS
    # The last digits depend on summation order. Round them off to avoid fitting floating-point noise in a flat series.
    residual_fn = order.errors_of(series.round(10))
    start = min(guesses, key=lambda guess: np.square(residual_fn(guess)).sum())
    solution, _, converged = solve_least_squares(residual_fn, start, COEFFICIENT_LIMIT)
    return evaluate_coefficients(series, order, solution, converged)


def fit_nested_arma(series: np.ndarray, p: int, q: int) -> FitResult:
    """Fit ARMA(p, q) starting from the best AR(p), so the fit is never worse, as order selection requires."""
    order = ArimaOrder(p, 0, q)
    lagged = sliding_window_view(series, p + 1)[:, ::-1]
    coefficients = np.concatenate(
        (np.linalg.lstsq(lagged[:, 1:], lagged[:, 0])[0], np.zeros(q))
    )
    if not q:
        return evaluate_coefficients(series, order, coefficients)
    limit = np.repeat([np.inf, COEFFICIENT_LIMIT], [p, q])
    solution, _, converged = solve_least_squares(
        lambda params: order.errors(series, params), coefficients, limit
    )
    return evaluate_coefficients(series, order, solution, converged)


def fit_arimax(
    series: np.ndarray, inputs: np.ndarray, order: ArimaOrder
) -> tuple[np.ndarray, FitResult]:
    """Regress a series on the rows of `inputs` with ARIMA errors, returning the effects and the residual fit.

    A ridge penalty shrinks poorly determined effects towards 0, so a nearly constant input cannot get an extreme
    estimate.
    """
    n_inputs = len(inputs)
    base_fit = least_squares(series, order)
    shrinkage = max(np.sqrt(np.mean(base_fit.errors**2)), 1e-6) / _EFFECT_PRIOR_SCALE

    def residual_fn(params: np.ndarray) -> np.ndarray:
        effects = params[:n_inputs]
        coefficients = params[n_inputs:]
        return np.concatenate(
            (order.errors(series - effects @ inputs, coefficients), shrinkage * effects)
        )

    limit = np.repeat([np.inf, COEFFICIENT_LIMIT], [n_inputs, order.coefficient_count])
    solution, _, converged = solve_least_squares(
        residual_fn, np.concatenate((np.zeros(n_inputs), base_fit.coefficients)), limit
    )
    return solution[:n_inputs], evaluate_coefficients(
        series - solution[:n_inputs] @ inputs, order, solution[n_inputs:], converged
    )


def likelihood(series: np.ndarray, order: ArimaOrder) -> FitResult:
    """Maximise the exact Gaussian likelihood of the values after the warm-up, with unbounded coefficients.

    Conditional on the warm-up, the filtered series is a pure moving average, so stationarity is not required.
    Reflecting MA roots across the unit circle leaves the likelihood unchanged; the invertible solution is returned.
    """
    expected_errors_fn = _make_expected_errors_fn(series, order)
    n_obs = len(series) - order.warm_up

    def residual_fn(coefficients: np.ndarray) -> np.ndarray:
        errors, log_determinant = expected_errors_fn(
            _enforce_invertibility(order, coefficients)
        )
        return errors * np.exp(log_determinant / (2 * n_obs))

    solution, cost, converged = solve_least_squares(
        residual_fn, least_squares(series, order).coefficients
    )
    solution = _enforce_invertibility(order, solution)
    errors = expected_errors_fn(solution)[0][order.error_lags :]
    return FitResult(solution, errors, _log_likelihood(cost, len(errors)), converged)


def fit_and_forecast(
    series: np.ndarray,
    order: ArimaOrder,
    estimator: Callable[[np.ndarray, ArimaOrder], FitResult],
    steps: int,
    skip_steps: int = 0,
    coefficients: list[float] | None = None,
    inputs: np.ndarray | None = None,
) -> dict:
    """Return the `FitResult` fields and a forecast `path` of `steps` values after `skip_steps`, or a `failure`."""
    if len(series) < order.min_length:
        return {"failure": "too_short"}
    effects = None
    exog_component = np.zeros(len(series) + skip_steps + steps)
    if coefficients is not None:
        fit = evaluate_coefficients(series, order, np.array(coefficients))
    elif inputs is not None:
        effects, fit = fit_arimax(series, inputs[:, : len(series)], order)
        exog_component = effects @ inputs
    else:
        fit = estimator(series, order)
    residuals = series - exog_component[: len(series)]
    path = (
        order.forecast(residuals, fit.errors, fit.coefficients, skip_steps + steps)[
            skip_steps:
        ]
        + exog_component[-steps:]
    )
    if not np.isfinite([fit.log_likelihood, *path]).all():
        return {"failure": "not_finite"}
    return {**fit._asdict(), "path": path, "effects": effects}


def _make_expected_errors_fn(
    series: np.ndarray, order: ArimaOrder
) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """Build a function that maps coefficients to the expected errors and the covariance log-determinant.

    The expected errors start `error_lags` steps before the end of the warm-up.

    The conditional errors are linear in the unknown presample errors, which are integrated out (Ljung and Box, 1979):
    their impulse responses are projected out, and the Gram determinant of those responses equals the determinant of
    the covariance. Seasonal responses at different phases never overlap, so they are reshaped to one season per row
    and orthogonalized column by column, which avoids forming a season-by-season matrix.
    """
    conditional_errors_fn = order.errors_of(series)
    error_lags = order.error_lags
    length = error_lags + len(series) - order.warm_up
    period = order.season if order.seasonal_q else 1
    n_seasons = -(-length // period)

    def shift_and_pad(values: np.ndarray, start: int) -> np.ndarray:
        result = np.zeros(n_seasons * period)
        result[start:length] = values[: length - start]
        return result

    def project_out(
        values: np.ndarray,
        seasonal_basis: list[np.ndarray],
        nonseasonal_basis: list[np.ndarray],
    ) -> np.ndarray:
        by_season = values.reshape(n_seasons, period)
        for vector in seasonal_basis:
            by_season -= vector * np.einsum("ij,ij->j", vector, by_season)
        for vector in nonseasonal_basis:
            values -= vector * (vector @ values)
        return values

    @lru_cache(maxsize=4)
    def build_seasonal_basis(
        terms: tuple[float, ...],
    ) -> tuple[list[np.ndarray], float]:
        basis, log_determinant = [], 0.0
        for lag in range(len(terms)):
            response = LagFactor(terms, 1).undo(impulse(n_seasons)).repeat(period)
            vector = project_out(
                shift_and_pad(response, lag * period), basis, []
            ).reshape(n_seasons, period)
            squared_norms = np.einsum("ij,ij->j", vector, vector)
            basis.append(vector / np.sqrt(squared_norms))
            log_determinant += np.log(squared_norms).sum()
        return basis, log_determinant

    @lru_cache(maxsize=4)
    def build_bases(
        ma_factors: tuple[LagFactor, ...],
    ) -> tuple[list[np.ndarray], list[np.ndarray], float]:
        seasonal_basis, log_determinant = build_seasonal_basis(
            ma_factors[-1].terms if order.seasonal_q else ()
        )
        nonseasonal_basis = []
        response = undo_all(ma_factors, impulse(length))
        for lag in range(error_lags - order.q, error_lags):
            vector = project_out(
                shift_and_pad(response, lag), seasonal_basis, nonseasonal_basis
            )
            squared_norm = vector @ vector
            nonseasonal_basis.append(vector / np.sqrt(squared_norm))
            log_determinant += np.log(squared_norm)
        return seasonal_basis, nonseasonal_basis, log_determinant

    def compute_expected_errors(coefficients: np.ndarray) -> tuple[np.ndarray, float]:
        seasonal_basis, nonseasonal_basis, log_determinant = build_bases(
            order.sides(coefficients)[1]
        )
        return (
            project_out(
                shift_and_pad(conditional_errors_fn(coefficients), error_lags),
                seasonal_basis,
                nonseasonal_basis,
            )[:length],
            log_determinant,
        )

    return compute_expected_errors


def _enforce_invertibility(order: ArimaOrder, coefficients: np.ndarray) -> np.ndarray:
    result = coefficients.copy()
    for ma_slice in (
        slice(order.p, order.p + order.q),
        slice(order.coefficient_count - order.seasonal_q, None),
    ):
        if sum(map(abs, result[ma_slice].tolist())) > 1:
            roots = np.roots(np.concatenate(([1.0], result[ma_slice])))
            outside_unit_circle = np.abs(roots) > 1
            roots[outside_unit_circle] = 1 / roots[outside_unit_circle].conj()
            result[ma_slice] = np.poly(roots)[1:].real
    return result
