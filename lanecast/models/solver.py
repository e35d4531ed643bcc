"""Non-linear least squares solver for problems with few parameters."""

from collections.abc import Callable

import numpy as np

_DIFFERENCE_STEP = 1e-6
_MAX_ITERATIONS = 60
_MAX_DAMPING = 1e8
_CONVERGENCE_TOLERANCE = 1e-5


def solve_least_squares(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    limit: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, float, bool]:
    """Find a local minimum of the sum of squared residuals, with parameters bounded by ±`limit`.

    Runs Levenberg-Marquardt on the parameters whose bounds are not active. A step is accepted only if it lowers the
    cost, so the result is never worse than `start`.

    Returns:
        The parameters, their sum of squared residuals, and whether the solver converged.
    """
    params = np.clip(start, -limit, limit)
    residuals = residual_fn(params)
    cost, damping = float(residuals @ residuals), 1e-3
    for _ in range(_MAX_ITERATIONS if len(params) else 0):
        perturbed_params = params + _DIFFERENCE_STEP * np.eye(len(params))
        jacobian_t = (
            np.array([residual_fn(x) - residuals for x in perturbed_params])
            / _DIFFERENCE_STEP
        )
        gradient = jacobian_t @ residuals
        hessian = jacobian_t @ jacobian_t.T
        is_free = ((np.abs(params) < limit) | (gradient * params > 0)) & (
            np.diag(hessian) > 0
        )
        if not is_free.any():
            return params, cost, True
        gradient = gradient[is_free]
        hessian = hessian[np.ix_(is_free, is_free)]
        previous_cost = cost
        while cost == previous_cost and damping < _MAX_DAMPING:
            trial = params.copy()
            trial[is_free] -= np.linalg.solve(
                hessian + damping * np.diag(np.diag(hessian)), gradient
            )
            trial = np.clip(trial, -limit, limit)
            trial_residuals = residual_fn(trial)
            if trial_residuals @ trial_residuals < cost:
                params, residuals, cost, damping = (
                    trial,
                    trial_residuals,
                    float(trial_residuals @ trial_residuals),
                    max(damping / 10, 1e-9),
                )
            else:
                damping *= 10
        if not previous_cost - cost > _CONVERGENCE_TOLERANCE * previous_cost:
            return params, cost, True
    return params, cost, not len(params)
