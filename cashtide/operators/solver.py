"""Posterior mode (MAP) solver for a small regression, the only numerical code that runs in Python.

With RSS the sum of squared residuals of n observations, it minimises::

    RSS / (2 sigma^2) + n ln(sigma) + 2 sigma^2
        + sum(precision * c^2) / 2      over coefficients with a normal prior
        + sum(|c|) / prior_scale        over coefficients with a Laplace prior (precision 0)
"""

import sys
from math import isfinite, log, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SIGMA = 0.001
_TOLERANCE = 1e-8


class PosteriorMode(NamedTuple):
    coefficients: np.ndarray
    sigma: float
    objective: float
    residuals: np.ndarray
    iterations: int


def find_posterior_mode(
    design: np.ndarray,
    y: np.ndarray,
    precision: np.ndarray,
    prior_scale: float,
    max_steps: int,
) -> PosteriorMode:
    """Find the local minimum with the largest sigma, or raise ``ArithmeticError`` if not reached.

    Alternates exact minimisation over the coefficients and the noise variance. Starting from zero
    coefficients, the variance decreases monotonically and cannot overshoot a minimum. This matters
    for short series, which have a second, degenerate minimum that interpolates every observation.
    """
    n = len(y)
    gram, moments = design.T @ design, design.T @ y
    precision_matrix = np.diag(precision)
    is_laplace = precision == 0
    coefficients = np.zeros(len(precision))
    prev_variance = np.inf
    variance = _optimal_variance(y @ y, n)
    steps = 0
    while prev_variance - variance > _TOLERANCE * variance:
        if steps == max_steps:
            raise ArithmeticError(f"no convergence by iteration {steps}")
        steps += 1
        coefficients = _solve_lasso(
            gram + variance * precision_matrix,
            moments,
            variance / prior_scale,
            is_laplace,
            coefficients,
        )
        residuals = y - design @ coefficients
        rss = residuals @ residuals
        prev_variance = variance
        variance = _optimal_variance(rss, n)
    objective = (
        rss / (2 * variance)
        + n * log(variance) / 2
        + 2 * variance
        + precision @ coefficients**2 / 2
        + np.abs(coefficients) @ is_laplace / prior_scale
    )
    if not isfinite(objective):
        raise ArithmeticError("the objective is not finite")
    return PosteriorMode(
        coefficients, sqrt(variance), float(objective), residuals, steps
    )


def _optimal_variance(rss: float, n: int) -> float:
    """Return the positive root of 4 v^2 + n v - RSS, avoiding catastrophic cancellation."""
    return max(2 * rss / (n + sqrt(n * n + 16 * rss)), MIN_SIGMA**2)


def _solve_lasso(
    hessian: np.ndarray,
    moments: np.ndarray,
    penalty: float,
    l1_mask: np.ndarray,
    x: np.ndarray,
) -> np.ndarray:
    """Minimise x'Hx / 2 - moments'x + penalty * sum(|x[l1_mask]|) by an active-set search from x.

    Neighbouring changepoints are nearly collinear, which stalls coordinate descent. Solving for
    all non-zero coefficients at once reaches the exact minimum in a few steps.
    """
    signs = np.sign(x) * l1_mask
    seen_signs = set()
    while True:
        active = np.flatnonzero(~l1_mask | (signs != 0))
        candidate = np.zeros(len(x))
        candidate[active] = np.linalg.solve(
            hessian.take(active, 0).take(active, 1), (moments - penalty * signs)[active]
        )
        flipped = np.flatnonzero(candidate * signs < 0)
        if len(flipped):
            step_sizes = x[flipped] / (x[flipped] - candidate[flipped])
            leaving_index = flipped[step_sizes.argmin()]
            x = x + step_sizes.min() * (candidate - x)
            x[leaving_index] = signs[leaving_index] = 0
            continue
        x = candidate
        neg_gradient = moments - hessian @ x
        neg_gradient[active] = 0
        entering_index = np.abs(neg_gradient).argmax()
        # Each step lowers the objective, so a sign pattern only repeats due to rounding error.
        if (
            abs(neg_gradient[entering_index]) <= penalty
            or signs.tobytes() in seen_signs
        ):
            return x
        seen_signs.add(signs.tobytes())
        signs[entering_index] = np.sign(neg_gradient[entering_index])
