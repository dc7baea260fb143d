"""Vectorized CDF and quantile function for the beta distribution."""

from __future__ import annotations

from itertools import count
from math import lgamma

import numpy as np

_BISECTION_STEPS = 36
_TOLERANCE = 1e-12
_TINY = 1e-300


def _clamp_away_from_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.abs(values) < _TINY, _TINY, values)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the denominator of the incomplete beta function (Abramowitz and Stegun, 26.5.8) by Lentz's method."""
    value, active_indices = np.ones(len(x)), np.arange(len(x))
    c, d = np.ones(len(x)), np.zeros(len(x))
    for m in count():
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        previous = value[active_indices]
        for term in (odd_term, even_term):
            c, d = _clamp_away_from_zero(1 + term / c), 1 / _clamp_away_from_zero(
                1 + term * d
            )
            value[active_indices] *= c * d
        not_converged = np.abs(value[active_indices] / previous - 1) > _TOLERANCE
        if not not_converged.any():
            return value
        active_indices, x, a, b, c, d = (
            array[not_converged] for array in (active_indices, x, a, b, c, d)
        )


def _beta_cdf(
    x: np.ndarray, alpha: np.ndarray, beta: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    # The continued fraction only converges quickly left of the peak, so use the symmetry relation on the right.
    use_symmetry = x > (alpha + 1) / (alpha + beta + 2)
    x_eval, a, b = np.where(use_symmetry, [1 - x, beta, alpha], [x, alpha, beta])
    tail = np.exp(alpha * np.log(x) + beta * np.log1p(-x) - log_beta) / (
        a * _continued_fraction(x_eval, a, b)
    )
    return np.where(use_symmetry, 1 - tail, tail)


def beta_quantile(
    probability: float, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute each distribution's quantile at ``probability`` by bisection, once per distinct (alpha, beta) pair."""
    shapes, inverse_indices = np.unique(
        np.maximum(alpha, _TINY) + 1j * np.maximum(beta, _TINY), return_inverse=True
    )
    alpha, beta = shapes.real, shapes.imag
    log_beta = np.array(
        [
            lgamma(a) + lgamma(b) - lgamma(a + b)
            for a, b in zip(alpha.tolist(), beta.tolist())
        ]
    )
    x = np.full(len(shapes), 0.5)
    for step in 0.5 ** np.arange(2, _BISECTION_STEPS + 2):
        x += np.where(_beta_cdf(x, alpha, beta, log_beta) < probability, step, -step)
    return x[inverse_indices]
