"""L2-regularised logistic regression on standardised features, fitted with Newton's method.

Each iteration is one Spark aggregation of the loss, gradient and Hessian. Window features are
strongly collinear, so first-order solvers need hundreds of passes over the data. Newton's
method needs about ten, and all folds and penalties of a backtest share the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from holdfast.models.blocks import Block, TrainingSubset, aggregate, merge_each, sigmoid

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 2_000

# A fit has converged when the predicted improvement of a Newton step is below this fraction of the objective.
_RELATIVE_GAP = 1e-8

# Relative diagonal jitter that keeps a single-precision Hessian positive definite for any row count.
_HESSIAN_ROUNDING = 1e-7

# Unpacked rows use far more memory than a packed block, so each pass unpacks only this many at a time.
_UNPACK_CHUNK_ROWS = 10_000

# Small enough for the standardised rows to stay in the CPU cache during weighting and multiplication.
_STANDARDISE_CHUNK_ROWS = 1_000

_DAMPING_DECREASE_FACTOR = 10
_DAMPING_INCREASE_FACTOR = 30
_DAMPING_AFTER_FAILURE = 1e-4


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for minimising half the squared L2 norm of the weights plus ``c`` times the total log loss.

    The intercept is not penalised. ``compress`` applies a signed log transform to the features first.
    """

    c: float = 1.0
    compress: bool = False

    def __post_init__(self) -> None:
        if self.c <= 0:
            raise ValueError("c must be positive")


PENALTY_GRID = tuple(LogisticParams(c, compress=True) for c in (0.01, 0.1, 1.0, 10.0))


def _impute_features(values: np.ndarray, compress: bool) -> np.ndarray:
    imputed = np.where(np.isnan(values), 0.0, values)
    return np.copysign(np.log1p(np.abs(imputed)), imputed) if compress else imputed


class ScalingStats(NamedTuple):
    """The training mean and population standard deviation of each imputed feature."""

    centre: np.ndarray
    deviation: np.ndarray

    @property
    def factors(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or 0 if it was constant in training."""
        return np.divide(
            1,
            self.deviation,
            out=np.zeros(len(self.deviation)),
            where=self.deviation > 0,
        )

    def design(self, filled: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Build the design matrix: standardised features plus a final row of ones for the intercept."""
        design = np.empty((len(filled) + 1, filled.shape[1]), dtype)
        np.subtract(filled, self.centre[:, None], out=design[:-1])
        design[:-1] *= self.factors.astype(dtype)[:, None]
        design[-1] = 1.0
        return design


@dataclass(frozen=True)
class LinearModel:
    """A fitted logistic model. The last element of ``weights`` is the intercept."""

    feature_names: Sequence[str]
    compress: bool
    scaling: ScalingStats
    weights: np.ndarray

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Compute log-odds, summing feature by feature so that equal rows get identical margins."""
        total = np.zeros(values.shape[1])
        for weight, row in zip(
            self.weights, self.scaling.design(_impute_features(values, self.compress))
        ):
            total += weight * row
        return total


class _ImputedRows(NamedTuple):
    """An unpacked chunk of a block's rows. ``values`` is an imputed features-by-rows matrix."""

    t0: np.ndarray
    y: np.ndarray
    values: np.ndarray


class _InputView(NamedTuple):
    """The training input shared by fits that differ only in their penalty."""

    subset: TrainingSubset
    compress: bool

    def of(self, filled: dict[bool, _ImputedRows]) -> tuple[np.ndarray, np.ndarray]:
        """Select this view's values and labels from an imputed chunk. Copies only when selecting features."""
        t0, y, values = filled[self.compress]
        num_rows = self.subset.rows_in(t0)
        columns = (
            slice(None)
            if self.subset.columns == tuple(range(len(values)))
            else list(self.subset.columns)
        )
        return values[columns, :num_rows], y[:num_rows]


def _compute_block_stats(
    views: Collection[_InputView],
    measure: Callable[[dict[bool, _ImputedRows]], list],
    block: Block,
) -> list:
    """Apply ``measure`` chunk by chunk and merge the results, unpacking only the rows each ``compress`` setting needs."""
    row_limits = {
        view.compress: view.subset.rows_in(block.t0) for view in sorted(views)
    }
    imputed = {
        compress: [_impute_features(values, compress) for values in block.distinct]
        for compress in row_limits
    }

    def unpack_chunk(compress: bool, start: int) -> _ImputedRows:
        rows = slice(start, min(start + _UNPACK_CHUNK_ROWS, row_limits[compress]))
        values = block.matrix(imputed[compress], range(len(block.distinct)), rows)
        return _ImputedRows(block.t0[rows], block.y[rows], values)

    starts = range(0, max(1, *row_limits.values()), _UNPACK_CHUNK_ROWS)
    return reduce(
        merge_each,
        (
            measure(
                {compress: unpack_chunk(compress, start) for compress in row_limits}
            )
            for start in starts
        ),
    )


class _Moments(NamedTuple):
    """Per-feature statistics with a numerically stable merge (Chan, Golub and LeVeque, 1979)."""

    rows: int
    mean: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        mean = values.sum(axis=1) / max(values.shape[1], 1)
        sum_of_squares = ((values - mean[:, None]) ** 2).sum(axis=1)
        min_max = values.min(axis=1, initial=np.inf), values.max(
            axis=1, initial=-np.inf
        )
        return cls(values.shape[1], mean, sum_of_squares, *min_max)

    def merged(self, other: _Moments) -> _Moments:
        other_fraction = other.rows / max(self.rows + other.rows, 1)
        delta = other.mean - self.mean
        return _Moments(
            self.rows + other.rows,
            self.mean + delta * other_fraction,
            self.squares + other.squares + delta**2 * self.rows * other_fraction,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    def scaling(self) -> ScalingStats:
        """Return the scaling statistics. A constant feature gets its exact value as mean and exactly 0 as deviation."""
        is_varying = self.lowest < self.highest
        return ScalingStats(
            np.where(is_varying, self.mean, self.lowest),
            is_varying * np.sqrt(self.squares / self.rows),
        )


class _Loss(NamedTuple):
    """The total log loss at a weight vector, with its gradient and Hessian."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def at(
        cls,
        weights: np.ndarray,
        scaling: ScalingStats,
        values: np.ndarray,
        y: np.ndarray,
    ) -> list[_Loss]:
        """Evaluate the loss at each row of ``weights``, folding the scaling into the coefficients."""
        factors = scaling.factors
        coefficients = weights[:, :-1] * factors
        margins = (
            coefficients @ values
            + (weights[:, -1] - coefficients @ scaling.centre)[:, None]
        )
        probabilities = sigmoid(margins)
        residual_sums = (probabilities - y).sum(axis=1, keepdims=True)
        gradients = np.hstack(
            [
                ((probabilities - y) @ values.T - residual_sums * scaling.centre)
                * factors,
                residual_sums,
            ]
        )

        # Single precision is enough, as the Hessian affects only the steps and not the optimum.
        sqrt_variances = np.sqrt(probabilities * (1 - probabilities)).astype(np.float32)
        hessians = np.zeros((len(weights), weights.shape[1], weights.shape[1]))
        for start in range(0, len(y), _STANDARDISE_CHUNK_ROWS):
            rows = slice(start, start + _STANDARDISE_CHUNK_ROWS)
            design = scaling.design(values[:, rows], np.float32)
            for hessian, sqrt_variance in zip(hessians, sqrt_variances):
                weighted = design * sqrt_variance[rows]
                hessian += weighted @ weighted.T
        losses = (
            np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins))) - y * margins
        )
        return list(map(cls, losses.sum(axis=1), gradients, hessians))

    def merged(self, other: _Loss) -> _Loss:
        return _Loss(*(left + right for left, right in zip(self, other)))


class _NewtonSolver:
    """Fits one model using Newton steps with Levenberg-Marquardt damping.

    Sparse features make undamped steps overshoot badly, so damping starts high, decreases after
    each accepted step and increases after a rejected one.

    Attributes:
        weights: the best weights so far.
        trial: the weights at which to evaluate the loss next.
    """

    def __init__(self, view: _InputView, scaling: ScalingStats, c: float) -> None:
        self.view = view
        self.scaling = scaling
        self._c = c
        self._penalised = np.append(np.ones(len(view.subset.columns)), 0.0)
        self.weights = self.trial = np.append(
            np.zeros(len(view.subset.columns)), view.subset.base_margin
        )
        self.converged = False
        self._best: _Loss | None = None
        # The initial curvature of the intercept, used as the reference scale for all curvatures.
        self._scale = (
            c * view.subset.positives * (1 - view.subset.positives / view.subset.rows)
        )
        self._damping = _DAMPING_DECREASE_FACTOR

    def _with_penalty(self, loss: _Loss) -> _Loss:
        hessian = self._c * loss.hessian
        return _Loss(
            self._c * loss.value + self._penalised @ self.trial**2 / 2,
            self._c * loss.gradient + self._penalised * self.trial,
            hessian + np.diag(self._penalised + _HESSIAN_ROUNDING * hessian.diagonal()),
        )

    def advance(self, loss: _Loss) -> None:
        """Accept the trial weights unless the objective increased, then compute the next trial."""
        objective = self._with_penalty(loss)
        if self._best is None or objective.value <= self._best.value:
            self.weights, self._best = self.trial, objective
            self._damping /= _DAMPING_DECREASE_FACTOR
        else:
            self._damping = max(
                self._damping * _DAMPING_INCREASE_FACTOR, _DAMPING_AFTER_FAILURE
            )

        value, gradient, hessian = self._best
        self.converged = (
            gradient @ np.linalg.solve(hessian, gradient) / 2 <= _RELATIVE_GAP * value
        )
        damped_hessian = hessian + self._damping * self._scale * np.eye(len(gradient))
        self.trial = self.weights - np.linalg.solve(damped_hessian, gradient)


class _LossRequest(NamedTuple):
    """A request to evaluate the loss of a view at the given weights."""

    view: _InputView
    scaling: ScalingStats
    weights: np.ndarray


def _compute_losses(
    probes: Sequence[_LossRequest], filled: dict[bool, _ImputedRows]
) -> list[_Loss]:
    """Compute the loss for each request on a chunk. Requests for the same view share a design matrix."""
    losses = {}
    for view, scaling in {request.view: request.scaling for request in probes}.items():
        weights_by_index = {
            index: request.weights
            for index, request in enumerate(probes)
            if request.view == view
        }
        losses |= zip(
            weights_by_index,
            _Loss.at(
                np.array(list(weights_by_index.values())), scaling, *view.of(filled)
            ),
        )
    return [losses[index] for index in range(len(probes))]


def _moments(
    views: Sequence[_InputView], filled: dict[bool, _ImputedRows]
) -> list[_Moments]:
    return [_Moments.of(view.of(filled)[0]) for view in views]


def _run_solvers(
    run_pass: Callable[[Callable], list], solvers: Sequence[_NewtonSolver]
) -> None:
    for _ in range(MAX_ITERATIONS):
        active_solvers = [solver for solver in solvers if not solver.converged]
        if not active_solvers:
            return
        requests = [
            _LossRequest(solver.view, solver.scaling, solver.trial)
            for solver in active_solvers
        ]
        for solver, loss in zip(
            active_solvers, run_pass(partial(_compute_losses, requests))
        ):
            solver.advance(loss)
    logger.warning("logistic regression stopped after %d iterations", MAX_ITERATIONS)


def fit_logistic(
    blocks: RDD[Block],
    fits: Sequence[tuple[LogisticParams, TrainingSubset]],
    release: Callable[[], None],
) -> list[LinearModel]:
    """Fit several logistic models together. Each subset must contain both classes.

    ``release`` is called after the last pass. Each pass unpacks ``blocks`` again, so no second copy is cached.
    """
    views = [_InputView(subset, params.compress) for params, subset in fits]
    distinct_views = list(dict.fromkeys(views))

    def run_pass(measure: Callable) -> list:
        return aggregate(
            blocks, partial(_compute_block_stats, distinct_views, measure), merge_each
        )

    moments = dict(zip(distinct_views, run_pass(partial(_moments, distinct_views))))
    solvers = [
        _NewtonSolver(view, moments[view].scaling(), params.c)
        for view, (params, _) in zip(views, fits)
    ]
    _run_solvers(run_pass, solvers)
    release()
    return [
        LinearModel(
            view.subset.feature_names, view.compress, solver.scaling, solver.weights
        )
        for view, solver in zip(views, solvers)
    ]
