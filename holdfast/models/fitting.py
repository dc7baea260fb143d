"""Fit many models on one training set, sharing the cached rows and the passes over them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark import RDD
from pyspark.sql import DataFrame

from holdfast.functions.time import to_micros
from holdfast.models.blocks import Block, TrainingSubset, cache_blocks
from holdfast.models.boosting import BoostingParams, fit_boosted
from holdfast.models.inference import Model
from holdfast.models.logistic import LogisticParams, fit_logistic
from holdfast.models.registry import SavedModel
from holdfast.models.trees import TreeEnsemble
from holdfast.operators.folds import DateRange
from holdfast.scratch import get_shared_folder
from holdfast.session import run_concurrently

Candidate = LogisticParams | BoostingParams | SavedModel

_SOLVERS = {LogisticParams: fit_logistic, BoostingParams: fit_boosted}

# Fallback for training data with only one class: scores every row as 0.
_ZERO_RISK_MODEL = TreeEnsemble((), float("-inf"), ())


class FitSpec(NamedTuple):
    """A candidate with its training date range and features."""

    candidate: Candidate
    train: DateRange
    features: Sequence[str]


class Fitter:
    """Fits candidates on a shared training set. Use as a context manager.

    Every training range starts at the first date of the grid, so the longest of ``ranges``
    covers all the others. Its rows are cached on first use and unpersisted on exit.
    """

    def __init__(
        self,
        training_df: DataFrame,
        features: Sequence[str],
        ranges: Sequence[DateRange],
    ) -> None:
        self.training = training_df
        self.features = features
        self._ranges = ranges
        self._blocks: RDD[Block] | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._blocks is not None:
            self._blocks.unpersist()

    def _cached_blocks(self) -> RDD[Block]:
        if self._blocks is None:
            get_shared_folder(self.training.sparkSession)
            longest_range = max(self._ranges, key=lambda date_range: date_range.rows)
            self._blocks = cache_blocks(
                self.training.filter(longest_range.holds()),
                self.features,
                longest_range.rows,
            )
        return self._blocks

    def _request(self, spec: FitSpec) -> tuple[Candidate, TrainingSubset]:
        columns = tuple(map(self.features.index, spec.features))
        cutoff = to_micros(spec.train.end)
        return spec.candidate, TrainingSubset(
            cutoff, spec.train.rows, spec.train.positives, columns, tuple(spec.features)
        )

    def fit(self, specs: Sequence[FitSpec], more_to_come: bool = False) -> list[Model]:
        """Fit one model per spec. Saved models are returned without refitting.

        Unless ``more_to_come`` is set, the cached rows are unpersisted as soon as no solver needs them.
        """
        models: dict[int, Model] = {}
        requests_by_solver = defaultdict(dict)
        for index, spec in enumerate(specs):
            if isinstance(spec.candidate, SavedModel):
                models[index] = spec.candidate.ensemble
            elif spec.train.has_both_classes:
                requests_by_solver[_SOLVERS[type(spec.candidate)]][index] = (
                    self._request(spec)
                )
            else:
                models[index] = _ZERO_RISK_MODEL

        solvers_using_cache = set(requests_by_solver)

        def release_cache(solver: Callable) -> None:
            solvers_using_cache.discard(solver)
            if not solvers_using_cache and not more_to_come:
                self._blocks.unpersist()

        solver_calls = [
            partial(
                solver,
                self._cached_blocks(),
                list(group.values()),
                partial(release_cache, solver),
            )
            for solver, group in requests_by_solver.items()
        ]
        for group, fitted in zip(
            requests_by_solver.values(),
            run_concurrently(self.training.sparkSession, solver_calls),
        ):
            models |= zip(group, fitted)
        return [models[index] for index in range(len(specs))]
