"""Tune hyperparameters on an inner time split and refit the best candidate.

Random cross-validation would leak data by training on an account's future and testing on its past, so
candidates are validated on the later half of the training dates, with the usual embargo.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.feature_names import filter_by_families
from holdfast.models.fitting import Candidate, FitSpec, Fitter
from holdfast.models.inference import Model, explode_model_scores, with_margins
from holdfast.models.scorers import TrainableScorer
from holdfast.operators.folds import (
    DateRange,
    InnerSplit,
    inner_split,
    in_any_date_range,
)
from holdfast.operators.metrics import (
    RANKING_COLUMNS,
    TIE_TOLERANCE,
    precision_per_period,
    roc_auc,
)
from holdfast.operators.ranking import prefilter_top_k_candidates
from holdfast.scratch import materialize
from holdfast.settings import Settings

logger = logging.getLogger(__name__)


class Search(NamedTuple):
    """A hyperparameter search over a scorer's candidates within a training date range."""

    learner: TrainableScorer
    train: DateRange


class Trial(NamedTuple):
    """The validation metrics of one candidate."""

    precision_at_k: float | None = None
    roc_auc: float | None = None


@dataclass(frozen=True)
class SearchResult:
    """The result of a search: one trial per candidate, or the reason validation was not possible."""

    learner: TrainableScorer
    trials: Sequence[Trial]
    fallback_reason: str | None = None

    @property
    def index(self) -> int:
        """The index of the first candidate whose precision is within the tie tolerance of the best."""
        precisions = [trial.precision_at_k or 0.0 for trial in self.trials]
        tie_threshold = max(precisions) - TIE_TOLERANCE
        return next(
            index
            for index, precision in enumerate(precisions)
            if precision >= tie_threshold
        )

    @property
    def candidate(self) -> Candidate:
        return self.learner.candidates[self.index]

    @property
    def fallback(self) -> bool:
        return self.fallback_reason is not None


def _log_search_result(search: Search, result: SearchResult) -> None:
    message = f"{search.learner.name} on {len(search.train.dates)} dates: chose {result.candidate}"
    if result.fallback:
        logger.warning("%s by fallback, as %s", message, result.fallback_reason)
    else:
        logger.info("%s", message)


@dataclass(frozen=True)
class Tuner:
    """Runs hyperparameter searches on one training set. Searches in the same call share passes over it.

    ``training`` should be a materialised table because it is read more than once, unless every
    candidate is a saved model.
    """

    training: DataFrame
    features: Sequence[str]
    settings: Settings = Settings()

    def _fit(
        self, scorer: TrainableScorer, candidate: Candidate, train_range: DateRange
    ) -> FitSpec:
        return FitSpec(
            candidate, train_range, filter_by_families(self.features, scorer.families)
        )

    def _measure(
        self, models: Sequence[Model], periods: Sequence[DateRange], with_auc: bool
    ) -> list[Trial]:
        """Evaluate each model on its own validation period."""
        if not models:
            return []
        scored = with_margins(
            self.training.filter(in_any_date_range(periods)),
            models,
            RANKING_COLUMNS,
            periods,
        )
        ranking = explode_model_scores(materialize(scored))
        rows_per_date = max(period.rows / len(period.dates) for period in periods)
        top_k_candidates = prefilter_top_k_candidates(
            ranking, ["index"], rows_per_date, self.settings
        )
        weekly_precision = precision_per_period(
            top_k_candidates, ["index"], self.settings
        )
        precision_by_model = dict(
            weekly_precision.groupBy("index").agg(F.avg("week_precision")).collect()
        )
        auc_by_model = {}
        if with_auc:
            num_rows = sum(period.rows for period in periods)
            auc_by_model = dict(
                roc_auc(ranking, ["index"], num_rows)
                .select("index", "roc_auc")
                .collect()
            )
        return [
            Trial(precision_by_model.get(index), auc_by_model.get(index))
            for index in range(len(models))
        ]

    def _choose(
        self,
        fit_all: Callable[[Sequence[FitSpec]], list[Model]],
        searches: Sequence[Search],
        splits: Sequence[InnerSplit],
        with_auc: bool = False,
    ) -> list[SearchResult]:
        trial_specs = [
            (self._fit(search.learner, candidate, split.fold.train), split.fold.test)
            for search, split in zip(searches, splits)
            if split.fold
            for candidate in search.learner.candidates
        ]
        models = fit_all([fit_spec for fit_spec, _ in trial_specs])
        trials = iter(
            self._measure(models, [period for _, period in trial_specs], with_auc)
        )

        results = []
        for search, split in zip(searches, splits):
            num_candidates = len(search.learner.candidates)
            search_trials = (
                list(islice(trials, num_candidates))
                if split.fold
                else [Trial()] * num_candidates
            )
            results.append(
                SearchResult(search.learner, search_trials, split.fallback_reason)
            )
            _log_search_result(search, results[-1])
        return results

    def compare(
        self, searches: Sequence[Search], with_auc: bool = False
    ) -> list[SearchResult]:
        """Evaluate the candidates of each search and select the one with the best precision."""
        splits = [inner_split(search.train, self.settings) for search in searches]
        inner_ranges = [split.fold.train for split in splits if split.fold]
        with Fitter(self.training, self.features, inner_ranges) as fitter:
            return self._choose(fitter.fit, searches, splits, with_auc)

    def tune_and_fit(
        self, searches: Sequence[Search]
    ) -> list[tuple[SearchResult, Model]]:
        """Select each search's best candidate and refit it on the search's full training range.

        Validation is skipped for a search with only one candidate.
        """
        splits = [
            (
                inner_split(search.train, self.settings)
                if len(search.learner.candidates) > 1
                else InnerSplit(None)
            )
            for search in searches
        ]
        with Fitter(
            self.training, self.features, [search.train for search in searches]
        ) as fitter:
            results = self._choose(
                partial(fitter.fit, more_to_come=True), searches, splits
            )
            refit_specs = [
                self._fit(search.learner, result.candidate, search.train)
                for search, result in zip(searches, results)
            ]
            return list(zip(results, fitter.fit(refit_specs)))
