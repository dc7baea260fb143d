"""Account scorers that a backtest can compare.

A scorer is a :class:`RuleScorer` (a column expression), a :class:`TrainableScorer` (candidates that
this library tunes and fits) or an :class:`EstimatorScorer` (any MLlib classifier).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.feature_names import FINANCE_FAMILIES, filter_by_families
from holdfast.functions.numeric import finite_or_zero, uniform_draw
from holdfast.models.boosting import FULL_GRID, BoostingParams
from holdfast.models.fitting import Candidate
from holdfast.models.logistic import PENALTY_GRID, LogisticParams
from holdfast.models.registry import SavedModel
from holdfast.settings import DEFAULT_SEED


@dataclass(frozen=True, eq=False)
class RuleScorer:
    """A scorer defined by an expression over a row's id, date and features. It must not read the label."""

    name: str
    score: Column


@dataclass(frozen=True)
class TrainableScorer:
    """A scorer that is fitted on training rows.

    Attributes:
        name: the name shown in reports.
        candidates: the configurations to fit. Multiple candidates are compared on an inner time
            split, and earlier ones win ties. A saved model is used without refitting.
        families: the feature families to train on, or None for all.
    """

    name: str
    candidates: Sequence[Candidate]
    families: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if not self.candidates:
            raise ValueError(f"scorer {self.name!r} has no candidate to choose from")

    @property
    def is_pretrained(self) -> bool:
        """Whether every candidate is a saved model, so no fitting is needed."""
        return all(isinstance(candidate, SavedModel) for candidate in self.candidates)

    def on_finance_only(self) -> TrainableScorer:
        """Return a copy restricted to finance features, excluding usage, support and sales."""
        return replace(self, name=f"{self.name}_finance", families=FINANCE_FAMILIES)


@dataclass(frozen=True)
class EstimatorScorer:
    """An MLlib classifier or pipeline that reads ``features`` and ``label`` and adds ``probability``.

    MLlib does not accept missing values, so they are imputed with 0.
    """

    name: str
    estimator: Estimator
    families: Sequence[str] | None = None

    def fit_and_score(
        self, train: DataFrame, test: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Fit on ``train`` and return the ``account_id``, ``t0`` and ``score`` of each test row."""
        values = F.array(
            *map(finite_or_zero, filter_by_families(features, self.families))
        )
        vector = array_to_vector(values).alias("features")
        model = self.estimator.fit(train.select(vector, F.col("y").alias("label")))
        scored = model.transform(test.select("account_id", "t0", vector))
        return scored.select(
            "account_id", "t0", vector_to_array(F.col("probability"))[1].alias("score")
        )


Scorer = RuleScorer | TrainableScorer | EstimatorScorer


def random_scorer(seed: int = DEFAULT_SEED) -> RuleScorer:
    """Return a scorer that ranks accounts at random, the baseline that any ranking must beat."""
    return RuleScorer("random", uniform_draw(seed, "account_id", "t0"))


def revenue_scorer() -> RuleScorer:
    """Return a scorer that ranks accounts by descending revenue, as a team without a model would."""
    return RuleScorer("revenue", F.col("mrr"))


def logistic_scorer(c: float = 1.0) -> TrainableScorer:
    """Return an untuned logistic regression scorer on standardised features."""
    return TrainableScorer("logistic", [LogisticParams(c)])


def tuned_logistic_scorer(
    candidates: Sequence[LogisticParams] = PENALTY_GRID,
) -> TrainableScorer:
    """Return a logistic scorer with its penalty tuned on a time split. The default grid log-transforms features."""
    return TrainableScorer("logistic_tuned", candidates)


def boosted_scorer(candidates: Sequence[BoostingParams] = FULL_GRID) -> TrainableScorer:
    """Return a gradient-boosted tree scorer with its size and learning rate tuned on a time split."""
    return TrainableScorer("boosted", candidates)


def saved_scorer(model: SavedModel) -> TrainableScorer:
    """Wrap a registry model in a scorer named after its version."""
    return TrainableScorer(model.version, [model])


def baseline_scorers(seed: int = DEFAULT_SEED) -> list[Scorer]:
    """Return the random, revenue and logistic baselines that a model should outperform."""
    return [random_scorer(seed), revenue_scorer(), logistic_scorer()]


def comparison_scorers(
    boosting_grid: Sequence[BoostingParams] = FULL_GRID,
    penalty_grid: Sequence[LogisticParams] = PENALTY_GRID,
    seed: int = DEFAULT_SEED,
) -> list[Scorer]:
    """Return both rule scorers, plus all-feature and finance-only variants of each trainable scorer."""
    trainable_scorers = [
        logistic_scorer(),
        tuned_logistic_scorer(penalty_grid),
        boosted_scorer(boosting_grid),
    ]
    finance_scorers = [scorer.on_finance_only() for scorer in trainable_scorers]
    return [random_scorer(seed), revenue_scorer(), *trainable_scorers, *finance_scorers]
