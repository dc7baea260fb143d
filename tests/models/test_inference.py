"""Validate scores and Shapley values against brute-force tree traversal and coalition enumeration."""

import math
import random

import numpy as np
import pytest

from holdfast.models import inference
from holdfast.models.shapley import Explainer, expected_margin
from holdfast.models.trees import Node, TreeEnsemble, trees_from_rows, trees_to_rows
from tests.brute_force import coalition_value, shapley_values
from tests.support import records, make_df

FEATURES = (
    "count_login_7d",
    "sum_login_30d",
    "trend_count_login_7d",
    "mrr",
    "tenure_days",
)


def random_tree(rng: random.Random, depth: int) -> Node:
    """Build an unbalanced tree in which features can repeat along a path and the last feature is never used."""
    if depth == 0 or rng.random() < 0.15:
        return Node(cover=rng.uniform(0.01, 9), value=rng.uniform(-1, 1))
    left = random_tree(rng, depth - 1)
    right = random_tree(rng, depth - 1)
    split = {
        "feature": rng.randrange(4),
        "threshold": rng.choice([0.0, 1.0]),
        "missing_left": rng.random() < 0.5,
    }
    return Node(cover=left.cover + right.cover, left=left, right=right, **split)


def random_case(seed: int) -> tuple[TreeEnsemble, list[list[float]]]:
    rng = random.Random(seed)
    ensemble = TreeEnsemble(
        FEATURES, -1.5, [random_tree(rng, depth) for depth in (0, 1, 3, 6, 9)]
    )
    return ensemble, [
        [rng.choice([-1.0, 0.0, 1.0, math.nan]) for _ in FEATURES] for _ in range(6)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_contributions_match_exact_shapley_values(seed):
    ensemble, rows = random_case(seed)
    actual = Explainer(ensemble, range(len(FEATURES))).contributions(np.array(rows).T)
    np.testing.assert_allclose(
        actual.T, [shapley_values(ensemble, row) for row in rows], atol=1e-12
    )
    assert expected_margin(ensemble) == pytest.approx(
        coalition_value(ensemble, rows[0], set())
    )


@pytest.mark.parametrize("depth", [13, 70])
def test_contributions_are_exact_for_deep_trees(depth):
    rng = random.Random(depth)
    tree = Node(cover=1.0, value=1.0)
    for level in range(depth):
        subtree = random_tree(rng, min(level, 2))
        tree = Node(
            subtree.cover + tree.cover,
            feature=level % 4,
            threshold=-float(level),
            left=subtree,
            right=tree,
        )
    ensemble = TreeEnsemble(FEATURES, 0.0, [tree])
    rows = [
        [rng.choice([1.0, 1.0, -1.5, -9.0, math.nan]) for _ in FEATURES]
        for _ in range(6)
    ]
    actual = Explainer(ensemble, range(len(FEATURES))).contributions(np.array(rows).T)
    np.testing.assert_allclose(
        actual.T, [shapley_values(ensemble, row) for row in rows], atol=1e-12
    )


def test_trees_round_trip_through_rows_in_any_order():
    ensemble, _ = random_case(0)
    assert (
        trees_from_rows(reversed(trees_to_rows(ensemble)), FEATURES) == ensemble.trees
    )


def test_spark_matches_features_by_name_and_treats_null_and_infinity_as_missing(spark):
    ensemble, rows = random_case(1)
    missing_values = [None, math.inf, -math.inf]
    input_rows = [
        [
            i,
            *[
                missing_values[i % 3] if math.isnan(value) else value
                for value in reversed(row)
            ],
            "extra",
        ]
        for i, row in enumerate(rows)
    ]
    df = make_df(
        spark,
        f"id int, {', '.join(f'{name} double' for name in reversed(FEATURES))}, note string",
        input_rows,
    )
    for actual in records(inference.explain_by_origin(df, ensemble, ["id"])):
        row = rows[actual["id"]]
        count, total, trend, revenue, tenure = shapley_values(ensemble, row)
        assert actual["margin"] == pytest.approx(
            coalition_value(ensemble, row, set(range(5)))
        )
        assert actual["score"] == pytest.approx(1 / (1 + math.exp(-actual["margin"])))
        assert actual["contributions"] == pytest.approx(
            [count + total, revenue, tenure, trend]
        )


def test_predict_error_lists_missing_features(spark):
    df = make_df(spark, "count_login_7d double, sum_login_30d double, mrr double", [])
    with pytest.raises(ValueError, match="tenure_days, trend_count_login_7d"):
        inference.predict(df, random_case(0)[0], [])
