"""Validate the learners against single-machine reference implementations, MLlib and held-out data."""

import pickle
import tracemalloc
from itertools import count

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from holdfast.models import blocks, histograms, levels, logistic
from holdfast.models.bins import BinningSpec, find_bins
from holdfast.models.boosting import BoostingParams, fit_boosted
from holdfast.models.fitting import FitSpec, Fitter
from holdfast.models.histograms import L2_PENALTY
from holdfast.models.inference import predict
from holdfast.models.levels import BoostedRows
from holdfast.models.logistic import LogisticParams
from holdfast.models.scorers import EstimatorScorer, TrainableScorer
from holdfast.models.tuning import SearchResult, Search, Trial, Tuner
from holdfast.operators.folds import DateRange, count_by_date
from tests.brute_force import (
    best_split_gain,
    fit_exact_logistic,
    pairwise_auc,
    split_gain,
    build_design_matrix,
)
from tests.samples import LEARNABLE_FEATURES, make_learnable_rows, stored

FEATURES = LEARNABLE_FEATURES
CANDIDATES = {
    "plain": LogisticParams(1.0),
    "penalised": LogisticParams(0.001),
    "boosted": BoostingParams(3, 15, 0.3),
    "prefix": BoostingParams(3, 4, 0.3),
    "coarse": BoostingParams(3, 15, 0.3, max_bins=4),
    "long": BoostingParams(1, 105, 0.1),
}


def matrix(rows):
    return rows[FEATURES].replace(np.inf, np.nan).to_numpy().T


def fit(training, candidates, dates):
    with Fitter(training, FEATURES, [dates]) as fitter:
        return fitter.fit(
            [FitSpec(candidate, dates, FEATURES) for candidate in candidates]
        )


@pytest.fixture(scope="module")
def rows():
    return make_learnable_rows()


@pytest.fixture(scope="module")
def training(spark, rows):
    return stored(spark, rows)


@pytest.fixture(scope="module")
def past(training):
    return DateRange(count_by_date(training).dates[:33])


@pytest.fixture(scope="module")
def models(training, past):
    return dict(zip(CANDIDATES, fit(training, CANDIDATES.values(), past)))


@pytest.mark.parametrize("name", ["plain", "penalised"])
def test_logistic_weights_match_exact_fit_on_training_rows_only(
    models, rows, past, name
):
    train_pdf = rows[rows.t0 <= past.end]
    values = np.nan_to_num(matrix(train_pdf)).T
    expected = fit_exact_logistic(
        build_design_matrix(values, values), train_pdf.y.to_numpy(), CANDIDATES[name].c
    )
    np.testing.assert_allclose(models[name].weights, expected, atol=1e-3)
    assert (
        list(models[name].scaling.deviation[-2:])
        == list(models[name].weights[-3:-1])
        == [0, 0]
    )


@pytest.mark.parametrize("name", ["boosted", "long"])
def test_leaf_values_equal_newton_step_given_previous_trees(models, rows, past, name):
    train_pdf = rows[rows.t0 <= past.end]
    ensemble = models[name]
    values = matrix(train_pdf)
    margins = np.full(len(train_pdf), ensemble.base_margin)
    assert len(ensemble.trees) == CANDIDATES[name].n_estimators
    for tree in ensemble.trees:
        probs = 1 / (1 + np.exp(-margins))
        leaf_values = tree.predict(values)
        for leaf in tree.leaves():
            in_leaf = leaf_values == leaf.value
            gradient = (probs - train_pdf.y)[in_leaf].sum()
            cover = (probs * (1 - probs))[in_leaf].sum()
            step = -CANDIDATES[name].learning_rate * gradient / (cover + L2_PENALTY)
            assert (leaf.value, leaf.cover) == pytest.approx(
                (step, cover), rel=1e-3, abs=1e-4
            )
        margins += leaf_values


def test_boosting_holdout_auc_is_comparable_to_mllib(models, rows, training, past):
    holdout_pdf = rows[rows.t0 > past.end]
    aucs = {
        name: pairwise_auc(model.margins(matrix(holdout_pdf)), holdout_pdf.y)
        for name, model in models.items()
    }
    mllib = EstimatorScorer(
        "mllib", GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3)
    )
    scores_df = mllib.fit_and_score(
        training.where(past.holds()), training.where(~past.holds()), FEATURES
    )
    mllib_pdf = (
        scores_df.join(training, ["account_id", "t0"]).select("score", "y").toPandas()
    )

    assert aucs["boosted"] > pairwise_auc(mllib_pdf.score, mllib_pdf.y) - 0.005
    assert aucs["boosted"] > aucs["plain"] + 0.05


def test_every_split_maximises_gain_given_previous_trees(spark, rows):
    # Reduce cardinality so that each distinct value gets its own bin.
    train_pdf = rows.round({"mrr": 1, "tenure_days": -2, "count_login_7d": 1})
    training = stored(spark, train_pdf)
    [ensemble] = fit(training, [BoostingParams(4, 6, 0.5)], count_by_date(training))
    values = matrix(train_pdf)
    margins = np.full(len(train_pdf), ensemble.base_margin)
    for tree in ensemble.trees:
        probs = 1 / (1 + np.exp(-margins))
        queue = [(tree, np.arange(len(train_pdf)))]
        for node, indices in queue:
            if not node.is_leaf:
                goes_left = node.goes_left(values[:, indices])
                gain_inputs = (probs[indices], train_pdf.y.to_numpy()[indices])
                best_gain = best_split_gain(values[:, indices], *gain_inputs)
                assert split_gain(goes_left, *gain_inputs) == pytest.approx(
                    best_gain, rel=1e-3
                )
                queue += [
                    (node.left, indices[goes_left]),
                    (node.right, indices[~goes_left]),
                ]
        margins += tree.predict(values)


@pytest.mark.parametrize("higher", [1007.0, np.nextafter(1000.0, 2000.0)])
def test_split_separates_arbitrarily_close_values(spark, rows, higher):
    train_pdf = rows.assign(mrr=np.where(rows.y, higher, 1000.0))
    training = stored(spark, train_pdf)
    [ensemble] = fit(training, [BoostingParams(1, 1, 1.0)], count_by_date(training))
    assert (ensemble.trees[0].feature, ensemble.trees[0].threshold) == (
        FEATURES.index("mrr"),
        higher,
    )


def test_bins_are_balanced_when_values_differ_only_in_low_order_digits(spark):
    values = 1e9 + np.random.default_rng(0).exponential(size=(1, 20_000))
    input_blocks = [
        blocks.Block(np.zeros(5000), np.zeros(5000), chunk)
        for chunk in np.split(values, 4, axis=1)
    ]
    spec = BinningSpec(blocks.TrainingSubset(0, 20_000, 1, (0,), ("mrr",)), 256)
    [bins] = find_bins(spark.sparkContext.parallelize(input_blocks, 2), [spec])
    sizes = np.bincount(bins.codes(values)[0])[1:]
    assert (
        len(sizes) == 256
        and sizes.max() < 1.6 * sizes.mean()
        and np.isin(bins.cuts[0], values).all()
    )


def test_missing_value_is_not_treated_as_zero(models):
    zero_margin, missing_margin = models["boosted"].margins(
        np.array([[0, 900, 0, value, 0.1] for value in (0.0, np.nan)]).T
    )
    assert missing_margin > zero_margin + 2


def test_trees_do_not_depend_on_row_order_partitioning_or_other_fits(
    spark, models, rows, past
):
    [standalone_model] = fit(
        stored(spark, rows.sample(frac=1, random_state=1), files=2),
        [CANDIDATES["prefix"]],
        past,
    )
    assert (
        standalone_model.trees == models["prefix"].trees == models["boosted"].trees[:4]
    )


def test_boosting_is_deterministic_after_cache_and_shuffle_file_loss(
    spark, models, training, past, monkeypatch
):
    jsc = spark.sparkContext._jsc
    pass_counter = count(1)
    original_best_splits = BoostedRows.best_splits

    def best_splits_with_data_loss(rows, requests):
        if next(pass_counter) in (3, 20, 23, 31, 42):
            for rdd_id in jsc.getPersistentRDDs():
                jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
        return original_best_splits(rows, requests)

    monkeypatch.setattr(BoostedRows, "best_splits", best_splits_with_data_loss)
    cached_before = set(jsc.getPersistentRDDs())
    names = ["boosted", "coarse"]
    assert fit(training, [CANDIDATES[name] for name in names], past) == [
        models[name] for name in names
    ]
    assert (
        next(pass_counter) == 3 * 15 + 1
        and set(jsc.getPersistentRDDs()) <= cached_before
    )


@pytest.mark.parametrize(
    ("parts", "partitions"),
    [(1, 1), (9, 2), (7, 10)],
    ids=["one", "many blocks", "some empty"],
)
def test_trees_do_not_depend_on_row_or_feature_partitioning(
    spark, models, rows, past, parts, partitions
):
    train_pdf = rows[rows.t0 <= past.end]
    # The last feature duplicates the first so that their splits tie, even across different feature stripes.
    values = matrix(train_pdf)[[0, 1, 2, 3, 0]]
    y = train_pdf.y.to_numpy()
    input_blocks = [
        blocks.Block(0 * y[i::parts], y[i::parts], values[:, i::parts])
        for i in range(parts)
    ]
    subset = blocks.TrainingSubset(
        0, len(y), int(y.sum()), tuple(range(5)), tuple(FEATURES)
    )
    blocks_rdd = spark.sparkContext.parallelize(input_blocks, partitions)
    assert fit_boosted(
        blocks_rdd, [(CANDIDATES["prefix"], subset)], release=lambda: None
    ) == [models["prefix"]]


def test_each_tree_is_applied_to_each_row_once(spark, training, past, monkeypatch):
    evaluation_count = spark.sparkContext.accumulator(0)
    original_boosted = levels._Tasks.boosted

    class CountingTasks(levels._Tasks):
        def boosted(self, trees, state):
            evaluation_count.add(len(trees) * len(state[1][0]))
            return original_boosted(self, trees, state)

    monkeypatch.setattr(levels, "_Tasks", CountingTasks)
    monkeypatch.setattr(levels, "once_per_worker", lambda context, build: build)
    monkeypatch.setattr(levels, "_TREES_PER_CHECKPOINT", 3)
    fit(training, [BoostingParams(2, 5, 0.3)], past)
    # The last tree is never applied, because no later tree needs the updated margins.
    assert evaluation_count.value == 4 * past.rows


def test_window_feature_block_is_compact_and_lossless():
    values = np.random.default_rng(0).poisson(2, (20, 5000)) / 3
    values[0, :5] = [np.nan, -0.0, 0.0, 5e-324, np.nextafter(1, 2)]
    values[1] = np.random.default_rng(1).normal(size=5000)
    block = blocks.Block(np.zeros(5000), np.zeros(5000, np.int8), values)
    assert len(pickle.dumps(block)) < values.nbytes / 3
    assert (
        block.matrix(block.distinct, range(20), slice(5000)).tobytes()
        == values.tobytes()
    )


def test_training_set_exceeding_memory_is_cached_on_disk_and_yields_same_models(
    models, training, past, monkeypatch
):
    storage_levels, original_persist = [], RDD.persist

    def persist_spy(rdd, level):
        storage_levels.append(level)
        return original_persist(rdd, level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    monkeypatch.setattr(levels, "_MEMORY_BYTES_PER_CORE", 100)
    boosted, linear = fit(training, [CANDIDATES["prefix"], CANDIDATES["plain"]], past)
    assert storage_levels and not any(level.useMemory for level in storage_levels)
    assert boosted == models["prefix"]
    np.testing.assert_allclose(linear.weights, models["plain"].weights, atol=1e-9)


def test_cache_blocks_merges_small_partitions_to_one_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    fragmented_df = spark.range(50_000 * cores, numPartitions=5 * cores)
    training = fragmented_df.selectExpr(
        "timestamp_seconds(id) AS t0", "id % 2 AS y", "id AS mrr"
    )
    assert (
        blocks.cache_blocks(training, ["mrr"], 50_000 * cores)
        .unpersist()
        .getNumPartitions()
        == cores
    )


def test_gradients_are_computed_only_for_rows_in_requested_nodes(spark, monkeypatch):
    block = blocks.Block(np.zeros(100), np.ones(100, np.int8), [np.arange(100.0)])
    subset = blocks.TrainingSubset(0, 100, 1, (0,), ("mrr",))
    input_sizes = []

    def sigmoid_spy(margins):
        input_sizes.append(len(margins))
        return blocks.sigmoid(margins)

    monkeypatch.setattr(histograms, "sigmoid", sigmoid_spy)
    [bins] = find_bins(
        spark.sparkContext.parallelize([block], 1), [BinningSpec(subset, 256)]
    )
    [left_histogram] = histograms.BinnedRows.of(block, subset, bins).histograms(
        np.zeros(100), [(0, 0, 10, False)], [1]
    )
    assert input_sizes == [10] and left_histogram[bins.TOTAL_SLOT].tolist() == [
        10 * 2**16,
        -10 * 2**14,
    ]


def test_all_negative_labels_yield_zero_scores(training):
    negatives_df = training.where("y = 0")
    for model in fit(
        negatives_df,
        [LogisticParams(), BoostingParams(2, 2, 0.1)],
        count_by_date(negatives_df),
    ):
        assert [
            row.score for row in predict(negatives_df, model, []).distinct().collect()
        ] == [0.0]


def test_tuning_selects_best_candidate_or_falls_back_to_first(training, past, caplog):
    learner = TrainableScorer(
        "boosted", [BoostingParams(1, 1, 0.1), BoostingParams(3, 6, 0.3)]
    )
    searches = [
        Search(learner, past),
        Search(learner.on_finance_only(), DateRange(past.dates[:10])),
    ]
    (tuned_result, refitted_model), (fallback_result, finance_model) = Tuner(
        training, FEATURES
    ).tune_and_fit(searches)
    assert (tuned_result.index, tuned_result.fallback, len(refitted_model.trees)) == (
        1,
        False,
        6,
    )
    assert (fallback_result.index, fallback_result.fallback) == (
        0,
        True,
    ) and "no inner training rows" in caplog.text
    assert finance_model.feature_names == (
        "mrr",
        "tenure_days",
        "count_cancellation_7d",
    )


def test_tie_selects_earlier_candidate():
    learner = TrainableScorer("tied", [LogisticParams(c) for c in (1, 2, 3)])
    assert SearchResult(
        learner, [Trial(0.1), Trial(0.3), Trial(0.3 + 1e-13)]
    ).candidate == LogisticParams(2)


def test_rejects_empty_candidate_list():
    with pytest.raises(ValueError, match="no candidate"):
        TrainableScorer("empty", [])


def test_logistic_pass_never_materialises_full_decoded_block(monkeypatch):
    rng, peak_bytes = np.random.default_rng(0), []
    values = rng.poisson(2, (60, blocks.BLOCK_ROWS)) / 3
    y = rng.integers(0, 2, blocks.BLOCK_ROWS)

    def aggregate_locally(block, map_fn, merge):
        tracemalloc.start()
        result = map_fn(block)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return result

    monkeypatch.setattr(logistic, "aggregate", aggregate_locally)
    subset = blocks.TrainingSubset(
        24_999, 25_000, int(y[:25_000].sum()), tuple(range(60)), ("mrr",) * 60
    )
    [model] = logistic.fit_logistic(
        blocks.Block(np.arange(len(y)), y, values),
        [(LogisticParams(), subset)],
        lambda: None,
    )
    train_values = values[:, :25_000].T
    np.testing.assert_allclose(
        model.weights,
        fit_exact_logistic(
            build_design_matrix(train_values, train_values), y[:25_000], 1.0
        ),
        atol=1e-3,
    )
    assert max(peak_bytes) < values.nbytes
