"""Tests for language and language-family identification on held-out text, using synthetic languages."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from math import tanh

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import language, queries
from holdfast.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from holdfast.llm.texts import TextBatch
from tests.llm.corpus import (
    VARIED_SYLLABLES,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import records, make_df

NORTH = "ka ro sti ven ul dra ek mor".split()
SOUTH = "la mi ção ré bo ne zu fa".split()
LANGUAGES = {
    "n1": [*NORTH, "øy"],
    "n2": [*NORTH, "äj"],
    "n3": [*NORTH, "ij"],
    "s1": [*SOUTH, "ñe"],
    "s2": [*SOUTH, "nhe"],
    "alone": "на ко ли ра".split(),
}
FAMILIES = {"north": ("n1", "n2", "n3", "unseen"), "south": ("s1", "s2")}


def make_labelled_df(spark, seeds: range, num_words: int):
    rows = [
        (make_prose(seed, num_words, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in seeds
    ]
    return make_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def training(spark):
    invalid_df = make_df(
        spark,
        "text string, lang string",
        [(None, "n1"), ("123", "digits"), ("ka ro", None)],
    )
    return (
        make_labelled_df(spark, range(80), 50)
        .union(make_labelled_df(spark, range(5), 50))
        .union(invalid_df)
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, FAMILIES, max_training_rows=300)


def test_classifies_family_then_language(spark, model):
    assert model.families == {
        "alone": ("alone",),
        "north": ("n1", "n2", "n3"),
        "south": ("s1", "s2"),
    }
    assert len(model.weights) == 3 + 3 + 1
    rows = records(
        identify_languages(make_labelled_df(spark, range(1000, 1050), 25), model)
    )
    assert all(
        row["lang"] in model.families[row["family"]] and 0 < row["score"] <= 1
        for row in rows
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.95


def test_model_does_not_depend_on_partitioning(training, model):
    retrained_model = train_language_model(
        training.repartition(5), FAMILIES, max_training_rows=300
    )
    np.testing.assert_array_equal(retrained_model.weights, model.weights)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_south = f"{make_prose(0, 3000, LANGUAGES['n1'])} {make_prose(0, 60_000, LANGUAGES['s2'])}"
    expected = {
        None: "und",
        "": "und",
        "12 + 3 €": "und",
        "КОЛИ": "alone",
        mostly_south: "s2",
    }
    df = with_clashing_columns(
        documents(spark, [(None, text) for text in [*expected] * 2]),
        "score",
        "lang_pred",
    )
    rows = records(identify_languages(df, model))
    assert len(rows) == 10
    assert all(row["lang_pred"] == expected[row["text"]] for row in rows)
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in rows)
    assert records(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("some text", "only")], ("only", 1))]
)
def test_fewer_than_two_labels_need_no_classifier(spark, rows, expected):
    trivial_model = train_language_model(
        make_df(spark, "text string, lang string", rows)
    )
    [row] = records(identify_languages(documents(spark, [(0, "words")]), trivial_model))
    assert (row["lang_pred"], row["score"]) == expected


def reference_features(text: str) -> np.ndarray:
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()}   ".encode())
    ngrams = [
        data[start : start + size]
        for start in range(len(data) - 3)
        for size in (1, 2, 3, 4)
    ]
    counts = Counter(
        int.from_bytes(ngram, "little") * 2654435761 % 2**32 >> 18 for ngram in ngrams
    )
    return np.sqrt([counts[bucket] / len(ngrams) for bucket in range(2**14)])


def reference_prediction(model: LanguageModel, text: str) -> tuple[str, float]:
    margins = iter(model.weights @ reference_features(text))
    family_margins = {family: next(margins) for family in model.families}
    pair_margins = {
        pair: next(margins)
        for members in model.families.values()
        for pair in combinations(members, 2)
    }
    pair_margins |= {
        (other, lang): -margin for (lang, other), margin in pair_margins.items()
    }
    family, runner_up = sorted(family_margins, key=lambda name: -family_margins[name])[
        :2
    ]
    members = model.families[family]
    lang_margins = {
        lang: [pair_margins[lang, other] for other in members if other != lang]
        or [np.inf]
        for lang in members
    }
    best_lang = max(
        members,
        key=lambda lang: (
            sum(margin > 0 for margin in lang_margins[lang]),
            min(lang_margins[lang]),
        ),
    )
    return (
        best_lang,
        (1 + tanh(family_margins[family] - family_margins[runner_up]))
        * (1 + tanh(2 * min(lang_margins[best_lang])))
        / 4,
    )


def test_predictions_match_reference_implementation(spark, model):
    for row in records(
        identify_languages(make_labelled_df(spark, range(500, 512), 2), model)
    ):
        assert (row["lang_pred"], row["score"]) == pytest.approx(
            reference_prediction(model, row["text"]), abs=1e-4
        )


def test_svm_converges_to_minimum_loss():
    labels = np.array([1, -1] * 20)
    features = np.array(
        [
            reference_features(make_prose(seed, 5, LANGUAGES[lang]))
            for seed, lang in enumerate(["n1", "n2"] * 20)
        ]
    )
    examples = [
        (int(label), np.flatnonzero(row), row[row > 0].astype(np.float32))
        for label, row in zip(labels, features)
    ]
    weights = language._fit_svm(examples, cost=2.0, epochs=100)
    gradient = (
        weights
        - 2
        * 2.0
        * (labels * np.maximum(0, 1 - labels * (features @ weights)))
        @ features
    )
    assert np.abs(gradient).max() < 1e-3


@pytest.mark.parametrize(
    ("margins", "expected"),
    [
        ((0, 0, 0, 0, 0), "a"),
        ((1, 0, 3, -2, 1), "c"),
        ((1, 0, 1, -1, 1), "a"),
        ((0, 1, 1, 1, 1), "z"),
    ],
    ids=["all equal", "one win each", "one win each by equal margins", "other family"],
)
def test_vote_ties_are_broken_by_margin_then_label_order(margins, expected):
    tied_model = LanguageModel(
        {"abc": ("a", "b", "c"), "z": ("z",)},
        np.outer(margins, reference_features("text")),
    )
    assert list(
        tied_model.predict(TextBatch.of(pa.array(["text"])), pa.array([True]))[
            "lang_pred"
        ]
    ) == [expected]


def test_scales_to_two_hundred_labels(spark):
    syllables_by_label = {
        f"l{i}": random.Random(i).sample(VARIED_SYLLABLES, 5) for i in range(200)
    }

    def make_dataset(seeds: range):
        rows = [
            (make_prose(seed, 20, syllables), label)
            for label, syllables in syllables_by_label.items()
            for seed in seeds
        ]
        return make_df(spark, "text string, lang string", rows)

    large_model = train_language_model(
        make_dataset(range(3)),
        {"close": ("l0", "l1", "l2")},
        max_training_rows=150,
        epochs=3,
    )
    rows = records(identify_languages(make_dataset(range(10, 12)), large_model))
    assert (
        len(large_model.weights) == 198 + 3
        and np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.95
    )


def test_held_out_data_does_not_leak_into_training(spark, tmp_path, monkeypatch):
    models = []
    original_identify = queries.identify_languages
    monkeypatch.setattr(
        queries,
        "identify_languages",
        lambda *args: models.append(args[1]) or original_identify(*args),
    )
    rows = [
        (doc_id, make_prose(doc_id, 20, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate([*LANGUAGES] * 8)
    ]
    altered = [
        (
            (row[0], "other words", "new")
            if zlib.crc32(str(row[0]).encode()) % 4 == 2
            else row
        )
        for row in rows
    ]
    for name, dataset in (("given", rows), ("altered", altered)):
        make_df(spark, "doc_id long, text string, lang string", dataset).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        queries.predicted_languages(spark, f"{tmp_path}/{name}")
    assert altered != rows and models[0].families == models[1].families
    np.testing.assert_array_equal(models[0].weights, models[1].weights)
