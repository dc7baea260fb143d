"""Two-stage language identification: predict the language family, then the language within it.

The first stage uses one-vs-rest linear SVMs, so the number of classifiers grows only with the number of
families. The second stage uses one-vs-one SVMs within each family, so each classifier can focus on the
features that distinguish one pair of languages. Features are the frequencies of hashed byte n-grams over
the whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.arrays import list_array, lengths_to_offsets
from holdfast.llm.columns import (
    map_groups,
    map_texts,
    make_text_udf,
    utf8_bytes,
    with_struct_fields,
)
from holdfast.llm.texts import TextBatch, build_byte_class_table
from holdfast.llm.workers import broadcast_per_worker
from holdfast.session import create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 14
_FEATURES = 2**_FEATURE_BITS
_LONGEST_GRAM = 4
_CLASSIFIER_GROUPS_PER_STEP = 16
_SPARE_ROWS = 20
_SNIPPET_WORDS = (1, 2, 4, 12)
_BATCH_BYTES = 2**16

# Knuth's multiplier for hashing 32-bit values.
_MULTIPLIER = np.uint32(2654435761)
_LETTERS_ONLY = bytes(
    value if is_letter else 32
    for value, is_letter in enumerate(build_byte_class_table(rb"[A-Za-z\x80-\xFF]"))
)

# A classifier's positive languages and its negative language. None means all other languages (one-vs-rest).
_ClassifierSpec = tuple[tuple[str, ...], str | None]


def _extract_features(texts: list[bytes]) -> np.ndarray:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its 1- to 4-byte n-grams."""
    padded = [
        b" " + text.decode(errors="ignore").lower().encode() + b"    " for text in texts
    ]
    data = b"".join(padded).translate(_LETTERS_ONLY)
    lengths = np.fromiter(map(len, padded), np.int64)
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    # N-grams that would cross into the next text are counted in an extra row, which is discarded.
    row_offsets = np.repeat(_FEATURES * np.arange(len(texts)), lengths)
    row_offsets[lengths_to_offsets(lengths)[1:, None] - np.arange(1, 5)] = (
        _FEATURES * len(texts)
    )

    flat_indices = np.empty((_LONGEST_GRAM, len(four_grams)), np.int64)
    for dropped_bytes in range(_LONGEST_GRAM):
        ngrams = four_grams & np.uint32(0xFFFFFFFF >> 8 * dropped_bytes)
        np.add(
            row_offsets[:-3],
            ngrams * _MULTIPLIER >> np.uint32(32 - _FEATURE_BITS),
            out=flat_indices[dropped_bytes],
        )
    counts = np.bincount(flat_indices.ravel(), minlength=_FEATURES * (len(texts) + 1))[
        :-_FEATURES
    ].astype(np.float32)
    totals = (_LONGEST_GRAM * (lengths - 4)).astype(np.float32)
    return np.sqrt(counts.reshape(len(texts), _FEATURES) / totals[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifiers for language identification.

    Attributes:
        families: The languages of each family.
        weights: One row per classifier, in the order of ``_classifier_specs``.
    """

    families: dict[str, tuple[str, ...]]
    weights: np.ndarray

    def predict(self, texts: TextBatch, has_letter: pa.Array) -> dict:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(list(texts))
            family_names = list(self.families)
            family_indices, family_confidence = _predict_family(
                self._weights_by_step[0] @ features.T
            )
            for family_idx in np.unique(family_indices):
                mask = (family_indices == family_idx) & has_letter.to_numpy(
                    zero_copy_only=False
                )
                members = self.families[family_names[family_idx]]
                margins = self._weights_by_step[1 + family_idx] @ features.T
                language_indices, language_confidence = _vote_one_vs_one(
                    len(members), margins, len(texts)
                )
                families[mask], languages[mask] = (
                    family_names[family_idx],
                    np.array(members, object)[language_indices[mask]],
                )
                scores[mask] = (family_confidence * language_confidence)[mask]
        return {"lang_pred": languages, "score": scores, "family": families}

    @cached_property
    def _weights_by_step(self) -> list[np.ndarray]:
        return np.split(
            self.weights,
            np.cumsum([len(step) for step in _classifier_specs(self.families)])[:-1],
        )


def _classifier_specs(
    families: Mapping[str, tuple[str, ...]],
) -> list[list[_ClassifierSpec]]:
    """Return the classifier specs for each step: one-vs-rest across families, then one-vs-one within each family."""
    family_specs = [
        (members, None) for members in families.values() if len(families) > 1
    ]
    return [
        family_specs,
        *[
            [((pos,), neg) for pos, neg in combinations(members, 2)]
            for members in families.values()
        ],
    ]


def _predict_family(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's highest-margin family and a confidence that increases with its lead over the runner-up."""
    if not len(margins):
        return np.zeros(margins.shape[1], int), np.ones(margins.shape[1])
    second_best, best = np.sort(margins, axis=0)[-2:]
    return margins.argmax(axis=0), (1 + np.tanh(best - second_best)) / 2


def _vote_one_vs_one(
    num_classes: int, margins: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's class with the most pairwise votes and a confidence that increases with its minimum margin."""
    votes = np.zeros((num_classes, texts))
    min_margins = np.full((num_classes, texts), np.inf)
    for pair, margin in zip(combinations(range(num_classes), 2), margins):
        for class_idx, class_margin in zip(pair, (margin, -margin)):
            votes[class_idx] += class_margin > 0
            min_margins[class_idx] = np.minimum(min_margins[class_idx], class_margin)
    confidence = (1 + np.tanh(2 * min_margins)) / 2
    predictions = (votes + confidence).argmax(axis=0)
    return predictions, confidence[predictions, np.arange(texts)]


def _build_training_examples(texts: TextBatch, rows: pa.RecordBatch) -> dict:
    """Build sparse features for each text and a few snippets of it, so the model also learns to classify short texts."""
    examples = []
    for text in texts:
        words = text.split()
        starts = np.random.default_rng(zlib.crc32(text)).integers(
            len(words), size=len(_SNIPPET_WORDS)
        )
        examples += [
            text,
            *[
                b" ".join(words[start : start + size])
                for start, size in zip(starts, _SNIPPET_WORDS)
            ],
        ]
    features = _extract_features(examples)
    example_indices, feature_indices = np.nonzero(features)
    offsets = np.searchsorted(example_indices, np.arange(len(examples) + 1))
    return {
        "lang": rows["lang"].take(
            np.arange(len(examples)) // (1 + len(_SNIPPET_WORDS))
        ),
        "slots": list_array(offsets, feature_indices.astype(np.int16)),
        "values": list_array(offsets, features[example_indices, feature_indices]),
    }


def _fit_svm(
    examples: list[tuple[int, np.ndarray, np.ndarray]], cost: float, epochs: int
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            label, feature_indices, values = examples[i]
            gradient = (
                label * float(weights.take(feature_indices) @ values)
                - 1
                + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[feature_indices] += label * step * values
    return weights


def _fit_classifier_group(
    batches: Iterator[pa.RecordBatch],
    panels: list[dict[int, _ClassifierSpec]],
    cost: float,
    epochs: int,
) -> Iterator[dict]:
    """Fit one group of classifiers sequentially, sharing a single copy of their training examples."""
    rows = pa.concat_batches(list(batches)).sort_by(
        [("draw", "ascending"), ("lang", "ascending")]
    )
    examples = list(
        zip(
            *[
                rows[name].to_numpy(zero_copy_only=False)
                for name in ("lang", "slots", "values")
            ]
        )
    )
    for classifier_id, (positives, negative) in panels[
        rows["panel"][0].as_py()
    ].items():
        binary_examples = [
            (1 if language in positives else -1, feature_indices, values)
            for language, feature_indices, values in examples
            if language in positives or negative in (None, language)
        ]
        yield {
            "machine": [classifier_id],
            "weights": [_fit_svm(binary_examples, cost, epochs)],
        }


def _group_classifiers(
    families: Mapping[str, tuple[str, ...]],
) -> list[dict[int, _ClassifierSpec]]:
    """Assign classifier ids and distribute each step's classifiers round-robin across a bounded number of groups."""
    classifier_ids = count()
    steps = [
        [(next(classifier_ids), spec) for spec in step]
        for step in _classifier_specs(families)
    ]
    return [
        dict(step[i::_CLASSIFIER_GROUPS_PER_STEP])
        for step in steps
        for i in range(min(len(step), _CLASSIFIER_GROUPS_PER_STEP))
    ]


def train_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_training_rows: int = 4000,
    cost: float = 2.0,
    epochs: int = 8,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_training_rows`` rows, or one row per label if that is more.

    Each language gets an equal quota. Rows are sampled by text hash, so duplicates count once and the same
    input always produces the same model. Rows with a null label or no letters are ignored.
    Any number of labels is supported. The model takes 64 KB per classifier, regardless of corpus size.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.select(
        F.col("lang").cast("string"),
        utf8_bytes().alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    distinct_counts = dict(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    )

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    observed_families: dict[str, tuple[str, ...]] = {}
    for language in sorted(distinct_counts):
        family = family_by_language.get(language, language)
        observed_families[family] = (*observed_families.get(family, ()), language)
    classifier_groups = _group_classifiers(observed_families)
    if not classifier_groups:
        return LanguageModel(observed_families, np.zeros((0, _FEATURES), np.float32))

    # Pre-sample on the map side, with some headroom, so the exact sampling step has few rows to sort.
    quota = max(1, max_training_rows // len(distinct_counts))
    presample_size = 1.5 * quota + _SPARE_ROWS
    fractions = F.create_map(
        *[
            F.lit(item)
            for lang, n in distinct_counts.items()
            for item in (lang, presample_size / n)
        ]
    )
    sample_df = (
        valid_df.filter(F.col("draw") / 2.0**64 + 0.5 < fractions[F.col("lang")])
        .distinct()
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("number") <= quota)
    )
    group_assignments = [
        {"lang": language, "panel": group_id}
        for group_id, group in enumerate(classifier_groups)
        for language in distinct_counts
        if any(
            language in positives or negative in (None, language)
            for positives, negative in group.values()
        )
    ]
    examples_df = (
        map_texts(
            sample_df,
            _build_training_examples,
            "lang string, slots array<short>, values array<float>",
            _BATCH_BYTES // 4,
        )
        .join(
            create_small_dataframe(
                labelled_df.sparkSession, group_assignments, "lang string, panel int"
            ),
            "lang",
        )
        .withColumn("draw", F.xxhash64("slots", "values"))
        .repartitionById(len(classifier_groups), F.col("panel"))
    )
    fit_group = partial(
        _fit_classifier_group, panels=classifier_groups, cost=cost, epochs=epochs
    )
    fitted = map_groups(
        examples_df.groupBy("panel"), fit_group, "machine int, weights array<float>"
    ).toArrow()
    weights = np.zeros((sum(map(len, classifier_groups)), _FEATURES), np.float32)
    weights[fitted["machine"]] = (
        fitted["weights"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    return LanguageModel(observed_families, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, using only the full ``text`` as input.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no labels.
    Tied votes are broken by the larger margin, then by label order. Duplicate rows get the same result.
    """
    get_model = broadcast_per_worker(
        documents.sparkSession,
        lambda args: LanguageModel(*args),
        (model.families, model.weights),
    )
    predict_udf = make_text_udf(
        lambda *batch: get_model().predict(*batch),
        "lang_pred string, score double, family string",
        _BATCH_BYTES,
    )
    return with_struct_fields(
        documents,
        predict_udf(utf8_bytes(), utf8_bytes().cast("string").rlike(r"\p{L}")),
    )
