"""Tests that winnowing finds every benchmark window with both broadcast and shuffle joins."""

import random

import pyarrow as pa
import pytest

from holdfast.llm.decontamination import find_contamination, winnow
from holdfast.llm.texts import NOT_SPACE, TextBatch, WordBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, records, make_df

PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [10**6, 0], ids=["broadcast", "shuffled"]
)

PASSAGE = make_prose(1, 40)
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (2, "Two, WORDS!"),
    (3, None),
    (4, "?!"),
    (None, "漢字"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


@PARAMETRIZE_JOIN_STRATEGY
def test_hits_match_brute_force(spark, limit):
    rng, words = random.Random(0), PASSAGE.split()
    items = [
        *BENCHMARK_ITEMS,
        (5, "a " * 30),
        *[(20 + size, " ".join(rng.choices("pq", k=size))) for size in range(6, 14)],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        "a " * 500,
        " ".join(words[:5]),
        " ".join(words[5:10]),
    ]
    texts += [f"{make_prose(2, 90_000)} {PASSAGE}"]
    texts += [
        f"x {'-'.join(words[start : start + size]).upper()} y"
        for start in range(0, 30, 4)
        for size in (9, 10, 11)
    ]
    texts += [" ".join(rng.choices("pq", k=40)) for _ in range(30)]
    rows = [*enumerate(texts), (0, PASSAGE), (0, PASSAGE), (None, PASSAGE)]
    df = with_clashing_columns(
        documents(spark, rows), "n_hit", "contaminated", "size", "row", "item_id"
    )

    actual = records(
        find_contamination(
            df, make_benchmark_df(spark, items), max_broadcast_windows=limit
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.items()
            >= (
                brute_force.detect_contamination(row["text"], items)
                | {"size": "theirs"}
            ).items()
        )


@PARAMETRIZE_JOIN_STRATEGY
def test_hit_spans_are_byte_offsets_of_matched_passages(spark, limit):
    text = f"é before. {PASSAGE}, between: two  words."
    [row] = records(
        find_contamination(
            documents(spark, [(0, text)]),
            make_benchmark_df(spark),
            max_broadcast_windows=limit,
        )
    )
    assert [
        text.encode()[span["start"] : span["end"]].decode() for span in row["hit_spans"]
    ] == [PASSAGE, "two  words"]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        records(find_contamination(documents(spark, []), make_benchmark_df(spark)))
        == []
    )
    [row] = records(
        find_contamination(
            documents(spark, [(0, PASSAGE)]), make_benchmark_df(spark, [])
        )
    )
    assert (row["n_words"], row["item_ids"], row["contaminated"]) == (40, [], False)


def test_documents_are_not_shuffled_for_small_benchmark(spark):
    df = make_df(spark, "doc_id long, text string", [(0, PASSAGE)])
    assert "Exchange" not in get_physical_plan(
        find_contamination(df, make_benchmark_df(spark))
    )


def test_winnowing_has_expected_fingerprint_density():
    starts, fingerprints = winnow(
        WordBatch.of(TextBatch.of(pa.array([make_prose(3, 5000)])), NOT_SPACE), 10
    )
    assert len(starts) == 4991 and len(set(fingerprints)) == pytest.approx(
        4991 * 2 / 7, rel=0.1
    )
