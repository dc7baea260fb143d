"""Test exact suffix sorting within a memory budget and repeated substring detection across shards."""

import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import induced_sort, repeats
from holdfast.llm.arrays import HashIndex
from holdfast.llm.induced_sort import descending_suffixes
from holdfast.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeats
from holdfast.llm.spill import SpillQueue, Workspace
from holdfast.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import records, make_df, collect_sorted_tuples

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"aab"]), max_size=120
).map(b"".join)


@pytest.fixture(scope="module")
def spill_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


@settings(deadline=None, max_examples=150)
@given(
    st.one_of(SMALL_ALPHABET_BYTES, st.binary(max_size=200)),
    st.integers(1, 3),
    st.sampled_from([1024, 2**24]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    spill_folder, pattern, n_copies, memory_bytes
):
    text = pattern * n_copies
    batches = list(
        descending_suffixes(
            np.frombuffer(text, np.uint8), 12, Workspace(spill_folder, memory_bytes)
        )
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + 12] for start in expected_order]
    assert [start for starts, _ in batches for start in starts] == expected_order
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert [length for _, lengths in batches for length in lengths] == expected_lcp


def test_sort_steps_do_not_grow_linearly_with_word_repetitions(monkeypatch):
    steps = []
    original_look_back = induced_sort._InducedSorter._look_back

    def look_back_spy(*args):
        steps.append(1)
        return original_look_back(*args)

    def count_sort_steps(repetitions):
        # Synthetic text with runs of a repeated word.
        text = "".join(
            make_prose(seed, 600) + f" w{seed:02}" * repetitions for seed in range(20)
        ).encode()
        steps.clear()
        batches = descending_suffixes(np.frombuffer(text, np.uint8), 100, Workspace())
        order = np.concatenate([starts for starts, _ in batches]).tolist()
        assert sorted(order) == list(range(len(text)))
        assert all(
            text[first : first + 1000] > text[second : second + 1000]
            for first, second in pairwise(order)
        )
        return len(steps)

    monkeypatch.setattr(induced_sort._InducedSorter, "_look_back", look_back_spy)
    assert count_sort_steps(200) < 1.5 * count_sort_steps(10)


def test_queue_is_stable_across_spills(spill_folder):
    with SpillQueue(Workspace(spill_folder, 1024)) as queue:
        for start in range(0, 3000, 30):
            queue.push_grouped(np.repeat([7, 2], 15), np.arange(start, start + 30))
        assert np.concatenate(list(queue.drain(7))).tolist() == [
            item for item in range(3000) if item % 30 < 15
        ]
        reversed_items = np.concatenate(list(queue.drain(2, newest_first=True)))
        assert reversed_items[::-1].tolist() == [
            item for item in range(3000) if item % 30 >= 15
        ]


def test_sorting_uses_less_memory_than_full_suffix_array(tmp_path):
    text = np.frombuffer(make_prose(0, 200_000).encode(), np.uint8)
    tracemalloc.start()
    try:
        offset_sum = sum(
            int(starts.sum())
            for starts, _ in descending_suffixes(
                text, 100, Workspace(str(tmp_path), 2**19)
            )
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert offset_sum == sum(range(len(text)))
    assert peak_bytes < 8 * len(text) and not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(shard_bytes=3000, common_occurrences=4, memory_bytes=2**17),
        RepeatSearchConfig(min_bytes=17),
    ],
    ids=["usual", "common anchors and spills", "short windows"],
)
def test_removal_matches_brute_force(spark, search):
    rng = random.Random(0)
    passage = make_prose(1, 120)
    long_text = make_prose(2, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[150_000:160_000],
        long_text[-120:],
        "z" * 101,
        "é" * 300,
        "abcdefg" * 16,
    ]
    texts += [
        f"{passage} once more {passage}",
        *[replace_random_words(passage, seed, seed % 4) for seed in range(40)],
    ]
    texts += [
        f"{seed}<{make_prose(3, 40)[:size]}>{seed}"
        for seed, size in enumerate([99, 99, 100, 100, 101, 102])
    ]
    texts += [
        make_prose(4, 40)[:60],
        make_prose(4, 40)[60:120],
        make_prose(4, 40)[:120],
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_by_id(find_repeats(documents(spark, rows), search))
    for doc_id, expected in brute_force.remove_repeated_spans(
        rows, search.min_bytes
    ).items():
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_partition_of_duplicates_is_sorted_in_bounded_memory_without_spill_folder():
    text = make_prose(1, 300).encode()
    config = RepeatSearchConfig(shard_bytes=2**17)
    n_copies = 800
    anchors, _ = repeats._anchor_keys(TextBatch.of(pa.array([text])), config)
    common_anchors = HashIndex(np.unique(anchors))
    window_counts = np.zeros(3, np.int64)
    batches = (
        pa.record_batch(
            {
                "doc_id": range(start_id, start_id + 50),
                "variant": [0] * 50,
                "text": [text] * 50,
            }
        )
        for start_id in reversed(range(0, n_copies, 50))
    )
    tracemalloc.start()
    try:
        for _, postings in repeats._anchor_postings(
            batches, lambda: common_anchors, config, Workspace(folder=None)
        ):
            np.add.at(window_counts, postings["state"], postings["windows"])
            assert ((postings["doc_id"] == 0) == (postings["state"] == 0)).all()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert window_counts.tolist() == [
        len(text) - 99,
        0,
        (n_copies - 1) * (len(text) - 99),
    ]
    assert peak_bytes < 16 * 2**20


def test_duplicates_spanning_many_shards_in_one_task_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(
        repeats, "qualified", lambda spark, path: f"s3a://bucket/{path}"
    )
    rng = random.Random(1)
    passages = [make_prose(seed, 90) for seed in range(12)]
    # Start with one passage, whose first-occurrence windows carry over between shards, then add too many to carry over.
    texts = [
        replace_random_words(passages[max(0, seed - 150) % 12], seed, seed % 7 // 6)
        for seed in range(400)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    df = make_df(spark, "doc_id long, text string", rows).coalesce(1)
    actual = collect_by_id(
        find_repeats(df, RepeatSearchConfig(shard_bytes=9000, common_occurrences=4))
    )
    assert all(
        actual[doc_id].items() >= expected.items()
        for doc_id, expected in brute_force.remove_repeated_spans(rows).items()
    )


def test_duplicate_passages_are_sorted_once_and_only_first_occurrence_is_kept(
    spark, monkeypatch
):
    sorted_bytes = spark.sparkContext.accumulator(0)

    def sort_spy(text, *args, original_sort=descending_suffixes):
        sorted_bytes.add(len(text))
        return original_sort(text, *args)

    monkeypatch.setattr(repeats, "descending_suffixes", sort_spy)
    text = make_prose(1, 300)
    rows = list(zip(random.Random(2).sample(range(-500, 500), 40), [text] * 40))
    actual = collect_by_id(find_repeats(documents(spark, rows)))
    assert all(
        actual[doc_id].items() >= expected.items()
        for doc_id, expected in brute_force.remove_repeated_spans(rows).items()
    )
    assert len(text) <= sorted_bytes.value < 2 * len(text)


def test_duplicate_rows_count_as_one_document_and_null_ids_are_not_deduplicated(spark):
    text = make_prose(1, 50)
    other_text = make_prose(2, 50)
    rows = [(1, text), (1, text), (2, text), (2, text), (2, other_text), (None, text)]
    actual_df = find_repeats(
        with_clashing_columns(
            documents(spark, rows), "variant", "start", "n_removed", "remainder"
        )
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, 0), (2, len(text)), (2, len(text))]
    assert collect_sorted_tuples(
        actual_df.select("doc_id", "n_removed", "variant")
    ) == [(*row, "theirs") for row in expected]


def test_text_remains_valid_utf8_after_removal(spark):
    passage = make_prose(1, 50)
    df = with_clashing_columns(
        documents(spark, [(1, f"a{passage}é"), (2, f"b{passage}è!"), (3, None)]),
        "remainder",
    )
    deduplicated_df = remove_repeats(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, f"a{passage}é"),
        (2, "b!"),
        (3, None),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert records(find_repeats(documents(spark, []))) == []
