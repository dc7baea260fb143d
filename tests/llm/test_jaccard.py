"""Tests that the signature-tree Jaccard join has no false negatives or false positives."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jaccard
from holdfast.llm.components import smallest_reachable
from holdfast.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from holdfast.llm.signature_tree import SignatureTree
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_numbered_words,
    make_prose,
    make_templated_text,
    with_clashing_columns,
)
from tests.support import (
    get_physical_plan,
    records,
    session_setting,
    make_df,
    collect_sorted_tuples,
)

SMALL_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40)


def build_signature_tree(sets: list[set], percent: int) -> SignatureTree:
    tokens = np.array([token for members in sets for token in members], np.uint64)
    return SignatureTree(
        tokens,
        np.array([len(members) for members in sets]),
        np.arange(len(sets)),
        percent,
    )


@settings(deadline=None)
@given(SMALL_SETS, st.sampled_from([30, 80, 100]), st.data())
def test_tree_connects_exactly_the_similar_sets(small_sets, percent, data):
    # Mixing large sets with many small ones overflows the bitmaps, so several tokens collide on the same bit.
    starts = data.draw(st.lists(st.integers(0, 900), max_size=3))
    sets = [
        *small_sets,
        *[set(range(start, start + 2000)) for start in starts],
        *[{10**6 + i} for i in range(60)],
    ]
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (left, right)
        for (left, a), (right, b) in pairs
        if a & b and 100 * len(a & b) >= percent * len(a | b)
    ]
    labels = build_signature_tree(sets, percent).connect().tolist()
    assert dict(
        enumerate(map(labels.index, labels))
    ) == brute_force.label_connected_components(set(range(len(sets))), edges)
    actual = [
        (min(pair), max(pair), n)
        for batch in build_signature_tree(sets, percent).links()
        for *pair, n in zip(*batch)
    ]
    assert sorted(actual) == [
        (left, right, len(sets[left] & sets[right])) for left, right in edges
    ]


def test_tree_does_not_match_empty_sets():
    assert len(set(build_signature_tree([set(), {1}, set(), {2}], 80).connect())) == 4


def test_tree_prunes_candidate_pairs():
    rng = random.Random(0)
    unrelated = [set(rng.sample(range(3000), 60)) for _ in range(500)]
    near_duplicates = [{*range(10**4, 10**4 + 60), 10**5 + i} for i in range(500)]
    tree = build_signature_tree(unrelated + near_duplicates, 80)
    assert len(set(tree.connect())) == 501 and tree.compared_pairs < 600


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        (7, 7),
        (900, 900),
    ]
    components_df = smallest_reachable(
        make_df(spark, "left long, right long", edges), nodes=400
    )
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 400), 500], 100)


def test_edge_cases_match_brute_force(spark):
    long_text = make_prose(0, 60_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\n\nWORDS", "two words more"]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 900),
        replace_random_words(long_text, 2, 2500),
    ]
    threshold_cases = [
        make_numbered_words(0, 12),
        make_numbered_words(0, 14),
        make_numbered_words(100, 11),
        make_numbered_words(100, 13),
    ]
    chain = [make_numbered_words(1000 + 8 * step, 104) for step in range(6)]
    rows = [
        (2**40 - 7 * i, text)
        for i, text in enumerate([*texts, *threshold_cases, *chain])
    ]
    rows += [
        (None, long_text),
        (None, None),
        (-5, "x"),
        (-5, "x"),
        (3, "own text"),
        (4, "own text"),
        (4, chain[0]),
    ]
    df = with_clashing_columns(
        documents(spark, rows), "digest", "component_id", "n_shingles", "block"
    )
    assert Counter(
        collect_sorted_tuples(near_duplicate_components(df))
    ) == brute_force.near_duplicate_components(rows)


@pytest.mark.parametrize(
    "similarity",
    [
        JaccardConfig(tile_shingles=1500, common_documents=8),
        JaccardConfig(3, 60, tile_shingles=1500, common_documents=10**6),
    ],
)
def test_clusters_spanning_many_tiles_match_brute_force(spark, similarity):
    rng = random.Random(1)
    base = make_prose(1, 70)
    footer = make_prose(2, 40)
    texts = [replace_random_words(base, seed, rng.randint(0, 9)) for seed in range(260)]
    texts += [replace_random_words(text, 0, 1) for text in texts[:60]]
    texts += [
        f"{make_prose(seed, rng.randint(1, 30))} {footer}" for seed in range(100, 200)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        actual = Counter(
            collect_sorted_tuples(
                near_duplicate_components(documents(spark, rows), similarity)
            )
        )
    assert actual == brute_force.near_duplicate_components(
        rows, similarity.shingle_words, similarity.percent
    )


def test_near_duplicate_cluster_has_bounded_replication(spark, monkeypatch):
    rng = random.Random(2)
    base = make_numbered_words(0, 150).split()
    assignment_counts = []
    original_links = jaccard._links

    def spy_links(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_links(assignments_df, *args)

    def make_variant(doc_id: int) -> str:
        positions = rng.sample(range(150), doc_id % 7)
        return " ".join(
            f"own{doc_id}" if i in positions else word for i, word in enumerate(base)
        )

    monkeypatch.setattr(jaccard, "_links", spy_links)
    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(700)]
    components_df = near_duplicate_components(
        documents(spark, rows), JaccardConfig(tile_shingles=2000)
    )
    assert Counter(
        collect_sorted_tuples(components_df)
    ) == brute_force.near_duplicate_components(rows)
    assert sum(assignment_counts) < 4 * len(rows)


def test_templated_texts_match_brute_force_with_bounded_replication(spark, monkeypatch):
    assignment_counts = []
    original_links = jaccard._links
    monkeypatch.setattr(
        jaccard,
        "_links",
        lambda *args: assignment_counts.append(args[0].count())
        or original_links(*args),
    )
    texts = [make_templated_text(seed) for seed in range(600)]
    rows = list(
        enumerate([*texts, *[replace_random_words(text, 0, 8) for text in texts[:30]]])
    )
    # With eight documents per tile, pairing all tiles in every block would replicate each document over 100 times.
    components_df = near_duplicate_components(
        documents(spark, rows), JaccardConfig(tile_shingles=3500)
    )
    assert Counter(
        collect_sorted_tuples(components_df)
    ) == brute_force.near_duplicate_components(rows)
    assert assignment_counts[0] < 25 * len(rows) and sum(assignment_counts[1:]) < len(
        rows
    )


def test_join_returns_all_similar_pairs_and_counts_duplicates(spark):
    rng = random.Random(3)
    base = make_prose(1, 70)
    long_text = make_prose(0, 20_000)
    texts = [replace_random_words(base, seed, rng.randint(0, 3)) for seed in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 90),
        make_numbered_words(0, 12),
        make_numbered_words(0, 14),
        make_numbered_words(0, 15),
    ]
    rows = list(zip(rng.sample(range(10, 10**6), len(texts)), texts))
    rows += [
        (None, base),
        *[(4, base)] * 500,
        (4, replace_random_words(base, 999, 1)),
        (4, None),
        (5, long_text),
        (5, None),
    ]
    df = with_clashing_columns(documents(spark, rows), "left", "side", "n_links")
    edges_df, members_df = jaccard_join(
        df, JaccardConfig(tile_shingles=3000, common_documents=8)
    )
    assert (
        Counter(collect_sorted_tuples(edges_df)),
        Counter(collect_sorted_tuples(members_df)),
    ) == brute_force.jaccard_join(rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = make_prose(1, 200)
    rows = [
        (5, text),
        (2, replace_random_words(text, 0, 1)),
        (9, text),
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (None, text),
    ]
    df = with_clashing_columns(documents(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "component_id")) == [
        (doc_id, "theirs") for doc_id in (None, 2, 7, 8)
    ]


def test_skips_window_function_when_ids_are_unique(spark):
    deduped_df = drop_near_duplicates(
        make_df(spark, "text string, doc_id long", zip("aabb", (1, 2, None, None)))
    )
    assert collect_sorted_tuples(deduped_df) == [
        ("a", 1),
        ("b", None),
        ("b", None),
    ] and "Window" not in get_physical_plan(deduped_df)


def test_empty_input_returns_empty_results(spark):
    assert records(near_duplicate_components(documents(spark, []))) == []
    assert list(map(records, jaccard_join(documents(spark, [])))) == [[], []]
