"""Test LSH forest regions against reference prefix trees and MinHash components against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import minhash
from holdfast.llm.arrays import mix64
from holdfast.llm.lsh_forest import ForestConfig, forest_regions
from holdfast.llm.minhash import MinHashConfig, minhash_components
from holdfast.llm.shingles import BitmapFilter, to_shingle_sets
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
from tests.support import records, session_setting, make_df, collect_sorted_tuples


def reference_regions(
    labels: dict[int, tuple], forest: ForestConfig, depth: int
) -> list[tuple]:
    by_prefix = defaultdict(dict)
    for node, label in labels.items():
        by_prefix[label[:depth]][node] = label
    regions = []
    for members in by_prefix.values():
        if len(members) > forest.region_sets and depth < forest.max_depth:
            regions += reference_regions(members, forest, depth + 1)
        elif len(members) > 1:
            regions.append((depth, frozenset(members)))
    return regions


def assert_matches_brute_force(actual_df, rows, search=MinHashConfig()):
    expected = brute_force.near_duplicate_components(
        rows, search.shingle_words, search.percent
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(
        (*row, row[0] == row[2]) for row in expected.elements()
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of shingle sets shuffled in each pass."""
    counts, original_links = [], minhash._links
    monkeypatch.setattr(
        minhash,
        "_links",
        lambda *args: counts.append(args[0].count()) or original_links(*args),
    )
    return counts


def test_hash_and_label_collision_rates_match_jaccard_similarity():
    # Each consecutive pair of sets shares 170 of its 200 distinct shingles.
    starts = 1000 * np.arange(2000).repeat(2) + np.tile([0, 15], 2000)
    shingles = mix64((starts[:, None] + np.arange(185)).ravel().astype(np.uint64))
    signatures = ForestConfig().signatures(shingles, np.full(len(starts), 185))
    matches = signatures[::2] == signatures[1::2]
    matching_trees = matches.all(axis=2).sum(axis=1)
    assert matches.mean() == pytest.approx(0.85, abs=0.003) and matching_trees.min() > 0
    assert (matching_trees.mean(), matching_trees.var()) == pytest.approx(
        (48 * 0.85**8, 48 * 0.85**8 * (1 - 0.85**8)), rel=0.1
    )
    assert ForestConfig().miss_chance(0.85) < 3e-7


@pytest.mark.parametrize("common_sets", [150, 10**6], ids=["dealt out", "sorted whole"])
def test_region_depth_increases_with_label_density(spark, common_sets):
    forest = ForestConfig(
        trees=3, min_depth=2, max_depth=5, region_sets=4, common_sets=common_sets
    )
    rng = np.random.default_rng(0)
    # Two thirds of the labels equal one common label or differ from it in a single digit.
    labels = np.minimum(rng.geometric(0.06, (3000, 3, 5)), 99).astype(np.uint16)
    labels[1000:] = (
        rng.integers(12, size=(2000, 3, 1)) == np.arange(5)
    ) * rng.integers(1000, 3000, (2000, 3, 5))
    signatures_df = make_df(
        spark, "node long, signature binary", enumerate(map(np.ndarray.tobytes, labels))
    )
    actual = defaultdict(set)
    for region, node, depth in collect_sorted_tuples(
        forest_regions(signatures_df, len(labels), forest)
    ):
        actual[region, depth].add(node)
    trees = [
        dict(enumerate(map(tuple, labels[:, tree]))) for tree in range(forest.trees)
    ]
    expected = {
        region
        for tree in trees
        for region in reference_regions(tree, forest, forest.min_depth)
    }
    assert {
        (depth, frozenset(nodes)) for (_, depth), nodes in actual.items()
    } == expected
    assert {depth for depth, _ in expected} == {2, 3, 4, 5}


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    # The set sizes cross 128 and 256 shingles, where the bitmap width doubles.
    texts = [
        replace_random_words(make_numbered_words(0, size), size, size % 5)
        for size in random.Random(0).sample(range(100, 300), 200)
    ]
    df = make_df(spark, "text string", zip(texts)).coalesce(1)
    bitmap_filter = BitmapFilter(
        pa.concat_batches(to_shingle_sets(df, 3).toArrow().to_batches()), 85
    )
    candidate_pairs = {
        (i, j)
        for i in range(len(texts))
        for j in bitmap_filter.later_partners(i).tolist()
    }
    shingle_sets = list(enumerate(brute_force.shingles(text, 3) for text in texts))
    similar_pairs = {
        (i, j)
        for i, a in shingle_sets
        for j, b in shingle_sets[i + 1 :]
        if 100 * len(a & b) >= 85 * len(a | b)
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        similar_pairs
    )


def test_edge_cases_match_brute_force(spark):
    long_text = make_prose(0, 60_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\n\nWORDS", "two words more"]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 1400),
        replace_random_words(long_text, 2, 2500),
    ]
    boundary_texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 22),
        make_numbered_words(100, 18),
        make_numbered_words(100, 21),
    ]
    chain = [make_numbered_words(1000 + 7 * step, 102) for step in range(8)]
    rows = [
        (2**40 - 7 * i, text)
        for i, text in enumerate([*texts, *boundary_texts, *chain])
    ]
    rows += [
        (None, long_text),
        (None, None),
        (-5, "x"),
        (-5, "x"),
        *[(3, chain[2])] * 200,
    ]
    df = with_clashing_columns(
        documents(spark, rows), "digest", "component_id", "node", "kept", "variant"
    )
    assert_matches_brute_force(minhash_components(df), rows)


def test_different_texts_with_same_id_are_clustered_independently(spark):
    rows = [
        (1, make_numbered_words(0, 99)),
        (2, make_numbered_words(200, 99)),
        (3, make_numbered_words(0, 100)),
        (3, make_numbered_words(200, 101)),
    ]
    assert collect_sorted_tuples(minhash_components(documents(spark, rows)))[2:] == [
        (3, 98, 1, False),
        (3, 99, 2, False),
    ]


def test_dense_clusters_spanning_many_tiles_match_brute_force(spark, seats):
    rng = random.Random(1)
    base_text = make_prose(1, 70)
    footer = make_prose(2, 40)
    texts = [
        replace_random_words(base_text, seed, rng.randint(0, 5)) for seed in range(300)
    ]
    texts += [replace_random_words(text, 0, 1) for text in texts[:80]]
    texts += [
        f"{make_prose(seed, rng.randint(1, 12))} {footer}" for seed in range(100, 200)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    config = MinHashConfig(forest=ForestConfig(common_sets=40), tile_shingles=300)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert_matches_brute_force(
            minhash_components(documents(spark, rows), config), rows
        )
    assert len(seats) == 2


def test_sets_are_shuffled_about_once_for_dense_clusters_and_templated_texts(
    spark, seats
):
    rng = random.Random(2)
    base_words = make_numbered_words(1000, 150).split()

    def make_variant(doc_id: int) -> str:
        positions = rng.sample(range(150), doc_id % 7)
        return " ".join(
            f"own{doc_id}" if position in positions else word
            for position, word in enumerate(base_words)
        )

    rows = [
        (
            doc_id,
            make_variant(doc_id) if doc_id < 500 else make_templated_text(doc_id, 200),
        )
        for doc_id in range(800)
    ]
    assert_matches_brute_force(
        minhash_components(documents(spark, rows), MinHashConfig(tile_shingles=2000)),
        rows,
    )
    assert sum(seats) < 2 * len(rows)


def test_only_lsh_forest_candidates_are_linked(spark):
    rows = [
        (2 * pair + is_longer, make_numbered_words(1000 * pair, 90 + 10 * is_longer))
        for pair in range(60)
        for is_longer in (0, 1)
    ]
    single_tree_config = MinHashConfig(forest=ForestConfig(trees=1, min_depth=7))
    assert (
        15
        < minhash_components(documents(spark, rows), single_tree_config)
        .filter("NOT kept")
        .count()
        < 45
    )


def test_empty_input_returns_no_components(spark):
    assert records(minhash_components(documents(spark, []))) == []
