"""Tests that fill-in-the-middle splits computed from chunk summaries match plain slicing and are reversible."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chunk_memo import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    ChunkCache,
    chunk_bounds,
)
from holdfast.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_text
from holdfast.llm.texts import TextBatch
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, records

MARKERS = [b"<P>", b"<S>", b"<M>"]


def batch(*texts: str) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def split_into_chunks(text: str) -> list[bytes]:
    [bounds] = chunk_bounds(batch(text))
    return [text.encode()[start:end] for start, end in pairwise(bounds)]


def test_chunks_have_bounded_sizes_and_are_stable_after_insertion():
    text = make_prose(1, 5000)
    chunks = split_into_chunks(text)
    assert b"".join(chunks) == text.encode() and len(chunks) > 50
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES
        for chunk in [*chunks[:-1], *split_into_chunks("a" * 4096)]
    )
    assert (
        len(set(chunks) - set(split_into_chunks(f"Something else first. {text}"))) <= 2
    )


def test_cache_reuses_shared_chunks_and_respects_capacity():
    passage = make_prose(1, 3000)
    cache = ChunkCache(MARKERS, capacity=200)
    list(
        cache.outlines(
            batch(*[f"{make_prose(seed, seed)} {passage}" for seed in range(2, 102)])
        )
    )
    stats = cache.summary.cache_info()
    assert stats.hits > 15 * stats.misses and stats.currsize == 200


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aé漢🙂<PM> ", max_size=9), st.integers(1, 90)), max_size=6
    ),
    st.sampled_from([1, 99]),
)
def test_outlines_map_code_points_to_byte_offsets_at_any_cache_capacity(
    fragments, capacity
):
    text = "".join(fragment * repeats for fragment, repeats in fragments)
    for outline in ChunkCache(MARKERS, capacity).outlines(batch(text, text)):
        assert (outline.code_points, outline.holds_marker) == (
            len(text),
            "<P>" in text or "<M>" in text,
        )
        positions = [*range(0, len(text), 7), len(text)]
        assert list(map(outline.byte_offset, positions)) == [
            len(text[:position].encode()) for position in positions
        ]


def test_marker_is_detected_across_chunks_but_not_across_texts():
    texts = [
        f"{'a' * prefix_length}<S>{'b' * 99}"
        for prefix_length in range(MAX_CHUNK_BYTES + 2)
    ]
    outlines = list(
        ChunkCache(MARKERS, 99).outlines(batch(*texts, "ends in <", "S> begins"))
    )
    assert [outline.holds_marker for outline in outlines] == [True] * len(texts) + [
        False
    ] * 2
    assert not all(
        any(summary.holds_marker for summary in outline.summaries)
        for outline in outlines[:-2]
    )


@pytest.mark.parametrize(("seed", "percent"), [(1, 90), (7, 100)])
def test_edge_cases_match_brute_force_and_round_trip(spark, seed, percent):
    texts = [
        *EDGE_CASE_TEXTS,
        "<P",
        "<S<M",
        "P> <<S >",
        "has <M> inside",
        "🙂" * 3000,
        make_prose(3, 200),
    ]
    rows = [
        *enumerate(texts * 25, -100),
        (None, make_prose(4, 50)),
        (5, "twice"),
        (5, "twice"),
        (2**62, "é漢 " * 300_000),
    ]
    config = InfillingConfig(percent=percent, seed=seed)
    df = with_clashing_columns(
        documents(spark, rows), "form", "transformed", "prefix_chars"
    )
    actual = records(
        fill_in_middle(df, config).withColumn("restored", restore_text(config))
    )
    assert len(actual) == len(rows) and {row["form"] for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    assert any(row["middle_chars"] == 0 for row in actual)
    for row in actual:
        assert (
            row.items()
            >= brute_force.fill_in_middle_reference(
                row["doc_id"], row["text"], seed, percent
            ).items()
        )
        assert row["restored"] == (row["text"] or "")
    assert records(fill_in_middle(df.limit(0))) == []


def test_custom_markers_and_rates_apply_without_shuffle(spark):
    config = InfillingConfig(50, 50, markers=("<|before|>", "<|after|>", "«between»"))
    df = spark.range(2000).selectExpr(
        "id AS doc_id", "concat('a <P> text, number ', id) AS text"
    )
    transformed_df = fill_in_middle(df, config).withColumn(
        "restored", restore_text(config)
    )
    rows = records(transformed_df)
    assert all(
        row["restored"] == row["text"] for row in rows
    ) and "Exchange" not in get_physical_plan(transformed_df)
    assert Counter(row["form"] for row in rows) == pytest.approx(
        {"plain": 1000, "psm": 500, "spm": 500}, rel=0.12
    )


@pytest.mark.parametrize(
    "markers", [("P", "P", "M"), ("", "S", "M"), ("|P|", "S", "M"), ("ab", "bc", "M")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        InfillingConfig(markers=markers)
