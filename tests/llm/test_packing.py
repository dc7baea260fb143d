"""Test that sum-of-squares bin packing places every token exactly once."""

import random
from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm.packing import assemble_sequences, pack_documents, place_pieces
from holdfast.llm.queries import WORD_TOKENIZER
from holdfast.llm.tokens import resolve_tokenizer_path
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import records, collect_sorted_tuples


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.booleans())
def test_each_placement_minimizes_sum_of_squares(lengths, always_allow_new_bin):
    def sum_of_squares(bin_loads: Counter) -> int:
        return sum(
            count**2 for load, count in Counter(bin_loads.values()).items() if load < 12
        )

    loads = Counter()
    for length, sequence_id, offset in zip(
        lengths, *place_pieces(np.array(lengths, int), 12, always_allow_new_bin)
    ):
        candidates = [bin_id for bin_id, load in loads.items() if load + length <= 12]
        if always_allow_new_bin or not candidates:
            candidates.append(len(loads))
        costs = {
            bin_id: sum_of_squares(loads + Counter({bin_id: length}))
            for bin_id in candidates
        }
        assert (
            costs[sequence_id] == min(costs.values()) and offset == loads[sequence_id]
        )
        loads[sequence_id] += length


def test_sequences_contain_every_token_once_and_are_nearly_full(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, make_prose(0, 20_000)]
    texts += [make_prose(seed, rng.randint(1, 40)) for seed in range(900)]
    rows = [*enumerate(texts), (None, "no id"), *[(0, "the same row")] * 800]
    df = with_clashing_columns(
        documents(spark, rows), "length", "group", "offset", "ids"
    )
    packed_df = pack_documents(
        df, resolve_tokenizer_path(WORD_TOKENIZER), capacity=64, group_documents=300
    )
    pieces = records(packed_df)

    expected = Counter()
    for doc_id, text in rows:
        ids = [*token_ids(WORD_TOKENIZER, text), 0]
        for start in range(0, len(ids), 64):
            piece_tokens = ids[start : start + 64]
            expected[
                doc_id,
                start // 64,
                start,
                len(piece_tokens),
                pack_token_ids(piece_tokens),
            ] += 1
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected

    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df))
    }
    assert all(
        len(row["ids"]) == 4 * row["length"] <= 4 * 64 for row in sequences.values()
    )
    assert all(
        len(set(row["offsets"])) == len(row["doc_ids"]) for row in sequences.values()
    )
    assert all(
        sequences[piece["sequence_id"]]["ids"].startswith(
            piece["ids"], 4 * piece["offset"]
        )
        for piece in pieces
    )
    assert len(sequences) <= 1.02 * ceil(sum(piece["length"] for piece in pieces) / 64)

    repacked_df = pack_documents(
        df.repartition(5),
        resolve_tokenizer_path(WORD_TOKENIZER),
        capacity=64,
        group_documents=300,
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_empty_input_returns_no_sequences(spark):
    assert (
        records(
            assemble_sequences(
                pack_documents(
                    documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
                )
            )
        )
        == []
    )


def test_ties_are_broken_by_best_fit():
    # The open bins have room for 5 and 4 tokens, and the last piece gives the same sum of squares in either.
    sequence_ids, offsets = place_pieces(np.array([7, 8, 2]), 12, opens_freely=True)
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1], [0, 0, 8])


def test_replacing_ids_with_checksums_does_not_change_packing(spark):
    df = documents(spark, [(seed, make_prose(seed, seed)) for seed in range(60)])
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    expected_df = pack_documents(df, tokenizer_path, capacity=64).withColumn(
        "ids", F.crc32("ids")
    )
    assert collect_sorted_tuples(
        pack_documents(df, tokenizer_path, capacity=64, with_ids=False)
    ) == collect_sorted_tuples(expected_df)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(LookupError, match="set TOKENIZER_DIR"):
        resolve_tokenizer_path(WORD_TOKENIZER)
