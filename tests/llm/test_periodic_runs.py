"""Test grammar expansion, longest common extension (LCE) queries and periodic run detection."""

from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.periodic_runs import RunThresholds, find_periodic_runs, periodic_runs
from holdfast.llm.recompression import Grammar, recompress
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, records

# Recursive repetitions over a small alphabet produce nested and overlapping runs.
SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.builds(
        lambda prefix, unit, repetitions: prefix + (unit * repetitions)[:150],
        inner,
        inner,
        st.integers(1, 7),
    )
    | st.builds(list.__add__, inner, inner),
    max_leaves=6,
)


def flatten_sequences(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), np.int64), np.array(
        [len(sequence) for sequence in sequences]
    )


def expand_symbol(grammar: Grammar, symbol: int) -> list[int]:
    if grammar.lengths[symbol] <= 1:
        return [symbol - 1] * grammar.lengths[symbol]
    return (
        expand_symbol(grammar, grammar.heads[symbol])
        + expand_symbol(grammar, grammar.tails[symbol]) * grammar.repeats[symbol]
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(deadline=None, max_examples=60)
@given(st.lists(SEQUENCES.map(lambda sequence: sequence[:40]), min_size=1, max_size=3))
def test_grammar_round_trips_and_answers_all_lce_queries(sequences):
    grammar = recompress(*flatten_sequences(sequences))
    assert [expand_symbol(grammar, root) for root in grammar.roots] == sequences
    queries = [
        (seq_idx, *pair)
        for seq_idx, sequence in enumerate(sequences)
        for pair in product(range(len(sequence) + 1), repeat=2)
    ]
    expected_forward = [
        len(commonprefix([sequences[seq_idx][i:], sequences[seq_idx][j:]]))
        for seq_idx, i, j in queries
    ]
    expected_backward = [
        len(commonprefix([sequences[seq_idx][:i][::-1], sequences[seq_idx][:j][::-1]]))
        for seq_idx, i, j in queries
    ]
    assert grammar.forward(*np.array(queries).T).tolist() == expected_forward
    assert grammar.backward(*np.array(queries).T).tolist() == expected_backward


@pytest.mark.parametrize(
    "sequence",
    [[0] * 100_000, [0, 1, 2, 1] * 25_000, fibonacci_word(100_000)],
    ids=range(3),
)
def test_repetitive_sequences_produce_small_shallow_grammars(sequence):
    grammar = recompress(*flatten_sequences([sequence]))
    assert len(grammar.heads) < 150 and grammar.height < 50


@settings(deadline=None, max_examples=200)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=4),
    st.sampled_from([(6, 4), (2, 2), (11, 3)]),
)
def test_runs_match_brute_force_and_respect_sequence_boundaries(sequences, thresholds):
    expected = [
        [seq_idx, *run]
        for seq_idx, sequence in enumerate(sequences)
        for run in brute_force.periodic_runs(sequence, *thresholds)
    ]
    assert (
        periodic_runs(
            *flatten_sequences(sequences), RunThresholds(*thresholds)
        ).T.tolist()
        == expected
    )


def test_many_overlapping_runs_match_brute_force():
    sequence = fibonacci_word(3000)
    actual = periodic_runs(*flatten_sequences([sequence]), RunThresholds(2, 2))[
        1:
    ].T.tolist()
    assert (
        list(map(tuple, actual)) == brute_force.periodic_runs(sequence, 2, 2)
        and len(actual) > 2000
    )


def test_run_threshold_boundaries_and_tie_breaking(spark):
    cases = {
        "a a a a a": ([], None, "a a a a a"),
        "x a\ta a\na a  a A": ([(1, 6, 1)], 0, "x a A"),
        "a b a b a b a": ([], None, "a b a b a b a"),
        "a b a b a b a b c d c d c d c d": ([(0, 8, 2), (8, 8, 2)], 0, "a b c d"),
        "no no no no no no stop "
        * 4: ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], 0, "no stop"),
        "a b a b a b a b c d e c d e c d e c d e c": (
            [(0, 8, 2), (8, 13, 3)],
            1,
            "a b c d e",
        ),
    }
    for row in records(find_periodic_runs(documents(spark, enumerate(cases)))):
        runs, strongest_idx, collapsed = cases[row["text"]]
        assert ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) == (
            runs,
            collapsed,
        )
        assert row["strongest_run"] == (
            None if strongest_idx is None else row["runs"][strongest_idx]
        )


def test_edge_cases_match_brute_force_without_a_shuffle(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é é " * 4,
        "x x " * 6,
        f"{make_prose(0, 9000)} " + f"{make_prose(1, 2500)} " * 5,
    ]
    rows = [(None, text) for text in texts] + [(1, texts[-2])] * 2
    df = with_clashing_columns(
        documents(spark, rows), "runs", "collapsed", "strongest_run", "best", "run"
    )
    actual = records(find_periodic_runs(df))
    expected = {text: brute_force.collapse_runs_reference(text) for text in texts}
    assert len(actual) == len(rows) and all(
        row.items() >= expected[row["text"]].items() for row in actual
    )
    assert {row["best"] for row in actual} == {"theirs"}
    assert records(find_periodic_runs(df.limit(0))) == []
    assert "Exchange" not in get_physical_plan(
        find_periodic_runs(spark.range(1).selectExpr("string(id) AS text"))
    )


def test_very_long_run_is_not_split(spark):
    [row] = records(
        find_periodic_runs(documents(spark, [(1, "ha " * 400_000)])).drop("text")
    )
    assert (row["runs"], row["collapsed"]) == (
        [{"start": 0, "length": 400_000, "period": 1}],
        "ha",
    )


def test_rejects_min_periods_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunThresholds(min_periods=1)
