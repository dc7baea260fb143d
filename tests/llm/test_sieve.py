"""The Bloom filter lets most rows skip the join without changing the result."""

import pytest

from holdfast.llm import sieve
from holdfast.llm.sieve import approximate_semi_join, exact_anti_join
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.parametrize(
    ("most_keys", "passing"),
    [(1000, 300), (10, 2001)],
    ids=["filtered", "too many keys"],
)
def test_semi_join_has_no_false_negatives_and_anti_join_is_exact(
    spark, monkeypatch, most_keys, passing
):
    monkeypatch.setattr(sieve, "_MAX_KEYS", most_keys)
    left_keys = [None, *range(-1000, 1000)]
    right_keys = range(-1000, 1000, 20)
    left_df = make_df(
        spark, "text string, doc_id int", [("", key) for key in left_keys]
    )
    right_df = make_df(spark, "doc_id long", zip(right_keys))
    candidate_keys = {
        key
        for _, key in collect_sorted_tuples(
            approximate_semi_join(left_df, right_df, "doc_id")
        )
    }
    assert set(right_keys) <= candidate_keys and len(candidate_keys) <= passing
    assert collect_sorted_tuples(exact_anti_join(left_df, right_df, "doc_id")) == [
        ("", key) for key in left_keys if key not in right_keys
    ]
