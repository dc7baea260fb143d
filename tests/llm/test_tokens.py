"""The word cache never changes token IDs, and the length histogram is exact."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import tokens
from holdfast.llm.length_histogram import (
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from holdfast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from holdfast.llm.texts import TextBatch
from holdfast.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import records, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *"  \n\t.,;!'0asSTéÉΣİß\u0301\u00a0\u2003\u0085\u3000\x1c²漢ᄀ\u1161🙂",
    "'ll",
    "'s",
    "<|endoftext|>",
    " word",
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        st.text(),
    ),
    min_size=1,
)


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    return [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def named_encoder(request):
    return request.param, Encoder(
        Path(resolve_tokenizer_path(request.param)).read_text()
    )


@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_token_ids_match_full_text_tokenization(named_encoder, texts):
    name, encoder = named_encoder
    assert encode_to_lists(encoder, texts) == [token_ids(name, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(named_encoder, monkeypatch):
    name, encoder = named_encoder
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    for seed in range(20):
        assert encode_to_lists(encoder, [make_prose(seed, 200)]) == [
            token_ids(name, make_prose(seed, 200))
        ]


def test_unknown_tokenizer_config_falls_back_to_full_text_tokenization():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_to_lists(Encoder(json.dumps(config)), EDGE_CASE_TEXTS) == expected


def test_histogram_totals_quantiles_and_truncation_are_exact(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_prose(seed % 7, 3 * (seed % 7)) for seed in range(31)],
        make_prose(0, 50_000),
    ]
    lengths = sorted(len(token_ids(BYTE_TOKENIZER, text)) for text in texts)
    df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "n_tokens", "step"
    )
    histogram_df = length_histogram(df, resolve_tokenizer_path(BYTE_TOKENIZER))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    assert collect_sorted_tuples(histogram_df) == [
        (
            length,
            lengths.count(length),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            count_retained_tokens(length),
            sum(other <= length for other in lengths) / 40,
            40,
            sum(lengths),
        )
        for length in sorted(set(lengths))
    ]
    quantiles = {
        0.0: lengths[0],
        0.5: lengths[19],
        0.51: lengths[20],
        0.975: lengths[38],
        1.0: lengths[39],
    }
    assert (
        dict(collect_sorted_tuples(length_quantiles(histogram_df, list(quantiles))))
        == quantiles
    )
    limits = [0, lengths[20], 2048, 10**10]
    assert collect_sorted_tuples(truncation_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(lengths) - count_retained_tokens(limit),
            count_retained_tokens(limit),
        )
        for limit in limits
    ]


def test_empty_input_returns_empty_histogram(spark):
    histogram_df = length_histogram(
        documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    assert records(histogram_df) == records(length_quantiles(histogram_df, [0.5])) == []
