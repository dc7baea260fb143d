"""Test the built-in corpus queries against the shared test tables."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import ceil

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.definitions import BENCHMARK_OVERLAP_SQL, NEAR_DUPLICATE_GROUPS_SQL
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, read_stored_rows
from tests.support import assert_same_rows, records, collect_sorted_tuples


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_stored_rows(spark, folder))
    )


def test_quality_rules_agree_with_labels(spark, folder, texts):
    results = collect_by_id(queries.document_quality(spark, folder))
    assert all(
        results[doc_id].items() >= brute_force.compute_word_statistics(text).items()
        for doc_id, text in texts.items()
    )
    kept_by_label = {0: [], 1: [], None: []}
    for label in read_stored_rows(spark, folder, "labels"):
        if not results[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(results[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.6


def test_page_texts_extracts_article_content(spark, folder):
    actual = collect_by_id(queries.page_texts(spark, folder), "page_id")
    for page in read_stored_rows(spark, folder, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]]["text"] == "\n".join(filter(None, blocks))


def test_url_verdicts_use_longest_matching_rule_or_reputation(spark, folder):
    rows = records(queries.url_verdicts(spark, folder))
    assert len(rows) == len(read_stored_rows(spark, folder, "pages"))
    for row in rows:
        matching_rules = [
            (str(rule), rule.verdict)
            for rule in queries.URL_RULES
            if f".{row['host']}".endswith(f".{rule.host}")
            and row["path"].startswith(rule.path)
        ]
        reputation_fallback = (None, "block" if row["bad_rate_low"] > 0.5 else "allow")
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, key=lambda match: len(match[0]), default=reputation_fallback
        )


def test_token_lengths_count_every_document(spark, folder, texts):
    expected = Counter(
        len(brute_force.token_ids(queries.BYTE_TOKENIZER, text))
        for text in texts.values()
    )
    assert (
        dict(
            collect_sorted_tuples(
                queries.token_lengths(spark, folder).select("n_tokens", "n_documents")
            )
        )
        == expected
    )


def test_benchmark_overlap_matches_sql_and_brute_force(spark, folder, sql, texts):
    overlap_df = queries.benchmark_overlap(spark, folder)
    assert_same_rows(overlap_df, sql.run(BENCHMARK_OVERLAP_SQL))
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(spark, folder, "benchmark")
    ]
    for doc_id, *metrics in collect_sorted_tuples(overlap_df):
        n_words, n_hit, item_ids, contaminated = brute_force.detect_contamination(
            texts[doc_id], items
        ).values()
        assert metrics == [
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        ]


def test_near_duplicate_groups_match_sql_and_brute_force(spark, folder, sql, texts):
    groups_df = queries.near_duplicate_groups(spark, folder)
    assert_same_rows(groups_df, sql.run(NEAR_DUPLICATE_GROUPS_SQL))
    assert Counter(
        collect_sorted_tuples(groups_df)
    ) == brute_force.near_duplicate_components(list(texts.items()))


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = brute_force.remove_repeated_spans(list(texts.items()))
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == [
        (
            doc_id,
            row["n_bytes"],
            row["n_removed"],
            len(row["removed_spans"]),
            sha256(row["remainder"]).hexdigest(),
        )
        for doc_id, row in expected.items()
    ]


def test_packed_pieces_use_near_optimal_sequence_count(spark, folder, texts):
    tokens_by_doc = {
        doc_id: [*brute_force.token_ids(queries.WORD_TOKENIZER, text), 0]
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for piece in records(queries.packed_pieces(spark, folder).orderBy("offset")):
        piece_tokens = tokens_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + 2048
        ]
        assert (piece["length"], piece["ids_crc32"]) == (
            len(piece_tokens),
            zlib.crc32(brute_force.pack_token_ids(piece_tokens)),
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= ceil(sequence_lengths.total() / 2048) + 1


def test_language_predictions_are_accurate_on_held_out_documents(spark, folder):
    predictions = collect_by_id(queries.predicted_languages(spark, folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labelled_rows = [
        row for row in read_stored_rows(spark, folder) if row["text"] and row["lang"]
    ]
    held_out_rows = [
        row for row in labelled_rows if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.98
    )


def test_stored_tokens_round_trip(spark, folder, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*brute_force.token_ids(queries.BYTE_TOKENIZER, text), 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(brute_force.pack_token_ids(ids)))
        )
        start += len(ids)
    assert collect_sorted_tuples(queries.stored_tokens(spark, folder)) == expected


def test_minhash_groups_match_brute_force(spark, folder, texts):
    expected = brute_force.near_duplicate_components(
        list(texts.items()), shingle_words=3, percent=85
    )
    assert collect_sorted_tuples(queries.minhash_groups(spark, folder)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_infilling_examples_match_reference_and_round_trip(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        *metadata, transformed = brute_force.fill_in_middle_reference(
            doc_id, text
        ).values()
        expected.append(
            (
                doc_id,
                *metadata,
                *[
                    sha256(value.encode()).hexdigest()
                    for value in (transformed, text or "")
                ],
            )
        )
    assert collect_sorted_tuples(queries.infilling_examples(spark, folder)) == expected
