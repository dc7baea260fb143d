"""Test that each pipeline stage affects the packed output, using synthetic documents and benchmark data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm.queries import WORD_TOKENIZER
from holdfast.scratch import materialize, get_shared_folder
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VARIED_SYLLABLES,
    documents,
    replace_random_words,
    make_prose,
    with_clashing_columns,
)
from tests.support import records, make_df

CLEAN_TEXTS = [make_prose(seed, 300, VARIED_SYLLABLES) for seed in range(5)]
SHARED = make_prose(10, 60, VARIED_SYLLABLES)
QUESTION = make_prose(11, 15, VARIED_SYLLABLES)
LONG = make_prose(12, 40_000, VARIED_SYLLABLES)
ROWS = [
    (1, CLEAN_TEXTS[0]),
    (1, CLEAN_TEXTS[0]),
    (2, CLEAN_TEXTS[0]),
    (3, replace_random_words(CLEAN_TEXTS[0], 0, 2)),
    (4, f"{CLEAN_TEXTS[1]}({SHARED})"),
    (5, f"{CLEAN_TEXTS[2]}[{SHARED}]"),
    (6, f"{CLEAN_TEXTS[3]} {QUESTION}"),
    (7, "buy it now " * 100),
    (8, LONG),
    (None, CLEAN_TEXTS[4]),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
EXPECTED_TEXTS = {
    1: CLEAN_TEXTS[0],
    4: f"{CLEAN_TEXTS[1]}({SHARED})",
    5: f"{CLEAN_TEXTS[2]}[]",
    8: LONG,
    None: CLEAN_TEXTS[4],
}


def write_tables(spark, folder: Path, rows: list) -> str:
    df = with_clashing_columns(
        documents(spark, rows), "kept", "component_id", "remainder", "n_words", "offset"
    )
    df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, "item_id long, text string", [(0, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def test_each_stage_preserves_schema_and_drops_expected_rows(spark, tables):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables))
        assert docs_df.dtypes == expected_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [9, 6, 6, 5]
    assert {row["doc_id"]: row["text"] for row in records(docs_df)} == EXPECTED_TEXTS
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs_df))
    assert all(row["kept"] == row["n_words"] == "theirs" for row in records(docs_df))


def test_run_packs_retained_documents_and_cleans_up_intermediate_files(spark, tables):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())
    packed_ids = dict.fromkeys(EXPECTED_TEXTS, b"")
    for piece in records(corpus_pipeline.run(spark, tables).orderBy("piece")):
        packed_ids[piece["doc_id"]] += piece["ids"]
    for doc_id, text in EXPECTED_TEXTS.items():
        assert packed_ids[doc_id] == pack_token_ids(
            [*token_ids(WORD_TOKENIZER, text), 0]
        )
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 1


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))) == []


def test_downstream_stages_handle_null_empty_and_fully_removed_texts(spark, tmp_path):
    rows = [
        (1, f"{CLEAN_TEXTS[0]} {SHARED}"),
        (2, SHARED),
        (3, None),
        (4, None),
        (5, ""),
        (6, ""),
        (None, None),
    ]
    tables = write_tables(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs_df = materialize(stage(spark, docs_df, tables))
    assert {row["doc_id"]: row["text"] for row in records(docs_df)} == dict(rows) | {
        2: ""
    }
    pieces = records(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).filter(
            "doc_id IS DISTINCT FROM 1"
        )
    )
    assert [piece["ids"] for piece in pieces] == [pack_token_ids([0])] * 6
