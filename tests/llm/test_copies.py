"""Tests for duplicate handling: heavily repeated rows must not be skewed into a single task."""

from collections import Counter

from holdfast.llm.copies import distinct_texts, number_text_copies, deduplicate_by_id
from holdfast.llm.packing import pack_documents
from holdfast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from holdfast.llm.token_shards import TokenShards
from holdfast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import (
    get_physical_plan,
    records,
    session_setting,
    make_df,
    collect_sorted_tuples,
)

SKEWED_ROWS = [
    *[(i, f"text {i}") for i in range(600)],
    *[(7, "hot")] * 600,
    *[(None, None)] * 600,
]


def test_duplicates_are_removed_or_numbered(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (None, None),
        (None, ""),
        (None, "a"),
    ]
    df = with_clashing_columns(documents(spark, rows), "copies", "copy", "count")
    distinct = [(None, b""), (None, b"a"), (1, b"a"), (1, b"b"), (2, b"a")]
    assert collect_sorted_tuples(distinct_texts(df)) == distinct
    assert Counter(collect_sorted_tuples(number_text_copies(df))) == Counter(
        [*[(*row, 1) for row in distinct], (None, b"", 2), (1, b"a", 2)]
    )


def test_texts_with_unique_ids_are_not_shuffled(spark):
    df = make_df(spark, "doc_id long, text string", [(1, "a"), (2, "a")])
    assert "Exchange" not in get_physical_plan(number_text_copies(df))


def test_deduplicate_by_id_does_not_depend_on_row_order(spark):
    rows = [
        (1, "b", "first"),
        (1, "a", "second"),
        (1, "a", "third"),
        (2, None, None),
        *[(None, "a", None)] * 2,
    ]
    for ordered_rows in (rows, rows[::-1]):
        deduped_df = deduplicate_by_id(
            make_df(
                spark, "doc_id long, text string, source string", ordered_rows
            ).coalesce(1)
        )
        assert collect_sorted_tuples(deduped_df) == [*rows[4:], rows[1], rows[3]]


def test_skewed_rows_are_distributed_across_packing_groups(spark):
    segments = records(
        pack_documents(
            documents(spark, SKEWED_ROWS),
            resolve_tokenizer_path(WORD_TOKENIZER),
            group_documents=225,
        )
    )
    group_sizes = Counter(segment["sequence_id"] >> 32 for segment in segments)
    assert len(segments) == len(SKEWED_ROWS) and max(group_sizes.values()) < 300


def test_skewed_rows_are_written_by_multiple_tasks(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        TokenShards.write(
            documents(spark, SKEWED_ROWS),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            output_dir,
        )
    sizes = [len(shard["doc_ids"]) for shard in records(spark.read.parquet(output_dir))]
    assert sum(sizes) == len(SKEWED_ROWS) and max(sizes) < 300
