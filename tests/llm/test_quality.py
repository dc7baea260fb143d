"""Test word statistics and the compression ratio bands that separate prose from repetitive and random text."""

import base64
import random
from itertools import pairwise, product
from math import log, nextafter

import pytest
import zstandard

from holdfast.llm.quality import CompressionBands, fit_bands, judge_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VARIED_SYLLABLES,
    collect_by_id,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan, records


def make_random_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def make_repetitive_text(n_lines: int) -> str:
    return "\n".join(f"item-number-{i:06d} ........" for i in range(n_lines))


def test_word_statistics_match_brute_force(spark):
    repetition_cases = [
        "a b c a b c d",
        "a a a a",
        "one\n\n\none\n \n \none \none\r",
        "#a|b <c> 100% $5 &*",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetition_cases,
        make_prose(1, 49),
        make_prose(2, 50),
        make_prose(3, 120_000),
        "y" * 5000 + " " + "y" * 4999 + "z",
    ]
    results = collect_by_id(judge_quality(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert (
            results[doc_id].items() >= brute_force.compute_word_statistics(text).items()
        )
        assert not (results[doc_id]["base_failed"] and results[doc_id]["kept"])
    assert results[0]["compression_ratio"] == results[1]["compression_ratio"] == 1


def test_at_most_half_the_words_may_repeat(spark):
    repeated_text = " ".join([f"r{i}" for i in range(15)] * 2)
    texts = [
        repeated_text + "".join(f" u{i}" for i in range(n_unique))
        for n_unique in (30, 29)
    ]
    results = collect_by_id(judge_quality(documents(spark, enumerate(texts))))
    assert [results[doc_id]["base_failed"] for doc_id in (0, 1)] == [False, True]


def test_bands_accept_prose_of_any_length_and_reject_low_quality_text(spark):
    texts_by_band = {
        "within": [
            make_prose(n_words, n_words, VARIED_SYLLABLES)
            for n_words in (60, 400, 30_000)
        ]
    }
    texts_by_band |= {
        "repetitive": [make_repetitive_text(60), make_repetitive_text(3000)],
        "incompressible": [make_random_text(60), make_random_text(3000)],
    }
    results = records(
        judge_quality(
            documents(
                spark, [(0, text) for texts in texts_by_band.values() for text in texts]
            )
        )
    )
    for row in results:
        assert row["text"] in texts_by_band[row["band"]] and not row["base_failed"]
        assert row["kept"] == (row["band"] == "within")


def test_chunk_checks_reject_low_quality_text_with_normal_overall_ratio(spark):
    [row] = records(
        judge_quality(
            documents(
                spark, [(0, make_random_text(400) + "\n" + make_repetitive_text(220))]
            )
        )
    )
    min_ratio, max_ratio = CompressionBands().at(len(row["text"]))
    assert min_ratio < row["compression_ratio"] < max_ratio
    assert (
        row["n_repetitive_chunks"]
        and row["n_incompressible_chunks"]
        and not row["kept"]
    )


def test_fitted_bands_accept_non_latin_script(spark):
    syllables = "на ко ли ра ст во пре мы да то".split()
    train_df = documents(
        spark,
        [(seed, make_prose(seed, 60 + 25 * seed, syllables)) for seed in range(60)],
    )
    test_df = documents(
        spark, [(0, make_prose(99, 700, syllables)), (1, make_repetitive_text(300))]
    )
    assert not collect_by_id(judge_quality(test_df))[0]["kept"]
    results = collect_by_id(judge_quality(test_df, fit_bands(train_df)))
    assert results[0]["kept"] and not results[1]["kept"]
    assert fit_bands(documents(spark, [])) == CompressionBands()


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (1, "c d e"), (1, "c d e")]])
def test_preserves_all_rows_and_unrelated_columns(spark, rows):
    result_df = judge_quality(
        with_clashing_columns(documents(spark, rows), "KEPT", "n_words", "band")
    )
    assert sorted(
        (row["n_words"], row["kept"], row["a.b"]) for row in records(result_df)
    ) == [(len(text.split()), False, "dotted") for _, text in rows]


def test_filtering_on_kept_column_evaluates_udf_once(spark):
    assert (
        get_physical_plan(
            judge_quality(documents(spark, [(0, "a")])).filter("kept")
        ).count("ArrowEvalPython")
        == 1
    )


def reference_quality_result(text: str, bands: CompressionBands) -> dict:
    def compare_to_band(data: bytes) -> int:
        """Return -1, 0 or 1 for a ratio below, within or above the band interpolated from the two nearest limits."""
        size = min(max(len(data), bands.limits[0][0]), bands.limits[-1][0])
        lower, upper = next(
            pair for pair in pairwise(bands.limits) if size <= pair[1][0]
        )
        weight = log(size / lower[0], upper[0] / lower[0])
        min_ratio, max_ratio = (
            low + weight * (high - low) for low, high in zip(lower[1:], upper[1:])
        )
        return (reference_compression_ratio(data) > max_ratio) - (
            reference_compression_ratio(data) < min_ratio
        )

    data = text.encode()
    chunk_labels = [
        compare_to_band(data[: start + 1024][-1024:])
        for start in range(0, len(data), 1024)
        if len(data) >= 1024
    ]
    is_within_band = compare_to_band(data) == 0 and len(
        chunk_labels
    ) - chunk_labels.count(0) <= 0.4 * len(chunk_labels)
    return {
        "compression_ratio": reference_compression_ratio(data),
        "n_chunks": len(chunk_labels),
        "n_repetitive_chunks": chunk_labels.count(-1),
        "n_incompressible_chunks": chunk_labels.count(1),
        "kept": is_within_band
        and not brute_force.compute_word_statistics(text)["base_failed"],
    }


def reference_compression_ratio(data: bytes) -> float:
    return len(zstandard.compress(data, 3)) / len(data)


def test_ratios_chunk_counts_and_filter_decisions_match_reference(spark):
    sizes = product((30, 200, 900), (0, 20, 150), (0, 20, 150))
    texts = [
        f"{make_prose(n_prose, n_prose, VARIED_SYLLABLES)} {make_random_text(n_random)} {make_repetitive_text(n_repetitive)}"
        for n_prose, n_random, n_repetitive in sizes
    ]
    rows = records(
        judge_quality(documents(spark, enumerate([*texts, "x" * 1024, "x" * 2048])))
    )
    assert all(
        row.items() >= reference_quality_result(row["text"], CompressionBands()).items()
        for row in rows
    )
    assert {row["band"] for row in rows} == {"within", "repetitive", "incompressible"}


def test_band_limits_are_inclusive(spark):
    text = make_prose(1, 100, VARIED_SYLLABLES)
    ratio = reference_compression_ratio(text.encode())
    df = documents(spark, [(1, text)])
    limits_by_band = {
        "within": (ratio, ratio),
        "repetitive": (nextafter(ratio, 1), 1),
        "incompressible": (0, nextafter(ratio, 0)),
    }
    for band, limits in limits_by_band.items():
        assert (
            judge_quality(df, CompressionBands(((128, *limits),))).first().band == band
        )
