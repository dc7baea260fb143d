"""Quality filters based on word statistics and the expected compression ratio of ordinary prose.

Repetitive text, such as lists, tables and symbol runs, compresses better than prose of the same length.
Encoded or random data compresses worse. Longer texts always compress better, so the thresholds depend on
length. Fixed-size chunks are also checked, because the two kinds of noise can average out over a document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import HashIndex
from holdfast.llm.columns import make_text_udf, utf8_bytes, with_struct_fields
from holdfast.llm.texts import NOT_SPACE, TextBatch, WordBatch, build_byte_class_table

# (length in bytes, min ratio, max ratio) for compressed synthetic prose in Latin script. Real prose,
# especially technical prose, is more repetitive, so calibrate bands for it with ``fit_bands``.
LATIN_PROSE_LIMITS = (
    (128, 0.560, 1.000),
    (256, 0.540, 0.860),
    (512, 0.510, 0.760),
    (1024, 0.490, 0.700),
    (2048, 0.458, 0.660),
    (4096, 0.432, 0.630),
    (8192, 0.408, 0.610),
    (16384, 0.390, 0.600),
    (65536, 0.360, 0.580),
    (1048576, 0.280, 0.560),
)

_SPACE = build_byte_class_table(rb"[\x20\x09-\x0D]")
_SYMBOL = build_byte_class_table(rb"[#*$%&|<>]")
_CONTINUATION = build_byte_class_table(rb"[\x80-\xBF]")
_REPEAT_WINDOW = 3

_WORD_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_COMPRESSION_FIELDS = "compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, band string"


@dataclass(frozen=True)
class CompressionBands:
    """Accepted ranges of the compression ratio (compressed size / original size).

    Attributes:
        limits: ``(bytes, min_ratio, max_ratio)`` in ascending order of length. Limits are interpolated on
            log length and clamped at both ends.
        chunk_bytes: The chunk size. The last chunk is aligned to the end of the text so all have the same length.
        outlying_chunk_share: The maximum fraction of chunks allowed outside their band.
        level: The zstandard level that the limits were measured with.
    """

    limits: tuple[tuple[int, float, float], ...] = LATIN_PROSE_LIMITS
    chunk_bytes: int = 1024
    outlying_chunk_share: float = 0.4
    level: int = 3

    def at(self, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratio for texts of the given length."""
        lengths, min_ratios, max_ratios = zip(*self.limits)
        log_length = np.log(np.maximum(length, 1))
        knots = np.log(lengths)
        return np.interp(log_length, knots, min_ratios), np.interp(
            log_length, knots, max_ratios
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeats(words: WordBatch) -> np.ndarray:
    starts = words.gram_starts(_REPEAT_WINDOW)
    ngram_hashes = words.gram_hashes(_REPEAT_WINDOW)[starts] + words.owners[
        starts
    ].view(np.uint64)
    sorted_hashes = np.sort(ngram_hashes)
    repeated, _ = HashIndex(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ).find(ngram_hashes)
    in_repeat = np.zeros(len(words.hashes), bool)
    in_repeat[starts[repeated, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(words.owners[in_repeat], minlength=len(words.counts))


def _word_statistics(texts: TextBatch) -> dict:
    words = WordBatch.of(texts, NOT_SPACE)
    return {
        "n_words": words.counts,
        "word_chars": texts.lengths - texts.count(_SPACE) - texts.count(_CONTINUATION),
        "n_symbols": texts.count(_SYMBOL),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_words_in_repeats(words),
    }


def _compression_statistics(texts: TextBatch, bands: CompressionBands) -> dict:
    compress = zstandard.ZstdCompressor(level=bands.level).compress
    chunk_size = bands.chunk_bytes
    min_size, max_size = (float(limit) * chunk_size for limit in bands.at(chunk_size))

    def measure_compression(text: bytes) -> tuple[int, int, int, int]:
        starts = (
            [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
            if len(text) >= chunk_size
            else []
        )
        sizes = [len(compress(text[start : start + chunk_size])) for start in starts]
        n_below = sum(size < min_size for size in sizes)
        n_above = sum(size > max_size for size in sizes)
        return len(compress(text)), len(sizes), n_below, n_above

    compressed_sizes, n_chunks, n_below, n_above = np.array(
        [measure_compression(text) for text in texts]
    ).T
    ratio = np.where(
        texts.lengths > 0, compressed_sizes / np.maximum(texts.lengths, 1), 1.0
    )
    min_ratios, max_ratios = bands.at(texts.lengths)
    too_many_outliers = n_below + n_above > bands.outlying_chunk_share * n_chunks
    band = np.select(
        [
            ratio < min_ratios,
            ratio > max_ratios,
            too_many_outliers & (n_below >= n_above),
            too_many_outliers,
        ],
        ["repetitive", "incompressible", "repetitive", "incompressible"],
        "within",
    )
    return {
        "compression_ratio": ratio,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
        "band": band,
    }


def judge_quality(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each ``text``, in one scan and without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any word trigram that occurs more than once in the text.
    - ``compression_ratio``, the total chunk count, and the counts of chunks below and above their band.
    - ``band``: ``within``, ``repetitive`` or ``incompressible``.
    - ``base_failed``: too few words, or too many words in repeated trigrams.
    - ``kept``: the base rules pass and the text is within its bands.

    A null or empty text has no words and a ratio of 1, and is not kept. Long texts are never truncated,
    and rows are evaluated independently, so duplicate rows get the same result. A value exactly at its
    threshold passes.
    """
    stats_udf = make_text_udf(
        lambda texts: _word_statistics(texts) | _compression_statistics(texts, bands),
        f"{_WORD_FIELDS}, {_COMPRESSION_FIELDS}",
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    stats_df = with_struct_fields(documents, stats_udf(utf8_bytes())).drop(
        "base_failed", "kept"
    )
    return stats_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (F.col("band") == "within")}
    )


def fit_bands(
    reference_df: DataFrame, tail_fraction: float = 0.001, margin: float = 0.02
) -> CompressionBands:
    """Fit bands to known-good texts, for a script or genre that the defaults do not suit.

    Texts are bucketed by length in powers of two. Each bucket's ratio range excludes ``tail_fraction`` of its
    texts at each end and is then widened by ``margin``. Returns the default bands if there is no non-empty text.
    """
    stats_udf = make_text_udf(
        partial(_compression_statistics, bands=CompressionBands()), _COMPRESSION_FIELDS
    )
    ratios_df = reference_df.filter(F.length(utf8_bytes()) > 0).select(
        F.round(F.log2(F.length(utf8_bytes()))).cast("int").alias("power"),
        stats_udf(utf8_bytes()).compression_ratio.alias("ratio"),
    )
    quantiles = sorted(
        ratios_df.groupBy("power")
        .agg(F.percentile_approx("ratio", [tail_fraction, 1 - tail_fraction]))
        .collect()
    )
    limits = tuple(
        (2**power, min_ratio - margin, max_ratio + margin)
        for power, (min_ratio, max_ratio) in quantiles
    )
    return CompressionBands(limits or LATIN_PROSE_LIMITS)
