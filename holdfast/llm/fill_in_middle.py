"""Fill-in-the-middle (FIM) transformation of training documents (Bavarian et al., 2022).

Each text is split into a prefix, a middle and a suffix. The middle is moved to the end, and a sentinel marker
precedes each segment. Split points are sampled in code points and mapped to byte offsets by ``chunk_memo``,
so no text is decoded. All random values come from a hash of the seed and the id, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunk_memo import MIN_CHUNK_BYTES, ChunkCache
from holdfast.llm.columns import make_text_udf, utf8_bytes, with_struct_fields
from holdfast.llm.texts import TextBatch
from holdfast.llm.workers import broadcast_per_worker

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_COLUMNS = ("n_code_points", "form", "prefix_chars", "middle_chars", "transformed")
_FIELDS = "n_code_points long, form string, prefix_chars long, middle_chars long, transformed binary"


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transformation.

    Attributes:
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents with the suffix before the prefix.
        seed: Random seed. Change it to get different split points, for example for another epoch.
        markers: Sentinel markers for the prefix, the suffix and the middle.
        remembered_chunks: Per-worker cache capacity, in chunks of up to a kilobyte. Does not affect results.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    remembered_chunks: int = 2**15

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100 or not 0 <= self.suffix_first_percent <= 100:
            raise ValueError("shares must lie between 0 and 100 percent")
        if any(len(marker.encode()) > MIN_CHUNK_BYTES for marker in self.markers):
            raise ValueError(f"a marker may have {MIN_CHUNK_BYTES} bytes at most")
        # If markers overlap, the end of a segment plus a marker could form another, making the text unrecoverable.
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        marker_suffixes = [
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        ]
        if has_nested_marker or any(
            marker.startswith(suffix)
            for marker, suffix in product(self.markers, marker_suffixes)
        ):
            raise ValueError(
                "markers must neither contain nor overlap each other or themselves"
            )


def _random_draw_columns(config: InfillingConfig) -> list[Column]:
    """Return two random values for the split points, and the form to use if the text is eligible."""
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    split_draw_a, split_draw_b, sample_draw, order_draw = (
        F.conv(digest.substr(start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)
    )
    fim_form = F.when(
        order_draw % 100 < config.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    return [
        split_draw_a,
        split_draw_b,
        F.when(sample_draw % 100 < config.percent, fim_form).otherwise(PLAIN),
    ]


def _apply_infilling(
    texts: TextBatch,
    *draws: pa.Array,
    memo: Callable[[], ChunkCache],
    markers: list[bytes],
) -> dict:
    rows = []
    for text, outline, split_draw_a, split_draw_b, form in zip(
        texts, memo().outlines(texts), *[draw.to_pylist() for draw in draws]
    ):
        n_code_points = outline.code_points
        if form == PLAIN or not n_code_points or outline.holds_marker:
            rows.append((n_code_points, PLAIN, None, None, text))
            continue
        start_char, end_char = sorted(
            (split_draw_a % (n_code_points + 1), split_draw_b % (n_code_points + 1))
        )
        start_byte = outline.byte_offset(start_char)
        end_byte = outline.byte_offset(end_char)
        prefix, suffix, middle = map(
            bytes.__add__,
            markers,
            (text[:start_byte], text[end_byte:], text[start_byte:end_byte]),
        )
        segments = (
            (prefix, suffix, middle)
            if form == PREFIX_FIRST
            else (suffix, prefix, middle)
        )
        rows.append(
            (n_code_points, form, start_char, end_char - start_char, b"".join(segments))
        )
    return dict(zip(_COLUMNS, map(list, zip(*rows))))


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each ``text`` without a shuffle, adding ``transformed``, its ``form`` and the segment lengths.

    The form ``psm`` is prefix, suffix, middle, and ``spm`` is suffix, prefix, middle. ``n_code_points``,
    ``prefix_chars`` and ``middle_chars`` count code points. Equal split points give an empty middle.

    A document stays ``plain``, with null segment lengths, if it is not sampled, has a null id, already contains
    a marker, or is empty. Null text is treated as empty, and each text is transformed as a single unit
    regardless of length. Duplicate rows get the same result.
    """
    markers = [marker.encode() for marker in config.markers]
    get_cache = broadcast_per_worker(
        documents.sparkSession,
        partial(ChunkCache, capacity=config.remembered_chunks),
        markers,
    )
    infilling_udf = make_text_udf(
        partial(_apply_infilling, memo=get_cache, markers=markers), _FIELDS
    )
    transformed_df = with_struct_fields(
        documents, infilling_udf(utf8_bytes(), *_random_draw_columns(config))
    )
    return transformed_df.withColumn("transformed", F.col("transformed").cast("string"))


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the ``transformed`` and ``form`` columns."""
    prefix_marker, suffix_marker, middle_marker = config.markers
    context = F.substring_index("transformed", middle_marker, 1)
    prefix = F.substring_index(
        F.substring_index(context, prefix_marker, -1), suffix_marker, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, suffix_marker, -1), prefix_marker, 1
    )
    restored_text = F.concat(
        prefix, F.substring_index("transformed", middle_marker, -1), suffix
    )
    return F.when(F.col("form") == PLAIN, F.col("transformed")).otherwise(restored_text)
