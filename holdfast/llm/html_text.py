"""Main content extraction from HTML using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Normalize each line's text-to-tag ratio to a *density* from 0 to 1, so that even short plain lines score high.
2. Smooth the densities with a Gaussian kernel. This raises the score of a link surrounded by prose and lowers
   that of a word surrounded by links. Multiply the result by the markup-based weights from ``html_hints``.
3. Find a threshold with two-means clustering. Consecutive lines above it form the page's content regions.
4. Expand the highest-scoring region to include regions that share its element or headline, and substantial
   regions that immediately follow it. Headings are kept or dropped with the text they introduce.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from holdfast.llm.columns import make_text_udf, utf8_bytes, with_struct_fields
from holdfast.llm.html_hints import compute_line_weights
from holdfast.llm.html_lines import (
    CONTAINERS,
    HEADINGS,
    ROOT_TAGS,
    Element,
    Line,
    LineReader,
)
from holdfast.llm.texts import TextBatch

# Characters per element at which a line's density is 0.5.
_CHARACTERS_PER_TAG = 20

# Cap on the tag penalty per line, since a long line is prose regardless of its markup.
_MAX_TAGS = 8

# During smoothing, a line gains one unit of self-weight per this many characters.
_CHARACTERS_PER_VOTE = 80

# Container score multiplier, applied once for an <article> tag and once for having a headline.
_LANDMARK_WEIGHT = 3

# Minimum size of a following region, as a fraction of the article's text, to count as a continuation.
_CONTINUATION_SHARE = 0.25


def smooth(
    values: np.ndarray, sigma: float, extra_self_weights: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute a Gaussian moving average with optional extra self-weights, renormalizing the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    totals, weights = (
        np.convolve(signal, kernel)[radius:-radius]
        for signal in (values, np.ones(len(values)))
    )
    return (totals + extra_self_weights * values) / (weights + extra_self_weights)


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the upper two-means cluster. One centroid is fixed at zero; the other starts at the maximum."""
    is_upper = values > values.max() / 2
    while (
        is_upper.any()
        and (reassigned := ~is_upper & (values > values[is_upper].mean() / 2)).any()
    ):
        is_upper |= reassigned
    return is_upper


def _enclosing_containers(element: Element) -> Iterator[Element]:
    """Yield an element's enclosing containers, innermost first, including the element itself if it is a container."""
    while element:
        yield element.container
        element = element.container.parent


def _before(values: np.ndarray) -> np.ndarray:
    return np.append(0, values.cumsum())


def _count_penalized_tags(line: Line) -> int:
    """Count the tags that lower a line's density. Emphasis and table value styling are exempt, as is at least one tag."""
    if (
        line.block.tag in ("td", "th")
        and line.block.end - line.block.first == 1
        and not line.link_share
    ):
        return 0
    return max(line.tags - max(line.stressed, 1), 0)


class _Page:
    """A page's lines, scored by text density and classified as content or boilerplate."""

    def __init__(self, reader: LineReader, sigma: float) -> None:
        self._lines, self._blocks = lines, blocks = reader.lines, reader.blocks
        lengths, link_shares = np.array(
            [(len(line.text), line.link_share) for line in lines]
        ).T
        # Inline links are part of the sentence, so penalize them less than proportionally.
        prose_lengths = lengths * np.sqrt(1 - link_shares)
        densities = prose_lengths / (lengths + _CHARACTERS_PER_TAG * self._tags())

        self._factors = compute_line_weights(lines, blocks, prose_lengths)
        scores = np.zeros(len(lines))
        if (is_scored := self._factors > 0).any():
            scores[is_scored] = smooth(
                densities[is_scored],
                sigma,
                prose_lengths[is_scored] / _CHARACTERS_PER_VOTE,
            )
        # Exclude link-only containers, even if neighbouring lines raised their smoothed scores.
        prose_cumsum = _before(prose_lengths)
        containers = [line.block.container for line in lines]
        has_prose = [
            prose_cumsum[container.end] > prose_cumsum[container.first]
            for container in containers
        ]
        self._dense = upper_cluster(scores * self._factors * has_prose)

        self._content_before = _before(lengths * self._dense)
        self._menus_before = _before((link_shares > 0.5) & ~self._dense)
        self._headlines = [
            i
            for i, line in enumerate(lines)
            if line.block.tag == "h1" and self._factors[i] > 0.5
        ]

    def _tags(self) -> np.ndarray:
        """Count each line's inline tags plus its share of every enclosing container, excluding table cells."""
        tag_counts = np.array(
            [_count_penalized_tags(line) for line in self._lines], float
        )
        for block in self._blocks:
            if (
                block.tag in CONTAINERS
                and block.tag not in (*ROOT_TAGS, "td")
                and block.end > block.first
            ):
                tag_counts[block.first : block.end] += 1 / (block.end - block.first)
        return np.minimum(tag_counts, _MAX_TAGS)

    def _content(self, first: int, end: int) -> float:
        return self._content_before[end] - self._content_before[first]

    def _headline(self, container: Element) -> int | None:
        """Find the first ``h1`` in a container, else the last before it, unless a menu marks that as the site title."""
        position = bisect_left(self._headlines, container.first)
        if (
            position < len(self._headlines)
            and self._headlines[position] < container.end
        ):
            return self._headlines[position]
        if not position:
            return None
        headline = self._headlines[position - 1]
        headline_container = self._lines[headline].block.container
        is_enclosed = (
            headline_container.tag not in ROOT_TAGS
            and headline_container.end >= container.end
        )
        return (
            headline
            if is_enclosed
            or self._menus_before[container.first] == self._menus_before[headline]
            else None
        )

    def _core(self) -> Element:
        """Return the top-scoring container. A dense line counts fully for its container and half for the next one up."""
        text_scores: Counter[Element] = Counter()
        for line_index in np.flatnonzero(self._dense):
            for weight, container in zip(
                (1, 0.5), _enclosing_containers(self._lines[line_index].block)
            ):
                text_scores[container] += weight * len(self._lines[line_index].text)

        def score_container(container: Element) -> float:
            headline = None if container.tag in ROOT_TAGS else self._headline(container)
            has_headline = (
                headline is not None
                and self._content(headline, container.first) < text_scores[container]
            )
            return text_scores[container] * _LANDMARK_WEIGHT ** (
                int(has_headline) + (container.tag == "article")
            )

        return max(text_scores, key=score_container)

    def _extent(self, core: Element) -> range:
        """Return the line range spanning all of the article's content regions."""
        ancestors = [
            container
            for container in _enclosing_containers(core)
            if container.tag not in ROOT_TAGS
        ]
        article = next(
            (container for container in ancestors if container.tag == "article"), None
        )
        headline = self._headline(article or core)
        if article:
            return range(
                article.first if headline is None else min(headline, article.first),
                article.end,
            )

        wrappers = (
            elem
            for elem in ancestors
            if (elem.tag == "main" if headline is None else elem.first <= headline)
        )
        wrapper = next(wrappers, core)
        own_lines = [
            i
            for i in np.flatnonzero(self._dense)
            if self._lines[i].block.container is wrapper
        ]
        first, end = (
            (own_lines[0], own_lines[-1] + 1)
            if own_lines and not ancestors
            else (wrapper.first, wrapper.end)
        )
        if headline is not None:
            first = min(headline, max(first, core.first))
        elif wrapper.tag != "main" and ancestors:
            while first > wrapper.parent.container.first and self._dense[first - 1]:
                first -= 1

        while wrapper.tag != "main" and end < len(self._lines) and self._dense[end]:
            block = self._lines[end].block
            *_, following = block, *[
                container
                for container in _enclosing_containers(block)
                if container.first == end
            ]
            matches_core = core.classes and (following.tag, following.classes) == (
                core.tag,
                core.classes,
            )
            if not matches_core and self._content(
                end, following.end
            ) < _CONTINUATION_SHARE * self._content(first, end):
                break
            end = following.end
        return range(first, end)

    def article(self) -> list[str]:
        if not self._dense.any():
            return []
        article_lines, next_is_content = [], None
        for line_index in reversed(self._extent(self._core())):
            line = self._lines[line_index]
            is_content = self._dense[line_index]
            if line.block.tag in HEADINGS and next_is_content is not None:
                is_content = self._factors[line_index] > 0.5 and (
                    next_is_content or line.block.tag == "h1"
                )
            # Skip over ads so that they do not separate a heading from its text.
            if is_content or self._factors[line_index] > 0.5 or next_is_content is None:
                next_is_content = is_content
            if is_content:
                article_lines.append(line.text)
        return article_lines[::-1]


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the article's text blocks in page order, one per line. ``sigma`` is the kernel width in lines."""
    reader = LineReader(html)
    return "\n".join(_Page(reader, sigma).article()) if reader.lines else ""


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Add each full ``html`` page's article as ``text`` and its code point count as ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by a newline. A ``<br>`` ends a block. Null, empty and boilerplate-only pages produce an empty
    string. Malformed markup is parsed on a best-effort basis. Ties between regions go to the first one,
    and rows are processed independently, so duplicate rows produce the same text.
    """

    def extract(batch: TextBatch) -> dict:
        texts = [main_text(html.decode(errors="replace"), sigma) for html in batch]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages, make_text_udf(extract, "text string, n_chars long")(utf8_bytes("html"))
    )
