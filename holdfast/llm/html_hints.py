"""Markup heuristics that weight the text density of each line by a factor from 0 to 1.

Only semantic HTML tags and roles, such as ``nav``, exclude a line outright. A class or id is a weak
signal, because a page may be about comments or cookies, so its penalty shrinks as the enclosed prose gets longer.
User comments can be any length, so they are also detected by their position after the article text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.html_lines import CONTAINERS, HEADINGS, ROOT_TAGS, Element, Line

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords for user comments, other boilerplate, headers and generic layout.
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires comments disqus kommentar kommentare replies reply".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright disclaimer foot footer gdpr menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form inline inner item left links list main "
    "page panel post posts right section site slot text this thread top unit user wrap wrapper".split()
)
_STATE_CLASS = re.compile(r"(?:has|with|no|is|tag|category)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Line lengths at which a penalty halves the density. The first applies to names that indicate only
# boilerplate, the second to names that merely contain a boilerplate keyword and to lines in an article header.
_PLAIN_DOUBT, _FAINT_DOUBT = 600, 40

_MAX_METADATA_CHARS = 40
_RECORD_TAGS = frozenset("article div li section".split())
_THREAD_RECORDS, _THREAD_TRUST = 3, 0.25

# Matches questions and step titles, which introduce article content and are not comment metadata.
_CAPTION = re.compile(r"\?$|^(?:step|part|day|q|question|answer)\b", re.IGNORECASE)


def _words(name: str) -> set[str]:
    return (
        set()
        if _STATE_CLASS.match(name)
        else {word.lower() for word in _NAME_WORD.findall(name)}
    )


def _class_and_id_words(block: Element) -> list[set[str]]:
    """Tokenize each class and the id. Section ids usually repeat the heading, so only their comment keywords count."""
    id_words = (
        _words(block.anchor) & _COMMENT_WORDS
        if block.tag == "section"
        else _words(block.anchor)
    )
    return [*map(_words, block.classes.split()), id_words]


def _is_boilerplate_name(words: set[str]) -> bool:
    return (
        bool(words & _BOILERPLATE_WORDS)
        and not words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
    )


def _is_comment_metadata(line: Line) -> bool:
    """Return True if a line looks like the author, date or reply link of a comment."""
    is_body_text = (
        line.block.tag in HEADINGS
        or line.block.tag == "p"
        or line.block.tag == "li"
        and not line.tags
    )
    is_short = len(line.text) < _MAX_METADATA_CHARS
    return (
        is_short
        and (line.link_share > 0.5 or not is_body_text)
        and not _CAPTION.search(line.text)
    )


def _find_comment_threads(lines: list[Line], blocks: list[Element]) -> list[Element]:
    """Find elements made up almost entirely of several comment-like records, each with text and metadata."""
    cumulative_metadata = lengths_to_offsets(
        np.array([_is_comment_metadata(line) for line in lines])
    )
    record_sizes_by_parent = defaultdict(list)
    for block in blocks:
        has_metadata = cumulative_metadata[block.end] > cumulative_metadata[block.first]
        if block.tag in _RECORD_TAGS and block.end - block.first > 1 and has_metadata:
            if lines[block.first].block.tag not in ("h1", "h2", "h3"):
                record_sizes_by_parent[block.parent].append(block.end - block.first)
    return [
        parent
        for parent, sizes in record_sizes_by_parent.items()
        if len(sizes) >= _THREAD_RECORDS and parent.end - parent.first <= sum(sizes) + 1
    ]


def _has_comment_marker(
    block: Element, names: list[set[str]], first_line: Line
) -> bool:
    """Return True if a name, or a heading such as "3 comments", clearly marks an element as a comment section."""
    if (
        block.tag in _RECORD_TAGS
        and first_line.block.tag in HEADINGS
        and len(first_line.text) < _MAX_METADATA_CHARS
    ):
        names = [*names, _words(first_line.text)]
    return any(
        words & _COMMENT_WORDS and _is_boilerplate_name(words) for words in names
    )


def _has_repeated_link(lines: list[Line]) -> bool:
    """Return True if the same short link, such as "Reply", appears several times."""
    link_counts = Counter(
        line.text
        for line in lines
        if line.link_share > 0.5 and _is_comment_metadata(line)
    )
    return max(link_counts.values(), default=0) >= _THREAD_RECORDS


def _in_same_text_flow(prev_line: Line, next_line: Line) -> bool:
    """Return True if two paragraphs share a container or are in sibling containers of the same kind."""
    prev_container = prev_line.block.container
    next_container = next_line.block.container
    are_matching_siblings = (
        prev_container.parent,
        prev_container.tag,
        prev_container.classes,
    ) == (next_container.parent, next_container.tag, next_container.classes)
    return (
        prev_container is next_container
        or are_matching_siblings
        and bool(prev_container.tag == "section" or prev_container.classes)
    )


def _flag_comment_lines(
    lines: list[Line], candidates: list[Element], is_paragraph: np.ndarray
) -> np.ndarray:
    """Flag the lines of candidate comment sections that follow article text.

    A candidate that interrupts the article is flagged only if it contains a repeated link.
    """
    is_paragraph = is_paragraph.copy()
    is_comment = np.zeros(len(lines), bool)
    first_paragraph = np.append(is_paragraph, True).argmax()
    candidates = [
        candidate for candidate in candidates if candidate.first > first_paragraph
    ]
    for candidate in candidates:
        is_paragraph[candidate.first : candidate.end] = False
    paragraphs = np.flatnonzero(is_paragraph)
    for candidate in candidates:
        line_slice = slice(candidate.first, candidate.end)
        next_index = np.searchsorted(paragraphs, candidate.first)
        interrupts_article = next_index < len(paragraphs) and _in_same_text_flow(
            lines[paragraphs[next_index - 1]], lines[paragraphs[next_index]]
        )
        is_comment[line_slice] |= not interrupts_article or _has_repeated_link(
            lines[line_slice]
        )
    return is_comment


def compute_line_weights(
    lines: list[Line], blocks: list[Element], prose_chars: np.ndarray
) -> np.ndarray:
    """Compute line weights from the markup and ``prose_chars``. An element's penalty applies to all of its lines."""
    weights = np.ones(len(lines))
    cumulative_prose = np.append(0, prose_chars.cumsum())
    is_heading = np.array([line.block.tag in HEADINGS for line in lines])
    landmarks = [
        block.first
        for block in blocks
        if block.tag in ("h1", "main") and block.end > block.first
    ]
    comment_candidates = _find_comment_threads(lines, blocks)
    for block in blocks:
        if (
            block.end == block.first
            or block.tag in HEADINGS
            or block.tag in (*ROOT_TAGS, "main")
        ):
            continue
        line_slice, names = slice(block.first, block.end), (
            _class_and_id_words(block) if block.classes or block.anchor else []
        )
        if block.tag == "header" or any(words & _HEADER_WORDS for words in names):
            article_header_weights = np.where(
                is_heading[line_slice],
                1,
                prose_chars[line_slice] / (prose_chars[line_slice] + _FAINT_DOUBT),
            )
            weights[line_slice] *= (
                0 if block.parent.container.tag in ROOT_TAGS else article_header_weights
            )
            continue
        # An element containing a landmark and most of the prose is a page wrapper, regardless of its name.
        has_landmark = bisect_left(landmarks, block.first) < bisect_left(
            landmarks, block.end
        )
        if (
            has_landmark
            and 2 * (cumulative_prose[block.end] - cumulative_prose[block.first])
            > cumulative_prose[-1]
        ):
            continue
        first_line = lines[block.first]
        if (
            block.tag in CONTAINERS
            and first_line.block is block
            and _is_boilerplate_name(
                first_line_words := set(first_line.text.lower().split())
            )
        ):
            names.append(first_line_words)
        if _has_comment_marker(block, names, first_line):
            comment_candidates.append(block)
        # A footer inside a blockquote is an attribution, not boilerplate.
        if (
            block.tag in _BOILERPLATE_TAGS
            and block.parent.tag != "blockquote"
            or block.role in _BOILERPLATE_ROLES
        ):
            weights[line_slice] = 0
        elif any(words & _BOILERPLATE_WORDS for words in names):
            max_prose_chars = prose_chars[line_slice].max()
            weights[line_slice] *= max_prose_chars / (
                max_prose_chars
                + (
                    _PLAIN_DOUBT
                    if any(map(_is_boilerplate_name, names))
                    else _FAINT_DOUBT
                )
            )

    weights[
        _flag_comment_lines(
            lines,
            comment_candidates,
            (prose_chars * weights > _MAX_METADATA_CHARS) & ~is_heading,
        )
    ] *= _THREAD_TRUST
    return weights
