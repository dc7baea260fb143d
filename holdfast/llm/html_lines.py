"""Extract text lines from a web page using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROOT_TAGS = ("html", "body")

# Containers group lines. The other block elements are individual lines or parts of a single passage.
CONTAINERS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BLOCKS = (
    CONTAINERS
    | HEADINGS
    | frozenset(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr legend li menu ol p "
        "pre summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_EMPHASIS_TAGS = frozenset(
    "abbr b cite code dfn em i kbd mark q s samp strong sub sup u var".split()
)

# Maps each start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_ENDS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The parser fails on numeric character references with thousands of digits. Truncating to eight
# significant digits is safe, because the value still exceeds the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``block`` and ``container`` are the nearest enclosing block and container, and ``inline`` is the outermost
    inline element within that block. Each may be the element itself.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    anchor: str = ""
    role: str = ""
    silent: bool = False
    first: int = 0
    end: int = 0
    block: Element | None = None
    container: Element | None = None
    inline: Element | None = None


@dataclass(slots=True)
class Line:
    """The text between two block tags, with counts of its inline (``tags``) and emphasis (``stressed``) elements."""

    text: str
    link_share: float
    tags: int
    stressed: int
    block: Element


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = (
        "style" in attributes
        and _HIDDEN_STYLE.search(attributes["style"] or "") is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class LineReader(HTMLParser):
    """Parse a page into ``lines`` and their enclosing ``blocks``, tolerating unclosed and unmatched tags.

    An inline element that spans an entire line outside any paragraph is treated as a block.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self._current = root = Element("html")
        root.block = root.container = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked: list[str] = []
        self._stressed: set[Element] = set()
        self._holders: set[Element | None] = set()
        self._linked = self._links = self._tags = 0

        self.feed(_LONG_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._end_line()
        while self._current is not root:
            self._close(self._current.tag)
        root.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCKS
        if is_block and not self._current.silent:
            self._end_line()
        if is_block and tag != "br" and self._open["p"]:
            self._close("p")
        for tag_to_close in _IMPLIED_ENDS.get(tag, ()):
            if tag_to_close in (self._current.tag, self._current.block.tag):
                self._close(tag_to_close)
        if not is_block and not self._current.silent:
            self._tags += 1
            self._links += tag == "a"
        if tag in _VOID_TAGS:
            return

        parent, attributes = self._current, dict(attrs)
        skip_text = parent.silent or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        attribute_values = [
            attributes.get(name) or "" for name in ("class", "id", "role")
        ]
        self._current = element = Element(
            tag, parent, *attribute_values, skip_text, len(self.lines)
        )
        element.block = element if is_block else parent.block
        element.container = element if tag in CONTAINERS else parent.container
        element.inline = None if is_block else parent.inline or element
        self._open[tag] += 1
        if is_block:
            self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS and not self._current.silent:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._pieces.append(data)
            if not data.isspace():
                self._holders.add(self._current.inline)
            if self._open["a"]:
                self._linked += len(" ".join(data.split()))
            else:
                self._unlinked.append(data)
                if self._current.tag in _EMPHASIS_TAGS and not data.isspace():
                    self._stressed.add(self._current)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def _close(self, tag: str) -> None:
        while True:
            element = self._current
            if element.block is element and not element.silent:
                self._end_line()
            element.end, self._current = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _link_share(self, text: str) -> float:
        """Return the line's link density. If it has only links and separators, the separators count as link text."""
        is_link_list = self._links > 1 and not any(
            map(str.isalnum, "".join(self._unlinked))
        )
        return 1.0 if is_link_list else min(1.0, self._linked / len(text))

    def _add_line(self, text: str) -> None:
        block = self._current.block
        inline_element = self._holders.pop()
        if inline_element and not self._holders and block.tag in CONTAINERS:
            self.blocks.append(
                replace(inline_element, first=len(self.lines), end=len(self.lines) + 1)
            )
        self._holders.clear()
        self.lines.append(
            Line(text, self._link_share(text), self._tags, len(self._stressed), block)
        )

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_line(text)
            self._pieces, self._unlinked, self._stressed, self._linked = (
                [],
                [],
                set(),
                0,
            )
        self._links = self._tags = 0
