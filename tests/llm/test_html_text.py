"""Tests for main-text extraction from synthetic HTML pages with a variety of layouts."""

from math import exp, sqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import html_text
from holdfast.llm.html_text import extract_main_text, main_text, smooth, upper_cluster
from tests.llm.corpus import make_prose, with_clashing_columns
from tests.support import records, make_df

PARAGRAPHS = [
    make_prose(1, 60),
    "Short.",
    make_prose(2, 45),
    make_prose(3, 80),
    "The end.",
]
ARTICLE = "\n".join(["A title", *PARAGRAPHS])

TITLE = "<h1>A title</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_prose(i, 3)}</a></li>' for i in range(6))
    + "</ul>"
)
BLURB = f"<p>{make_prose(9, 25)}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{make_prose(20 + i, 70)}</p><a href=#>Reply</a></div>"
    for i in range(5)
)

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{TITLE}{BODY}</article></main>"
    f"<aside>{BLURB}</aside><section id=comments>{COMMENTS_HTML}</section><footer>{BLURB}</footer>",
    "classes": f"<div class='cookie-notice'>{BLURB}</div><div class='page has-sidebar'>"
    f"<div class=post>{TITLE}{BODY}</div><div class=rightSidebar>{BLURB}{LINKS}</div></div>"
    f"<div id=footer>{BLURB}</div>",
    "unnamed": f"<div>{LINKS}</div><div>{BLURB}</div><div><div>{TITLE}{BODY}</div><div>{LINKS}{BLURB}</div></div>"
    f"<div><h3>Readers say</h3>{COMMENTS_HTML}</div><div>{BLURB}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br><br>'.join(PARAGRAPHS)}<td>{BLURB}</table>",
    "flat": f"{LINKS}{TITLE}{BODY}<div>{BLURB}</div>{LINKS}",
    "title apart": f"<div>{LINKS}</div><div>{TITLE}<div>{BODY}</div></div><div>{BLURB}</div>",
    "own header": f"<article><header>{TITLE}<p>By someone</p></header><div>{BODY}</div><footer>Tags</footer></article>",
    "interrupted": f"<article>{TITLE}"
    + BODY.replace(
        "</p>",
        f"</p><div class=ad>{BLURB}</div><script>'</p>'</script><p hidden>x</p>",
        2,
    )
    + f"<h3>More</h3>{LINKS}<form>Your name <button>Send</button></form></article>",
    "in parts": f"{LINKS}<div>{TITLE}"
    + "".join(f"<div class=text><p>{text}</p></div>" for text in PARAGRAPHS),
    "unnamed advert": f"<main><div>{TITLE}"
    + BODY.replace("</p>", "</p><div>Advertisement</div>", 1)
    + f"</div><div>{COMMENTS_HTML}</div></main>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div>{TITLE}{BODY}</div></form>",
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}"
    + "".join(f"<p><b>{text}<br>" for text in PARAGRAPHS),
}


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_only_the_article(design):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{PAGE_LAYOUTS[design]}"
    assert main_text(page) == ARTICLE


MORE = make_prose(30, 35)
LEAD = make_prose(31, 40)
ARTICLE_CONTENT_CASES = {
    "discussion": (
        f"<section id=discussion><h2>Discussion</h2><p>{MORE}</p></section>",
        ["Discussion", MORE],
    ),
    "related work": (
        f"<div id=related-work><h2>Others</h2><p>{MORE}</p><p>So.</p></div>",
        ["Others", MORE, "So."],
    ),
    "cookies": (
        "<section id=cookies><h2>Cookies</h2><p>Bake them.</p></section>",
        ["Cookies", "Bake them."],
    ),
    "heading": (
        f"<h2 id=binary-search class=menu>Search</h2><p>{MORE}</p>",
        ["Search", MORE],
    ),
    "term": (
        "<p>Look for <span class='search-term ad'>this</span> one.</p>",
        ["Look for this one."],
    ),
    "linked item": (
        "<ul><li>One<li>See <a href=x>the complete report</a></ul>",
        ["One", "See the complete report"],
    ),
    "box with a link": (
        f"<div>{MORE} <a href=x>here</a> {MORE}</div>",
        [f"{MORE} here {MORE}"],
    ),
    "short box": ("<div>It was over by noon.</div>", ["It was over by noon."]),
    "short items": ("<ul>" + "<li>egg" * 30 + "</ul>", ["egg"] * 30),
    "table": ("<table>" + "<tr><td>1<td><b>2</b>" * 9 + "</table>", ["1", "2"] * 9),
    "code": (
        "<pre>" + "<span class=comment>step one</span> " * 40 + "</pre>",
        [" ".join(["step one"] * 40)],
    ),
    "misnamed prose": (
        f"<div class=notice><p>{make_prose(32, 200)}</p></div>",
        [make_prose(32, 200)],
    ),
    "styled table": (
        "<table>" + "<tr><th><b><i>a</i></b><td><span><b>2</b></span>" * 9 + "</table>",
        ["a", "2"] * 9,
    ),
    "stressed words": (
        "<p><b>One</b> <i>by</i> <em>one</em>, H<sub>2</sub>O</p>" * 5,
        ["One by one, H2O"] * 5,
    ),
    "questions": (
        "<div>" + f"<div><div>Why so?</div><p>{MORE}</p></div>" * 4 + "</div>",
        ["Why so?", MORE] * 4,
    ),
    "steps": (
        "<ol>" + f"<li><b>Step</b><p>{MORE}</p></li>" * 4 + "</ol>",
        ["Step", MORE] * 4,
    ),
    "signed quotation": (
        f"<blockquote><p>{MORE}</p><footer>A poet</footer></blockquote>",
        [MORE, "A poet"],
    ),
    "heading above an advert": (
        f"<h2>Next</h2><div class=ad>Buy</div><p>{MORE}</p>",
        ["Next", MORE],
    ),
    "inline line": (f"<span class=summary>{MORE}</span>", [MORE]),
    "loose term": ("Not <span class=ad>this</span> one.", ["Not this one."]),
    "remark in code": (
        "<pre><span class=comment># step one</span></pre>",
        ["# step one"],
    ),
}
BOILERPLATE_CASES = {
    "comments in German": "<div id=kommentare>"
    + f"<p>{make_prose(33, 30)}</p>" * 12
    + "</div>",
    "unnamed comments": f"<div id=x7><h3>Readers say</h3>{COMMENTS_HTML}</div>",
    "signed comments": "<ol>"
    + f"<li><span>ann</span> <time>May 3</time><p>{MORE}</p></li>" * 12
    + "</ol>",
    "one long comment": f"<div id=comments><div><b>ann</b><p>{make_prose(34, 600)}</p></div></div>",
    "long comments in a row": f"<div class=comment><p>{make_prose(35, 300)}</p></div>"
    * 3,
    "announced comments": f"<div><h3>2 Comments</h3><p>{MORE}</p><p>{LEAD}</p></div>",
    "row of links": "<div><a href=x>Share</a> | <a href=y>Print</a> | <a href=z>Mail</a></div>",
    "tag-heavy words": "<div><span><i><b>word</b></i></span></div>" * 15,
    "tag-heavy paragraphs": "<p><span><i><b>word</b></i></span></p>" * 15,
    "links": LINKS,
    "box of one link": "<div><a href=x>Buy now</a></div>",
    "short advert": "<p class=ad-slot>Buy now</p>",
    "inline advert": "<span class=advert>Buy <b>two</b> and pay for one</span>",
    "inline advert of two lines": "<ins id=sponsored>Buy two<br>and pay for one</ins>",
}


@pytest.mark.parametrize("part", ARTICLE_CONTENT_CASES)
def test_preserves_all_article_content(part):
    markup, lines = ARTICLE_CONTENT_CASES[part]
    assert main_text(f"{LINKS}<article>{TITLE}{BODY}{markup}</article>") == "\n".join(
        [ARTICLE, *lines]
    )
    assert main_text(f"{LINKS}<div>{TITLE}{BODY}{markup}{BODY}</div>") == "\n".join(
        [ARTICLE, *lines, *PARAGRAPHS]
    )


@pytest.mark.parametrize(
    "frame", ["{}", "<div>{}</div>", "<main>{}</main>", "<article>{}</article>"]
)
def test_extracts_article_spanning_multiple_regions(frame):
    regions = f"<div class=lead>{LEAD}</div><div class=body>{BODY}</div><div class=end>{BODY}</div>"
    expected = [LEAD, *PARAGRAPHS, *PARAGRAPHS]
    assert main_text(LINKS + frame.format(regions) + LINKS).split("\n") == expected
    assert main_text(LINKS + frame.format(TITLE + regions) + LINKS).split("\n") == [
        "A title",
        *expected,
    ]


@pytest.mark.parametrize(
    "frame",
    ["{body}{records}{body}", "<section>{body}{records}</section><section>{body}"],
)
def test_keeps_embedded_labelled_entries_unless_they_have_reply_links(frame):
    glossary = "<ul>" + f"<li><b>Oak</b><p>{MORE}</p></li>" * 4 + "</ul>"
    for entries_html, lines in {
        glossary: ["Oak", MORE] * 4,
        f"<div>{COMMENTS_HTML}</div>": [],
    }.items():
        page = (
            f"<article>{TITLE}{frame.format(body=BODY, records=entries_html)}</article>"
        )
        assert main_text(page) == "\n".join([ARTICLE, *lines, *PARAGRAPHS])


def test_keeps_lead_and_drops_byline_in_article_header():
    page = f"<article><header>{TITLE}<p>By someone</p><p>{LEAD}</p></header>{BODY}</article>"
    assert main_text(page).split("\n") == ["A title", LEAD, *PARAGRAPHS]


@pytest.mark.parametrize("clutter", BOILERPLATE_CASES)
def test_clustering_removes_boilerplate_inside_article(clutter, monkeypatch):
    page = f"<article>{TITLE}{BODY}{BOILERPLATE_CASES[clutter]}</article>"
    assert main_text(page) == ARTICLE
    monkeypatch.setattr(
        html_text, "upper_cluster", lambda values: np.ones(len(values), bool)
    )
    assert main_text(page) != ARTICLE


def reference_density_mask(lines: list[tuple[int, int, int]]) -> list[bool]:
    """Flag lines with high smoothed text density, given (plain chars, link chars, empty inline elements) per line."""
    text_scores = [sqrt(plain * (plain + linked)) for plain, linked, _ in lines]
    densities = [
        score
        / (
            plain
            + linked
            + 20 * min(8, max(inline + (linked > 0) - 1, 0) + 1 / len(lines))
        )
        for score, (plain, linked, inline) in zip(text_scores, lines)
    ]
    smoothed = []
    for i, score in enumerate(text_scores):
        weights = {
            j: exp(-((j - i) ** 2) / 2) for j in range(len(lines)) if abs(j - i) <= 3
        }
        weights[i] += score / 80
        smoothed.append(
            sum(weight * densities[j] for j, weight in weights.items())
            / sum(weights.values())
        )
    centroid = max(smoothed)
    for _ in lines:
        upper = [value for value in smoothed if abs(value - centroid) < value]
        centroid = sum(upper) / len(upper)
    return [value > centroid / 2 for value in smoothed]


@pytest.mark.parametrize("seed", range(20))
def test_line_selection_without_class_hints_matches_reference_clustering(seed):
    rng = np.random.default_rng(seed)
    lines = list(
        zip(
            rng.choice([1, 3, 9, 40, 300], 40),
            rng.choice([0, 0, 25], 40),
            rng.choice([0, 1, 4, 12], 40),
        )
    )
    markup = "".join(
        f"<p>{'<i></i>' * inline}{'x' * plain}<a>{'y' * linked}</a>"
        for plain, linked, inline in lines
    )
    expected = [
        "x" * plain + "y" * linked
        for (plain, linked, _), dense in zip(lines, reference_density_mask(lines))
        if dense
    ]
    assert (
        main_text("<article>" + markup.replace("<a></a>", "")).split("\n") == expected
        and len(expected) < 40
    )


def test_decodes_entities_and_normalises_whitespace_without_losing_text():
    page = (
        "<article><h2>Fish &amp; chips</h2><p> One\n\t<i>t</i>wo&nbsp;&#233; <a href=x>a link</a> &lt;b&gt; <!-- no -->"
        f"</p><ul><li>First<li>Second</ul><blockquote><p>Quoted</p></blockquote><p>{PARAGRAPHS[0]}</p></article>"
    )
    expected = [
        "Fish & chips",
        "One two é a link <b>",
        "First",
        "Second",
        "Quoted",
        PARAGRAPHS[0],
    ]
    assert main_text(page).split("\n") == expected


def test_decodes_numeric_character_references_of_any_length():
    assert (
        main_text(f"<p>&#{'0' * 5000}233; &#{'9' * 5000};</p>")
        == "é \N{REPLACEMENT CHARACTER}"
    )


def test_prefers_short_article_to_long_comments_and_ignores_site_name():
    assert main_text(
        f"{LINKS}<article>{TITLE}<p>{make_prose(1, 25)}</p></article>{LINKS}<div>{COMMENTS_HTML}</div>"
    ) == (f"A title\n{make_prose(1, 25)}")
    assert main_text(
        f"<div><h1>Site</h1><a href=/>Home</a></div><div>{BODY}</div>"
    ) == "\n".join(PARAGRAPHS)


def test_smoothing_keeps_short_line_in_dense_cluster():
    ratios = np.array([0, 0, 1, 0, 0, 0, 6, 5, 1, 6, 5, 0, 0, 0.0])
    assert np.flatnonzero(upper_cluster(smooth(ratios, 1.0))).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]
    assert not upper_cluster(ratios)[8]


def test_selects_first_region_on_tie():
    assert (
        main_text(
            "<article><p>aaaa aaaa</p></article><article><p>bbbb bbbb</p></article>"
        )
        == "aaaa aaaa"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <h1> <nav> <header> <article> <main> <body> "
            "</html> <html> <br/> <svg> <![x[ <!-- --> < & &#xD800; word".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    main_text("".join(fragments)).encode()


def test_handles_edge_case_pages_and_rows(spark):
    many_paragraphs = [make_prose(seed, 30) for seed in range(5000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>{BLURB}</footer>": "",
        "plain é text": "plain é text",
        "<div>" * 20_000 + "deep": "deep",
        "<article><p>" + "<p>".join(many_paragraphs): "\n".join(many_paragraphs),
    }
    df = make_df(
        spark,
        "page_id long, html string",
        [(None, html) for html in [*expected, *expected]],
    )
    rows = records(extract_main_text(with_clashing_columns(df, "text", "n_chars")))
    assert len(rows) == 2 * len(expected)
    assert all(
        (row["text"], row["n_chars"])
        == (expected[row["html"]], len(expected[row["html"]]))
        for row in rows
    )
    assert records(extract_main_text(df.limit(0))) == []
