"""Test main-text extraction on synthetic HTML pages."""

import math
import re
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslens.llm import html_text
from oddslens.llm.html_text import dense_lines, main_text, with_main_text
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_words, join_words, with_clashing_columns

TITLE = "A headline"
PARAGRAPHS = [
    join_words(generate_words(1, 60)),
    "Short.",
    join_words(generate_words(2, 45)),
    "The end.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])

HEADLINE = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(3, 6))
    + "</ul>"
)
NOTE = join_words(generate_words(4, 12))
COMMENT = join_words(generate_words(5, 200))
HEAD = (
    '<head><title>Site</title><style>p{}</style><script>var t = "</p>";</script></head>'
)

LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1></header><nav>{LINKS}</nav>
        <main><article><header>{HEADLINE}<p>By someone</p></header>{BODY}
        <aside>{NOTE}</aside><footer>{NOTE}</footer></article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main>
        <form><label>{NOTE}</label><input></form>""",
    "named boxes": f"""
        <div class="topbar">{LINKS}</div><div id="cookieNotice"><p>{NOTE}</p></div>
        <div class="post">{HEADLINE}<div class="ad-slot">{NOTE}</div>{BODY}</div>
        <div class="comment"><p>{COMMENT}</p></div><div role="contentinfo">{NOTE}</div>""",
    "nameless boxes": f"""
        <div>{LINKS}</div><div>{NOTE}</div><div>{HEADLINE}{BODY}{LINKS}</div>
        <div><div><b>Reader</b><p>{COMMENT}</p></div></div><div><p>{NOTE}</p></div>""",
    "table": f"""
        <table><tr><td colspan=2>{NOTE}<tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td>{NOTE}</table>""",
    "boxes as paragraphs": f"""
        <div>{LINKS}</div><div>{HEADLINE}{BODY.replace("p>", "div>")}</div><div>{NOTE}</div>""",
    "line breaks": f"<div>{LINKS}</div><div>{HEADLINE}{'<br>'.join(PARAGRAPHS)}</div><p>{NOTE}",
    "split by an advert": f"""
        <div>{LINKS}</div>{HEADLINE}<div class="x"><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>
        <div class="promo">{NOTE}</div><div class="x"><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>
        <div class="y"><p>{NOTE}</div>""",
    "wrapped in a form": f"""
        <form><div class="with-sidebar"><div>{HEADLINE}{BODY}</div>
        <div class="sidebar"><p>{NOTE}</p></div></div></form>""",
    "bare": f"{LINKS}{HEADLINE}{BODY}{LINKS}<div>Imprint</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<!DOCTYPE html><html>{HEAD}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "boxes",
    [
        "{h}<div><p>{0}<p>{1}</div><div><p>{2}<p>{3}</div>",
        '{h}<div class="lead"><p>{0}</div><div class="body"><p>{1}<p>{2}<p>{3}</div>',
        '{h}<div class="lead">{0}</div><div class="body"><p>{1}<p>{2}<p>{3}</div>',
        "<div>{h}<p>{0}</div><div><p>{1}</div><aside>{note}</aside><div><p>{2}<p>{3}</div>",
        "{h}<div><div><p>{0}<p>{1}</div></div><section><p>{2}<p>{3}</section>",
    ],
)
@pytest.mark.parametrize("around", ["{}", "<div>{}</div>"])
def test_extracts_full_article_split_across_sibling_containers(boxes, around):
    article = around.format(boxes.format(*PARAGRAPHS, h=HEADLINE, note=NOTE))
    trailing_boilerplate = (
        f'<div class="comment"><p>{COMMENT}</div><div><p>Imprint</div>'
    )
    assert (
        main_text(f"<body><div>{LINKS}</div>{article}{trailing_boilerplate}</body>")
        == ARTICLE
    )


SOURCES = (
    "<ul>" + "".join(f'<li><a href="/{n}">Source {n}</a>' for n in "abc") + "</ul>"
)


@pytest.mark.parametrize(
    "article",
    [
        '<article class="post has-comments"><h2>Title</h2><p>{0}</p><p>{2}</p></article>',
        '<h1>Title</h1><div class="post category-social"><p>{0}</p><p>{2}</p></div>',
        """<article><h1>Title</h1><p>{0}</p><section id="social-policy"><h2>Policy</h2><p>{1}</p>
        </section><section id="related-work"><p>{2}</p><p>{3}</p></section></article>""",
        "<article><h1>Title</h1><p>{0}</p><p>{2}</p>{sources}</article>",
        "<div><h1>Title</h1><p>{0}</p>{sources}<p>{2}</p></div>",
    ],
)
def test_keeps_article_text_despite_boilerplate_like_attributes_or_source_lists(
    article,
):
    article = article.format(*PARAGRAPHS, sources=SOURCES)
    expected = [text for text in re.split("<[^>]*>", article) if text.strip()]
    assert (
        main_text(f"<div>{LINKS}</div>{article}<div>Imprint</div>").split("\n")
        == expected
    )


@pytest.mark.parametrize("constant", [True, False])
def test_extraction_fails_when_text_density_is_ignored(monkeypatch, constant):
    monkeypatch.setattr(
        html_text, "dense_lines", lambda ratios: np.full(len(ratios), constant)
    )
    assert all(
        main_text(f"<body>{layout}</body>") != ARTICLE
        for layout in [*LAYOUTS.values()][:3]
    )


def test_extracts_article_from_every_sample_page(medium):
    for html in pq.read_table(f"{medium}/pages.parquet")["html"].to_pylist():
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("<(?:p|br|/h1)>", article)
        )
        expected = filter(None, (" ".join(unescape(block).split()) for block in blocks))
        assert main_text(html) == "\n".join(expected)


@pytest.mark.parametrize("seed", range(20))
def test_smoothing_and_clustering_match_reference(seed):
    rng = np.random.default_rng(seed)
    ratios = rng.exponential(50, 30) * (rng.random(30) < 0.6)
    smoothed = {
        i: sum(
            math.exp(-((i - j) ** 2) / 2) * r
            for j, r in enumerate(ratios)
            if abs(i - j) <= 3
        )
        for i in np.flatnonzero(ratios)
    }

    def squared_error(threshold):
        centroid = np.mean([value for value in smoothed.values() if value >= threshold])
        return sum(
            (value - centroid * (value >= threshold)) ** 2
            for value in smoothed.values()
        )

    best_threshold = min(smoothed.values(), key=squared_error)
    expected = [i for i, value in smoothed.items() if value >= best_threshold]
    assert np.flatnonzero(dense_lines(ratios)).tolist() == expected


def test_falls_back_to_text_to_tag_ratio_without_markup_hints():
    tag_heavy_html = "".join(
        f"<p><i><b>{word}</b></i></p>" for word in generate_words(6, 300)
    )
    assert main_text(
        f"<div>{tag_heavy_html}</div>{LINKS}<div>{BODY}</div>"
    ) == "\n".join(PARAGRAPHS)


def test_smoothing_keeps_short_line_between_long_lines_but_not_within_menus():
    ratios = np.array([2, 1, 3, 0, 0, 1, 200, 3, 150, 0, 0, 0, 3, 1.0])
    assert np.flatnonzero(dense_lines(ratios)).tolist() == [5, 6, 7, 8]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("no  tags\nat all", "no tags at all"),
        ("<p> a &amp;amp; b&nbsp;&#x263A;&lt;i&gt;\n\tc </p>", "a &amp; b ☺<i> c"),
        (
            "<p>un<b>bro</b>ken <a href=x>link</a>, and some more",
            "unbroken link, and some more",
        ),
        ("<b><p>one</b> two<p>three", "one two\nthree"),
        (
            "<p>seen<span hidden>no</span><!-- no --><i style='display: none'>no</i></p>",
            "seen",
        ),
        ("<div class=comment><p>all there is</div>", "all there is"),
        ("<p>cut off</p><a href='/never", "cut off"),
        ("<p>open script</p><script>if (a < b) {", "open script"),
        ("<![odd[ x ]]><p>after</p>", "after"),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        (f"<nav>{LINKS}</nav><footer>{NOTE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_malformed_and_edge_case_markup(html, text):
    assert main_text(html) == text


HTML_FRAGMENTS = """<p> </p> <div> </div> <article> <main> <h1> <li> <td> <tr> <br> <nav> </body> </html>
    <b> </b> <svg> </svg> <script> <!-- --> <![ < > & &#x word""".split()
HTML_FRAGMENTS += ["<a href=x>", "<p hidden>"]


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, *["text "] * 9]), max_size=40))
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_lines(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_with_main_text_returns_full_text_for_every_row(spark):
    many_paragraphs = [f"{number} {NOTE}" for number in range(20_000)]
    rows = [
        (1, None, "old"),
        (2, BODY, None),
        (2, BODY, None),
        (None, "<p>".join(["", *many_paragraphs]), ""),
    ]
    pages = with_clashing_columns(
        frame(spark, "page_id bigint, html string, text string", rows)
    )
    extracted_df = with_main_text(pages)
    assert extracted_df.columns == pages.columns
    duplicate_rows = [(2, "\n".join(PARAGRAPHS))] * 2
    assert to_sorted_rows(extracted_df, "page_id", "text") == [
        (1, ""),
        *duplicate_rows,
        (None, "\n".join(many_paragraphs)),
    ]
