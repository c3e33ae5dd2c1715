"""Tests for main text extraction across page layouts. Inline pages are synthetic, and some are deliberately malformed."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockscout.llm import html_text, queries
from dockscout.llm.html_lines import extract_lines
from dockscout.llm.html_text import (
    block_sums,
    extract_main_text,
    fit_thresholds,
    main_text,
    surges,
)
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import generate_text, deterministic_settings, read_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
NOISE = generate_text(3, 25)
LEAD_LENGTH = FIRST.index(" ", 200)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND} End."
LINKS = "<ul>" + "<li><a href='/a'>Some other page</a></li>" * 5 + "</ul>"
COMMENTS_HTML = f"<div><a href='/me'>A reader</a><p>{NOISE}</p></div>" * 8

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<footer>{NOISE}</footer>
        </article><section>{COMMENTS_HTML}</section></main><aside>{NOISE}</aside><form>{NOISE}</form>""",
    "labelled": f"""<body class="has-sidebar"><div id=cookieNotice>{NOISE}</div><div class='post with-comments'>{BODY}
        <div class="comment-list">{COMMENTS_HTML}</div></div><div class=site_footer>{NOISE}</div>""",
    "unlabelled": f"<div class=a>{NOISE}</div><div>{LINKS}</div><div>{BODY}</div><div><p>{NOISE}</div><div>{COMMENTS_HTML}",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{NOISE}<tr><td>{NOISE}</table>",
    "flat": f"Welcome<br>{LINKS}Title<br>{FIRST}<br><br>Short.<br>{SECOND}<br>End.{LINKS}All rights reserved",
    "divs as paragraphs": f"<div id=a>{BODY.replace('p>', 'div>')}</div><div id=b><div>{NOISE}</div></div>",
    "interrupted": f"<div>{BODY.replace('<p>Short', f'<div class=ad>{NOISE}</div>{LINKS}<p>Short')}</div>",
    "continued": f"<div class=t>{BODY.replace('<p>Short', f'</div><aside>{NOISE}</aside><div class=t><p>Short')}</div>",
    "own header": f"<article><header>{BODY.replace('</h1>', '</h1></header><div><div>')}</div></div></article>",
    "all in a form": f"<form>{NOISE}<article>{BODY}</article></form>",
    "hidden": f"<div>{BODY}<p hidden>{NOISE}<p style='DISPLAY: none'>{NOISE}</div>",
    "scripts": f"<title>{NOISE}</title><div>{BODY}<SCRIPT>a = '</div><p>{NOISE}'</Script ><!-- <p>{NOISE} --></div>",
    "bare neighbors": f"<div>{NOISE}</div><div class=x>{BODY}</div><p>{NOISE}</p>",
    "wrapped paragraphs": f"<div>{BODY.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div><div><p>{NOISE}",
    "responses as articles": f"<article>{BODY}<section><article>{NOISE}</article></section></article>",
    "teasers": f"<article>{BODY}</article><article><h2>Next</h2><p>{NOISE}</article>",
    "wrapper named after a sidebar": f"<div class=content-sidebar-wrap>{BODY}<div class=sidebar>{NOISE}</div></div>",
    "such a wrapper without a headline": f"<div class=content-sidebar-wrap>{BODY.replace('h1', 'h2')}<aside>{NOISE}",
    "open for comments": f"<article class='post comments-open'>{BODY}</article><div id=comments>{COMMENTS_HTML}</div>",
    "box in a form": f"<form><div>{LINKS}</div><div>{BODY}<label>Your name</label></div><div id=footer>{NOISE}</form>",
    "named sections": "<article>"
    + BODY.replace(
        "<p>Short.</p>", "<section id=related-work><h2 id=binary-search>Short.</h2>"
    )
    + "</section></article>",
    "code comment": f"<div>{BODY.replace('<p>End.</p>', '<pre><span class=hljs-comment>End.</span></pre>')}</div>",
    "linked item": f"{LINKS}<div>{BODY.replace('<p>End.</p>', '<ul><li><a href=x>End.</a></ul>')}</div>",
    "headline apart": f"<div class=intro>{BODY.replace('</h1>', '</h1></div><div class=story>')}</div>{LINKS}",
    "lead beside the body": f"<header><h1>Title</h1><p>{FIRST[:LEAD_LENGTH]}</header><div>{FIRST[LEAD_LENGTH:]}"
    + BODY[BODY.index("<p>Short") :],
    "sections with deep code": "<section id=top>"
    + BODY.replace("</h1>", "</h1><section id=a>").replace(
        "<p>Short.</p>",
        "<div class=code><div class=box><pre>Short.</pre></div></div></section><section id=b>",
    ),
    "the site's name as a headline": f"<header><h1>Site</h1></header><div>{BODY.replace('h1', 'h2')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}</html>") == ARTICLE


@pytest.mark.parametrize(
    ("head_box", "next_box", "is_body"),
    [
        ("header", "div", True),
        ("div class=page-head", "div", True),
        ("div class=intro", "div class=story-text", True),
        ("div class=intro", "article", True),
        ("div class=intro", "div", False),
        ("header", "div class='post comments'", False),
    ],
)
def test_short_paragraph_after_lead_is_kept_if_either_container_indicates_body(
    head_box, next_box, is_body
):
    page = f"<{head_box}><h1>Title</h1><p>{FIRST}</p></{head_box.split()[0]}><{next_box}><p>{NOISE}</p>"
    assert main_text(page) == f"Title {FIRST}" + (f" {NOISE}" if is_body else "")


def test_surges_end_at_empty_window():
    lengths = [9, 0, 0, 0, 5, 0, 0, 80, 2, 0, 0, 0, 20, 0, 20]
    assert list(surges(lengths, window=3, surge=40)) == [slice(4, 9), slice(12, 15)]
    assert list(surges([0, 3, 0, 0, 0, 2], window=3, surge=40)) == [slice(1, 2)]


@deterministic_settings
@given(st.lists(st.sampled_from([0, 0, 0, 3, 20, 90]), max_size=30), st.integers(1, 4))
def test_surges_match_runs_between_empty_windows(lengths, window):
    line_mask = "".join("x" if length else " " for length in lengths)
    runs = [
        slice(*match.span())
        for match in re.finditer(f"x(?: {{0,{window - 1}}}x)*", line_mask)
    ]
    peaks = [
        max(sum(lengths[run][i : i + window]) for i in range(len(lengths)))
        for run in runs
    ]
    assert surges(lengths, window, surge=40) == [
        run for run, peak in zip(runs, peaks) if peak >= min(40, max(peaks))
    ]


def test_thresholds_adapt_to_page_text_density():
    sparse_lengths = [2, 0, 0, 2, 0, 0, 90, 70, 0, 0, 1, 0, 0, 40]
    dense_lengths = [60, 0, 0, 60, 0, 0, 9000, 7000, 0, 0, 9, 0, 0, 90]
    assert surges(
        sparse_lengths, 3, *fit_thresholds(block_sums(sparse_lengths, 3))
    ) == [slice(6, 8), slice(13, 14)]
    assert surges(dense_lengths, 3, *fit_thresholds(block_sums(dense_lengths, 3))) == [
        slice(6, 8)
    ]


def test_sample_pages_match_naive_densest_block_search_and_require_surge_detection(
    data_dir, monkeypatch
):
    pages = [page["html"] for page in read_rows(data_dir, "pages") if page["html"]]
    articles = list(map(main_text, pages))
    for page, article in zip(pages, articles):
        lines = extract_lines(page, max_gap=3)
        window_sums = [
            sum(line.length for line in lines[i : i + 3]) for i in range(len(lines))
        ] + [0]
        start = stop = window_sums.index(max(window_sums))
        while window_sums[start - 1]:
            start -= 1
        assert (
            " ".join(
                line.text
                for line in lines[start : window_sums.index(0, stop)]
                if line.text
            )
            == article
        )
    monkeypatch.setattr(
        html_text, "surges", lambda lengths, *_: [slice(0, len(lengths))]
    )
    assert not any(main_text(page) == article for page, article in zip(pages, articles))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>un<b>bro</b>ken &amp;lt; &#233;&#xE9;&eacute; a&nbsp;\n\tb</p>",
            "unbroken &lt; ééé a b",
        ),
        (
            "<p title='a > b'>1 < 2 &lt;p&gt; <a href=x>link</a> here</p>",
            "1 < 2 <p> link here",
        ),
        (
            "<article><h1>A.</h1><p><a href=x>Only a link</a></p></article>",
            "A. Only a link",
        ),
        (f"<article><h1>A.</h1></article><div>{NOISE}</div>", "A."),
        ("</div></b><p>stray<p>tags<p class='cut", "stray tags"),
        ("<p>open</p><script>never closed", "open"),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (f"<nav>{LINKS}</nav>{LINKS}", ""),
        (f"<div class=ad>Buy now</div><footer>{FIRST}<br>{SECOND}</footer>", ""),
        (
            "<form><div><h2>Note</h2><p>Closed today.</p></div></form>",
            "Note Closed today.",
        ),
    ],
    ids=[
        "references",
        "brackets",
        "links",
        "tiny",
        "stray",
        "unclosed",
        "overlong",
        "no article",
        "footer",
        "form",
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


@deterministic_settings
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> div p li td a article main nav b = ' \" <!-- &#".split()
            + [" ", "x"]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (3, "<div>" * 50_000 + "deep"),
        (4, f"<p>{FIRST}" * 9000),
    ]
    pages_df = frame(spark, "page_id long, html string", rows).selectExpr(
        "*", "1 AS text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE),
        (None, ARTICLE),
        (3, "deep"),
        (4, " ".join([FIRST] * 9000)),
    ]
    assert_same_rows(extract_main_text(pages_df).drop("html"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article_html = "".join(
            re.findall("(?s)<article>(.*)</article>", page["html"] or "")
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
