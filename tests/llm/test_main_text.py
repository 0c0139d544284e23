"""Test article extraction across HTML page layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.main_text import (
    extract_main_text,
    extract_article,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpora import to_multiset, random_text

BLOCKS = [
    "A title",
    random_text(1, 60),
    "Short.",
    random_text(2, 45),
    random_text(3, 80),
    "The end.",
]
ARTICLE = "\n".join(BLOCKS)
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
DIVS = "".join(f"<div>{block}</div>" for block in BLOCKS[1:])
LINKS = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8)) + "</ul>"
)
BOILERPLATE_TEXT = random_text(4, 90)
USER_COMMENTS = "".join(
    f"<div><a href='/u'>reader</a><p>{random_text(n, 15)}</p></div>"
    for n in range(10, 14)
)

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><main><article>{TITLE}{BODY}</article>"
    f"<aside><article><p>{BOILERPLATE_TEXT}</p></article></aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f"<div id='cookieBanner'>{BOILERPLATE_TEXT}</div><div class='post'>{TITLE}{BODY}</div>"
    f"<div class='comment-list'><article>{f'<p>{BOILERPLATE_TEXT}</p>' * 3}</article></div>",
    "unnamed": f"<div>{LINKS}</div><div>{TITLE}{BODY}</div>{USER_COMMENTS}"
    f"<div>{LINKS}</div><div>© Us</div>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{TITLE}{DIVS}</div><div>{LINKS}</div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>© Us</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<td>Buy now<tr><td>© Us</table>",
    "title above the body": f"{LINKS}<div>{TITLE}<div>{BODY}</div></div>{LINKS}",
    "in a form": f"<form><div class='has-sidebar'>{LINKS}<div>{TITLE}{BODY}</div></div></form>",
    "cluttered": f"<article><header>{TITLE}<p>By us</p></header><div class='ad'>{BOILERPLATE_TEXT}</div>"
    f"{BODY}{LINKS}<p hidden>{BOILERPLATE_TEXT}</p><form>Your mail <button>Send</button></form></article>",
    "unclosed": f"<nav>{LINKS}</nav><article>{TITLE}{BODY.replace('</p>', '<b>')}<a href='cut",
    "in parts": LINKS
    + "<hr>".join(f"<div class='part'><p>{block}</p></div>" for block in BLOCKS),
    "outweighed": f"<article>{TITLE}{BODY}</article><article>{f'<p>{BOILERPLATE_TEXT}</p>' * 20}</article>",
    "nothing else": TITLE + BODY,
}
HTML_FRAGMENTS = [*re.findall(r"<[^>]*>|\w+", "".join(LAYOUTS.values())), "<![", "&#"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>var end = '</p>';</script></head>"
    assert (
        extract_article(
            f"<html>{head}<body><!-- <p>x</p> --><![if x]>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p> Fish &amp;amp;\n\t<b>ch</b>ips&nbsp;&#x41;&lt;<span class='ad'>Buy</span> </p>"
    assert extract_article(page) == "Fish &amp; chips A<"
    assert extract_article(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.full(2, 3.0), 1.0) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(13)[6], 1.0)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([0, 9, 1, 7, 2, 8.0])) == 7


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 5000 + BODY * 1000
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (2, LINKS, None),
        (3, "plain", "x"),
        (3, "plain", "x"),
    ]
    pages_df = spark.createDataFrame(
        [*rows, (4, long_page, "x")], "id long, html string, text string"
    )
    expected = [(None, ""), (1, ""), (2, ""), (3, "plain"), (3, "plain")]
    expected.append((4, "\n".join(BLOCKS[1:] * 1000)))
    assert to_multiset(extract_main_text(pages_df).select("id", "text")) == to_multiset(
        expected
    )


def test_job_extracts_articles_from_sample_data(spark, medium):
    expected = []
    for page in pq.read_table(f"{medium}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(queries.html_extraction(spark, medium)) == to_multiset(expected)
