"""Tests for main-text extraction on synthetic HTML pages with known article text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.llm.extraction import extract_main_text, main_text, two_means_threshold
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIRST = generate_sentence(1, 60)
SECOND = generate_sentence(2, 45)
NOISE = generate_sentence("noise", 30)
ARTICLE_HTML = f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Headline {FIRST} Part two Yes. one two {SECOND} End."
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div class=c7><b>reader{n}</b> <i>today</i><p>{generate_sentence(n, 50)}</p></div>"
    for n in range(10, 16)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article><header><h1>Headline</h1></header>"
    f"{ARTICLE_HTML}<footer>{NOISE}</footer></article><section id=comments><article>{COMMENTS_HTML}</article></section></main>"
    f"<aside><p>{NOISE}</p></aside>",
    "named divs": f"<div class=cookieBanner>{NOISE}</div><div class='page has-sidebar'><div class=post>"
    "<h1>Headline</h1>"
    f"<div class=ad-slot>{NOISE}</div>{ARTICLE_HTML}</div><div class=sidebar><p>{NOISE}</p></div></div>",
    "nameless divs": f"<div>{NAV_LINKS_HTML}</div><div>{NOISE}</div><div><h1>Headline</h1>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>"
    f"<div>{NOISE}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Headline</h1>{ARTICLE_HTML}<td>{NOISE}</table>",
    "wrapped in a form": f"<form><div>{NAV_LINKS_HTML}</div><div><h1>Headline</h1>{ARTICLE_HTML}</div><button>Send</button></form>",
    "headline apart": f"<div><div class=entry-header><h1>Headline</h1><p>today</p></div><div>{ARTICLE_HTML}</div></div>{NAV_LINKS_HTML}",
    "sections": f"<div><h1>Headline</h1><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div>",
    "a div for each part": f"<div>{NAV_LINKS_HTML}</div><div><h1>Headline</h1><div class=x9ad1>"
    f"{ARTICLE_HTML.replace('<h2>', '</div><div class=ad7e><h2>')}</div></div><div>{NOISE}</div>",
    "comments as articles": f"<article><h1>Headline</h1>{ARTICLE_HTML}<article><p>{generate_sentence(9, 300)}</p></article></article>",
    "furniture inside": f"<article><h1>Headline</h1><script>var p='<p>{NOISE}</p>'</script><form><p>{NOISE}</p></form>"
    f"{ARTICLE_HTML}<p hidden>{NOISE}</p>{NAV_LINKS_HTML}<h3>6 Comments</h3>{COMMENTS_HTML}</article>",
    "bare": f"<h1>Headline</h1>{ARTICLE_HTML}",
    "bare between boxes": f"<div>{NAV_LINKS_HTML}</div><div>{NOISE}</div><h1>Headline</h1>{ARTICLE_HTML}<div>{NOISE}</div>",
    "unmarked comments inside": f"<div>{NAV_LINKS_HTML}</div><div><h1>Headline</h1>{ARTICLE_HTML}<div><h3>Ici</h3>{COMMENTS_HTML}</div></div>",
    "comments outweigh the article": f"<div class=a><h2>Headline</h2>{ARTICLE_HTML}</div><div class=b>{COMMENTS_HTML * 3}</div>",
    "a labelled advert": f"<article><h1>Headline</h1><div><small>Advertisement</small><p>Buy now</p></div>{ARTICLE_HTML}",
    "a long sidebar": f"<div class=a><h2>Headline</h2>{ARTICLE_HTML}</div><div class=b>{NAV_LINKS_HTML * 3}<p>{generate_sentence(3, 120)}</div>",
    "a div for each paragraph": f"<div>{NAV_LINKS_HTML}</div><div><h1>Headline</h1><div>{FIRST}</div>"
    f"<div>Part two Yes. one two</div><div>{SECOND}</div><div>End.</div></div>",
}


def make_html_page(body):
    return f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_from_each_layout(layout):
    assert main_text(make_html_page(LAYOUTS[layout]).encode()) == ARTICLE_TEXT


def test_keeps_repeated_blocks_that_are_article_content():
    steps_html = "".join(
        f"<div class=step><b>Step {step}</b><p>{generate_sentence(step, 20)}</p></div>"
        for step in (1, 2)
    )
    steps_text = " ".join(
        f"Step {step} {generate_sentence(step, 20)}" for step in (1, 2)
    )
    assert (
        main_text(f"<article><p>{FIRST}</p>{steps_html}<p>{SECOND}".encode())
        == f"{FIRST} {steps_text} {SECOND}"
    )
    assert (
        main_text(f"<article><p>{FIRST}</p><div>{steps_html}</div><p>{SECOND}".encode())
        == f"{FIRST} {steps_text} {SECOND}"
    )
    assert (
        main_text(f"<article><h1>Headline</h1>{steps_html}".encode())
        == f"Headline {steps_text}"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<p>Fish &amp;\n  chips,\tun<b>believ</b>ably <a href=x>go&#111;d</a><br>"
    html += "&lt;3 &eacute;<!-- no --></span>!<p>Next"
    assert main_text(html.encode()) == "Fish & chips, unbelievably good <3 é! Next"


def test_threshold_separates_high_and_low_ratios():
    assert 3 < two_means_threshold(np.array([0, 1, 3, 60, 80, 100.0])) <= 60


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> </li> <h1> </h1> <article> </article> <main> <header> </body> <td> "
            "<br/> </br> <section> <b> </b> <svg> </svg> <![x <!-- --> <script> </script> < &#xD800; &# word é "
            "</>".split()
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    text = main_text("".join(fragments).encode() + b"\xff")
    assert text.encode().decode() == " ".join(text.split())


def test_handles_edge_case_pages_and_empty_input(spark):
    long_article = [generate_sentence(seed, 50) for seed in range(4000)]
    rows = [
        (1, "a", make_html_page(LAYOUTS["semantic"]), ARTICLE_TEXT),
        (1, "a", make_html_page(LAYOUTS["semantic"]), ARTICLE_TEXT),
        (None, None, "😀 plain", "😀 plain"),
        (2, "b", None, ""),
        (3, "c", "", ""),
        (
            4,
            "d",
            make_html_page(
                f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>"
            ),
            "",
        ),
        (
            5,
            "e",
            "<div>" * 3000 + "".join(f"<p><b>{text}<br>" for text in long_article),
            " ".join(long_article),
        ),
        (
            6,
            "f",
            make_html_page(
                "<article><p>tied one</p></article><article><p>tied two</p></article>"
            ),
            "tied one",
        ),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGES_SCHEMA), "text n_chars")
    )
    assert to_sorted_tuples(extracted_df) == to_sorted_tuples(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
