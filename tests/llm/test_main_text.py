"""Tests for block splitting and main text extraction on hand-written, fictional pages not used in training."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from terrafold.llm import queries
from terrafold.llm.corpus import SCHEMAS
from terrafold.llm.html_blocks import featurise_blocks, split_blocks
from terrafold.llm.main_text import extract_main_text, fit_block_labeller
from terrafold.llm.page_layouts import generate_synthetic_page
from tests.llm.support import (
    collect_by_id,
    ids,
    generate_text,
    get_sample_folder,
    read_sample_rows,
    table,
)

FIRST, SECOND, THIRD = (generate_text(seed, 45) + "." for seed in range(3))
REMARK = generate_text(9, 50) + "."
LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
LAYOUTS = {
    "semantic tags": f"""<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>Title</h1></header><p>{FIRST}<aside><p>{REMARK}</aside><p>{SECOND}<ul><li>{THIRD}</ul></article>
        <section id="comments"><h2>Two replies</h2><article><p>{REMARK}</article><article><p>Quite.</article></section>
        </main><footer><p>{REMARK}</footer>""",
    "named boxes": f"""<body class="has-sidebar"><div id=cookieBanner>{REMARK}<button>OK</button></div>
        <div class="top-menu">{LINKS}</div><div class="post"><h2>Title</h2><div class="entry-content"><p>{FIRST}</p>
        <div class="ad-slot">{REMARK}</div><p>{SECOND}</p><form><label>Mail</label><input></form><p>{THIRD}</p></div>
        <div class="comment"><div class="comment-body"><p>{REMARK}</p></div></div></div>
        <div class="sidebar"><h3>About</h3><p>{REMARK}</p></div><div class="site-footer">All ours.</div>""",
    "nameless boxes": f"""<div class="x1">{LINKS}</div><div class="x2"><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>
        <p>{THIRD}</p></div><div><h3>More</h3><ul><li><a href="/a">One story</a><li><a href="/b">Another</a></ul></div>
        </div><div class="x3">Copyright 2020 by us</div>""",
    "nameless comments": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>
        <div><p>{REMARK}<p>{REMARK}<p>{REMARK}<p>{REMARK}</div><div class="pagefooter"><p>{REMARK}</div>""",
    "a table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}<br><br>{THIRD}
        <tr><td colspan=2>{LINKS} and our terms</table>""",
    "one big form": f"""<form><div role="navigation">{LINKS}</div><div role="main"><h1>Title</h1><p>{FIRST}</p>
        <p style="display: none">{REMARK}</p><p>{SECOND}</p><blockquote>{THIRD}</blockquote></div>
        <div role="contentinfo">All ours.</div></form>""",
    "misleading names": f"""<div class="page layout-sidebar-right"><nav>{LINKS}</nav><div class="post comments-open">
        <h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</div><div class="sidebar"><p>{REMARK}</div></div>""",
    "teasers": f"""<main><article><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</article><div><h2>Also</h2>
        <article><h3><a href="/a">One story</a></h3><p>{REMARK}</article>
        <article><h3><a href="/b">Another</a></h3><p>{REMARK}</article></div></main>""",
    "a nameless advert": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}<div>Advertisement: buy our boots</div>
        <p>{SECOND}<p>{THIRD}</div><div>&copy; The Site</div>""",
    "a column of prose": f"""<table><tr><td>{LINKS}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}
        <td>{generate_text(8, 20)}<tr><td colspan=3>&copy; The Site</table>""",
    "a site name at the top level": f"""<div><h1>The Site</h1>{LINKS}</div><div><h2>Title</h2><p>{FIRST}<p>{SECOND}
        <p>{THIRD}</div><div><p>Made by us<p>{LINKS}</div>""",
    "no boxes": f"{LINKS}<h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}<hr>&copy; 2021 The Site. All rights reserved.",
    "no clutter": f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>",
}


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(table(spark, SCHEMAS["pages"], []))


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>un<b>broken</b>\n  word<br>next<P>other", ["unbroken word next", "other"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2", ["<b> &amp; é😀 1 < 2"]),
        (
            '<title>t</title><script>a="</p>"</script ><style>p{}</style><!-- <p>x --><p title="a>b">shown',
            ["shown"],
        ),
        ("</div>stray</i><div>open<!-- never closed <p>x", ["stray", "open"]),
    ],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<p> </p> <li> <a </a> <nav> <tr> <td> <script> <!-- &# 9 x".split(),
                *"<>='\" /",
            ]
        )
    )
)
def test_features_are_finite_for_arbitrary_markup(fragments):
    assert np.isfinite(featurise_blocks([split_blocks("".join(fragments))])).all()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(labeller, layout):
    assert labeller.extract(pa.array([LAYOUTS[layout]])).to_pylist() == [
        f"Title {FIRST} {SECOND} {THIRD}"
    ]


def test_keeps_article_text_containing_boilerplate_phrases(labeller):
    paragraphs = [
        f"{FIRST} Few readers subscribe to a newsletter.",
        f"Copyright is old. {SECOND}",
        "All rights reserved.",
    ]
    page = f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{'<p>'.join(paragraphs)}</article><footer>&copy; The Site</footer>"
    assert labeller.extract(pa.array([page])).to_pylist() == [
        " ".join(["Title", *paragraphs])
    ]


def test_held_out_accuracy_on_random_layouts(labeller):
    rng = random.Random(99)
    words = generate_text(5, 2000, "br").split()
    pages, labels = zip(*(generate_synthetic_page(words, rng) for _ in range(300)))
    assert np.mean(labeller.is_main(pages) == np.concatenate(labels)) >= 0.985


def test_extracts_articles_from_sample_pages(spark):
    result = collect_by_id(queries.page_main_texts(spark, get_sample_folder()))
    for page in read_sample_rows("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(result[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    long_page = (
        f"<nav>{LINKS}</nav><article>"
        + f"<p>{FIRST}" * 5000
        + "</article><footer>Ours</footer>"
    )
    nested_page = "<div>" * 50_000 + f"<article><p>{FIRST} &#{'9' * 5000};"
    plain_text_row = (None, None, f"{SECOND} 😀")
    sources = [None, "", f"<nav>{LINKS}</nav>", long_page, nested_page]
    rows = [
        *((page_id, "u", source) for page_id, source in enumerate(sources, 1)),
        plain_text_row,
        plain_text_row,
    ]
    pages = table(spark, SCHEMAS["pages"], rows).withColumns(
        dict.fromkeys(["text", "n_chars", "doc_id"], lit(1))
    )
    result = extract_main_text(pages, labeller).collect()
    assert ids(result) == ids(rows) and all(
        row.n_chars == len(row.text) for row in result
    )
    expected = {
        1: "",
        2: "",
        3: "",
        4: " ".join([FIRST] * 5000),
        5: f"{FIRST} {chr(0xFFFD)}",
        None: plain_text_row[2],
    }
    assert {row.page_id: row.text for row in result} == expected
    assert (
        extract_main_text(
            pages.where("false"), fit_block_labeller(pages, layouts=10, steps=3)
        ).collect()
        == []
    )
