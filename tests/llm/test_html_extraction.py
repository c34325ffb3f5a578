"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import query_corpus, generate_text, with_conflicting_columns
from tests.support import sort_records, rows
from threadtiers.llm import queries
from threadtiers.llm.corpus import SCHEMAS
from threadtiers.llm.html_extraction import (
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
    two_means_threshold,
)
from threadtiers.plans.bounded import create_local_dataframe

BLOCKS = ["A title", generate_text(80, 1), "Yes.", generate_text(50, 2), "End."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = ARTICLE.partition("</h1>")[2]
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))
ASIDE = f"<p>{generate_text(200, 3)}</p>"
FRAGMENTS = [
    *"<>&/ a",
    "<a href>",
    *"<p> </p> <div> </div> <![ <!-- <h1> <td> <nav>".split(),
]
FRAGMENTS += [
    "</nav>",
    "<article>",
    "<form>",
    "<main>",
    "<div id=side>",
    "<h2>2 comments</h2>",
]

LAYOUTS = {
    "unmarked prose around": f"<div><p>{generate_text(30, 4)}</p></div><ul>{LINKS}</ul><div><a name='top'>"
    f"{ARTICLE}</div><div><h3>Replies</h3><p>{generate_text(60, 5)}</p></div>",
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id='comments'><article>{ASIDE}</article></section></main><aside>{ASIDE}</aside>",
    "classes": f"<div class='cookieNotice'>{ASIDE}</div><div class='page has-sidebar'>"
    f"<div class='post'>{ARTICLE}<div class='ad-slot'>Buy now.</div></div>"
    f"<div class='side sidebar'>{ASIDE}</div></div>",
    "no hints": f"<div><ul>{LINKS}</ul><div><b>Hot</b> <i>deal</i></div></div><div>{ARTICLE}</div>"
    f"<div><ul>{LINKS}</ul><p>© Nobody</p></div>",
    "long replies in the main part": f"<main><article>{ARTICLE}</article><div>{ASIDE}</div></main>",
    "no headline": f"<div>{ASIDE}</div><article>{ARTICLE.replace('h1>', 'h2>')}</article>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td><a href='/'>Top</a></table>",
    "in a form": f"<form id='page'><ul class='menu'>{LINKS}</ul><div>{ARTICLE}</div></form>",
    "furniture inside": f"<article><header><h1>{BLOCKS[0]}</h1></header><div>"
    + ARTICLE.partition("</h1>")[2]
    + f"</div><form><label>Mail</label><input></form><ul>{LINKS}</ul><p hidden>Secret</p>"
    "<script>let p = '</p>';</script><style>p {}</style><footer>Filed.</footer></article>",
    "unmarked comments": f"<div>{ARTICLE}</div><div>"
    + "<div><img><a href='/u'>Reader</a><span><i></i></span><p>I agree.</p></div>" * 6,
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'><div>{ARTICLE}</div>"
    f"<div class='sidebar'>{ASIDE}</div></div><p>© Nobody</p>",
    "article with a misleading class": f"<article class='post sponsored'>{ARTICLE}</article>"
    f"<div id='comments'><article><h1>Re</h1>{ASIDE}</article></div><footer>{ASIDE}</footer>",
    "article in a widget": f"<div class='widget'><div>{ARTICLE}</div><div class='comments'>{ASIDE}"
    f"</div></div><div class='widget'>{ASIDE}</div><aside><h1>About</h1>{ASIDE}</aside>",
    "menu that is never closed": f"<nav><ul>{LINKS}</ul><article>{ARTICLE}</article>",
    "form that is never closed": f"<div class='cookie'>Accept?</div><form><input><div>{ARTICLE}",
    "site name as a first headline": f"<div><h1>Site</h1><p>A motto</p></div><div>{ARTICLE}</div>"
    "<p>© Nobody</p>",
    "site name as the only headline": f"<div><h1>Site</h1></div><ul>{LINKS}</ul>"
    f"<div>{ARTICLE.replace('h1>', 'h2>')}</div><p>© Nobody</p>",
    "header of a post": f"<header>Site</header><div class='post'><header>{HEADLINE}</header>{BODY}",
    "header class of a post": f"<div class='header'>Site</div><div><div class='entry-header'>"
    f"{HEADLINE}</div><div>{BODY}</div></div>",
    "linked headline": f"<article><h1><a href='/self'>{BLOCKS[0]}</a></h1>{BODY}</article>",
    "headline with a slug": f"<article><h1 id='related-work'>{BLOCKS[0]}</h1>{BODY}</article>",
    "comments as inner articles": f"<article>{ARTICLE}<article>{ASIDE}</article></article>",
    "body as an inner article": f"<article>{HEADLINE}<article>{BODY}</article></article>",
    "comments under a heading": f"<main>{ARTICLE}<h2>3 Comments</h2><div>{ASIDE}</div></main>",
    "related posts between paragraphs": f"<article>{HEADLINE}<p>{BLOCKS[1]}</p><aside>"
    f"<h2>Related posts</h2>{ASIDE}</aside>{BODY.partition('</p>')[2]}</article>",
    "embedded services": f"<article>{ARTICLE}<ins class='adsbygoogle'>Buy now.</ins>"
    f"<div id='disqus_thread'>{ASIDE}</div><div aria-hidden='true'>{ASIDE}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    )
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "furniture",
    [
        f"<header><h1>Site</h1>{ASIDE}</header>",
        "<div class='header'><h1>Site</h1><p>A motto</p></div>",
        f"<div class='ad'>{ASIDE}</div><form>{ASIDE}</form>",
        f"<div id='comments'><article><h1>Re</h1>{ASIDE}</article></div>",
    ],
    ids=["header", "header class", "advert and form", "comments"],
)
def test_excludes_boilerplate_when_article_is_short_or_missing(furniture):
    assert extract_page_text(f"{furniture}<div></div>") == ""
    assert extract_page_text(f"{furniture}<div><p>Yes.</p></div>") == "Yes."


@pytest.mark.parametrize("headline", ["", HEADLINE])
@pytest.mark.parametrize(
    "teaser",
    [
        "<article><p>Teaser.</p></article>",
        "<main><p>Teaser.</p></main>",
        "<article><h1>Next</h1><p>Teaser.</p></article>",
        f"<article>{ASIDE}</article>",
    ],
    ids=["article", "main", "with a headline", "dense"],
)
def test_teaser_in_semantic_tag_does_not_replace_main_text(headline, teaser):
    long_text = generate_text(2_000, 6)
    article = f"<div>{headline}<p>{long_text}</p></div>"
    teaser = f"<div>{teaser}</div>"
    for page in (article + teaser, teaser + article):
        actual = extract_page_text(page).split("\n")
        assert actual == [BLOCKS[0], long_text] if headline else long_text in actual


def test_prefers_text_dense_semantic_tag_over_site_name():
    for nav_html in ("", f"<ul>{LINKS}</ul>"):
        page = f"<div><h1>Site</h1></div>{nav_html}<article>{BODY}</article><p>© Nobody</p>"
        assert extract_page_text(page).split("\n") == BLOCKS[1:]


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>Fish &amp;\n\t chi<i>ps</i>&#33; &lt;b&gt;<br>"
    page += "<p> See <a href='/'>this</a> too </div>"
    assert extract_page_text(page) == "Fish & chips! <b>\nSee this too"


def test_oversized_tags_and_entities_do_not_hang_or_raise():
    assert extract_page_text("<p>Cut off" + "<a " * 30_000) == "Cut off"
    assert (
        extract_page_text(f"<p>&#{'9' * 5_000}; & so on")
        == "\N{REPLACEMENT CHARACTER} & so on"
    )


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.full(3, 5.0), 2) == pytest.approx([5, 5, 5])
    assert gaussian_smooth(np.eye(9)[4], 1)[3:6] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([9, 0, 2, 11, 1, 10.0])) == 2


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip() != ""
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_query_extracts_article_from_every_page(spark, small_folder):
    def build_expected_row(page_id, url, page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        words = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        text = "\n".join(" ".join(block) for block in words if block)
        return page_id, url, text, len(text)

    pages = query_corpus(small_folder, "SELECT * FROM pages")
    assert rows(queries.page_texts(spark, small_folder)) == sort_records(
        build_expected_row(*p) for p in pages
    )


def test_tag_ratios_identify_article_without_semantic_hints(small_folder):
    def strip_hints(page):
        return re.sub(r"<(/?)(article|nav|footer|div)\b[^>]*>", r"<\1div>", page)

    pages = query_corpus(small_folder, "SELECT html FROM pages")
    matches = [
        extract_page_text(strip_hints(page)) == extract_page_text(page)
        for (page,) in pages
    ]
    assert sum(matches) >= 0.9 * len(matches)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(40_000, 4)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}", ""),
        (None, "😀 bare", "😀 bare"),
    ]
    cases += [(4, "<div>" * 20_000 + long_text, long_text)] * 2
    pages_df = create_local_dataframe(
        spark, [(i, None, page) for i, page, _ in cases], SCHEMAS["pages"]
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df, "text", "n_chars"))
    assert rows(result_df) == sort_records(
        (i, None, text, len(text)) for i, _, text in cases
    )
    assert rows(extract_main_text(pages_df.limit(0))) == []
