"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitparade.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from tests.helpers import as_multiset
from tests.llm.corpus import generate_text, table

TITLE = "A title"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
THIRD = generate_text(3, 30)
EXPECTED_ARTICLE = "\n".join(
    [TITLE, FIRST, "Short.", "Part two", SECOND, "one", "two", THIRD]
)
HTML_PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "upper": f"<p>{FIRST}</p>\n<p>Short.</p>",
    "lower": f"<h2>Part two</h2><p>{SECOND}<ul><li>one<li>two</ul><blockquote>{THIRD}</blockquote>",
    "links": "<ul>"
    + "".join(f"<li><a href=/{n}>{generate_text(n, 2)}</a>" for n in range(6))
    + "</ul>",
    "note": generate_text(4, 25),
    "talk": "".join(
        f"<div><b>user</b> <i>today</i><p>{generate_text(n, 70)}</p></div>"
        for n in (5, 6, 7)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header>{title}
        </header>{upper}<aside>{note}</aside>{lower}<form>{note}</form><footer>{note}</footer>
        <section id=comments>{talk}</section></article></main><footer>{note}</footer>""",
    "named": """<div class=cookieBanner>{note}</div><div class="page has-sidebar"><div class=post>
        {title}{upper}<div class=ad-slot>{note}</div>{lower}</div><div id=sidebar>{note}</div></div>
        """,
    "unnamed": """<div>{links}</div><div>{note}</div><div><div>{title}{upper}{lower}</div>
        <div>{talk}</div></div><div>{links}<p>{note}</p></div>""",
    "split": """<div class=a>{links}</div><div class=b>{title}<div class=c>{upper}</div>
        <div class=d>{note}</div><div class=c>{lower}</div></div><div class=e>{note}</div>""",
    "table": """<form><table><tr><td>{links}<td>{title}{upper}{lower}<td>{note}</tr>
        <tr><td>&copy; nobody</table></form>""",
    "sections": """<div>{links}</div><main>{title}<section>{upper}</section><section>{lower}
        </section></main><div hidden>{talk}</div>""",
    "flat": """{links}<div>{note}</div>{title}{upper}<div>{note} <a href=x>buy</a></div>{lower}
        <div>{note}</div>""",
    "second_level_title": """<div class="post with-comments"><div class=post-header><h2><a href=x>A
        title</a></h2></div>{upper}{lower}</div><div>{talk}{talk}{talk}</div>""",
    "one_form": """<form><div class=menu>{links}</div><div><h2>A title</h2>{upper}{lower}</div>
        </form>""",
    "topic_classes": """<article class="post tag-social category-ads"><h2>A title</h2>{upper}{lower}
        </article><div class=comments>{talk}</div>""",
    "named_wrapper": """<div class=content-sidebar-wrap><main>{title}{upper}{lower}</main></div>
        <div id=comments>{talk}</div>""",
    "labelled_boxes": """<article>{title}{upper}<div><span>Anzeige</span><a href=x>buy</a></div>
        <p>- Advertisement -</p>{lower}<div><h3>3 Comments</h3>{talk}</div></article>""",
    "advert_first": """<div><div>Advertisement</div><h2>A title</h2>{upper}{lower}</div>""",
    "advert_box_first": """<div><div><h4>Sponsored</h4><p>{note}</div><h2>A title</h2>{upper}{lower}
        </div>""",
    "nested_articles": """<article>{title}{upper}{lower}<div><article>{talk}</article></div>
        </article>""",
    "wrapping_article": """<article><nav>{links}</nav><article>{title}{upper}{lower}</article>
        <article>{talk}</article></article>""",
    "open_cells": """<table><tr><td><p>{note}<td>{title}{upper}{lower}<p><td><p>{note}
        <tr><td>{note}</table>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>let p = '<p>x</p>'</script></head>"
    assert (
        main_text(f"<html>{head}<body>{LAYOUTS[layout].format(**HTML_PARTS)}")
        == EXPECTED_ARTICLE
    )


MULTI_CONTAINER_LAYOUTS = {
    "unclassed": "<div>{t}<div><p>{a}<p>{b}</div><div><p>{c}<p>{d}</div></div>",
    "lead_and_text": "<div class=lead>{t}<p>{a}</div><div class=text><p>{b}<p>{c}<p>{d}</div>",
    "lead_and_article": "<div class=lead>{t}<p>{a}</div><article><p>{b}<p>{c}<p>{d}</article>",
    "wrapped": "<div><div class=x>{t}<p>{a}</div></div><div><div><p>{b}<p>{c}<p>{d}</div></div>",
    "single_paragraphs": "<div>{t}<p>{a}<div class=x><p>{b}<p>{c}</div><div><p>{d}</div></div>",
    "breaks": "<div>{t}<div class=x>{a}<br><br>{b}</div><div class=y>{c}<br><br>{d}</div></div>",
    "interrupted": """<div>{t}<div class=x><p>{a}<p>{b}</div><aside><p>{note}</aside>{links}
        <div class=y><p>{c}<p>{d}</div></div>""",
}


@pytest.mark.parametrize(
    "words", [(40, 40, 40, 40), (15, 90, 90, 90), (90, 90, 20, 20)]
)
@pytest.mark.parametrize("layout", MULTI_CONTAINER_LAYOUTS)
def test_extracts_full_article_across_containers(layout, words):
    blocks = {name: generate_text(name, count) for name, count in zip("abcd", words)}
    page = (
        "<div><p>{note}</div>"
        + MULTI_CONTAINER_LAYOUTS[layout]
        + "<div>{links}<p>{note}</div>"
    )
    text = main_text(page.format(t=HTML_PARTS["title"], **blocks, **HTML_PARTS))
    assert text.split("\n") == [TITLE, *blocks.values()]


def test_keeps_headings_between_containers_and_drops_unlabeled_comments():
    page = "<div><div>{title}{upper}</div><h3>Next</h3><div class=more>{lower}</div>{talk}</div>"
    assert main_text(page.format(**HTML_PARTS)) == EXPECTED_ARTICLE.replace(
        "Part two", "Next\nPart two"
    )


def test_uses_title_tag_to_distinguish_headline_from_site_name():
    page = """<title>A title | Site</title><div><h1>Site</h1><p>{note}</div>
        <div><h2>A title</h2>{upper}{lower}</div>"""
    assert main_text(page.format(**HTML_PARTS)) == EXPECTED_ARTICLE


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a <acronym>b</acronym> <x-term>c</x-term> <math><mi>d</mi></math></p>",
            "a b c d",
        ),
        (
            "<article><table><tr><th>Comments<td>none</table></article>",
            "Comments\nnone",
        ),
        ("<form><h2>Sign in</h2><p>Please enter your name.</p></form>", ""),
        ("<p>1 < 2 &amp", "1 < 2 &"),
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&eacute; <!-- x --></p>", "a bc &lt; éé"),
        ("<div>a<br>b<br> <br>c</div>", "a b\nc"),
        (
            "<article><p><b>a<br><p>b</p></i></div><p><a href=x>c</a></article>d",
            "a\nb\nc",
        ),
        ("<pre>a <span class=comment># b</span></pre><span class=ad>c</span>", "a # b"),
        ("plain words", "plain words"),
        ("<p>a<![bogus]>b&#" + "9" * 5000 + ";", "ab\ufffd"),
        ("<nav><a href=x>only a menu</a></nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_block_boundaries_and_malformed_markup(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "markup", ["<a ", "<a b='", "</a ", "<!--", "<!", "<?", "<script>x<"]
)
def test_drops_unterminated_markup_in_linear_time(markup):
    start_time = time.process_time()
    assert main_text("<p>kept</p>" + markup * 200_000) == "kept"
    assert time.process_time() - start_time < 10


TAGS = "p div article h1 a br nav li td script svg html header span".split()
FUZZ_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
FUZZ_FRAGMENTS += [*"<>& ", "text", "<![", "</>"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join))
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(html):
    text = main_text(html)
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_smoothing_and_clustering():
    assert smooth(np.full(3, 7.0)) == pytest.approx(7)
    smoothed_spike = smooth(np.array([0, 0, 0, 0, 100, 0, 0, 0, 0.0]))
    assert smoothed_spike[3:6] == pytest.approx([24.2, 39.9, 24.2], abs=0.05)
    assert cluster_threshold(np.array([0, 1, 4.5, 6, 9.5, 10])) == 3.75


def test_handles_edge_case_pages_and_empty_table(spark):
    blocks = [generate_text(n, 100) for n in range(4000)]
    cases = [(None, ""), ("", ""), ("<p>x", "x"), ("<p>x", "x")]
    cases.append(("<article><p>" + "<p>".join(blocks), "\n".join(blocks)))
    pages_df = table(spark, "html STRING, text INT", [(html, 0) for html, _ in cases])
    assert extract_main_text(pages_df).columns == pages_df.columns
    assert as_multiset(
        extract_main_text(pages_df).select("html", "text")
    ) == as_multiset(cases)
    assert extract_main_text(table(spark, "html STRING", [])).collect() == []
