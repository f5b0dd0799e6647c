"""Test URL filtering rules and learned path templates on synthetic hosts."""

import pytest
from pyspark.sql import functions as F

from hitparade.llm.recipe import URL_RULES
from hitparade.llm.url_filter import TemplateTreeConfig, classify_urls
from hitparade.operators import joins
from tests.helpers import as_multiset
from tests.llm.corpus import SYLLABLES, table

SCHEMA = "page_id BIGINT, url STRING, spam BOOLEAN"

# Input URL, followed by the expected host, path, rule and verdict.
URL_RULE_CASES = [
    (
        "https://A.Example.COM/en/1?x#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?a=/en/", "example.com", "", None, "allow"),
    ("x://net/fr/a://b", "net", "/fr/a://b", "net/fr/", "block"),
    ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    ("http://a.org" + "/a\n" * 50_000, "a.org", "/a\n" * 50_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = table(spark, SCHEMA, [(None, url, None) for url, *_ in URL_RULE_CASES])
    result = classify_urls(
        pages_df, F.col("spam"), URL_RULES, TemplateTreeConfig(levels=2)
    )
    assert as_multiset(result.select("host", "path", "rule", "verdict")) == as_multiset(
        row[1:] for row in URL_RULE_CASES
    )


@pytest.mark.parametrize("rows_per_salt", [250_000, 4])
def test_learned_templates_classify_unseen_urls(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    labelled_urls = [(f"a.org/news/{word}", False) for word in SYLLABLES * 4]
    labelled_urls += [(f"a.org/offer/{n}.html", True) for n in range(12)]
    labelled_urls += [("a.org/offer/terms", False)] * 6
    for language in ("de", "en", "fr"):
        labelled_urls += [(f"b.org/{language}/tag/{n}", True) for n in range(3)]
        labelled_urls += [(f"b.org/{language}/story/{n}", False) for n in range(3)]
    labelled_urls += [(f"b.org/help/tag/{n}", None) for n in range(5)] + [
        ("c.org/x", True)
    ]
    expected_by_url = {
        "a.org/news/anything": ("/news/*", "allow"),
        "a.org/offer/99.html": ("/offer/{n}.html", "block"),
        "a.org/offer/terms/": ("/offer/terms", "allow"),
        "b.org/it/tag/7": ("/*/tag/{n}", "block"),
        "b.org/en/story/7": ("/*/story/{n}", "allow"),
        "b.org/help/tag/7": ("/help/tag/{n}", "allow"),
        "c.org/y": ("/*", "allow"),
        "d.org/offer/99.html": ("/*/*", "allow"),
        "d.org": ("/", "allow"),
        **{
            f"e.org/{n}f3c2a9b-77aa-4c1e-9d0e-00ab": ("/{id}", "allow")
            for n in range(5)
        },
    }
    rows = [(0, f"http://{url}", spam) for url, spam in labelled_urls]
    rows += [(1, f"http://{url}", None) for url in expected_by_url]
    result = classify_urls(table(spark, SCHEMA, rows), F.col("spam")).collect()
    actual_by_url = {row.host + row.path: row for row in result if row.page_id}
    assert len(result) == len(rows)
    assert {
        url: (row.template, row.verdict) for url, row in actual_by_url.items()
    } == expected_by_url
    assert actual_by_url["a.org/offer/99.html"].purity == pytest.approx(
        (12 + 2 * 22 / 97) / (12 + 2)
    )


def test_distinguishes_path_branches_at_any_depth(spark):
    cases = [("http://c.org" + "/a" * 50_000, None, "/*" * 50_000, "allow")]
    for word in SYLLABLES:
        for branch, spam, verdict in (("ads", True, "block"), ("news", False, "allow")):
            for host, path, template in (
                ("a.org", "/a/b/c/d/e", "/a/b/c/d/e"),
                ("b.org", f"/{word}" + "/x" * 2000, "/*" + "/x" * 2000),
            ):
                url = f"http://{host}{path}/{branch}/{word}"
                cases.append((url, spam, f"{template}/{branch}/*", verdict))
    pages_df = table(spark, SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)])
    result = classify_urls(pages_df, F.col("spam")).select(
        "page_id", "template", "verdict"
    )
    assert as_multiset(result) == as_multiset(
        (n, *case[2:]) for n, case in enumerate(cases)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(table(spark, SCHEMA, []), F.col("spam"), URL_RULES).collect()
        == []
    )
