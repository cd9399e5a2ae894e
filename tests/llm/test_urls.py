"""Tests for URL classification. All URLs are synthetic."""

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_rows
from tillbook.llm.queries import URL_RULES, page_outcomes, url_verdicts
from tillbook.llm.tables import read_corpus_table
from tillbook.llm.urls import classify_urls

PAGES_SCHEMA = "page_id bigint, url string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "http://a.example.NET/en/1?x=/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#/en/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?q": ("example.net", "", None, "allow"),
        "http://planet/de/": ("planet", "/de/", None, "allow"),
        "x://example.com/de/y://z": (
            "example.com",
            "/de/y://z",
            "example.com/de/",
            "block",
        ),
        "http://Ä.org/fr/a\nb": ("Ä.org", "/fr/a\nb", "org/fr/", "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
        "file:///de/": ("", "/de/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), (None, ""), (None, "")]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages))
    verdicts_df = classify_urls(
        pages_df, make_df(spark, OUTCOMES_SCHEMA, []), URL_RULES
    )
    expected = sort_rows((page_id, *cases[url]) for page_id, url in pages)
    assert (
        collect_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_reputation_propagates_from_suffix_to_domain_to_host(spark):
    host_counts = {f"h{n % 3}.site{n // 3}.test": (n % 3, 20) for n in range(60)}
    host_counts |= {f"h{n}.farm.test": (19, 20) for n in range(40)}
    host_counts |= {f"h{n}.farm.co.uk": (19, 20) for n in range(40)}
    host_counts |= {f"shop{n}.co.uk": (1, 20) for n in range(20)}
    host_counts |= {f"site{n}.invalid": (20, 20) for n in range(8)}
    host_counts |= {
        "honest.farm.test": (0, 600),
        "unlucky.site0.test": (2, 2),
        "rogue.test": (90, 90),
    }
    outcomes = [
        (f"http://{host}/{page}", page < bad_count)
        for host, (bad_count, page_count) in host_counts.items()
        for page in range(page_count)
    ]
    outcomes += [
        (None, True),
        ("no host", True),
        ("http://new.site1.test/", None),
    ] * 300
    expected = {
        "h0.farm.test": "block",
        "new.farm.test": "block",
        "user@new.farm.test:8080": "block",
        "new.farm.co.uk": "block",
        "new.invalid": "block",
        "rogue.test": "block",
        "honest.farm.test": "allow",
        "unlucky.site0.test": "allow",
        "new.site1.test": "allow",
        "new.co.uk": "allow",
        "192.0.2.1": "allow",
        "": "allow",
    }
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(0, f"http://{host}/") for host in expected]
    )
    verdicts = collect_rows(
        classify_urls(pages_df, make_df(spark, OUTCOMES_SCHEMA, outcomes)),
        "host",
        "verdict",
    )
    assert dict(verdicts) == expected


def test_blocking_uses_lower_bound_of_bad_rate_instead_of_mean(spark):
    outcomes_df = make_df(
        spark, OUTCOMES_SCHEMA, [("http://a.test/", page < 6) for page in range(10)]
    )
    result = classify_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/")]), outcomes_df
    ).first()
    # Ten pages and the default prior strength of ten give a Beta(12, 8) posterior.
    assert result.bad_rate == pytest.approx(0.6)
    assert result.bad_rate_bound == round(0.6 - 1.645 * (12 * 8 / 20**2 / 21) ** 0.5, 6)
    assert result.verdict == "allow"


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(
        make_df(spark, PAGES_SCHEMA, []), make_df(spark, OUTCOMES_SCHEMA, [])
    ).isEmpty()


def test_pages_inherit_labels_from_documents_with_matching_text(spark):
    html_by_url = {
        "a": "<h1>Hi</h1><p>x &amp; y<p>z",
        "b": "<h1>Hi</h1>fine",
        "c": "other",
        "d": None,
    }
    pages_df = make_df(spark, "url string, html string", html_by_url.items())
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "x & y\nz"), (2, "fine"), (3, None)]
    )
    labels = [(1, 1, 1), (2, 1, 0), (3, 0, 0)]
    labels_df = make_df(spark, "doc_id bigint, quality int, toxic int", labels)
    assert collect_rows(page_outcomes(pages_df, docs_df, labels_df)) == [
        ("a", True),
        ("b", False),
    ]


def test_every_sample_page_gets_a_verdict(spark, sample_dir):
    verdicts = collect_rows(
        url_verdicts(spark, sample_dir), "page_id", "rule", "verdict"
    )
    pages = collect_rows(read_corpus_table(spark, sample_dir, "pages"), "page_id")
    assert [row[:1] for row in verdicts] == pages
    rule_verdicts = {(rule.host + rule.path, rule.verdict) for rule in URL_RULES}
    assert {row[1:] for row in verdicts} == rule_verdicts | {(None, "allow")}
