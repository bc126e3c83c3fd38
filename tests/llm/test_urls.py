"""Tests for the URL filter. All URLs are synthetic."""

import pyarrow as pa

from shoptally.llm.queries import URL_RULES
from shoptally.llm.urls import Rule, classify_urls
from tests.llm.corpus import executed_plan, make_df


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string())


def collect_url_verdicts(spark, urls, *rules, **options):
    return (
        classify_urls(make_pages_df(spark, enumerate(urls)), rules, **options)
        .sort("page_id")
        .collect()
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com?to=/de/": ("example.com", "", None, "allow"),
        "x://example.com/de/a://b.org/fr/": (
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "https://porn.example.org/fr/": (
            "porn.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "https://ÄB.example/\nx": ("Äb.example", "/\nx", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [
        row[1:5] for row in collect_url_verdicts(spark, expected, *URL_RULES)
    ] == list(expected.values())


def test_block_rule_takes_precedence_on_tie(spark):
    (row,) = collect_url_verdicts(
        spark, ["http://a.test/"], Rule("allow", "a.test"), Rule("block", "a.test")
    )
    assert row.verdict == "block"


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.test/XXX/xxx1": ("block", 2, 0),
        "http://a.test/?q=vi%61gra": ("block", 1, 0),
        "http://casino-win.test/": ("block", 0, 2),
        "http://casino.test/casino/casino": ("allow", 0, 1),
        "http://a.test/buy-cheap-free": ("allow", 0, 3),
        "http://essex.test/specialist/alphabet/downloads": ("allow", 0, 0),
        "http://a.test/" + "b/" * 200_000 + "warez": ("block", 1, 0),
    }
    actual = [
        (row.verdict, row.strict_hits, row.soft_hits)
        for row in collect_url_verdicts(spark, expected)
    ]
    assert actual == list(expected.values())


def test_accepts_empty_term_lists(spark):
    assert (
        collect_url_verdicts(spark, ["http://xxx/"], strict_terms=(), soft_terms={})[
            0
        ].verdict
        == "allow"
    )


def test_classifies_every_row_without_shuffle(spark):
    result_df = classify_urls(
        make_pages_df(spark, [(1, "http://xxx/"), (1, "http://xxx/"), (None, None)])
    )
    assert sorted(row.verdict for row in result_df.collect()) == [
        "allow",
        "block",
        "block",
    ]
    assert "Exchange" not in executed_plan(result_df)
    assert collect_url_verdicts(spark, []) == []
