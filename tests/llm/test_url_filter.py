"""Tests for URL rules and block lists. All URLs are synthetic."""

import pytest

from reviewtide.llm.bloom import MAX_FILTER_BYTES
from reviewtide.llm.url_filter import UrlRule, canonical_url, filter_urls
from tests.llm.support import make_pages_df
from tests.support import collect_sorted, evaluate, sort_rows


def make_pages_from_urls(spark, urls):
    return make_pages_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def test_canonical_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.COM.:443//a//B/?utm_source=x&z=1&a=2&#top": "example.com/a/B?a=2&z=1",
        "http://example.com": "example.com",
        "http://example.com:8080/?ref=x&reference=1": "example.com:8080?reference=1",
        "http://example.com/#?a=1": "example.com",
        "http://example.com/go?to=https://other.example/": "example.com/go?to=https://other.example/",
        "example.com/a": None,
        "file:///a": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, "url string", list(cases)) == list(
        cases.values()
    )


def test_applies_longest_matching_rule_then_falls_back_to_block_list(spark):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "example.org", "/es/"),
        UrlRule("allow", "net"),
        UrlRule("block", "net"),
    ]
    long_path = "/x" * 50_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("https://listed.org/a", "listed.org", "/a", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("https://É.net/", "É.net", "/", "net/", "block"),
        (
            "http://www.listed.com/a/?utm_source=feed",
            "www.listed.com",
            "/a/",
            None,
            "block",
        ),
        (f"http://listed.com{long_path}", "listed.com", long_path, None, "allow"),
        ("listed.com/a", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    block_list_df = make_pages_from_urls(
        spark,
        [
            "https://listed.org/a",
            *["https://listed.com/a"] * 2,
            "listed.com/a",
            "",
            None,
        ],
    )
    result_df = filter_urls(
        make_pages_df(spark, [(None, url, None) for url, *_ in cases]),
        block_list_df,
        rules,
    )
    assert collect_sorted(
        result_df.select("host", "path", "rule", "verdict")
    ) == sort_rows(case[1:] for case in cases)


@pytest.mark.parametrize("max_filter_bytes", [MAX_FILTER_BYTES, 64])
def test_bloom_filter_false_positives_are_not_blocked(
    spark, at_scale, max_filter_bytes
):
    urls = [
        f"https://example.com/{0 if page_id % 3 == 0 else page_id}"
        for page_id in range(3000)
    ]
    result_df = filter_urls(
        make_pages_from_urls(spark, urls),
        make_pages_from_urls(spark, urls[:1000]),
        max_filter_bytes=max_filter_bytes,
    )
    expected = [
        (page_id, "block" if page_id < 1000 or page_id % 3 == 0 else "allow")
        for page_id in range(3000)
    ]
    assert collect_sorted(result_df.select("page_id", "verdict")) == sort_rows(expected)


def test_empty_tables(spark):
    single_page_df = make_pages_from_urls(spark, ["https://example.com/"])
    empty_df = make_pages_from_urls(spark, [])
    assert (
        filter_urls(empty_df, single_page_df).isEmpty()
        and filter_urls(single_page_df, empty_df).first().verdict == "allow"
    )
