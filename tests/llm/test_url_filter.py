"""Tests for URL filtering. All URLs, including the credentials in one of them, are synthetic."""

import pytest
from pyspark.sql import functions as F

from cabstand.llm.bloom import BlockedBloom
from cabstand.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from cabstand.operators.frames import create_local_df
from cabstand.operators.materialize import BROADCAST_LIMIT_SETTING
from cabstand.session import overriding
from tests.comparing import assert_rows, rows

RULES = [
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(ALLOW, "tie.test"),
    SiteRule(BLOCK, "tie.test"),
]
LONG_PATH = "/" + "a" * 100_000
BLOCKLISTED_URLS = [
    "http://bad.test/Page?b=2&a=1",
    "https://example.net/en/x",
    f"http://bad.test{LONG_PATH}",
]

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/en/x", "example.net", "/en/x", "example.net/en/", ALLOW),
    ("http://example.net/EN/x", "example.net", "/EN/x", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    ("http://planet/", "planet", "/", None, ALLOW),
    ("http://tie.test/", "tie.test", "/", "tie.test/", BLOCK),
    ("a://É.test/x\ny://b.net/", "É.test", "/x\ny://b.net/", None, ALLOW),
    (
        "ftp://WWW.bad.test/Page/?a=1&utm_x=y&b=2#top",
        "www.bad.test",
        "/Page/",
        None,
        BLOCK,
    ),
    (
        "https://u:p@bad.test.:443/Page?a=1&b=2",
        "u:p@bad.test.:443",
        "/Page",
        None,
        BLOCK,
    ),
    ("http://bad.test/page?a=1&b=2", "bad.test", "/page", None, ALLOW),
    ("http://bad.test/Page?a=1", "bad.test", "/Page", None, ALLOW),
    ("http://bad.test:8080/Page?a=1&b=2", "bad.test:8080", "/Page", None, ALLOW),
    (f"http://bad.test{LONG_PATH}", "bad.test", LONG_PATH, None, BLOCK),
    (f"http://bad.test{LONG_PATH}b", "bad.test", f"{LONG_PATH}b", None, ALLOW),
    ("bad.net/Page", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_urls_df(spark, urls: list[tuple]):
    df = create_local_df(spark, urls, {"page_id": "bigint", "url": "string"})
    return df.withColumns(
        dict.fromkeys(["host", "verdict", "block", "possible"], F.lit(1))
    )


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = [*enumerate(CASES), (8, CASES[8]), (None, CASES[9])]
    blocklist_df = make_urls_df(
        spark, list(enumerate([*BLOCKLISTED_URLS, *BLOCKLISTED_URLS, None, ""]))
    )
    result_df = classify_urls(
        make_urls_df(spark, [(page_id, case[0]) for page_id, case in cases]),
        blocklist_df,
        RULES,
    )
    assert_rows(
        result_df.drop("canonical_url", "listed"),
        [(page_id, *case[1:]) for page_id, case in cases],
    )


def make_numbered_urls_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://site.test/', id) AS url"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloom.of(make_numbered_urls_df(spark, 5000), "url")
    candidates_df = bloom.probe(make_numbered_urls_df(spark, 105_000), "url").filter(
        "possible"
    )
    assert (
        candidates_df.filter("page_id < 5000").count()
        == 5000
        < candidates_df.count()
        < 5000 + 300
    )


def test_removes_false_positives_when_bloom_filter_cannot_be_broadcast(spark):
    with overriding(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = classify_urls(
            make_numbered_urls_df(spark, 3000),
            make_numbered_urls_df(spark, 1000),
            bits_per_url=2,
        )
    expected = [
        (page_id, BLOCK if page_id < 1000 else ALLOW) for page_id in range(3000)
    ]
    assert_rows(result_df.select("page_id", "verdict"), expected)


def test_handles_empty_input_and_empty_blocklist(spark):
    empty_df = make_numbered_urls_df(spark, 0)
    single_url_df = make_numbered_urls_df(spark, 1)
    assert rows(classify_urls(empty_df, single_url_df, RULES)) == []
    assert rows(classify_urls(single_url_df, empty_df).select("verdict")) == [(ALLOW,)]


def test_site_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        SiteRule("deny", "net")
