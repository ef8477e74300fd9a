"""Tests for URL filtering. All URLs are synthetic and use reserved domains."""

from pyspark.sql import functions as F

from holdshort.cluster import create_local_df
from holdshort.llm.recipes import URL_RULES, create_url_rules_df
from holdshort.llm.url_filter import (
    RULE_SCHEMA,
    extract_alias_targets,
    extract_host,
    apply_url_rules,
    match_url_rules,
    extract_path,
)
from tests.helpers import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"
REDIRECTS_SCHEMA = "source string, target string"
BLOCKED_URL = "http://a.example.net/es/1"


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_extracts_host_and_path(spark):
    expected = [
        ("HTTP://WWW.Éxample.COM/En/A?x=/y#z", "www.Éxample.com", "/En/A"),
        ("a://u@h:80?next=b://c/d", "u@h:80", ""),
        ("example.com/en/", "", ""),
        ("file:///x", "", "/x"),
        (None, "", ""),
    ]
    urls_df = create_local_df(spark, expected, "url string")
    assert_rows(
        urls_df.select("url", extract_host("url"), extract_path("url")), expected
    )


def test_extracts_alias_targets(spark):
    expected = [
        ("<LINK HREF='/a' REL=canonical>", ["/a"]),
        ("<meta http-equiv='Refresh' content=\"0; URL='b?c=1'\">", ["b?c=1"]),
        ('<meta http-equiv="refresh" content="30"><link rel="icon" href="/i">', []),
        (
            f"<!-- {make_canonical_html('/no')} --><script>'{make_canonical_html('/no')}'</script>",
            [],
        ),
        ("<p>" * 300_000 + make_canonical_html("/late"), ["/late"]),
        ("", []),
        (None, None),
    ]
    pages_df = create_local_df(spark, expected, "html string")
    assert_rows(pages_df.select("html", extract_alias_targets("html")), expected)


def test_longest_match_takes_precedence_and_ties_resolve_to_allow(spark, no_broadcasts):
    edge_case_rules = [
        ("block", "Tie.ORG", None),
        ("allow", "tie.org", ""),
        ("block", None, "/"),
        (None,) * 3,
    ]
    expected = [
        ("http://m.example.com/en/1", "example.com/en/", "block"),
        ("http://a.www.example.com/en/1", "www.example.com/en/", "allow"),
        ("http://myexample.com/en/1", "com/", "allow"),
        ("http://tie.org", "tie.org", "allow"),
    ]
    unmatched = [
        "http://example.com",
        "http://a.example.net/es",
        "http://internet/es/",
        "x:///",
    ]
    urls_df = create_local_df(spark, [*expected, *zip(unmatched)], "url string")
    rules_df = create_local_df(
        spark, [*URL_RULES, *URL_RULES, *edge_case_rules], RULE_SCHEMA
    )
    assert_rows(match_url_rules(urls_df, rules_df), expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (1, BLOCKED_URL, None, "net/es/", "block", None),
        (
            2,
            "http://example.org/x/a",
            make_canonical_html("//A.example.net/es/1#t"),
            None,
            "block",
            BLOCKED_URL,
        ),
        (
            3,
            "http://example.org/x/y/b",
            make_canonical_html("../a"),
            None,
            "block",
            BLOCKED_URL,
        ),
        (4, "http://example.org/c", "", None, "block", BLOCKED_URL),
        (
            5,
            "http://example.com/d",
            make_canonical_html(BLOCKED_URL),
            "com/",
            "allow",
            None,
        ),
        (
            6,
            "http://example.org/e",
            make_canonical_html("http://[broken"),
            None,
            "allow",
            None,
        ),
        (
            6,
            "http://example.org/e",
            make_canonical_html("http://[broken"),
            None,
            "allow",
            None,
        ),
        (7, None, make_canonical_html(BLOCKED_URL), None, "allow", None),
        (None, "no address", make_canonical_html(BLOCKED_URL), None, "allow", None),
    ]
    redirects = [
        ("http://example.org/c", "https://short.example/1"),
        ("http://short.example/1", "http://example.org/x/y/b"),
        (None, BLOCKED_URL),
    ]
    pages_df = create_local_df(spark, cases, PAGES_SCHEMA).withColumns(
        {"host": F.lit(1), "rule": F.lit(2)}
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_url_rules_df(spark),
        create_local_df(spark, redirects, REDIRECTS_SCHEMA),
    )
    assert_rows(
        verdicts_df.select(
            "page_id", "rule", "verdict", F.expr("lower(left(blocked_via, 25))")
        ),
        [(case[0], *case[3:]) for case in cases],
    )


def test_allow_rule_covers_aliases_when_enabled(spark):
    urls = [BLOCKED_URL, "http://example.com/a", "http://example.org/b"]
    pages_df = create_local_df(
        spark,
        [(i, url, make_canonical_html(BLOCKED_URL)) for i, url in enumerate(urls)],
        PAGES_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, create_url_rules_df(spark), allow_covers_aliases=True
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict"), enumerate(["block", "allow", "allow"])
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        apply_url_rules(
            create_local_df(spark, [], PAGES_SCHEMA),
            create_url_rules_df(spark).limit(0),
        ).count()
        == 0
    )
