"""Tests for URL rules, aliases and block propagation. All URLs are synthetic."""

import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col

from repotally.llm import queries, urls
from repotally.llm.url_filters import apply_url_rules, build_rule_table
from tests.llm.corpus import collect_multiset, read_sample_rows, with_clashing_columns
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def expected_verdict(page_id, url, rules=queries.URL_RULES):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        (-len(rule), verdict, rule)
        for verdict, rule in rules
        if f".{host}".endswith(f".{rule[: rule.index('/')]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    _, verdict, rule = min(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    page_urls = [
        "https://WWW.Example.com/en/a",
        "https://m.www.example.com/en/",
        "https://example.com/en/a?x#y",
        "https://notexample.com/en/",
        "https://example.com/EN/",
        "https://example.com",
        "https://example.com:8080/en/",
        "https://a.net?/es/",
        "x?u=http://É.NET/fr/://b",
        "https://tie.example/",
        f"https://{'a.' * 20_000}net/es/{'b' * 50_000}",
        "a.net/es/",
        "://",
        "",
        None,
    ]
    rows = [(n, url, None) for n, url in enumerate(page_urls)]
    rows += [rows[0], (None, page_urls[2], "")]
    rules = [*queries.URL_RULES, ("block", "tie.example/"), ("allow", "tie.example/")]
    invalid_rules = [(None, "com", "/e"), ("block", None, "/")]
    invalid_rules_df = make_df(
        spark, invalid_rules, "verdict string, host string, path string"
    )
    pages = with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA))
    result = apply_url_rules(
        pages, build_rule_table(spark, rules).union(invalid_rules_df)
    )
    assert collect_multiset(result, *VERDICT_COLUMNS) == Counter(
        expected_verdict(n, url, rules) for n, url, _ in rows
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "https://bad.example/x"
    pages = [
        ("https://a.example/", f'<LINK href="{blocked_url}" rel=canonical>', "block"),
        (
            "https://b.example/",
            '<meta http-equiv="refresh" content="0; URL=//a.example">',
            "block",
        ),
        ("http://www.b.example/?utm_source=feed#top", None, "block"),
        ("https://b.example/deep/page", "<link rel='canonical' href='../'>", "block"),
        ("https://hop0.example/", "", "block"),
        (
            "https://good.example/",
            f'<link rel="canonical" href="{blocked_url}">',
            "allow",
        ),
        ("https://b.example/?page=2", "", "allow"),
        (
            "https://c.example/",
            f'<!-- <link rel="canonical" href="{blocked_url}"> -->',
            "allow",
        ),
        (
            "https://d.example/",
            f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">',
            "allow",
        ),
    ]
    redirects = [
        (f"https://hop{n}.example/", f"https://hop{(n + 1) % 40}.example/")
        for n in range(40)
    ]
    redirects += [
        (blocked_url, "https://hop20.example/"),
        (None, blocked_url),
        ("https://d.example/", None),
    ]
    result = apply_url_rules(
        make_df(
            spark,
            [(n, url, html) for n, (url, html, _) in enumerate(pages)],
            PAGES_SCHEMA,
        ),
        build_rule_table(spark, [("block", "bad.example"), ("allow", "good.example/")]),
        make_df(spark, redirects, "url string, target string"),
    )
    expected = [
        (url, verdict, blocked_url if verdict == "block" else None)
        for url, _, verdict in pages
    ]
    assert collect_multiset(result, "url", "verdict", "blocked_alias") == Counter(
        expected
    )


def test_relative_url_resolution_matches_urljoin(spark):
    bases = ["https://a.example", "https://a.example/x/y/z?q=1"]
    targets = (
        "p /p?u=/./ ./p ../p ../../../p ?r=2 //b.example/p http://b.example".split()
    )
    pairs = make_df(
        spark, [(b, t) for b in bases for t in targets], "base string, target string"
    )
    resolved = pairs.withColumn(
        "url", urls.resolve_url(col("base"), col("target"))
    ).collect()
    assert [row.url for row in resolved] == [
        urljoin(row.base, row.target) for row in resolved
    ]


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        make_df(spark, [], PAGES_SCHEMA), build_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
    result = apply_url_rules(
        make_df(spark, [(1, "https://a.example", "")], PAGES_SCHEMA),
        build_rule_table(spark, []),
    )
    assert collect_multiset(result, "rule", "verdict") == {(None, "allow"): 1}


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url")
    result = queries.url_verdicts(spark, sample_dir)
    assert collect_multiset(result, *VERDICT_COLUMNS) == Counter(
        expected_verdict(*row) for row in rows
    )
