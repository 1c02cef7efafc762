"""Test URL rules, alias equivalence classes and link resolution. All URLs are fictitious."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from riskloom.llm import jobs
from riskloom.llm.equivalence import find_equivalence_classes
from riskloom.llm.url_filter import evaluate_urls, create_rule_table
from riskloom.llm.urls import resolve
from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_test_df,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir


def _match_url_rules(url: str | None) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def _make_canonical_link_html(target: str) -> str:
    return f"<head><LINK href='{target}' rel=canonical></head>"


def test_verdicts_match_brute_force_on_edge_cases(spark):
    urls = [
        None,
        "",
        "example.net/x",
        "://",
        "https://NET/",
        "http://a.b.Example.net/en/1?q#f",
    ]
    urls += ["http://example.net/en", "http://inter.net./"]
    urls += [
        "http://badexample.net/en/",
        "http://example.net:80/",
        "http://ÉX.example.com/de/\n",
    ]
    urls += [
        "http://example.com/DE/",
        "x?to=ftp://example.org/fr/",
        f"http://{'a.' * 5000}net/{'b' * 50_000}",
    ]
    rows = [(n, url, None if n % 2 else "<p>" * 50_000) for n, url in enumerate(urls)]
    rows += [rows[4], (None, urls[5], "")]
    verdicts_df = evaluate_urls(
        create_test_df(spark, rows, PAGES_SCHEMA),
        create_rule_table(spark, jobs.URL_RULES),
    )
    assert count_rows_by(verdicts_df.drop("blocked_alias"), "*") == Counter(
        (page_id, *_match_url_rules(url)) for page_id, url, _ in rows
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("bad.test", "/", "block"),
        ("good.test", None, "allow"),
        (None, "/", "block"),
        ("a.test", "/", None),
    ]
    rules += [("tie.test", "/", "block"), ("tie.test", "/", "allow")]
    blocked = {
        "http://a.test/1": "x" * 100_000
        + _make_canonical_link_html("https://bad.test/page?a=1&amp;b=2"),
        "https://A.test/deep/2#top": _make_canonical_link_html("../1"),
        "http://b.test/3": '<meta content="0; URL=//a.test/deep/2" http-equiv="refresh">',
        "http://www.b.test/3": None,
        "http://short.test/4": None,
        "http://bad.test": None,
        "http://bad.test/5": _make_canonical_link_html("http://good.test/5"),
    }
    allowed = {
        "http://good.test/5": _make_canonical_link_html("http://bad.test/5"),
        "http://c.test/5": _make_canonical_link_html("http://bad.test/5"),
        "http://a.test/1?other": '<a href="http://bad.test/page"><link rel="icon" href="http://bad.test/">',
        "http://c.test/loop": _make_canonical_link_html("/loop"),
        "http://tie.test/": None,
        None: _make_canonical_link_html("http://bad.test/"),
    }
    pages_df = create_test_df(
        spark,
        [(n, *page) for n, page in enumerate((blocked | allowed).items())],
        PAGES_SCHEMA,
    )
    redirects = pairwise(
        [
            "http://short.test/4",
            "http://unseen.test/",
            "http://bad.test/page?a=1&b=2",
            None,
        ]
    )
    verdicts_df = evaluate_urls(
        pages_df,
        create_rule_table(spark, rules),
        spark.createDataFrame(redirects, "url string, target string"),
    )
    rows = verdicts_df.orderBy("page_id").collect()
    assert [row.verdict for row in rows] == ["block"] * len(blocked) + ["allow"] * len(
        allowed
    )
    expected_aliases = (
        ["http://bad.test/page?a=1&b=2"] * 5 + ["http://bad.test/"] + [None] * 7
    )
    assert [row.blocked_alias for row in rows] == expected_aliases


def test_block_propagation_matches_union_find_with_multiple_links_per_page(spark):
    rng = random.Random(1)
    prefixes = rng.choices(
        ["a.test/", "bad.net/", "example.net/en/"], [30, 3, 1], k=500
    )
    urls = [f"http://{prefix}{n}" for n, prefix in enumerate(prefixes)]
    links = {
        url: rng.sample(urls, rng.choice([0] * 12 + [1, 2, 3])) for url in urls[:400]
    }
    parents = {url: url for url in urls}

    def find_root(url: str) -> str:
        return url if parents[url] == url else find_root(parents[url])

    for url, targets in links.items():
        for target in targets:
            parents[find_root(url)] = find_root(target)

    def get_expected_verdict(url: str) -> str:
        rule_verdicts = {
            alias: rule_match[3]
            for alias in urls
            if find_root(alias) == find_root(url)
            and (rule_match := _match_url_rules(alias))[2]
        }
        return rule_verdicts.get(
            url, "block" if set(rule_verdicts.values()) == {"block"} else "allow"
        )

    tag_builders = [
        _make_canonical_link_html,
        '<meta http-equiv="refresh" content="0; url={}">'.format,
    ]
    pages = [
        (n, url, "<p>".join(map(tag_builders[n % 2], targets)))
        for n, (url, targets) in enumerate(links.items())
    ]
    verdict_rows = evaluate_urls(
        create_test_df(spark, pages, PAGES_SCHEMA),
        create_rule_table(spark, jobs.URL_RULES),
    ).collect()
    assert {row.page_id: row.verdict for row in verdict_rows} == dict(
        enumerate(map(get_expected_verdict, links))
    )
    assert sum(row.blocked_alias is not None for row in verdict_rows) > 20


def test_finds_equivalence_classes_in_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 500)),
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    edges += [(601, 600), (700, 700), (701, None)]
    classes_df = find_equivalence_classes(
        spark.createDataFrame(edges, "src long, dst long")
    )
    expected_classes = [chain, [*range(200, 500), 999], [600, 601, 602]]
    assert count_rows_by(classes_df, "*") == Counter(
        (node, min(members)) for members in expected_classes for node in members
    )


def test_link_resolution_matches_urljoin(spark):
    references = (
        "g ./g/ /g //h/g ?y #s g?y/../z .. ../.. ../../../g /./g/. https://h/".split()
    )
    links = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    links_df = spark.createDataFrame(links, "base string, link string")
    resolved_df = links_df.select("*", resolve(col("link"), col("base")))
    assert all(
        target == urljoin(base, reference)
        for base, reference, target in resolved_df.collect()
    )


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    assert evaluate_urls(
        create_test_df(spark, [], PAGES_SCHEMA),
        create_rule_table(spark, jobs.URL_RULES),
    ).isEmpty()
    assert (
        evaluate_urls(
            create_test_df(spark, [(1, "http://a.net/", "")], PAGES_SCHEMA),
            create_rule_table(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(
            create_test_df(spark, [], PAGES_SCHEMA),
            create_rule_table(spark, [("net", "/", "deny")]),
        )


def test_job_matches_brute_force(spark):
    verdicts_df = jobs.url_verdicts(spark, get_sample_data_dir("sf0.01")).drop(
        "blocked_alias"
    )
    assert count_rows_by(verdicts_df, "*") == Counter(
        (page["page_id"], *_match_url_rules(page["url"]))
        for page in load_sample_rows("pages")
    )
