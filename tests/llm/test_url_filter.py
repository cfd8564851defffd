"""Test the rule trie against a brute-force check of every rule on every URL. URLs are synthetic."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from casemart.llm.url_filter import classify_urls
from tests.llm.support import index_by_id, lower_ascii, with_conflicting_columns
from tests.support import make_df, collect_sorted

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower_ascii(host), slash + path
    matching_rules = [
        r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
    ]
    if not matching_rules:
        return host, path, None, "allow"
    best_rule = max(
        matching_rules, key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2])
    )
    return host, path, best_rule[0] + best_rule[1], best_rule[2]


@pytest.mark.parametrize("block_bytes", [1 << 20, 800])
def test_verdicts_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    hosts = ["test", "a.test", "b.a.test", "ba.test", "é.test", "invalid"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/15/x", "//", "/EN/"]
    host_path_pairs = rng.choices(list(itertools.product(hosts[:-1], paths)), k=30)
    rules = [
        (host, path, rng.choice(["allow", "block"])) for host, path in host_path_pairs
    ]
    urls = [
        f"https://{host}{path}{suffix}"
        for host in [
            *hosts,
            "B.A.TEST",
            "É.test",
            "a.test.",
            "a.test:80",
            "me@a.test",
            "",
        ]
        for path in paths
        for suffix in ("", "?to=http://a.test/en/", "#/en/1")
    ]
    urls += [
        None,
        "",
        "a.test/en/",
        "://",
        "x?y://a.test/e\nn",
        "http://a.test" + "/en" * 50_000,
    ]
    pages = make_df(spark, PAGES, enumerate(urls))

    actual = index_by_id(
        classify_urls(pages, make_df(spark, RULES, rules), block_bytes=block_bytes),
        "page_id",
    )
    for page_id, url in enumerate(urls):
        assert tuple(actual[page_id].values())[2:] == brute_force(url, rules)


def test_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [("A.test", None, "allow"), ("test", "/x", "block"), (None, "/", "block")]
    rules += [("b.test", "/", "allow"), ("b.test", "/", "block"), ("c.test", "/", None)]
    pages = make_df(
        spark, PAGES, enumerate(["//://a.test/x", "x://b.test/", "x://c.test/"])
    )
    actual = classify_urls(pages, make_df(spark, RULES, rules), default="block")
    assert collect_sorted(actual, "page_id", "rule", "verdict") == [
        *[(0, "a.test", "allow"), (1, "b.test/", "block"), (2, None, "block")]
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_inputs(spark):
    pages = make_df(spark, PAGES, [(None, "x://a.test/")] * 2)
    pages = with_conflicting_columns(pages, "Host", "rule", "verdict")
    rules = make_df(spark, RULES, [("test", "/", "block")])
    actual = classify_urls(pages, rules)
    assert (
        collect_sorted(actual, "host", "verdict", "size")
        == [("a.test", "block", "theirs")] * 2
    )
    assert (
        collect_sorted(classify_urls(pages, rules.limit(0)), "rule", "verdict")
        == [(None, "allow")] * 2
    )
    assert collect_sorted(classify_urls(pages.limit(0), rules)) == []
    with pytest.raises(ValueError, match="not a valid rule"):
        classify_urls(pages, make_df(spark, RULES, [("test", "/", "deny")]))
