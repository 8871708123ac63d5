"""Host rules against a plain reading of them, and mined rules on labelled URLs made up for the test."""

import itertools
import random
import re

from churnkit.llm.url_rules import HOST_RULES, judge_urls, mine_rules

URLS = [
    None, "", "no scheme", "http://", "http://ORG", "https://a.org/", "https://example.org/es/1", "https://x.example.org/en/12?q",
    "https://example.org/en/2", "https://notexample.org/es/", "http://a.com/fr/", "http://a.com/de/x#y", "http://a.com/en/", "http://com/de/",
    "x://y://z.org/a", "http://borg/", "https://a.net/b\nc?d",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host, best = host.lower(), (None, None)
    for verdict, rule in sorted(HOST_RULES, key=lambda r: len(r[1])):
        h, _, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            best = (rule, verdict)
    return host, path, *best


def test_host_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "'x' as rule", "'x' as item")
    none = spark.createDataFrame([], "url string, bad boolean")
    for row in judge_urls(pages, none).collect():
        host, path, rule, verdict = plain(URLS[row.page_id])
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow")
    assert judge_urls(pages.limit(0), none).count() == 0


def test_mined_rules_block_token_combinations(spark):
    # Only the pair of tokens "deals" and "win" goes with bad pages; each alone does not.
    kinds = [("deals.net/win", True), ("deals.net/news", False), ("shop.net/win", False), ("shop.net/news", False)]
    examples = spark.createDataFrame([(f"http://{u}/{i}", bad) for i in range(20) for u, bad in kinds], "url string, bad boolean")
    pages = spark.createDataFrame([(k, f"https://{u}/99") for k, (u, _) in enumerate(kinds)], "page_id int, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, examples).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "allow"}


def test_many_shared_query_keys(spark):
    # Made-up URLs: 25 keys that all have, 12 that come together on half of them, and one that bad ones have.
    shared = "&".join(f"s{k}=1" for k in "abcdefghijklmnopqrstuvwxy")
    half = "&".join(f"h{k}=1" for k in "abcdefghijkl")
    urls = [(f"http://a.net/p?{shared}" + (f"&{half}" if i % 2 else "") + ("&win=1" if i % 5 == 0 else ""), i % 5 == 0) for i in range(400)]
    pages = spark.createDataFrame([(None, urls[0][0]), (7, urls[1][0]), (7, urls[5][0])], "page_id int, url string")
    got = judge_urls(pages, spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert sorted((r.page_id or 0, r.verdict) for r in got) == [(0, "block"), (7, "allow"), (7, "block")]


def test_mined_rules_equal_a_plain_count(spark):
    rng = random.Random(8)
    baskets = [(frozenset(t for t in "cdefg" if rng.random() < 0.5), rng.random() < 0.4) for _ in range(120)]
    examples = [("x://?" + "&".join(f"{t}=1" for t in sorted(b)), bad) for b, bad in baskets]
    rate, want = sum(bad for _, bad in baskets) / len(baskets), {}
    for size in range(1, 6):
        for some in itertools.combinations("cdefg", size):
            hits = [bad for basket, bad in baskets if basket >= set(some)]
            if sum(hits) >= 6 and sum(hits) / len(hits) >= max(0.45, rate + 1e-9):
                want[tuple(f"query:{t}" for t in some)] = round(sum(hits) / len(hits), 9)
    rules = mine_rules(spark.createDataFrame(examples, "url string, bad boolean"), min_support=0.05, min_confidence=0.45, min_pages=5).collect()
    assert {tuple(sorted(t for group in r.antecedent for t in group)): round(r.confidence, 9) for r in rules} == want and want
