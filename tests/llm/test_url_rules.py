"""Address rules against a plain version that tries every rule on every address."""

from __future__ import annotations

import random

import pytest

from kindred.llm import url_rules
from kindred.llm.url_rules import ALLOW, BLOCK, Rule

RULES = (
    Rule("org/", ALLOW), Rule("example.org/es/", BLOCK), Rule("example.org/en/1", BLOCK), Rule("com/fr/", ALLOW), Rule("com/de/", BLOCK),
    Rule("net", BLOCK), Rule("a.org/", BLOCK), Rule("xn-é.com/", BLOCK),
)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[: min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))]
    path = rest[len(host):]
    return "".join(c.lower() if c.isascii() else c for c in host), path[: min([i for i in map(path.find, "?#") if i >= 0], default=len(path))]


def fitting(rule, host, path):
    own, slash, start = rule.partition("/")
    return (host == own or host.endswith("." + own)) and path.startswith(slash + start)


def test_longest_fitting_rule_wins(spark):
    draw = random.Random(3)
    hosts = ["example.org", "WWW.Example.ORG", "notexample.org", "a.org", "b.a.org", "x.com", "com", "x.net", "xn-é.com", "org.com", "x.org:80", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/fr/x", "/de/x?y", "/De/x", "?/es/", "#/", "/de\n/x"]
    urls = [draw.choice(["http://", "https://", "x://y://"]) + h + p for h in hosts for p in paths]
    urls += [None, "", "example.org/es/", "://", "http:/x.org/", "http://example.org/es/" + "x" * 200_000]
    rows = [(i, u, "html", 1) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, judged int")
    judged = url_rules.judge_urls(pages, RULES, ()).collect()
    assert len(judged) == len(urls)
    for row in judged:
        host, path = split(urls[row.page_id])
        own = max((r for r in RULES if fitting(r.text, host, path)), key=lambda r: (len(r.text), r.verdict == BLOCK, r.text), default=Rule(None, ALLOW))
        assert (row.host, row.path, row.rule, row.verdict, row.judged) == (host, path, own.text, own.verdict, 1), urls[row.page_id]


@pytest.mark.parametrize("url, verdict", [
    ("https://shop.test/cart/7", BLOCK), ("https://shop.test/carton/7", ALLOW), ("http://blog.test/wp-login.php?x", BLOCK),
    ("https://ads.site.test/banner", BLOCK), ("https://roads.site.test/", ALLOW), ("https://shop.org/cart/7", ALLOW),
])
def test_general_patterns_decide_where_no_rule_fits(spark, url, verdict):
    row = url_rules.judge_urls(spark.createDataFrame([(url,)], "url string"), RULES[:1]).first()
    assert row.verdict == verdict and (row.pattern is None) == (verdict == ALLOW or row.rule is not None)


def test_rules_are_filed_under_whole_words_only():
    assert url_rules._whole_words("example.org/en/1") == ["example", "org", "en"]
    assert url_rules._whole_words("*ads*/x/*y/z") == ["x"]
    assert url_rules._whole_words("net") == ["net"]


def test_empty_table(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
