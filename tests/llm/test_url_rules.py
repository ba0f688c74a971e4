"""URL rules against a direct comparison of every URL with every rule."""

import re

import pytest

from quarry.llm import url_rules
from quarry.llm.url_rules import RULE_SCHEMA, judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("example.com", "/en/a", "allow"), ("example.com", "/en/a/b", "block"), ("example.com", "/en/z", "block"),
    ("org", "", "block"), ("net", "/é", "block"), ("Example.COM", "/en/", "allow"), (None, "/", "block"),
    ("a.b.org", "/x", "allow"),
]
URLS = [
    "http://example.com/en/", "http://example.com/en/a", "http://example.com/en/a/b/c?q=1", "http://example.com/en",
    "https://WWW.Example.com/en/x#y", "http://x.www.example.com/en/", "http://notexample.com/en/", "http://com/",
    "http://com", "http://a.b.org/xy", "http://a.b.org?x", "http://.org/x", "http://z.net/éa", "http://z.net/e",
    "nothing", "", None, "http://example.com/en/zebra", "http://example.com/en/y", "http:///en/", "http://a..com/\n/x",
    "http://example.com/en/a\xff", "x://y.com/http://b.org/", "http://example.com/en/a", "http://b.community/",
    "http://" + "s." * 300 + "com/", "http://" + "s." * 60_000 + "example.com/en/", "http://" + "." * 1000 + "/",
]


def judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = {}
    for rule_host, rule_path, verdict in RULES:
        if rule_host and host and f".{host}".endswith(f".{rule_host.lower()}") and path.startswith(rule_path):
            name = rule_host.lower() + rule_path
            fits[name] = max(verdict, fits.get(name, ""))
    best = max(fits, key=len, default=None)
    return host, path, best, fits.get(best, "allow")


@pytest.mark.parametrize("urls", [url_rules.TASK_URLS, 2])
def test_longest_rule_wins(spark, monkeypatch, urls):
    monkeypatch.setattr(url_rules, "TASK_URLS", urls)
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(URLS)],
                                  "page_id long, url string, host string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(RULES, RULE_SCHEMA)).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/b")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert [tuple(r) for r in judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/b", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []
