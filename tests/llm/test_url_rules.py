"""Url verdicts against a direct reading of the rules."""

from __future__ import annotations

import random

from creatorlens.llm import url_rules
from creatorlens.llm.url_rules import judge_urls


def expected(url: str | None, rules: list[tuple]) -> tuple:
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        rest = rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [
        (len(h) + len(p), len(h), h + p, v) for h, p, v in rules
        if h is not None and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_judge_urls(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "GROUP_KEYS", 20)
    rng = random.Random(8)
    hosts = ["org", "example.org", "a.example.org", "com", "x.com", "Example.ORG", "b.a.example.org", "é.com", "anexample.org", "", "x..com", "com."]
    paths = ["", "/", "/es/", "/en/1", "/en/12/3", "/en/", "/fr", "/fr/x", "/e", "/É/1", "/en/1\n2"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/en/", "block")]
    rules += [("a.example.org", "/en/", "block"), ("a.example.org", "/en/12", "allow"), ("x.com", "", "block"), ("com", "/É", "block"), (None, "/", "block"), rules[0]]
    urls = [f"{s}{h}{p}{t}" for s in ("http://", "://", "x") for h in hosts for p in paths for t in ("", "?a=/es/", "#x://y/")]
    urls = [None, "", *urls, *rng.sample(urls, 40)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string").repartition(3)
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url, rules), r.url
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {(r.rule, r.verdict) for r in judge_urls(pages, none, default="block").collect()} == {(None, "block")}
    assert judge_urls(pages.limit(0), none).collect() == []
