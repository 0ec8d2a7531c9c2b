from __future__ import annotations

import random
import re

from riverbed.llm.url_rules import apply_url_rules

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/es/", "allow"), ("org", "/e", "block"), ("bare.org", "", "allow"),
    ("co", "m/", "block"), (None, "/", "block"), ("tld", None, "block"),
]


def brute(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + (p or "")), len(h), v, h + (p or ""))
        for h, p, v in RULES
        if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_equals_brute_force(spark):
    rng = random.Random(6)
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "bare.org", "co", "a..com", "tld", "İ.com"]
    paths = ["", "/", "/en/", "/en/a?b=/es/", "/es/1#x", "/e", "/en", "?q", "#f", "/a://b"]
    urls = [rng.choice(["http://", "://", "x", "", "ftp://a://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    urls += [None, "", "http://", urls[0], urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as rule")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    out = apply_url_rules(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in out} == {i: brute(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in apply_url_rules(pages, rules.limit(0)).collect()} == {"allow"}
    assert apply_url_rules(pages.limit(0), rules).count() == 0
