"""URL rules against plain string tests, and reputations of hosts with known pages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martlet.llm.url_reputation import RULES, Rule, domain_of, host_reputations, judge_urls, suffix_of

SCHEMA = "page_id long, url string, host string, path string, rule string, bad string, known string, domain string"


def pages(spark, urls):
    """Pages with columns named like the operator's own ones."""
    return spark.createDataFrame([(i, url, *["x"] * 6) for i, url in enumerate(urls)], SCHEMA)


def plain_verdict(url):
    """Host, path and the longest fitting rule with its verdict."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fitting = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.address), default=None)
    return host, path, best and best.address, best and best.verdict


def test_rules_fit_hosts_and_paths(spark):
    rng = random.Random(6)
    hosts = ["example.org", "a.Example.ORG", "badexample.org", "x.com", "com", "Ñ.example.net", "", "b.org:80"]
    tails = ["", "/", "/es", "/es/1", "/en/1?x=://a.org/es/", "/en/2", "/fr/x#/de/", "/de/\n", "?/de/", "#top"]
    urls = [rng.choice(["http", "", "a b"]) + "://" + h + t for h in hosts for t in tails]
    urls += [None, "", "example.org/es/", "://", urls[3], "http://" + "x" * 50_000 + ".org/"]
    found = {r["page_id"]: r for r in judge_urls(pages(spark, urls)).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule), url
        assert found[i]["verdict"] == verdict if rule else found[i]["verdict"] in ("allow", "block")
        assert 0 < found[i]["bad_share"] < 1


def test_hosts_are_judged_by_their_known_pages(spark):
    """A bad host, a good one, and one without known pages below a bad domain."""
    rules = [Rule("com/bad/", "block"), Rule("com/good/", "allow")]
    urls = [f"http://h{i}.spam.com/bad/{j}" for i in range(6) for j in range(30)]
    urls += [f"http://h{i}.fine.com/good/{j}" for i in range(6) for j in range(30)]
    urls += [f"http://www.mixed{i}.com/{'bad' if i % 2 else 'good'}/{j}" for i in range(6) for j in range(2)]
    asked = ["http://h1.spam.com/x", "http://new.spam.com/x", "http://h1.fine.com/x", "http://new.com/x", "http://a.net/x", None]
    found = judge_urls(pages(spark, asked + urls), rules).where(F.col("page_id") < len(asked)).orderBy("page_id").collect()
    assert [r["verdict"] for r in found] == ["block", "block", "allow", "allow", "allow", "allow"]
    shares = [r["bad_share"] for r in found]
    assert shares[0] > 0.95 and shares[0] > shares[1] > shares[3] > shares[2]


def test_few_known_pages_say_less_than_many(spark):
    rows = [(f"h{i}.a{i}.net", j % 10 < i) for i in range(10) for j in range(40)]
    rows += [("few.b.net", True), ("many.c.net", True), *[("many.c.net", True)] * 99, ("none.d.net", None)]
    found = {r["host"]: r for r in host_reputations(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["none.d.net"]["bad_share"] < found["few.b.net"]["bad_share"] < found["many.c.net"]["bad_share"]
    assert found["none.d.net"]["deviation"] > found["many.c.net"]["deviation"]
    assert found["none.d.net"]["known"] == 0


@pytest.mark.parametrize("host, domain, suffix", [
    ("www.example.com", "example.com", "com"), ("a.b.example.co.uk", "example.co.uk", "co.uk"), ("co.uk", "co.uk", "co.uk"),
    ("192.0.2.1", "192.0.2.1", "192.0.2.1"), ("localhost", "localhost", "localhost"), ("", "", ""), ("x.org:8080", "x.org", "org"),
])
def test_registered_domains(spark, host, domain, suffix):
    row = spark.createDataFrame([(host,)], "host string").select(domain_of(F.col("host")), suffix_of(F.col("host"))).first()
    assert tuple(row) == (domain, suffix)


def test_empty_table(spark):
    assert judge_urls(pages(spark, ["x"]).limit(0)).collect() == []
    assert [r["verdict"] for r in judge_urls(pages(spark, [None, ""])).collect()] == ["allow", "allow"]
    assert [r["bad_share"] for r in judge_urls(pages(spark, [None]), rules=[]).collect()] == [0.5]
