"""Verdicts on web addresses.  All hosts and outcomes are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from vorona.llm.url_filter import judge_urls, with_domain

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]


def test_longest_rule_wins(spark):
    cases = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://Example.NET/de?q=/en/": ("example.net", "/de", "net/", "block"),
        "x://example.net": ("example.net", "", None, "allow"),          # no path that starts with a slash
        "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://planet/": ("planet", "/", None, "allow"),
        "https://É.org/fr/\n#top": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.b?u=http://c.net/": ("a.b", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "clash", 1) for i, url in enumerate(cases)] + [(None, "", None, None)] * 2, "page_id long, url string, host string, n int")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(cases) + 2
    want = dict(enumerate(cases.values()))
    assert all(tuple(r)[1:5] == want.get(r["page_id"], ("", "", None, "allow")) for r in got)
    assert judge_urls(pages.where("false"), RULES).collect() == []


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("com", "example.com"), "shop.example.co.uk:80": ("co.uk", "example.co.uk"), "co.uk": ("uk", "co.uk"),
             "10.0.0.1": ("", "10.0.0.1"), "localhost": ("", "localhost"), "": ("", ""), "www.example.com.": ("com", "example.com")}
    got = with_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r["host"]: (r["suffix"], r["domain"]) for r in got} == hosts


def test_shares_are_shrunk_towards_parents(spark):
    """Bad hosts are blocked on enough evidence, and so are unseen hosts of a domain that is bad throughout."""
    seen = [(f"http://h{i}.spam.com/{k}", True) for i in range(30) for k in range(20)]
    seen += [(f"http://h{i}.fine{i % 5}.com/{k}", k == 0) for i in range(30) for k in range(20)]
    seen += [("http://new.fine0.com/", True), (None, True), ("http://h1.fine1.com/", None)]
    seen += [(f"http://bad.fine0.com/{k}", True) for k in range(60)]
    outcomes = spark.createDataFrame(seen, "url string, bad boolean")
    hosts = ["h1.spam.com", "unseen.spam.com", "h1.fine1.com", "new.fine0.com", "bad.fine0.com", "unseen.fine1.com", "elsewhere.org"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    got = {r["host"]: r for r in judge_urls(pages, [], outcomes).collect()}
    assert {h for h in hosts if got[h]["verdict"] == "block"} == {"h1.spam.com", "unseen.spam.com", "bad.fine0.com"}
    # no outcome of its own: one of its domain counts, and more evidence raises the bound
    assert got["unseen.spam.com"]["at_least_bad"] < got["h1.spam.com"]["at_least_bad"]
    many = pages.withColumn("url", F.lit("http://one.host.com/"))
    assert judge_urls(many, [("com/", "block")]).where("verdict = 'block'").count() == len(hosts)
    with pytest.raises(ValueError):
        judge_urls(pages, [("com/", "maybe")])
