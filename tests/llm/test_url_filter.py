"""URL rules and aliases, and components against a search over the graph."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from faceoff.llm import url_filter
from faceoff.llm.graph import connected_components
from faceoff.llm.url_filter import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "bad.com", "/"), ("block", "com", "/de/")]


def judge(spark, pages, links=None):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    if links:
        links = spark.createDataFrame(links, "url string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules, links).collect()}


def test_rules(spark):
    got = judge(spark, [
        (1, "http://A.Example.ORG/es/x?q#f", None, "clash"), (2, "https://example.org/en", "", None),
        (3, "http://notexample.org/es/", None, None), (4, "http://x.com/de/1", None, None),
        (5, "http://x.com/DE/1", None, None), (6, None, None, None), (7, "no scheme", None, None),
        (8, "http://org", None, None), (9, "x://h.com?a/b://c/d", None, None),
    ])
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
        3: ("notexample.org", "/es/", "org/", "allow"), 4: ("x.com", "/de/1", "com/de/", "block"),
        5: ("x.com", "/DE/1", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("org", "", None, "allow"), 9: ("h.com", "", None, "allow"),
    }


def test_blocks_follow_aliases_unless_allowed(spark):
    canonical = '<html><LINK href="{}" rel="canonical">'
    got = judge(spark, [
        (1, "http://mirror.net/a", canonical.format("https://bad.com/a"), None),
        (2, "http://other.net/b", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a">', None),
        (3, "http://free.net/c", canonical.format("http://good.org/c"), None),
        (4, "http://free.net/d", canonical.format("/c"), None),
        (5, "http://plain.net/e", None, None),
        (6, "http://sent.net/f", None, None),
    ], [("http://bad.com/c", "http://free.net/c"), ("http://sent.net/f", "http://other.net/b"), ("u", None)])
    assert {k: v[3] for k, v in got.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, i) for i in range(5001, 5100)] + [(7, 7), (None, 3)]
    near = {}
    for a, b in edges:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            n = stack.pop()
            if n not in expected:
                expected[n] = start
                stack += near[n]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(expected) and dict(map(tuple, rows)) == expected


def test_links_resolve_as_in_a_browser(spark):
    bases = ["http://a.org/b/c/d.html?q=1#f", "http://a.org", "http://a.org/x/"]
    targets = ["b.html", "?id=3", "../x", "../../../y/", "./", "..", "/z?a=/../b", "//B.org/k", "https://c.org/./m", "#top", "g/./h/../i?x#y"]
    rows = [(b, t) for b in bases for t in targets]
    table = spark.createDataFrame(rows, "url string, target string")
    address = url_filter.address
    got = table.select("url", "target", address(url_filter.resolved(F.col("url"), F.col("target"))).alias("to")).collect()
    expected = spark.createDataFrame([(urljoin(b, t),) for b, t in rows], "url string").select(address(F.col("url"))).collect()
    for r, (to,) in zip(got, expected):
        whole = r.target.startswith("https:")  # taken as it is
        assert r.to == ("c.org/./m" if whole else to if "/" in to else to.replace("a.org", "a.org/")), r


def test_blocks_reach_aliases_behind_relative_and_escaped_links(spark):
    link = lambda href: f'<html><link rel="canonical" href="{href}"></html>'
    pages = [
        (1, "http://bad.org/in/a.html", link("../../ok.com/none")), (2, "http://free.net/p/one.html", link("two.html?a=1&amp;b=2")),
        (3, "http://free.net/p/two.html?a=1&b=2", link("http://bad.org/x")), (4, "http://free.net/p/three.html", None),
    ]
    rules = spark.createDataFrame([("block", "bad.org", "/")], "verdict string, host string, path string")
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "block", 4: "allow"}
