import random

import pytest
from pyspark.sql import functions as F

from lanestat.llm.url_filter import address, declared_links, judge_pages, resolve

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judge(spark, pages, redirects=(), rules=RULES):
    """Made-up pages as (url, html); ids are their places."""
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    moved = spark.createDataFrame(list(redirects), "source string, target string")
    return [tuple(r)[1:] for r in judge_pages(rows.repartition(3), rules, moved).orderBy("page_id").collect()]


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.NET/en/1?q#x", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
    ("https://b.net", "b.net", "", None, "allow"),
    ("b.net/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("://net/a://b", "net", "/a://b", "net/", "block"), ("x\n://É.NET/\nz", "É.net", "/\nz", "net/", "block"),
])
def test_rules(spark, url, host, path, rule, verdict):
    assert judge(spark, [(url, None)])[0][:4] == (host, path, rule, verdict)


def test_declared_links(spark):
    html = """<HEAD><!-- <link rel=canonical href=/no> --><link href='/a&amp;b' rel="Canonical"><link rel="stylesheet" href="s.css">
              <script>"<link rel=canonical href=no>"</script><meta content="0; URL='http://x.org/'" http-equiv=refresh></head>
              <body><link rel=canonical href=no>"""
    row = spark.createDataFrame([(html,)], "html string").select(declared_links(F.col("html"))).first()
    assert row[0] == ["/a&b", "http://x.org/"]


def test_addresses(spark):
    at = "https://www.a.org/x/y?q=1#z"
    pairs = [("/b", "a.org/b"), ("//c.org/", "c.org"), ("d?utm_source=feed", "a.org/x/d"), ("http://m.e.org/?utm_a=1&p=2", "e.org?p=2")]
    rows = spark.createDataFrame(pairs, "link string, want string")
    got = rows.select(address(resolve(F.col("link"), F.lit(at))).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<head><link rel=canonical href="%s"></head>'
    pages = [("http://a.io/1", canonical % "http://spam.net/1"), ("http://b.io/1", canonical % "http://a.io/1"),
             ("http://c.io/2", canonical % "http://spam.net/2"), ("http://c.io/3", None), ("http://c.io/4", None)]
    moved = [("http://c.io/2", "http://example.net/en/2"), ("http://c.io/3", "http://b.io/1"), (None, "http://spam.net/"), ("x", None)]
    assert [r[3:] for r in judge(spark, pages, moved)] == [
        ("block", "alias"), ("block", "alias"), ("allow", "alias"), ("block", "alias"), ("allow", "default")]


def test_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    site = lambda i: f"http://s{i}.{'net' if i % 9 == 0 else 'org' if i % 7 == 0 else 'io'}/fr/x"
    moved = [(site(a), site(b)) for a, b in ((rnd.randrange(120), rnd.randrange(120)) for _ in range(70))]
    moved += [(site(i), site(i + 1)) for i in range(200, 240)]  # a long chain
    group = {site(i): {site(i)} for i in range(260)}
    for a, b in moved:
        joined = group[a] | group[b]
        for url in joined:
            group[url] = joined
    def verdict(url):
        own = {"net": "block", "org": "allow"}.get(url.split("/")[2].split(".")[1])
        known = {u.split("/")[2].split(".")[1] for u in group[url]}
        return own or ("allow" if "org" in known else "block" if "net" in known else "allow")
    urls = [site(i) for i in range(260)] * 2
    assert [r[3] for r in judge(spark, [(u, None) for u in urls], moved)] == [verdict(u) for u in urls]


def test_empty_table(spark):
    assert judge(spark, [("http://a.net/", "")][:0]) == []
