"""Verdicts on URLs against a comparison of every URL with every rule."""

import random

from shopfloor.llm import queries
from shopfloor.llm.url_rules import judge_urls
from tests.compare import assert_same

RULES = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/y", "allow"), ("B.com", "/x/y/z.html", "block"), ("org", "", "block"),
         ("a.org", "/", "allow"), ("b.com", "/x/", "allow"), ("c.b.com", "/", "allow"), ("b.com", "/x", "block")]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark)[0]
    host, slash, path = rest.partition("/")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path


def judged(url, rules):
    host, path = parts(url)
    fitting = [(len(h) + len(p), len(h), h.lower() + p, v) for h, p, v in rules if ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def made_up_urls():
    draw = random.Random(3)
    hosts = ["a.b.com", "b.com", "c.b.com", "bb.com", "COM", "x.A.org", "org", "com.net", "ä.com", "", "a..com", "b.com."]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/yz/z.html", "/x/y/z.html", "//x/", "/X/", "/é/x/"]
    urls = [draw.choice(["http://", "ftp://", ""]) + draw.choice(hosts) + draw.choice(paths) + draw.choice(["", "?q=/x/", "#://b.com/x/"]) for _ in range(400)]
    return [None, "", "://", "no address", "http://" + "a." * 3000 + "b.com/" + "x/" * 3000, *urls, *["http://b.com/x/1"] * 300]


def test_equals_a_comparison_with_every_rule(spark):
    urls = made_up_urls()
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = [(k, *judged(u, RULES)) for k, u in enumerate(urls)]
    for sent in (1000, 0):
        assert sorted(map(tuple, judge_urls(pages, rules, sent_rules=sent).collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://b.com/x/"), (1, "http://b.com/x/"), (None, "http://b.com/x/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules).collect()] == ["block"] * 3
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {(r.rule, r.verdict) for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {(None, "block")}


def test_pages_equal_the_reference_sql(spark, root, odd_root):
    for folder in (root, odd_root):
        assert assert_same(queries.url_verdicts(spark, folder), folder, queries.URL_VERDICTS_SQL) > 0
