"""Text of web pages, on pages made up for the test and against a brute-force version."""

from __future__ import annotations

import html
import re
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from plantpulse.llm import pages

SCHEMA = "page_id long, url string, html string, text string, key string"


@pytest.mark.parametrize(("page", "lines"), [
    ("<p>one <b>two</b>\nthree<p>four", ["one two three", "four"]),
    ("<title>x &lt; <b>y</b></title><script>a('</p>b');</script><style>p{}</style>shown", ["shown"]),
    ("a&nbsp;&nbsp;b &amp;c &copy; d<!-- <p>no --> e<br/> \t f", ["a b &c © d e", "f"]),
    ("1 < 2 <STRONG>and</STRONG> <I>so</I>\r\non<HR>", ["1 < 2 and so on"]),
    ("cut off &amp", ["cut off &"]),
    ("", []), ("<div> &nbsp; </div>", []),
])
def test_visible_lines(page, lines):
    assert pages.visible_lines(page) == lines


def test_hosts(spark):
    cases = {"http://Me:pw@Shop.Example:8080/a@b": "shop.example", "https://a.example?x=//b": "a.example", "//c.example": "c.example",
             "http://[::1]:80/": "[::1]", "mailto:x@y.example": None, "d.example/path": None, "http:///x": None, "": None, None: None}
    rows = spark.createDataFrame([(u, h) for u, h in cases.items()], "url string, host string")
    assert rows.where(~pages.host_of(F.col("url")).eqNullSafe(F.col("host"))).collect() == []


def test_lines_of_many_hosts_go(spark):
    """Three hosts share a line; case, subdomains, ports and pages without a host make a difference or none, as stated."""
    made_up = [("http://a.example/1", "<p>Menu<p>own a<p>Menu"), ("http://A.example:80/2", "<p>two<p>Menu"), ("http://b.example", "<p>two<p>Menu"),
               ("http://www.b.example", "<p>menu<p><b>Menu</b>"), (None, "<p>two<p>Menu<p>x"), ("junk", "<p>two"), ("http://c.example", None)]
    rows = [(i, url, page, "clash", "clash") for i, (url, page) in enumerate(made_up)]
    got = pages.page_texts(spark.createDataFrame([*rows, rows[0]], SCHEMA), min_hosts=3).orderBy("page_id").collect()
    assert [tuple(r) for r in got] == [(0, "own a", 3, 2), (0, "own a", 3, 2), (1, "two", 2, 1), (2, "two", 2, 1), (3, "menu", 2, 1),
                                       (4, "two\nx", 3, 1), (5, "two", 1, 0), (6, None, 0, 0)]
    assert pages.page_texts(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_brute_force(spark, data_dir, size):
    """The same result from regular expressions and sets, on whole tables."""
    rows = spark.read.parquet(f"{data_dir}/{size}/pages.parquet").select("page_id", "url", "html").collect()

    def lines(page):
        page = re.sub(r"(?s)<(script|style|title)\b.*?</\1>", "<p>", re.sub(r"(?s)<!--.*?-->", "", page or ""))
        page = re.sub(r"</?(?:a|b|em|i|span|strong)(?:\s[^>]*)?>", "", page.replace("\n", " "))
        found = (" ".join(html.unescape(x).split()) for x in re.split(r"<[^>]*>", page))
        return [x for x in found if x]

    hosts: dict[str, set] = {}
    for r in rows:
        for line in lines(r.html):
            hosts.setdefault(line, set()).update({urlsplit(r.url).hostname} if r.url else ())
    expected = []
    for r in rows:
        kept = [x for x in lines(r.html) if len(hosts[x]) < 5]
        n = len(lines(r.html))
        expected.append((r.page_id, None if r.html is None else "\n".join(kept), n, n - len(kept)))
    got = [tuple(r) for r in pages.site_boilerplate(spark, f"{data_dir}/{size}").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(r[3] for r in got) > 0
