"""Page verdicts against a plain reading of the rules, and decisions carried over links."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from logscope.llm.url_blocks import address_links, judge_pages, resolved

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate({c: c + 32 for c in range(65, 91)}), slash + path


def rule_of(url: str | None) -> str | None:
    host, path = split(url)
    fits = [r for r, _ in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_equal_a_plain_reading(spark, data_dir, folder):
    pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet")
    out = judge_pages(pages, address_links(pages), RULES)
    urls = sorted((r.page_id if r.page_id is not None else -1, *split(r.url), rule_of(r.url) or "") for r in pages.collect())
    assert sorted((r.page_id if r.page_id is not None else -1, r.host, r.path, r.rule or "") for r in out.collect()) == urls


def test_odd_addresses(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM", "http://example.com/en/a?x=://b/c", "x://É.NET/fr/#a?b", "a://b://c/d", "https://netx/es/", "http://h?q/p", "http://h#q/p", "http://net/es/\nnew"]
    pages = spark.createDataFrame([(i, u, None, "kept out") for i, u in enumerate(urls)], "page_id long, url string, html string, node string")
    out = {r.page_id: r for r in judge_pages(pages, address_links(pages), RULES).collect()}
    for i, u in enumerate(urls):
        assert (out[i].host, out[i].path, out[i].rule) == (*split(u), rule_of(u))


def test_decisions_follow_links_and_allowing_wins(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://a.org/1", '<link rel="canonical" href="https://b.net/es/1">'),
            (2, "http://www.a.org/1/?utm_source=x#top", ""),
            (3, "https://c.org/", '<meta http-equiv="refresh" content="0; url=https://d.net/fr/">'),
            (4, "https://d.net/fr/", '<link href="https://shop.com/x" rel=canonical>'),
            (5, "https://e.org/alone", None),
            (5, "https://e.org/alone", None),
        ],
        "page_id long, url string, html string",
    )
    out = judge_pages(pages, address_links(pages), RULES)
    assert sorted((r.page_id, r.verdict, r.inherited) for r in out.collect()) == [
        (1, "block", True), (2, "block", True), (3, "allow", True), (4, "block", False), (5, "allow", False), (5, "allow", False)
    ]


def test_declared_addresses_in_any_spelling(spark):
    blocked = [
        '<META HTTP-EQUIV="Refresh" CONTENT="0; URL=https://b.net/es/HOST">',
        '<LINK REL="CANONICAL" HREF="https://b.net/es/HOST">',
        "<meta content='5;url=https://b.net/es/HOST' http-equiv=refresh>",
        '<meta http-equiv="refresh" content="0; https://b.net/es/HOST">',
        '<link rel="canonical" href="//b.net/es/HOST">',
        '<link rel="canonical" href="../hub">',
        '<base href="/"><link rel="canonical" href="hub">',
        '<link rel="canonical" href="http://www.HOST/hub/?utm_source=x">',
    ]
    free = [
        '<link rel="canonical" href="hub">',
        "<meta http-equiv=refresh content=5 name=hub>",
        '<link rel="stylesheet" href="/hub"><meta name="refresh" content="0; url=/hub">',
    ]
    rows = []
    for i, html in enumerate(blocked + free):
        host = f"a{i}.org"
        rows.append((i, f"https://{host}/dir/page", html.replace("HOST", host)))
        rows.append((-1, f"https://{host}/hub", f'<link rel="canonical" href="https://b.net/fr/{host}">'))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: r.verdict for r in judge_pages(pages, address_links(pages), RULES).collect()}
    assert out == {-1: "block"} | {i: "block" if i < len(blocked) else "allow" for i in range(len(blocked + free))}


def test_relative_addresses_equal_the_standard_library(spark):
    bases = ["https://a.org", "https://a.org/", "http://a.org/b/c/d?x=/y#z", "https://a.org/b/c/"]
    ends = ["e", "./e", "../e", "../../../e/", "/e/../f", "//g.org/h", "?q=../r", "e/.", "..", "https://h.org/i", "e?x=a/../b"]
    rows = spark.createDataFrame([(b, e) for b in bases for e in ends], "base string, address string")
    for r in rows.withColumn("whole", resolved(F.col("address"), F.col("base"))).collect():
        assert r.whole == urljoin(r.base, r.address), r
    none = spark.createDataFrame([("https://a.org/", ""), ("https://a.org/", "mailto:x"), ("no scheme", "e"), (None, "e")], "base string, address string")
    assert [r[0] for r in none.select(resolved(F.col("address"), F.col("base"))).collect()] == [None] * 4


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_pages(pages, address_links(pages), RULES).count() == 0
