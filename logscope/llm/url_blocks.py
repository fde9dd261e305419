"""Allow or block web pages by rules, and carry decisions to other addresses of the same page.

A page is often reachable under several addresses: a redirect leads from one to
the next, a canonical link names the preferred one. Such links are edges, and
the connected components of their graph are sets of equivalent addresses. A
page without a rule of its own takes the decision of its component: allowed
where any of its addresses is explicitly allowed, else blocked where any is
blocked, else the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.workspace import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z folded) and path of an address; both empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.regexp_replace(url, r"(?s)^.*?://", ""), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, _UPPER, _LOWER), F.substr(rest, F.length(host) + 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null where none does.

    ``rules`` holds ``(host/path, verdict)`` pairs. A rule fits its host and all
    subdomains where the path starts with the rule's. A rule list is
    configuration: it is compared in place, as part of the expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def plain_address(url: Column) -> Column:
    """The form that sites redirect other spellings to; null where the address has no host.

    It has https, no ``www.`` or ``m.`` before the host, and no fragment,
    tracking parameters or trailing slash.
    """
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), r"(^|&)(utm_[^&=]*|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host != "", F.concat(F.lit("https://"), F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _tag(html: Column, name: str, attribute: str = "", word: str = "") -> Column:
    """The first tag ``name`` whose ``attribute`` begins with ``word``; letter case and the order of attributes do not matter."""
    wanted = rf"""(?<![\w-]){attribute}\s*=\s*["']?\s*{word}\b[^>]*""" if attribute else ""
    return F.regexp_extract(html, rf"(?is)<{name}\b[^>]*{wanted}>", 0)


def _value(tag: Column, attribute: str) -> Column:
    """The value of a tag's attribute without its quotes; empty where it is missing."""
    value = F.regexp_extract(tag, rf"""(?is)(?<![\w-]){attribute}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.trim(F.regexp_replace(F.regexp_replace(value, r"""^["']|["']$""", ""), "(?i)&amp;", "&"))


def resolved(address: Column, base: Column) -> Column:
    """A declared address as a whole one, read from the address ``base``; null where it is empty or names no place on the web."""
    site = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0)
    page = F.regexp_extract(base, r"^[^?#]*", 0)
    folder = F.when(page == site, F.concat(site, F.lit("/"))).otherwise(F.regexp_extract(page, r"(?s)^.*/", 0))
    whole = (
        F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), address)
        .when((address == "") | address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
        .when(address.startswith("//"), F.concat(F.substring_index(site, "//", 1), address))
        .when(address.startswith("/"), F.concat(site, address))
        .when(address.startswith("?"), F.concat(page, address))
        .when(address.startswith("#"), F.concat(F.substring_index(base, "#", 1), address))
        .otherwise(F.concat(folder, address))
    )
    parts = r"(?s)^([^:/?#]+://[^/?#]*)([^?#]*)(.*)$"
    steps = F.split(F.regexp_replace(F.regexp_extract(whole, parts, 2), r"(/\.\.?)$", "$1/"), "/")
    walk = lambda path, step: F.when(step == "..", F.slice(path, F.lit(1), F.greatest(F.size(path) - 1, F.lit(1)))).when(step == ".", path).otherwise(F.concat(path, F.array(step)))
    straight = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    return F.when(whole.contains("/."), F.concat(F.regexp_extract(whole, parts, 1), straight, F.regexp_extract(whole, parts, 3))).otherwise(whole)


def address_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Equivalent addresses, ``(source string, target string)``, of three kinds.

    Canonical links and refresh redirects that a page's HTML declares, and the
    redirects sites make as a rule, from any spelling of an address to the plain
    one. Those hold for declared addresses too, so that a page is met under
    whatever spelling others name it by. Relative addresses are read from the
    page's own, or from the base it declares.
    """
    html = F.col(html_col)
    refresh = F.regexp_extract(_value(_tag(html, "meta", "http-equiv", "refresh"), "content"), r"""(?is)^[\d.\s]*[;,\s]\s*(?:url\s*=\s*)?["']?\s*([^"'\s]+)""", 1)
    declared = F.array(_value(_tag(html, "link", "rel", "canonical"), "href"), refresh)
    # generators keep the search of the HTML from being repeated for every use of what it found
    found = pages.select(F.col(url_col).alias("source"), F.explode(F.array(F.struct(declared.alias("declared"), _value(_tag(html, "base"), "href").alias("base")))).alias("x"))
    base = F.coalesce(resolved(F.col("x.base"), F.col("source")), F.col("source"))
    named = found.select("source", base.alias("base"), F.explode(F.concat(F.array(F.lit(None).cast("string")), "x.declared")).alias("address"))
    named = named.select("source", F.explode(F.array(F.when(F.col("address").isNull(), F.col("source")).otherwise(resolved(F.col("address"), F.col("base"))))).alias("address"))
    link = lambda source, target: F.struct(source.alias("source"), target.alias("target"))
    links = F.array(link(F.col("source"), F.col("address")), link(F.col("address"), plain_address(F.col("address"))))
    return named.select(F.explode(links).alias("link")).select("link.source", "link.target").where("source <> target")


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One verdict for each page: its rule's, else that of its equivalent addresses, else ``default``.

    ``links`` holds ``source`` and ``target`` addresses. Returns the id, ``host``,
    ``path``, ``rule`` (null where none fits), ``verdict`` and ``inherited boolean``
    (whether the verdict came over links), one row per input row. Null
    addresses have an empty host and path and take the default. Addresses are
    compared exactly, so repeated rows are judged alike. Rules speak for linked
    addresses too that are not pages themselves.
    """
    scratch = Scratch(pages.sparkSession, "url-blocks")

    def ruled(url: Column) -> Column:
        return matching_rule(*host_and_path(url), rules)

    ends = links.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b"), "source", "target")
    groups = scratch.save("groups", connected_components(ends.select("a", "b"), scratch))
    known = ends.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("source").alias("url")), F.struct(F.col("b").alias("node"), F.col("target").alias("url")))).alias("x"))
    decided = known.select("x.node", ruled(F.col("x.url"))["verdict"].alias("verdict")).where("verdict is not null")
    # "allow" sorts before "block", so the least decision of a group gives allowing precedence
    by_group = decided.join(groups, "node").groupBy("component").agg(F.min("verdict").alias("inherited"))
    by_node = scratch.save("by-node", groups.join(by_group, "component").select("node", "inherited"))

    host, path = host_and_path(F.col(url_col))
    own = pages.select(F.col(id_col).alias("id"), F.xxhash64(url_col).alias("node"), host.alias("host"), path.alias("path"), ruled(F.col(url_col)).alias("own"))
    return own.join(by_node, "node", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit(default)).alias("verdict"),
        (F.col("own").isNull() & F.col("inherited").isNotNull()).alias("inherited"),
    )
