"""Traffic of web sites: many keys of a search log are addresses, often percent-encoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _either(char: str) -> str:
    """A pattern for one ASCII character, written plainly or as ``%XX``; letters in either case."""
    forms = sorted({char.lower(), char.upper()})
    return "(?:" + "|".join([f"[{''.join(forms)}]", *[f"%{ord(c):02x}" for c in forms]]) + ")"


# http:// or https://, then letters, digits, dots and hyphens; (?i) is for the hexadecimal digits of escapes
_HOST = "(?:[a-z0-9.-]|%2[de]|%3[0-9]|%[46][1-9a-f]|%[57][0-9a])"
SITE = "(?i)^" + "".join(map(_either, "http")) + _either("s") + "?" + "".join(map(_either, "://")) + f"({_HOST}+)"


def site_of(key: Column) -> Column:
    """The host of an address with each ``%XX`` decoded once, in lower case; null for any other key.

    The host ends at the first character that is not an ASCII letter, digit, dot or hyphen.
    """
    host = F.regexp_extract(key, SITE, 1)
    return F.when(host != "", F.lower(F.url_decode(host)))


def site_traffic(log: DataFrame, key: str = "key") -> DataFrame:
    """``(site, hits, distinct_keys, top_key, top_hits)`` per site, with one row for all keys that are no address.

    Keys are counted before they meet at their site, so a site with much traffic is no heavy group.
    """
    per_key = log.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("hits"))
    best = F.min(F.struct(-F.col("hits"), F.col("key").alias("key")))
    sites = per_key.groupBy(site_of(F.col("key")).alias("site")).agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("distinct_keys"), best.alias("best"), F.max("hits").alias("top_hits"))
    return sites.select("site", "hits", "distinct_keys", F.col("best.key").alias("top_key"), "top_hits")
