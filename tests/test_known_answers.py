"""Small hand-built logs with known answers: ranges, ties, the empty key, bad lines, leap years, file edges."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from logscope.functions.parsing import parse_prefix, with_prefix_bounds
from logscope.operators import dictionary, ranges
from logscope.sources.raw_log import parse_log

UTC = dt.timezone.utc

# A small unsorted log; keys include a case variant, quotes and the empty key.
UNSORTED_LOG = [
    (0, "2015-08-01 00:03:43", "spark"),
    (1, "2015-08-01 00:03:42", "rust"),
    (2, "2015-08-01 00:04:00", "spark"),
    (3, "2015-08-01 00:03:43", "a%20b"),
    (4, "2015-08-01 23:59:59", "rust"),
    (5, "2015-08-02 00:00:00", "spark"),
    (6, "2015-07-31 23:59:59", "Spark"),
    (7, "2015-12-31 23:59:59", '"quoted"'),
    (8, "2016-01-01 00:00:00", "rust"),
    (9, "2016-02-29 12:00:00", ""),
    (10, "2016-12-31 08:00:00", "leap"),
    (11, "2015-08-01 00:03:43", "spark"),
]


def _epoch(text: str) -> int:
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC).timestamp())


@pytest.fixture(scope="module")
def small_log(spark):
    rows = [(seq, _epoch(t), k) for seq, t, k in UNSORTED_LOG]
    return spark.createDataFrame(rows, "line_id long, ts_sec long, key string")


EXPECTED = {
    "2015": (5, [("spark", 4), ("rust", 2), ('"quoted"', 1)]),
    "2015-08": (3, [("spark", 4), ("rust", 2), ("a%20b", 1)]),
    "2015-08-01": (3, [("spark", 3), ("rust", 2), ("a%20b", 1)]),
    "2015-08-01 00": (3, [("spark", 3), ("a%20b", 1), ("rust", 1)]),
    "2015-08-01 00:03": (3, [("spark", 2), ("a%20b", 1), ("rust", 1)]),
    "2015-08-01 00:03:43": (2, [("spark", 2), ("a%20b", 1)]),
    "2015-12": (1, [('"quoted"', 1)]),
    "2016": (3, [("", 1), ("leap", 1), ("rust", 1)]),
    "2014": (0, []),
}


@pytest.mark.parametrize("prefix", sorted(EXPECTED))
def test_count_and_popular(small_log, prefix):
    count, top = EXPECTED[prefix]
    assert ranges.count_keys(small_log, prefix).first()["count"] == count
    got = [(r["key"], r["hits"]) for r in ranges.popular_keys(small_log, prefix, 3).orderBy("rank").collect()]
    assert got == top


def test_fixed_year_drops_leap_new_years_eve(small_log):
    assert ranges.count_keys(small_log, "2016", fixed_year=True).first()["count"] == 2


@pytest.mark.parametrize("size, n", [(None, 0), (0, 0), (100, 5), (-1, 5), (20_000, 5)])
def test_popular_size_rules(small_log, size, n):
    assert ranges.popular_keys(small_log, "2015", size).count() == n


def test_popular_is_prefix_of_larger_size(small_log):
    ranks = [ranges.popular_keys(small_log, "2015", n).orderBy("rank").collect() for n in range(1, 6)]
    for small, large in zip(ranks, ranks[1:]):
        assert large[: len(small)] == small


def test_encode_then_decode_gives_back_keys(small_log):
    dic = dictionary.build_dictionary(small_log)
    encoded = dictionary.encode_keys(small_log, dic)
    decoded = dictionary.decode_keys(encoded, dic)
    assert sorted(decoded.select("line_id", "key").collect()) == sorted(small_log.select("line_id", "key").collect())


# Lines as the collectors write them; the last one is made-up bytes that are not UTF-8.
LINE_CASES = [
    ("2015-08-01 10:05:07\tk", "2015-08-01 10:05:07", "k"),
    ("2015-8-1 1:2:3\tk", "2015-08-01 01:02:03", "k"),
    ("2015-08-01\tk", "2015-08-01 00:00:00", "k"),
    ("2015-08-01 10:05:07.123\tk", "2015-08-01 10:05:00", "k"),
    ("2015-08-01 xx:05:07\tk", "2015-08-01 00:05:07", "k"),
    ("2015-08-01 10:05:07 +02:00\tk", "2015-08-01 10:05:07", "k"),
    ("2015-08-01 10:05:07\tk\textra", "2015-08-01 10:05:07", "k"),
    ("2015-08-01 10:05:07\t", "2015-08-01 10:05:07", ""),
    ("2015-08-01 10:05:07\t k \r", "2015-08-01 10:05:07", " k "),
    ("2015-08-01 10:05:07\ta\rb", "2015-08-01 10:05:07", "a\rb"),
    ("+2015-0008-01 10:05:07\tk", "2015-08-01 10:05:07", "k"),
    ("2015-08-01 10:05\tk", "bad_time", None),
    ("2015-02-30 00:00:00\tk", "bad_time", None),
    ("2015-08-01 10:05:60\tk", "bad_time", None),
    ("2015-08-01T10:05:07\tk", "bad_time", None),
    ("time\tquery", "bad_time", None),
    ("2015-08-01 10:05:07", "missing_key", None),
    ("", "missing_key", None),
]


def test_line_rules(spark):
    rows = [(i, "f", bytearray(text.encode())) for i, (text, _, _) in enumerate(LINE_CASES)]
    rows.append((99, "f", bytearray(b"2015-08-01 10:05:07\tk\xff")))
    parsed = {r["line_id"]: r for r in parse_log(spark.createDataFrame(rows, "line_id long, file_name string, line binary")).collect()}
    for i, (_, outcome, key) in enumerate(LINE_CASES):
        row = parsed[i]
        if key is None:
            assert row["reason"] == outcome, (i, row)
        else:
            assert row["reason"] is None and row["key"] == key and row["ts_sec"] == _epoch(outcome), (i, row)
    assert parsed[99]["reason"] == "bad_utf8"


PREFIX_CASES = [
    ("2015", "year", "2015-01-01 00:00:00", "2016-01-01 00:00:00"),
    ("2016", "year", "2016-01-01 00:00:00", "2017-01-01 00:00:00"),
    ("2015-02", "month", "2015-02-01 00:00:00", "2015-03-01 00:00:00"),
    ("2016-02", "month", "2016-02-01 00:00:00", "2016-03-01 00:00:00"),
    ("2015-12", "month", "2015-12-01 00:00:00", "2016-01-01 00:00:00"),
    ("2015-8-1", "day", "2015-08-01 00:00:00", "2015-08-02 00:00:00"),
    ("2024-03-10 02", "hour", "2024-03-10 02:00:00", "2024-03-10 03:00:00"),
    ("2015-08-01 00:04", "minute", "2015-08-01 00:04:00", "2015-08-01 00:05:00"),
    ("2015-12-31 23:59:59", "second", "2015-12-31 23:59:59", "2016-01-01 00:00:00"),
]
BAD_PREFIXES = ["", "abc", "2015-13", "2015-02-30", "2015-08-01 24", "2015-08-01 00:00:60", "2015 10", "2015-08-01-07",
                " 2015", "2015%2010", "２０１５", "2015/08"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_prefix_bounds_both_paths(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(i, p) for i, (p, *_rest) in enumerate(PREFIX_CASES)] + [(100 + i, p) for i, p in enumerate(BAD_PREFIXES)]
        rows.append((999, None))
        table = with_prefix_bounds(spark.createDataFrame(rows, "request_id long, prefix string"))
        got = {r["request_id"]: r for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for i, (prefix, grain, lo, hi) in enumerate(PREFIX_CASES):
        assert (got[i]["grain"], got[i]["lbound"], got[i]["ubound"], got[i]["error"]) == (grain, _epoch(lo), _epoch(hi), None)
        period = parse_prefix(prefix)
        assert (period.grain, period.lbound, period.ubound) == (grain, _epoch(lo), _epoch(hi))
    for i, prefix in enumerate(BAD_PREFIXES):
        assert got[100 + i]["error"] == "bad_prefix" and got[100 + i]["lbound"] is None
        with pytest.raises(ValueError):
            parse_prefix(prefix)
    assert got[999]["error"] == "bad_prefix"
    assert parse_prefix("2016", fixed_year=True).ubound == _epoch("2016-12-31 00:00:00")
