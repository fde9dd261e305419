"""Spellings, refinements, sessions and sites equal plain Python on small logs made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from logscope.operators.quality import LINES_PER_BLOCK
from logscope.operators.sessions import key_sessions
from logscope.operators.sites import site_traffic
from logscope.operators.suggestions import key_refinements, spelling_suggestions
from logscope.plans import jobs
from logscope.sources import valid_log
from logscope.sources.tables import read_table

from helpers import moved_rows


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected_spellings(hits: Counter) -> set:
    out = set()
    keys = [k for k in hits if k]
    for k in keys:
        near = [(-hits[o], o.encode(), o) for o in keys if hits[o] > hits[k] and one_edit(k, o)]
        if near:
            best = min(near)
            out.add((k, hits[k], best[2], -best[0]))
    return out


def log_of(spark, hits: Counter):
    return spark.createDataFrame([(i, k) for i, k in enumerate(hits.elements())], "ts_sec long, key string")


def made_up_hits(seed: int) -> Counter:
    """Short keys over few characters, so that most have neighbours and many tie; some lie beyond the basic plane."""
    rng = random.Random(seed)
    hits = Counter({"".join(rng.choice("ab é😀") for _ in range(rng.randint(0, 5))): rng.randint(1, 4) for _ in range(250)})
    return hits + Counter({c: 2 for c in "abcdefghij"}) + Counter({"x" * 3000: 1, "x" * 2999: 2, "x" * 1500 + "y" + "x" * 1499: 3})


@pytest.mark.parametrize("seed", [1, 2])
def test_spellings_equal_comparing_all_pairs(spark, seed):
    hits = made_up_hits(seed)
    assert {tuple(r) for r in spelling_suggestions(log_of(spark, hits)).collect()} == expected_spellings(hits)


def test_spelling_entries_move_once(spark):
    """Entries without a better key in their group are not moved a second time."""
    rng = random.Random(5)
    unlike = Counter({"".join(rng.choice("abcdefgh") for _ in range(30)): 1 for _ in range(300)})
    assert moved_rows(spelling_suggestions(log_of(spark, unlike))) <= 1.1 * sum(len(k) + 1 for k in unlike)


def test_spellings_of_the_odd_log(spark, data_dir):
    hits = Counter(r.key for r in valid_log(read_table(spark, f"{data_dir}/odd", "log_lines")).select("key").collect())
    assert {tuple(r) for r in jobs.spelling_suggestions(spark, f"{data_dir}/odd").collect()} == expected_spellings(hits)


def test_refinements_equal_comparing_all_pairs(spark):
    hits = made_up_hits(3) + Counter({"a": 9, "a b": 5, "a b a": 5, "a  b": 4, "a ": 3, " a": 2, "a b ": 1})
    expected = set()
    for k in filter(None, hits):
        longer = sorted((-n, r.encode(), r) for r, n in hits.items() if r.startswith(k + " ") and r[len(k) + 1 : len(k) + 2] not in ("", " "))
        expected |= {(k, i, r, -n) for i, (n, _, r) in enumerate(longer[:2], 1)}
    assert {tuple(r) for r in key_refinements(log_of(spark, hits), size=2).collect()} == expected
    top = {tuple(r) for r in key_refinements(log_of(spark, hits), size=1).collect()}
    assert top == {r for r in expected if r[1] == 1}


def test_sessions_reach_across_days_and_keep_every_line(spark):
    day, rng = 86_400, random.Random(4)
    times = {"hot": [rng.randint(0, 4 * day) for _ in range(3000)], "edge": [day - 900, day + 900, day + 2701, 3 * day - 1, 3 * day], "": [-5, 5, 5]}
    rows = [(t, k) for k, some in times.items() for t in some]
    expected = set()
    for k, some in times.items():
        some = sorted(some)
        starts = [i for i in range(len(some)) if i == 0 or some[i] - some[i - 1] > 1800]
        expected |= {(k, some[a], some[b - 1], some[b - 1] - some[a], b - a) for a, b in zip(starts, [*starts[1:], len(some)], strict=True)}
    assert {tuple(r) for r in key_sessions(spark.createDataFrame(rows, "ts_sec long, key string").repartition(7)).collect()} == expected


@pytest.mark.parametrize("key,site", [
    ("http%3A%2F%2FNews.quill%2Dfeed.test%2Fa", "news.quill-feed.test"),
    ("HTTPS://www.a.example:80/x", "www.a.example"),
    ("%68%74%54p%3a//%61b%63.test%2541", "abc.test"),
    ("http%253A%252F%252Fa.test", None),
    ("http:///x", None),
    (" http://a.test", None),
    ("http://ä.test", None),
    ("http://a%zz", "a"),
    ("", None),
])
def test_site_of_a_key(spark, key, site):
    (row,) = site_traffic(spark.createDataFrame([(key,), (key,)], "key string")).collect()
    assert tuple(row) == (site, 2, 1, key, 2)


def test_health_of_a_file_longer_than_a_block(spark):
    """The clock of a file, and with it what counts as late, carries over from one block of lines to the next."""
    from logscope.operators.quality import collector_health

    n = LINES_PER_BLOCK
    lines = [(n - 2, None, "bad_time"), (n - 1, 7200, None), (n, 100, None), (n + 1, None, "bad_utf8"), (2 * n, 10_900, None), (2 * n + 1, 7300, None)]
    rows = [(i, "raw/a-b-7.tsv", b"same" if i >= 2 * n else str(i).encode(), t, reason) for i, t, reason in lines] + [(9, "none", b"", None, "missing_key")]
    out = collector_health(spark.createDataFrame(rows, "line_id long, file_name string, line binary, ts_sec long, reason string"))
    assert sorted(map(tuple, out.collect()), key=repr) == [
        ("a-b", 10_800, 2, 0, 1, 1, 0.0, 0.5, 0.5),
        ("a-b", 7200, 4, 2, 1, 0, 0.5, 0.25, 0.0),
        ("none", None, 1, 1, 0, 0, 1.0, 0.0, 0.0),
    ]
