"""Queries without a single exact answer, checked against brute force or their stated bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logscope.operators import approx, periods, quality
from logscope.operators.bursts import key_bursts
from logscope.operators.forecast import hourly_volume_forecast
from logscope.operators.ranking import positions
from logscope.operators.validate import validate_log
from logscope.plans import jobs
from logscope.sources.raw_log import valid_log
from logscope.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def valid_rows(spark, tables):
    return valid_log(read_table(spark, tables, "log_lines")).select("line_id", "file_name", "ts_sec", "key").collect()


def test_approx_count_within_five_percent(spark, tables, valid_rows):
    lo, hi = 1_420_070_400, 1_451_606_400  # 2015
    exact = len({r["key"] for r in valid_rows if lo <= r["ts_sec"] < hi})
    got = jobs.approx_count_keys(spark, tables).first()["approx_count"]
    assert abs(got - exact) <= 0.05 * exact
    empty = approx.approx_count_keys(spark.createDataFrame(valid_rows), "1999").first()["approx_count"]
    assert empty == 0


def test_approx_distinct_by_day_bounds(spark, tables, valid_rows):
    exact = defaultdict(set)
    hits = Counter()
    for r in valid_rows:
        exact[r["ts_sec"] // 86400].add(r["key"])
        hits[r["ts_sec"] // 86400] += 1
    rows = jobs.approx_distinct_keys_by_day(spark, tables).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        d = (r["day"].toordinal() - 719163)
        n = len(exact[d])
        assert r["hits"] == hits[d]
        assert abs(r["approx_distinct_keys"] - n) <= 0.10 * n
        close += abs(r["approx_distinct_keys"] - n) <= 0.05 * n
    assert close >= 0.95 * len(rows)


def test_heavy_hitters_guarantees(spark, tables, valid_rows):
    lo, hi = 1_420_070_400, 1_451_606_400
    exact = Counter(r["key"] for r in valid_rows if lo <= r["ts_sec"] < hi)
    n = sum(exact.values())
    phi = 0.001
    got = {r["key"]: r["approx_hits"] for r in jobs.approx_popular_keys(spark, tables).collect()}
    for key, h in exact.items():
        if h > phi * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= phi * n / 2
        assert abs(est - exact[key]) <= 0.0005 * n


def test_heavy_hitters_small_counter_budget(spark):
    # A made-up skewed stream: one key a third of all rows, a long tail of singles.
    rows = [(i, 1_438_387_200 + i, "hot" if i % 3 == 0 else f"k{i}") for i in range(30_000)]
    log = spark.createDataFrame(rows, "line_id long, ts_sec long, key string").repartition(4)
    got = {r["key"]: r["approx_hits"] for r in approx.heavy_hitters(log, "2015", phi=0.01, eps=0.005).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 10_000) <= 150


def _rank_ok(sorted_values, value, q, slack=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo = sum(1 for v in sorted_values if v < value) + 1
    hi = sum(1 for v in sorted_values if v <= value)
    return lo - slack * n <= target <= hi + slack * n


def test_hits_quantiles_rank_bound(spark, tables, valid_rows):
    per_key = sorted(Counter(r["key"] for r in valid_rows).values())
    rows = jobs.approx_hits_quantiles(spark, tables).collect()
    assert {r["q"] for r in rows} == {0.5, 0.9, 0.99, 0.999}
    for r in rows:
        assert r["keys"] == len(per_key)
        assert _rank_ok(per_key, r["hits_at_q"], r["q"])


def test_arrival_lag_quantiles_rank_bound(spark, tables):
    events = read_table(spark, tables, "query_events").where(F.col("event_time").isNotNull())
    lags = defaultdict(list)
    for r in events.select("collector", ((F.unix_micros("arrived_at") - F.unix_micros("event_time")) / 1e6).alias("lag")).collect():
        lags[r["collector"]].append(r["lag"])
    rows = jobs.approx_arrival_lag_quantiles(spark, tables).collect()
    assert len(rows) == 3 * len(lags)
    for r in rows:
        values = sorted(lags[r["collector"]])
        assert r["n"] == len(values)
        assert _rank_ok(values, r["lag_at_q"], r["q"])


def test_sample_is_reproducible_and_bounded(spark, tables, valid_rows):
    first = jobs.sample_log(spark, tables, fraction=0.1, seed=7).collect()
    again = jobs.sample_log(spark, tables, fraction=0.1, seed=7).collect()
    other = jobs.sample_log(spark, tables, fraction=0.1, seed=8).collect()
    assert sorted(first) == sorted(again) and sorted(first) != sorted(other)
    n = len(valid_rows)
    assert abs(len(first) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    valid = {(r["line_id"], r["ts_sec"], r["key"]) for r in valid_rows}
    assert len({r["line_id"] for r in first}) == len(first)
    assert all((r["line_id"], r["ts_sec"], r["key"]) in valid for r in first)


def test_case_variants_match_brute_force(spark, tables, valid_rows):
    hits = Counter(r["key"] for r in valid_rows)
    groups = defaultdict(list)
    for key in hits:
        groups[key.strip(" ").lower()].append(key)
    want = {(f, k, hits[k], len(ks)) for f, ks in groups.items() if len(ks) >= 2 for k in ks}
    got = {tuple(r) for r in jobs.case_variant_keys(spark, tables).collect()}
    assert got == want


def test_drill_down_matches_brute_force(spark, tables, valid_rows):
    from logscope.functions.times import civil_from_days, next_period_start

    def start_of(ts, grain):
        if grain in ("year", "month"):
            y, m, _ = civil_from_days(ts // 86400)
            from logscope.functions.times import days_from_civil_int

            return days_from_civil_int(y, 1 if grain == "year" else m, 1) * 86400
        width = {"day": 86400, "hour": 3600, "minute": 60, "second": 1}[grain]
        return ts - ts % width

    inside = list(valid_rows)
    expected = []
    for step, grain in enumerate(("year", "month", "day", "hour", "minute", "second"), start=1):
        counts = Counter(start_of(r["ts_sec"], grain) for r in inside)
        best = min(counts, key=lambda s: (-counts[s], s))
        end = next_period_start(best, grain)
        inside = [r for r in inside if best <= r["ts_sec"] < end]
        expected.append((step, grain, best, len(inside), len({r["key"] for r in inside})))
    got = sorted(tuple(r) for r in jobs.drill_down_busiest(spark, tables).collect())
    assert got == expected


def test_late_lines_blocks_match_single_window(spark):
    # Line ids spread over several blocks of one file, some lines out of time order.
    rows = [(i * 300_001, "f", 1_000 + (i if i % 7 else i - 20), "k") for i in range(40)]
    log = spark.createDataFrame(rows, "line_id long, file_name string, ts_sec long, key string")
    got = {r["line_id"]: r["lateness"] for r in quality.late_lines(log).collect()}
    want, top = {}, None
    for line_id, _, ts, _ in rows:
        if top is not None and top > ts:
            want[line_id] = top - ts
        top = ts if top is None else max(top, ts)
    assert got == want


def test_validate_fail_mode_raises(spark, tables):
    with pytest.raises(Exception, match="rejected log line"):
        jobs.validate_log(spark, tables, on_error="fail")
    valid, rejected = validate_log(read_table(spark, tables, "log_lines"))
    assert valid.count() + rejected.count() == read_table(spark, tables, "log_lines").count()


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_positions_do_not_depend_on_partitioning(spark, parts):
    rows = [(i, (i * 7919) % 1000, f"k{i % 13}") for i in range(5_000)]
    df = spark.createDataFrame(rows, "line_id long, ts_sec long, key string").repartition(parts)
    placed = dict(positions(df, [("ts_sec", True), ("line_id", True)], "p", partitions=parts + 2).select("line_id", "p").collect())
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [placed[r[0]] for r in order] == list(range(len(rows)))


def test_period_reports_agree(spark, tables):
    by_day = {r["period_start"]: r for r in jobs.distinct_keys_by_period(spark, tables).collect()}
    rollup = {(r["year"], r["month"], r["day"]): r for r in jobs.period_rollup(spark, tables).collect()}
    total = rollup[(None, None, None)]
    assert total["hits"] == sum(r["hits"] for r in by_day.values())
    trailing = {r["day"]: r for r in jobs.distinct_keys_trailing_7d(spark, tables).collect()}
    new = sorted(jobs.new_keys_by_day(spark, tables).collect())
    assert new[-1]["cumulative_keys"] == total["distinct_keys"]
    first_day = min(trailing)
    assert trailing[first_day]["distinct_keys_7d"] == by_day[min(by_day)]["distinct_keys"]


@pytest.mark.parametrize("days", [1, 3, 7])
def test_trailing_distinct_keys_match_brute_force(spark, days):
    events = [(0, "a"), (0, "a"), (1, "b"), (3, "a"), (4, None), (9, "b"), (10, "b"), (20, "a")]
    log = spark.createDataFrame([(day * 86_400 + 5, key) for day, key in events], "ts_sec long, key string")
    want = []
    for day in range(21):
        inside = [key for d, key in events if day - days < d <= day]
        want.append((day, len(set(inside)), len(inside)))
    found = periods.distinct_keys_trailing(log, days).orderBy("day").select(F.unix_date("day"), f"distinct_keys_{days}d", f"hits_{days}d")
    assert [tuple(r) for r in found.collect()] == want


def test_forecast_beats_flat_baseline_on_held_out_day(spark):
    # Made-up traffic with a daily and weekly cycle and one burst day, 35 days long.
    rows, line = [], 0
    for day in range(35):
        for hour in range(24):
            level = 20 + 15 * math.sin(math.pi * hour / 12) ** 2 + (10 if day % 7 in (5, 6) else 0)
            if day == 20:
                level *= 4
            for j in range(int(level)):
                rows.append((line, 1_438_387_200 + day * 86400 + hour * 3600 + j, f"k{j % 9}"))
                line += 1
    log = spark.createDataFrame(rows, "line_id long, ts_sec long, key string")
    last = 1_438_387_200 // 86400 + 34
    held_out = Counter((ts - (last * 86400)) // 3600 for _, ts, _ in rows if ts // 86400 == last)
    forecast = {r["hour_of_day"]: r["forecast_hits"] for r in hourly_volume_forecast(log, as_of_day=last - 1).collect()}
    history = [ts for _, ts, _ in rows if ts // 86400 < last]
    flat = len(history) / (34 * 24)
    err_model = sum(abs(forecast[h] - held_out[h]) for h in range(24))
    err_flat = sum(abs(flat - held_out[h]) for h in range(24))
    assert err_model < 0.5 * err_flat


def test_bursts_flag_spike_not_steady_keys(spark):
    # Made-up log: a steady key, a rare key, and a key that bursts in one hour.
    rows, i = [], 0
    for hour in range(24 * 14):
        base = 1_438_387_200 + hour * 3600
        for j in range(3):
            rows.append((base + j, "steady", "log"))
        if hour % 50 == 0:
            rows.append((base, "rare", "log"))
        spike = 120 if hour == 200 else (1 if hour % 5 == 0 else 0)
        for j in range(spike):
            rows.append((base + j, "bursty", "log"))
        i += 1
    events = spark.createDataFrame(rows, "ts_sec long, key string, source string")
    flagged = key_bursts(events).collect()
    assert [(r["key"], r["hour_start"]) for r in flagged] == [("bursty", 1_438_387_200 + 200 * 3600)]


def test_trending_and_hour_of_day_shapes(spark, tables):
    hours = jobs.hits_by_hour_of_day(spark, tables).collect()
    assert sorted(r["hour_of_day"] for r in hours) == list(range(24))
    trending = jobs.trending_keys(spark, tables).collect()
    assert all(r["rise"] == r["hits"] - r["prev_hits"] > 0 and 1 <= r["rank"] <= 10 for r in trending)
    by_hour = periods.popular_by_hour(valid_log(read_table(spark, tables, "log_lines")), 3).collect()
    assert all(1 <= r["rank"] <= 3 for r in by_hour)


@pytest.mark.parametrize("zone, parts", [("America/New_York", "3"), ("Asia/Kolkata", "11")])
def test_results_do_not_depend_on_zone_or_partitions(spark, tables, zone, parts):
    names = ["count_keys", "popular_keys", "popular_by_day", "distinct_keys_by_period", "events_by_collector",
             "count_requests", "sort_by_time", "build_dictionary"]
    before = {n: Counter(getattr(jobs, n)(spark, tables).collect()) for n in names}
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        after = {n: Counter(getattr(jobs, n)(spark, tables).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for n in names:
        assert after[n] == before[n], n
