"""The two questions of the query log for one calendar period: count and popular.

All operators work on any event frame with an epoch-seconds column and a key
column (``ts_sec`` and ``key`` by default). A period is given either as a
calendar prefix (``'2015-08-01 00:04'``) or as explicit half-open bounds. The
bounds become literals, so on a time-clustered Parquet store the range filter
is pushed into the scan and whole files and row groups are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.functions.parsing import parse_prefix
from logscope.operators.ranking import top_rows

# Ranking of popular keys: most hits first, ties by key in code-point order.
POPULAR_ORDER = (("hits", False), ("key", True))


def bounds_of(prefix: str | None, lbound: int | None, ubound: int | None, fixed_year: bool = False) -> tuple[int, int]:
    """Resolve a period given as a prefix or as bounds into ``(lbound, ubound)``."""
    if prefix is not None:
        period = parse_prefix(prefix, fixed_year)
        return period.lbound, period.ubound
    if lbound is None or ubound is None:
        raise ValueError("give a prefix or both lbound and ubound")
    return int(lbound), int(ubound)


def filter_range(
    log: DataFrame,
    lbound: int | None = None,
    ubound: int | None = None,
    *,
    prefix: str | None = None,
    fixed_year: bool = False,
    ts: str = "ts_sec",
) -> DataFrame:
    """Rows with ``lbound <= ts < ubound`` (the upper bound excluded)."""
    lo, hi = bounds_of(prefix, lbound, ubound, fixed_year)
    return log.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def filter_prefix(log: DataFrame, prefix: str, fixed_year: bool = False, ts: str = "ts_sec") -> DataFrame:
    return filter_range(log, prefix=prefix, fixed_year=fixed_year, ts=ts)


def key_hits(
    log: DataFrame,
    prefix: str | None = None,
    *,
    lbound: int | None = None,
    ubound: int | None = None,
    fixed_year: bool = False,
    ts: str = "ts_sec",
    key: str = "key",
) -> DataFrame:
    """``(key, hits)`` for every key in the period; each row is one hit."""
    rows = filter_range(log, lbound, ubound, prefix=prefix, fixed_year=fixed_year, ts=ts)
    return rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("hits"))


def count_keys(
    log: DataFrame,
    prefix: str | None = None,
    *,
    lbound: int | None = None,
    ubound: int | None = None,
    fixed_year: bool = False,
    ts: str = "ts_sec",
    key: str = "key",
) -> DataFrame:
    """One row ``count``: distinct keys in the period, 0 when it is empty."""
    rows = filter_range(log, lbound, ubound, prefix=prefix, fixed_year=fixed_year, ts=ts)
    return rows.agg(F.count_distinct(F.col(key)).cast("long").alias("count"))


def popular_keys(
    log: DataFrame,
    prefix: str | None = None,
    size: int | None = 3,
    *,
    lbound: int | None = None,
    ubound: int | None = None,
    fixed_year: bool = False,
    ts: str = "ts_sec",
    key: str = "key",
) -> DataFrame:
    """``(rank, key, hits)``: the ``size`` keys with most hits, ties by key.

    ``size`` null or 0 gives nothing; a negative size or one above the number of
    keys gives every key.
    """
    hits = key_hits(log, prefix, lbound=lbound, ubound=ubound, fixed_year=fixed_year, ts=ts, key=key)
    ranked = top_rows(hits, POPULAR_ORDER, size)
    return ranked.select(F.col("rank").cast("int"), "key", "hits")
