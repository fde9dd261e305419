"""Comparison helpers: results as multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_plain(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return Counter(tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall())


def scan_output_rows(df) -> int:
    """Rows that left the file scans when ``df`` ran (after file and row-group skipping)."""
    df.collect()
    total = 0

    def walk(node) -> None:
        nonlocal total
        if node.nodeName() == "AdaptiveSparkPlan":
            walk(node.executedPlan())
            return
        if "Scan" in node.nodeName() and node.metrics().contains("numOutputRows"):
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().executedPlan())
    return total


def moved_rows(df) -> int:
    """Rows that went through the shuffles of ``df`` when it ran."""
    df.collect()

    def walk(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        moved = node.metrics().apply("shuffleRecordsWritten").value() if node.metrics().contains("shuffleRecordsWritten") else 0
        return moved + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    return walk(df._jdf.queryExecution().executedPlan())
