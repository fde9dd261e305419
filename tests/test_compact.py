"""Compaction keeps every event, orders the files by time and is never seen half done."""

from __future__ import annotations

import pytest

from logscope.plans.compact import EventStore
from logscope.sources import valid_log
from logscope.sources.tables import read_table

from helpers import spark_rows


def test_compaction_laws(spark, data_dir, tmp_path):
    log = valid_log(read_table(spark, f"{data_dir}/sf0.001", "log_lines"))
    store, events = EventStore(spark, str(tmp_path)), spark_rows(log.select("line_id", "ts_sec", "key"))
    store.land(log)
    landed = store.events().collect()
    assert len({r.file for r in landed}) >= log.select("file_name").distinct().count()
    for limit in (300, 300, 10_000):
        store.compact(limit)
        rows = sorted(store.events().collect(), key=lambda r: (r.ts_sec, r.line_id))
        assert spark_rows(store.events().drop("file")) == events
        files = [r.file for r in rows]
        runs = [f for i, f in enumerate(files) if i == 0 or f != files[i - 1]]
        assert len(runs) == len(set(files)) <= 2 * -(-len(rows) // limit)
        assert max(map(files.count, runs)) <= limit


def test_stopped_compaction_changes_nothing(spark, tmp_path):
    class Stopped(EventStore):
        def _complete(self, edition):
            raise KeyboardInterrupt

    log = spark.createDataFrame([(i, 9 - i % 3, "k", f"raw/{i % 2}") for i in range(9)], "line_id long, ts_sec long, key string, file_name string")
    store = EventStore(spark, str(tmp_path))
    store.land(log)
    before = spark_rows(store.events())
    with pytest.raises(KeyboardInterrupt):
        Stopped(spark, str(tmp_path)).compact()
    assert spark_rows(store.events()) == before
