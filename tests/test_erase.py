"""Nothing that holds an erased text stays in the copied store."""

from __future__ import annotations

import pytest

from logscope.plans.erase import copy_without
from logscope.plans.load import load_log

from helpers import spark_rows

# Log lines made up for this test; those without a time go to the quarantine.
LINES = [b"2015-01-01\tJohn DOE", b"2015-01-02\tother", b"2015-01-03\tother", b"xjohn doex", b"john\xff doe", b"\xffJOHN DOE\xff", b"2015-01-04\t50%25", b"2015-01-05\t50_25", b"2015-01-06\t\xc3\x89A", b"2015-01-07\t\xc3\xa9a"]


def test_erased_texts_are_gone_everywhere(spark, tmp_path):
    lines = spark.createDataFrame([(i, "f", x) for i, x in enumerate(LINES)], "line_id long, file_name string, line binary")
    old = str(tmp_path / "old")
    before = load_log(lines, old)

    def stay(name, texts):
        """Lines of events, keys of the dictionary and lines of the quarantine after erasing."""
        events = copy_without(spark, old, str(tmp_path / name), texts)
        assert events.exceptAll(before).isEmpty()
        rest = [sorted(r[0] for r in spark.read.parquet(str(tmp_path / name / t)).select(c).collect()) for t, c in (("dictionary", "key"), ("quarantine", "line_id"))]
        return sorted(r.line_id for r in events.collect()), *rest

    assert stay("a", ["john doe", "0%2", "\u00c9a"]) == ([1, 2, 7, 9], ["50_25", "other", "\u00e9a"], [4])
    assert stay("b", ["0%2", "\u00c9A", "JOHN DOE"]) == ([1, 2, 7, 9], ["50_25", "other", "\u00e9a"], [4])
    assert stay("c", [])[0] == sorted(r[0] for r in spark_rows(before.select("line_id")))
    for bad in ([None], ["a", ""]):
        with pytest.raises(ValueError, match="null or empty"):
            copy_without(spark, old, str(tmp_path / "d"), bad)
