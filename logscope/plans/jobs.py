"""Named jobs over a folder of tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``log_lines``, ``query_events``, ``requests``, ``key_dictionary``,
``encoded_log``, ``loaded_files``, ``events``), reads what it needs and returns
a DataFrame. Defaults (prefixes, sizes) are the everyday questions of the log's
operators; every job takes them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import approx, dictionary, events, layout, periods, quality, ranges, requests, sessions, sites, suggestions, topics
from logscope.operators.bursts import key_bursts
from logscope.operators.forecast import hourly_volume_forecast as forecast_hourly_volume
from logscope.operators.store import read_store, store_count, store_popular, store_requests
from logscope.operators.validate import validate_log as split_valid
from logscope.operators.validate import write_quarantine
from logscope.sources.events import shared_events_log
from logscope.sources.raw_log import parse_log, valid_log
from logscope.sources.raw_log import parse_times as add_times
from logscope.sources.raw_log import read_log as split_lines
from logscope.sources.tables import read_table
from logscope.workspace import Scratch, new_run_dir


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "log_lines")


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted log lines: ``(line_id, file_name, ts_sec, key)``."""
    return valid_log(_lines(spark, tables))


def _parsed_once(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Accepted log lines as a written table, for jobs that read them several times."""
    return Scratch(spark, "parsed").save("log", _valid(spark, tables).select(*columns))


# ------------------------------------------------------------------ raw lines


def read_log(spark: SparkSession, tables: str) -> DataFrame:
    return split_lines(_lines(spark, tables)).select("line_id", "raw_time", "key")


def parse_times(spark: SparkSession, tables: str) -> DataFrame:
    return add_times(split_lines(_lines(spark, tables))).select("line_id", "ts_sec")


def validate_log(spark: SparkSession, tables: str, on_error: str = "reject") -> DataFrame:
    """Rejected lines with their reason, written as a quarantine table (or a failed job)."""
    valid, rejected = split_valid(_lines(spark, tables), on_error)
    if on_error == "fail":
        valid.write.format("noop").mode("overwrite").save()
        return rejected.where(F.lit(False))
    return write_quarantine(rejected, f"{new_run_dir(spark, 'quarantine')}/rejects")


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    _, rejected = split_valid(_lines(spark, tables))
    return quality.reject_summary(rejected)


def duplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_lines(_lines(spark, tables))


def late_lines(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_lines(_valid(spark, tables))


def case_variant_keys(spark: SparkSession, tables: str) -> DataFrame:
    return quality.case_variant_keys(_valid(spark, tables))


def time_spans(spark: SparkSession, tables: str) -> DataFrame:
    return layout.time_spans(_valid(spark, tables), by=F.col("file_name"))


def collector_health(spark: SparkSession, tables: str) -> DataFrame:
    return quality.collector_health(parse_log(_lines(spark, tables)))


def reconcile_log_events(spark: SparkSession, tables: str) -> DataFrame:
    """The raw log against the landed event stream, day by day; repeated deliveries of an event count once."""
    return quality.reconcile_days(_valid(spark, tables), events.event_log(_events(spark, tables)))


# ------------------------------------------------------------------ keys


def key_sessions(spark: SparkSession, tables: str, gap: int = 1_800) -> DataFrame:
    return sessions.key_sessions(_valid(spark, tables), gap)


def spelling_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    return suggestions.spelling_suggestions(_valid(spark, tables))


def key_refinements(spark: SparkSession, tables: str, size: int = 5) -> DataFrame:
    return suggestions.key_refinements(_valid(spark, tables), size)


def key_topics(spark: SparkSession, tables: str) -> DataFrame:
    return topics.key_topics(_valid(spark, tables))


def site_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return sites.site_traffic(_valid(spark, tables))


# ------------------------------------------------------------------ dictionary


def build_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return dictionary.build_dictionary(_valid(spark, tables))


def encode_keys(spark: SparkSession, tables: str) -> DataFrame:
    log = _parsed_once(spark, tables, "line_id", "ts_sec", "key")
    encoded = dictionary.encode_keys(log, dictionary.build_dictionary(log))
    return encoded.select("line_id", "ts_sec", "key_id")


def decode_keys(spark: SparkSession, tables: str) -> DataFrame:
    encoded = read_table(spark, tables, "encoded_log")
    decoded = dictionary.decode_keys(encoded, read_table(spark, tables, "key_dictionary"))
    return decoded.select("ts_sec", "key_id", "key")


def dictionary_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dictionary_gaps(_valid(spark, tables), read_table(spark, tables, "key_dictionary"))


def dangling_key_ids(spark: SparkSession, tables: str) -> DataFrame:
    return quality.dangling_key_ids(read_table(spark, tables, "encoded_log"), read_table(spark, tables, "key_dictionary"))


def unused_dictionary_keys(spark: SparkSession, tables: str) -> DataFrame:
    return quality.unused_dictionary_keys(
        read_table(spark, tables, "key_dictionary"), read_table(spark, tables, "encoded_log"), _valid(spark, tables)
    )


def stored_popular_keys(spark: SparkSession, tables: str, prefix: str = "2015-06", size: int | None = 10) -> DataFrame:
    """Popular keys of the earlier encoded store; only the ids that can win are decoded."""
    return store_popular(
        read_table(spark, tables, "encoded_log"), read_table(spark, tables, "key_dictionary"), prefix, size
    )


def _loaded_store(spark: SparkSession, tables: str, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Open the store at ``store`` as ``(events, dictionary)``; without one, load the raw log into a fresh store first."""
    from logscope.plans.load import load_log

    if store:
        return read_store(spark, store)
    path = new_run_dir(spark, "served-store")
    load_log(_lines(spark, tables), path)
    return read_store(spark, path)


def store_count_keys(spark: SparkSession, tables: str, prefix: str = "2015-11", store: str | None = None) -> DataFrame:
    """Count answered from the loaded store: the period filter prunes its time-clustered files."""
    events_, _ = _loaded_store(spark, tables, store)
    return store_count(events_, prefix)


def store_popular_keys(
    spark: SparkSession, tables: str, prefix: str = "2015", size: int | None = 3, store: str | None = None
) -> DataFrame:
    """Popular answered from the loaded store, keys decoded only for the winning ids."""
    events_, dictionary_ = _loaded_store(spark, tables, store)
    return store_popular(events_, dictionary_, prefix, size).select("rank", "key", "hits")


def serve_store_requests(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The request table answered from the loaded store, reading only the days asked for."""
    events_, dictionary_ = _loaded_store(spark, tables, store)
    return store_requests(events_, dictionary_, _requests(spark, tables))


# ------------------------------------------------------------------ layout


def sort_by_time(spark: SparkSession, tables: str) -> DataFrame:
    return layout.sort_by_time(_valid(spark, tables).select("line_id", "ts_sec")).select(
        "line_id", "ts_sec", "position"
    )


def write_log(spark: SparkSession, tables: str, rows_per_file: int = layout.ROWS_PER_FILE) -> DataFrame:
    """Write the valid log time-sorted to a fresh store folder and report each file."""
    path = f"{new_run_dir(spark, 'store')}/log"
    log = _parsed_once(spark, tables, "ts_sec", "key", "line_id")
    return layout.write_log(log, path, rows_per_file)


# ------------------------------------------------------------------ periods


def prefix_bounds(spark: SparkSession, tables: str, fixed_year: bool = False) -> DataFrame:
    reqs = requests.request_bounds(read_table(spark, tables, "requests"), fixed_year)
    return reqs.select("request_id", "grain", "lbound", "ubound", "error")


def filter_range(spark: SparkSession, tables: str, prefix: str | None = "2015-11", lbound=None, ubound=None) -> DataFrame:
    rows = ranges.filter_range(_valid(spark, tables), lbound, ubound, prefix=prefix if lbound is None else None)
    return rows.select("line_id", "ts_sec", "key")


def key_hits(spark: SparkSession, tables: str, prefix: str = "2015-11-12") -> DataFrame:
    return ranges.key_hits(_valid(spark, tables), prefix)


def count_keys(spark: SparkSession, tables: str, prefix: str = "2015-11") -> DataFrame:
    return ranges.count_keys(_valid(spark, tables), prefix)


def popular_keys(spark: SparkSession, tables: str, prefix: str = "2015", size: int | None = 3) -> DataFrame:
    return ranges.popular_keys(_valid(spark, tables), prefix, size)


def count_keys_fixed_year(spark: SparkSession, tables: str, prefix: str = "2016") -> DataFrame:
    return ranges.count_keys(_valid(spark, tables), prefix, fixed_year=True)


def shared_events_popular(spark: SparkSession, tables: str, prefix: str = "2024", size: int | None = 3) -> DataFrame:
    return ranges.popular_keys(shared_events_log(read_table(spark, tables, "events")), prefix, size)


def shared_events_count(spark: SparkSession, tables: str, prefix: str = "2024-01-15") -> DataFrame:
    return ranges.count_keys(shared_events_log(read_table(spark, tables, "events")), prefix)


def distinct_keys_by_period(spark: SparkSession, tables: str, grain: str = "day") -> DataFrame:
    return periods.distinct_keys_by_period(_valid(spark, tables), grain)


def period_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return periods.period_rollup(_valid(spark, tables))


def popular_by_day(spark: SparkSession, tables: str, size: int | None = 10) -> DataFrame:
    return periods.popular_by_day(_valid(spark, tables), size)


def popular_by_hour(spark: SparkSession, tables: str, size: int | None = 3) -> DataFrame:
    return periods.popular_by_hour(_valid(spark, tables), size)


def hits_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    return periods.hits_by_minute(_valid(spark, tables))


def hits_by_hour_of_day(spark: SparkSession, tables: str) -> DataFrame:
    return periods.hits_by_hour_of_day(_valid(spark, tables))


def key_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    return periods.key_first_last_seen(_valid(spark, tables))


def new_keys_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return periods.new_keys_by_day(_valid(spark, tables))


def key_retention(spark: SparkSession, tables: str) -> DataFrame:
    return periods.key_retention(_valid(spark, tables))


def distinct_keys_trailing_7d(spark: SparkSession, tables: str) -> DataFrame:
    return periods.distinct_keys_trailing(_valid(spark, tables), 7)


def trending_keys(spark: SparkSession, tables: str, size: int | None = 10) -> DataFrame:
    return periods.trending_keys(_valid(spark, tables), size)


def busiest_hours(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return periods.busiest_hours(_valid(spark, tables), n)


def drill_down_busiest(spark: SparkSession, tables: str) -> DataFrame:
    return periods.drill_down_busiest(_valid(spark, tables))


# ------------------------------------------------------------------ request tables


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "requests")


def count_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.count_requests(_valid(spark, tables), _requests(spark, tables))


def popular_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.popular_requests(_valid(spark, tables), _requests(spark, tables))


def count_json(spark: SparkSession, tables: str) -> DataFrame:
    return requests.count_json(_valid(spark, tables), _requests(spark, tables))


def popular_json(spark: SparkSession, tables: str) -> DataFrame:
    return requests.popular_json(_valid(spark, tables), _requests(spark, tables))


def serve_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.serve_requests(_valid(spark, tables), _requests(spark, tables))


# ------------------------------------------------------------------ landed events


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "query_events")


def dedup_events(spark: SparkSession, tables: str) -> DataFrame:
    return events.dedup_events(_events(spark, tables))


def events_count_keys(spark: SparkSession, tables: str, prefix: str = "2015-11-12") -> DataFrame:
    return events.events_count_keys(_events(spark, tables), prefix)


def events_popular_keys(spark: SparkSession, tables: str, prefix: str = "2015-11", size: int | None = 10) -> DataFrame:
    return events.events_popular_keys(_events(spark, tables), prefix, size)


def events_by_collector(spark: SparkSession, tables: str) -> DataFrame:
    return events.events_by_collector(_events(spark, tables))


def report_corrections(spark: SparkSession, tables: str, size: int = 10) -> DataFrame:
    return events.report_corrections(_events(spark, tables), size)


def pending_files(spark: SparkSession, tables: str) -> DataFrame:
    return quality.pending_files(_lines(spark, tables), read_table(spark, tables, "loaded_files"))


# ------------------------------------------------------------------ approximate


def approx_count_keys(spark: SparkSession, tables: str, prefix: str = "2015") -> DataFrame:
    return approx.approx_count_keys(_valid(spark, tables), prefix)


def approx_distinct_keys_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_distinct_keys_by_day(_valid(spark, tables))


def approx_popular_keys(spark: SparkSession, tables: str, prefix: str = "2015", phi: float = 0.001) -> DataFrame:
    return approx.heavy_hitters(_valid(spark, tables), prefix, phi)


def approx_hits_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_hits_quantiles(_valid(spark, tables))


def approx_arrival_lag_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_arrival_lag_quantiles(_events(spark, tables))


def sample_log(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_rows(_valid(spark, tables), fraction, seed).select("line_id", "ts_sec", "key")


# ------------------------------------------------------------------ models


def hourly_volume_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return forecast_hourly_volume(_valid(spark, tables))


def key_burst_detection(spark: SparkSession, tables: str) -> DataFrame:
    log = _valid(spark, tables).select("ts_sec", "key").withColumn("source", F.lit("log_lines"))
    landed = events.event_log(_events(spark, tables)).select("ts_sec", "key").withColumn("source", F.lit("query_events"))
    return key_bursts(log.unionByName(landed))
