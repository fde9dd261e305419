"""Sources: raw log lines, event tables and named Parquet tables."""

from logscope.sources.events import floor_epoch_seconds, ntz_epoch_seconds, shared_events_log
from logscope.sources.raw_log import (
    REJECT_REASONS,
    parse_log,
    parse_times,
    read_log,
    read_log_files,
    read_log_folder,
    valid_log,
)
from logscope.sources.tables import read_table

__all__ = [
    "REJECT_REASONS",
    "floor_epoch_seconds",
    "ntz_epoch_seconds",
    "parse_log",
    "parse_times",
    "read_log",
    "read_log_files",
    "read_log_folder",
    "read_table",
    "shared_events_log",
    "valid_log",
]
