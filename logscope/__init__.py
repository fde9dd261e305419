"""logscope: calendar-period analytics over timestamped query logs, on Spark.

The library loads tab-separated ``time<TAB>key`` logs, validates and
dictionary-encodes them into a time-clustered Parquet store, and answers two
questions for any year, month, day, hour, minute or second: how many distinct
keys were searched, and which were the most popular. Around those it offers
period reports, data-quality checks, approximate answers and streaming jobs.
"""

__version__ = "0.1.0"
