"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`logscope.plans.jobs` return.

Each constant is a standalone query over the tables registered as views under
their names (``log_lines``, ``requests`` ...). The tests run them with DuckDB
and compare the results with the Spark jobs. They restate the rules plainly
(string splitting, regular expressions and date arithmetic) without sharing
any code with the Spark implementation.
"""

from __future__ import annotations

# Raw lines judged as the loader judges them: valid UTF-8, one trailing CR
# removed, time text before the first tab, key between the first and second
# tab, lenient date and time components (a non-u32 component counts as 0).
_JUDGED_LINES = r"""
lines AS (
  SELECT line_id, file_name, line, try(decode(line)) AS utf FROM log_lines
), texts AS (
  SELECT *, CASE WHEN suffix(utf, chr(13)) THEN left(utf, length(utf) - 1) ELSE utf END AS txt FROM lines
), fields AS (
  SELECT *,
         split_part(txt, chr(9), 1) AS raw_time,
         CASE WHEN contains(txt, chr(9)) THEN split_part(txt, chr(9), 2) END AS key,
         string_split(split_part(txt, chr(9), 1), ' ') AS tok
  FROM texts
), parts AS (
  SELECT *, string_split(tok[1], '-') AS dp,
         CASE WHEN tok[2] IS NULL THEN ['0', '0', '0'] ELSE string_split(tok[2], ':') END AS tp
  FROM fields
), nums AS (
  SELECT *,
    coalesce(CASE WHEN try_cast(regexp_extract(dp[1], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(dp[1], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS y,
    coalesce(CASE WHEN try_cast(regexp_extract(dp[2], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(dp[2], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS m,
    coalesce(CASE WHEN try_cast(regexp_extract(dp[3], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(dp[3], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS d,
    coalesce(CASE WHEN try_cast(regexp_extract(tp[1], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(tp[1], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS hh,
    coalesce(CASE WHEN try_cast(regexp_extract(tp[2], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(tp[2], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS mi,
    coalesce(CASE WHEN try_cast(regexp_extract(tp[3], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) <= 4294967295
                  THEN try_cast(regexp_extract(tp[3], '^\+?0*([0-9]{1,10})$', 1) AS BIGINT) END, 0) AS ss
  FROM parts
), timed AS (
  SELECT *,
    CASE WHEN raw_time IS NOT NULL AND len(dp) >= 3 AND len(tp) >= 3
          AND y BETWEEN 0 AND 262143 AND m BETWEEN 1 AND 12 AND d >= 1
          AND d <= CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                        WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END
          AND hh <= 23 AND mi <= 59 AND ss <= 59
         THEN CAST((make_date(y, m, d) - DATE '1970-01-01') AS BIGINT) * 86400 + hh * 3600 + mi * 60 + ss END AS ts_sec
  FROM nums
), judged AS (
  SELECT *, CASE WHEN utf IS NULL THEN 'bad_utf8' WHEN key IS NULL THEN 'missing_key'
                 WHEN ts_sec IS NULL THEN 'bad_time' END AS reason
  FROM timed
), valid AS (
  SELECT line_id, file_name, ts_sec, key FROM judged WHERE reason IS NULL
)"""

# Prefix of a request parsed into grain and half-open bounds (calendar years).
_REQUEST_BOUNDS = r"""
req AS (
  SELECT *, regexp_matches(prefix, '^[0-9]+(-[0-9]+(-[0-9]+( [0-9]+(:[0-9]+(:[0-9]+)?)?)?)?)?$') AS ok_form,
         string_split(regexp_replace(prefix, '[ :]', '-', 'g'), '-') AS pp
  FROM requests
), req_nums AS (
  SELECT *, CASE WHEN ok_form THEN len(pp) END AS n_parts,
         CASE WHEN ok_form THEN try_cast(CASE WHEN length(ltrim(pp[1], '0')) > 9 THEN '-1' ELSE pp[1] END AS BIGINT) END AS y,
         CASE WHEN ok_form THEN coalesce(try_cast(CASE WHEN length(ltrim(pp[2], '0')) > 9 THEN '-1' ELSE pp[2] END AS BIGINT), 1) END AS m,
         CASE WHEN ok_form THEN coalesce(try_cast(CASE WHEN length(ltrim(pp[3], '0')) > 9 THEN '-1' ELSE pp[3] END AS BIGINT), 1) END AS d,
         CASE WHEN ok_form THEN coalesce(try_cast(CASE WHEN length(ltrim(pp[4], '0')) > 9 THEN '-1' ELSE pp[4] END AS BIGINT), 0) END AS hh,
         CASE WHEN ok_form THEN coalesce(try_cast(CASE WHEN length(ltrim(pp[5], '0')) > 9 THEN '-1' ELSE pp[5] END AS BIGINT), 0) END AS mi,
         CASE WHEN ok_form THEN coalesce(try_cast(CASE WHEN length(ltrim(pp[6], '0')) > 9 THEN '-1' ELSE pp[6] END AS BIGINT), 0) END AS ss
  FROM req
), req_checked AS (
  SELECT *, coalesce(ok_form AND y BETWEEN 0 AND 262143 AND m BETWEEN 1 AND 12 AND d >= 1
          AND d <= CASE WHEN m = 2 THEN CASE WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END
                        WHEN m IN (4, 6, 9, 11) THEN 30 ELSE 31 END
          AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59, false) AS ok
  FROM req_nums
), bounds AS (
  SELECT request_id, kind, prefix, size,
         CASE WHEN ok THEN ['year', 'month', 'day', 'hour', 'minute', 'second'][n_parts] END AS grain,
         CASE WHEN ok THEN CAST(make_date(y, m, d) - DATE '1970-01-01' AS BIGINT) * 86400 + hh * 3600 + mi * 60 + ss END AS lbound,
         CASE WHEN NOT ok THEN NULL
              WHEN n_parts = 1 THEN CAST(make_date(y + 1, 1, 1) - DATE '1970-01-01' AS BIGINT) * 86400
              WHEN n_parts = 2 THEN CAST(CAST(make_date(y, m, 1) + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400
              ELSE CAST(make_date(y, m, d) - DATE '1970-01-01' AS BIGINT) * 86400 + hh * 3600 + mi * 60 + ss
                   + [86400, 86400, 86400, 3600, 60, 1][n_parts] END AS ubound,
         CASE WHEN NOT ok THEN 'bad_prefix' END AS error
  FROM req_checked
)"""

READ_LOG_SQL = f"WITH {_JUDGED_LINES} SELECT line_id, raw_time, key FROM judged"

PARSE_TIMES_SQL = f"WITH {_JUDGED_LINES} SELECT line_id, ts_sec FROM judged"

VALIDATE_LOG_SQL = f"WITH {_JUDGED_LINES} SELECT line_id, file_name, line, reason FROM judged WHERE reason IS NOT NULL"

BUILD_DICTIONARY_SQL = f"""WITH {_JUDGED_LINES}
SELECT CAST(row_number() OVER (ORDER BY min(line_id)) - 1 AS BIGINT) AS key_id, key FROM valid GROUP BY key"""

ENCODE_KEYS_SQL = f"""WITH {_JUDGED_LINES}, dict AS (
  SELECT row_number() OVER (ORDER BY min(line_id)) - 1 AS key_id, key FROM valid GROUP BY key
)
SELECT line_id, ts_sec, CAST(key_id AS BIGINT) AS key_id FROM valid JOIN dict USING (key)"""

DECODE_KEYS_SQL = """SELECT e.ts_sec, e.key_id, coalesce(d.key, 'ERROR') AS key
FROM encoded_log e LEFT JOIN key_dictionary d USING (key_id)"""

SORT_BY_TIME_SQL = f"""WITH {_JUDGED_LINES}
SELECT line_id, ts_sec, CAST(row_number() OVER (ORDER BY ts_sec, line_id) - 1 AS BIGINT) AS position FROM valid"""

TIME_SPANS_SQL = f"""WITH {_JUDGED_LINES}
SELECT file_name, min(ts_sec) AS min_time, max(ts_sec) AS max_time, count(*) AS n_rows FROM valid GROUP BY file_name"""

PREFIX_BOUNDS_SQL = f"WITH {_REQUEST_BOUNDS} SELECT request_id, grain, lbound, ubound, error FROM bounds"

FILTER_RANGE_SQL = f"""WITH {_JUDGED_LINES}
SELECT line_id, ts_sec, key FROM valid
WHERE ts_sec >= epoch(TIMESTAMP '2015-11-01 00:00:00') AND ts_sec < epoch(TIMESTAMP '2015-12-01 00:00:00')"""

KEY_HITS_SQL = f"""WITH {_JUDGED_LINES}
SELECT key, count(*) AS hits FROM valid
WHERE ts_sec >= epoch(TIMESTAMP '2015-11-12 00:00:00') AND ts_sec < epoch(TIMESTAMP '2015-11-13 00:00:00')
GROUP BY key"""

COUNT_KEYS_SQL = f"""WITH {_JUDGED_LINES}
SELECT count(DISTINCT key) AS count FROM valid
WHERE ts_sec >= epoch(TIMESTAMP '2015-11-01 00:00:00') AND ts_sec < epoch(TIMESTAMP '2015-12-01 00:00:00')"""

COUNT_KEYS_FIXED_YEAR_SQL = f"""WITH {_JUDGED_LINES}
SELECT count(DISTINCT key) AS count FROM valid
WHERE ts_sec >= epoch(TIMESTAMP '2016-01-01 00:00:00') AND ts_sec < epoch(TIMESTAMP '2016-01-01 00:00:00') + 365 * 86400"""

POPULAR_KEYS_SQL = f"""WITH {_JUDGED_LINES}, hits AS (
  SELECT key, count(*) AS hits FROM valid
  WHERE ts_sec >= epoch(TIMESTAMP '2015-01-01 00:00:00') AND ts_sec < epoch(TIMESTAMP '2016-01-01 00:00:00')
  GROUP BY key
), ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, key) AS INTEGER) AS rank, key, hits FROM hits)
SELECT rank, key, hits FROM ranked WHERE rank <= 3"""

COUNT_REQUESTS_SQL = f"""WITH {_JUDGED_LINES}, {_REQUEST_BOUNDS}
SELECT b.request_id,
       CASE WHEN b.error IS NULL THEN (SELECT count(DISTINCT v.key) FROM valid v WHERE v.ts_sec >= b.lbound AND v.ts_sec < b.ubound) END AS count,
       b.error
FROM bounds b WHERE b.kind = 'count'"""

POPULAR_REQUESTS_SQL = f"""WITH {_JUDGED_LINES}, {_REQUEST_BOUNDS}, periods AS (
  SELECT DISTINCT lbound, ubound FROM bounds WHERE kind = 'popular' AND error IS NULL
), hits AS (
  SELECT p.lbound, p.ubound, v.key, count(*) AS hits
  FROM periods p JOIN valid v ON v.ts_sec >= p.lbound AND v.ts_sec < p.ubound GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lbound, ubound ORDER BY hits DESC, key) AS rank FROM hits
)
SELECT b.request_id, CAST(r.rank AS INTEGER) AS rank, r.key, r.hits, NULL::VARCHAR AS error
FROM bounds b JOIN ranked r ON r.lbound = b.lbound AND r.ubound = b.ubound
WHERE b.kind = 'popular' AND b.error IS NULL AND b.size IS NOT NULL AND b.size <> 0 AND (b.size < 0 OR r.rank <= b.size)
UNION ALL
SELECT request_id, NULL, NULL, NULL, error FROM bounds WHERE kind = 'popular' AND error IS NOT NULL"""

SHARED_EVENTS_POPULAR_SQL = """WITH ev AS (
  SELECT CAST(floor(epoch(ts)) AS BIGINT) AS ts_sec, event_type || '/' || CAST(user_id AS VARCHAR) AS key
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
), hits AS (
  SELECT key, count(*) AS hits FROM ev
  WHERE ts_sec >= epoch(TIMESTAMP '2024-01-01 00:00:00') AND ts_sec < epoch(TIMESTAMP '2025-01-01 00:00:00')
  GROUP BY key
), ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, key) AS INTEGER) AS rank, key, hits FROM hits)
SELECT rank, key, hits FROM ranked WHERE rank <= 3"""

SHARED_EVENTS_COUNT_SQL = """SELECT count(DISTINCT event_type || '/' || CAST(user_id AS VARCHAR)) AS count FROM events
WHERE ts IS NOT NULL AND event_type IS NOT NULL AND user_id IS NOT NULL
  AND floor(epoch(ts)) >= epoch(TIMESTAMP '2024-01-15 00:00:00') AND floor(epoch(ts)) < epoch(TIMESTAMP '2024-01-16 00:00:00')"""

REJECT_SUMMARY_SQL = f"""WITH {_JUDGED_LINES}
SELECT file_name, reason, count(*) AS n_lines, min(line_id) AS first_line_id FROM judged
WHERE reason IS NOT NULL GROUP BY file_name, reason"""

DUPLICATE_LINES_SQL = """SELECT file_name, line, count(*) AS copies, min(line_id) AS first_line_id
FROM log_lines GROUP BY file_name, line HAVING count(*) >= 2"""

LATE_LINES_SQL = f"""WITH {_JUDGED_LINES}, prior AS (
  SELECT line_id, file_name, ts_sec,
         max(ts_sec) OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM valid
)
SELECT line_id, file_name, ts_sec, before - ts_sec AS lateness FROM prior WHERE before > ts_sec"""

DICTIONARY_GAPS_SQL = f"""WITH {_JUDGED_LINES}
SELECT key, count(*) AS hits, min(line_id) AS first_line_id FROM valid
WHERE key NOT IN (SELECT key FROM key_dictionary) GROUP BY key"""

DANGLING_KEY_IDS_SQL = """SELECT key_id, count(*) AS rows, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts
FROM encoded_log WHERE key_id NOT IN (SELECT key_id FROM key_dictionary) GROUP BY key_id"""

UNUSED_DICTIONARY_KEYS_SQL = f"""WITH {_JUDGED_LINES}
SELECT key_id, key FROM key_dictionary
WHERE key_id NOT IN (SELECT key_id FROM encoded_log) AND key NOT IN (SELECT key FROM valid)"""

STORED_POPULAR_KEYS_SQL = """WITH hits AS (
  SELECT e.key_id, coalesce(d.key, 'ERROR') AS key, count(*) AS hits
  FROM encoded_log e LEFT JOIN key_dictionary d USING (key_id)
  WHERE e.ts_sec >= epoch(TIMESTAMP '2015-06-01 00:00:00') AND e.ts_sec < epoch(TIMESTAMP '2015-07-01 00:00:00')
  GROUP BY ALL
), ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, key, key_id) AS INTEGER) AS rank, key_id, key, hits FROM hits)
SELECT rank, key_id, key, hits FROM ranked WHERE rank <= 10"""

PENDING_FILES_SQL = """WITH l AS (SELECT file_name, count(*) AS n FROM log_lines GROUP BY file_name),
m AS (SELECT file_name, count(*) AS c, max(loaded_at) AS last_loaded_at FROM loaded_files GROUP BY file_name)
SELECT coalesce(l.file_name, m.file_name) AS file_name,
       CASE WHEN l.n IS NULL THEN 'unknown' WHEN m.c IS NULL THEN 'pending' WHEN m.c = 1 THEN 'loaded' ELSE 'reloaded' END AS status,
       coalesce(l.n, 0) AS n_lines, coalesce(m.c, 0) AS commits, m.last_loaded_at
FROM l FULL OUTER JOIN m ON l.file_name = m.file_name"""

_DEDUP = """dedup AS (
  SELECT event_id, event_time, key, collector, arrived_at, deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at,
               CAST(event_time IS NULL AS INT) + CAST(key IS NULL AS INT) + CAST(collector IS NULL AS INT), event_time, key, collector) AS rn,
           count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM query_events
  ) WHERE rn = 1
)"""

DEDUP_EVENTS_SQL = f"WITH {_DEDUP} SELECT * FROM dedup"

EVENTS_COUNT_KEYS_SQL = f"""WITH {_DEDUP}
SELECT count(DISTINCT key) AS count FROM dedup
WHERE event_time IS NOT NULL AND key IS NOT NULL
  AND floor(epoch(event_time)) >= epoch(TIMESTAMP '2015-11-12 00:00:00') AND floor(epoch(event_time)) < epoch(TIMESTAMP '2015-11-13 00:00:00')"""

EVENTS_POPULAR_KEYS_SQL = f"""WITH {_DEDUP}, hits AS (
  SELECT key, count(*) AS hits FROM dedup
  WHERE event_time IS NOT NULL AND key IS NOT NULL
    AND floor(epoch(event_time)) >= epoch(TIMESTAMP '2015-11-01 00:00:00') AND floor(epoch(event_time)) < epoch(TIMESTAMP '2015-12-01 00:00:00')
  GROUP BY key
), ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, key) AS INTEGER) AS rank, key, hits FROM hits)
SELECT rank, key, hits FROM ranked WHERE rank <= 10"""

EVENTS_BY_COLLECTOR_SQL = f"""WITH {_DEDUP}
SELECT collector, CAST(to_timestamp(floor(epoch(event_time))) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 600000000) AS late_events
FROM dedup WHERE event_time IS NOT NULL GROUP BY ALL"""

DISTINCT_KEYS_BY_PERIOD_SQL = f"""WITH {_JUDGED_LINES}
SELECT ts_sec - ts_sec % 86400 AS period_start, count(*) AS hits, count(DISTINCT key) AS distinct_keys
FROM valid GROUP BY 1"""

PERIOD_ROLLUP_SQL = f"""WITH {_JUDGED_LINES}, dated AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(ts_sec / 86400) AS INTEGER) AS DATE) AS dt, key FROM valid
)
SELECT CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, CAST(day(dt) AS INTEGER) AS day,
       count(*) AS hits, count(DISTINCT key) AS distinct_keys
FROM dated GROUP BY ROLLUP (year(dt), month(dt), day(dt))"""

POPULAR_BY_DAY_SQL = f"""WITH {_JUDGED_LINES}, hits AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(ts_sec / 86400) AS INTEGER) AS DATE) AS day, key, count(*) AS hits
  FROM valid GROUP BY ALL
), ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, key) AS INTEGER) AS rank, key, hits FROM hits)
SELECT * FROM ranked WHERE rank <= 10"""

POPULAR_BY_HOUR_SQL = f"""WITH {_JUDGED_LINES}, hits AS (
  SELECT ts_sec - ts_sec % 3600 AS hour_start, key, count(*) AS hits FROM valid GROUP BY ALL
), ranked AS (SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY hits DESC, key) AS INTEGER) AS rank, key, hits FROM hits)
SELECT * FROM ranked WHERE rank <= 3"""

HITS_BY_MINUTE_SQL = f"""WITH {_JUDGED_LINES}, per AS (SELECT ts_sec - ts_sec % 60 AS minute_start, count(*) AS hits FROM valid GROUP BY 1),
span AS (SELECT min(minute_start) AS lo, max(minute_start) AS hi FROM per)
SELECT g.minute_start, coalesce(per.hits, 0) AS hits
FROM (SELECT unnest(range(lo, hi + 60, 60)) AS minute_start FROM span) g LEFT JOIN per USING (minute_start)"""

HITS_BY_HOUR_OF_DAY_SQL = f"""WITH {_JUDGED_LINES}, per AS (
  SELECT CAST((ts_sec % 86400) // 3600 AS INTEGER) AS hour_of_day, count(*) AS hits, count(DISTINCT key) AS distinct_keys,
         count(DISTINCT ts_sec // 86400) AS days
  FROM valid GROUP BY 1
)
SELECT CAST(h.hour_of_day AS INTEGER) AS hour_of_day, coalesce(hits, 0) AS hits, coalesce(distinct_keys, 0) AS distinct_keys, coalesce(days, 0) AS days
FROM (SELECT unnest(range(24)) AS hour_of_day) h LEFT JOIN per USING (hour_of_day)"""

KEY_FIRST_LAST_SEEN_SQL = f"""WITH {_JUDGED_LINES}
SELECT key, min(ts_sec) AS first_ts, max(ts_sec) AS last_ts, count(*) AS hits, count(DISTINCT ts_sec // 86400) AS days
FROM valid GROUP BY key"""

NEW_KEYS_BY_DAY_SQL = f"""WITH {_JUDGED_LINES}, firsts AS (SELECT key, min(ts_sec) // 86400 AS d FROM valid GROUP BY key),
per AS (SELECT ts_sec // 86400 AS d, count(DISTINCT key) AS distinct_keys FROM valid GROUP BY 1),
new AS (SELECT d, count(*) AS new_keys FROM firsts GROUP BY d)
SELECT CAST(DATE '1970-01-01' + CAST(per.d AS INTEGER) AS DATE) AS day, coalesce(new.new_keys, 0) AS new_keys,
       CAST(sum(coalesce(new.new_keys, 0)) OVER (ORDER BY per.d) AS BIGINT) AS cumulative_keys, per.distinct_keys
FROM per LEFT JOIN new USING (d)"""

DISTINCT_KEYS_TRAILING_7D_SQL = f"""WITH {_JUDGED_LINES}, span AS (SELECT min(ts_sec // 86400) AS lo, max(ts_sec // 86400) AS hi FROM valid),
days AS (SELECT unnest(range(lo, hi + 1)) AS d FROM span)
SELECT CAST(DATE '1970-01-01' + CAST(days.d AS INTEGER) AS DATE) AS day,
       (SELECT count(DISTINCT key) FROM valid WHERE ts_sec // 86400 BETWEEN days.d - 6 AND days.d) AS distinct_keys_7d,
       (SELECT count(*) FROM valid WHERE ts_sec // 86400 BETWEEN days.d - 6 AND days.d) AS hits_7d
FROM days"""

TRENDING_KEYS_SQL = f"""WITH {_JUDGED_LINES}, dh AS (SELECT ts_sec // 86400 AS d, key, count(*) AS hits FROM valid GROUP BY ALL),
j AS (SELECT a.d, a.key, a.hits, coalesce(b.hits, 0) AS prev_hits FROM dh a LEFT JOIN dh b ON b.d = a.d - 1 AND b.key = a.key),
r AS (SELECT *, hits - prev_hits AS rise FROM j WHERE hits - prev_hits > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY rise DESC, hits DESC, key) AS rank FROM r)
SELECT CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, CAST(rank AS INTEGER) AS rank, key, hits, prev_hits, rise
FROM ranked WHERE rank <= 10"""

BUSIEST_HOURS_SQL = f"""WITH {_JUDGED_LINES}, h AS (
  SELECT ts_sec - ts_sec % 3600 AS hour_start, count(*) AS hits, count(DISTINCT key) AS distinct_keys FROM valid GROUP BY 1
), ranked AS (SELECT CAST(row_number() OVER (ORDER BY hits DESC, hour_start) AS INTEGER) AS rank, * FROM h)
SELECT rank, hour_start, hits, distinct_keys FROM ranked WHERE rank <= 20"""

EXTEND_DICTIONARY_SQL = f"""WITH {_JUDGED_LINES}, fresh AS (
  SELECT key, min(line_id) AS first FROM valid WHERE key NOT IN (SELECT key FROM key_dictionary) GROUP BY key
)
SELECT key_id, key FROM key_dictionary
UNION ALL
SELECT CAST((SELECT coalesce(max(key_id), -1) FROM key_dictionary) + row_number() OVER (ORDER BY first) AS BIGINT), key FROM fresh"""

LOAD_LOG_SQL = ENCODE_KEYS_SQL

ERASE_SEARCHES_SQL = f"""WITH {_JUDGED_LINES}, dict AS (
  SELECT row_number() OVER (ORDER BY min(line_id)) - 1 AS key_id, key FROM valid GROUP BY key
), folded AS (
  SELECT *, translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS low FROM dict
)
SELECT line_id, ts_sec, CAST(key_id AS BIGINT) AS key_id FROM valid JOIN folded USING (key)
WHERE NOT contains(low, 'spark') AND NOT contains(low, 'lanternpost.example%2f2015')"""

MERGE_STORES_SQL = f"""WITH {_JUDGED_LINES}, covered AS (SELECT DISTINCT ts_sec // 86400 AS d FROM valid)
SELECT ts_sec, key, 'new' AS origin FROM valid
UNION ALL
SELECT e.ts_sec, coalesce(d.key, 'ERROR'), 'old' FROM encoded_log e LEFT JOIN key_dictionary d USING (key_id)
WHERE e.ts_sec // 86400 NOT IN (SELECT d FROM covered)"""

INCREMENTAL_LOAD_SQL = f"""WITH {_JUDGED_LINES}, pending AS (
  SELECT * FROM valid WHERE file_name NOT IN (SELECT file_name FROM loaded_files)
), fresh AS (
  SELECT key, min(line_id) AS first FROM pending WHERE key NOT IN (SELECT key FROM key_dictionary) GROUP BY key
), dict AS (
  SELECT key_id, key FROM key_dictionary
  UNION ALL
  SELECT (SELECT coalesce(max(key_id), -1) FROM key_dictionary) + row_number() OVER (ORDER BY first), key FROM fresh
)
SELECT line_id, ts_sec, CAST(key_id AS BIGINT) AS key_id FROM pending JOIN dict USING (key)"""

KEY_SESSIONS_SQL = f"""WITH {_JUDGED_LINES}, opened AS (
  SELECT key, ts_sec, CASE WHEN ts_sec - lag(ts_sec) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM valid
  WINDOW w AS (PARTITION BY key ORDER BY ts_sec)
), numbered AS (
  SELECT key, ts_sec, sum(opens) OVER (PARTITION BY key ORDER BY ts_sec ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT key, min(ts_sec) AS session_start, max(ts_sec) AS session_end, max(ts_sec) - min(ts_sec) AS length_sec, count(*) AS hits
FROM numbered GROUP BY key, session"""

KEY_REFINEMENTS_SQL = f"""WITH {_JUDGED_LINES}, hits AS (
  SELECT key, count(*) AS hits FROM valid GROUP BY key
), longer AS (
  SELECT key, hits, unnest(range(2, length(key))) AS i FROM hits
), refined AS (
  SELECT left(l.key, l.i - 1) AS begin, l.key, l.hits FROM longer l WHERE l.key[l.i] = ' ' AND l.key[l.i + 1] <> ' '
)
SELECT h.key, CAST(row_number() OVER (PARTITION BY h.key ORDER BY r.hits DESC, r.key) AS INT) AS rank, r.key AS refinement, r.hits
FROM refined r JOIN hits h ON h.key = r.begin QUALIFY rank <= 5"""

# Escapes of ASCII characters are decoded one by one; a mark keeps any other escape from turning into part of a host.
SITE_TRAFFIC_SQL = f"""WITH {_JUDGED_LINES}, hits AS (
  SELECT key, count(*) AS hits FROM valid GROUP BY key
), decoded AS (
  SELECT key, hits, array_to_string(list_transform(regexp_extract_all(key, '(?s)%[0-9a-fA-F]{{2}}|.'), lambda c:
    CASE WHEN length(c) < 3 THEN c WHEN lower(c) < '%80' THEN chr(CAST('0x' || c[2:3] AS INT)) ELSE '|' END), '') AS address FROM hits
), sites AS (
  SELECT key, hits, nullif(lower(regexp_extract(address, '(?i)^https?://([a-z0-9.-]+)', 1)), '') AS site FROM decoded
)
SELECT site, CAST(sum(hits) AS BIGINT) AS hits, count(*) AS distinct_keys, first(key ORDER BY hits DESC, key) AS top_key, max(hits) AS top_hits
FROM sites GROUP BY site"""

RECONCILE_LOG_EVENTS_SQL = f"""WITH {_JUDGED_LINES}, deduped AS ({DEDUP_EVENTS_SQL}), l AS (
  SELECT CAST(to_timestamp(ts_sec) AT TIME ZONE 'UTC' AS DATE) AS day, key, count(*) AS hits FROM valid GROUP BY ALL
), e AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, key, count(*) AS hits FROM deduped
  WHERE event_time IS NOT NULL AND key IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(coalesce(sum(l.hits), 0) AS BIGINT) AS log_hits, CAST(coalesce(sum(e.hits), 0) AS BIGINT) AS event_hits,
       count(*) FILTER (e.hits IS NULL) AS log_only_keys, count(*) FILTER (l.hits IS NULL) AS event_only_keys,
       count(*) FILTER (l.hits = e.hits) AS equal_keys, count(*) FILTER (l.hits <> e.hits) AS differing_keys
FROM l FULL JOIN e USING (day, key) GROUP BY day"""

COLLECTOR_HEALTH_SQL = f"""WITH {_JUDGED_LINES}, clocks AS (
  SELECT *, max(CASE WHEN reason IS NULL THEN ts_sec END) OVER (PARTITION BY file_name ORDER BY line_id) AS running,
         row_number() OVER (PARTITION BY file_name, line ORDER BY line_id) > 1 AS duplicate
  FROM judged
), firsts AS (
  SELECT file_name, first(ts_sec ORDER BY line_id) AS first_time FROM valid GROUP BY file_name
), hourly AS (
  SELECT regexp_replace(string_split(file_name, '/')[-1], '-[^-]*$', '') AS collector, coalesce(running, first_time) AS clock, reason, ts_sec, duplicate
  FROM clocks LEFT JOIN firsts USING (file_name)
)
SELECT collector, clock - clock % 3600 AS hour_start, count(*) AS lines, count(*) FILTER (reason IS NOT NULL) AS rejected,
       count(*) FILTER (reason IS NULL AND clock > ts_sec) AS late, count(*) FILTER (duplicate) AS duplicates,
       count(*) FILTER (reason IS NOT NULL) / count(*) AS reject_rate, count(*) FILTER (reason IS NULL AND clock > ts_sec) / count(*) AS late_rate,
       count(*) FILTER (duplicate) / count(*) AS duplicate_rate
FROM hourly GROUP BY ALL"""

KEY_RETENTION_SQL = f"""WITH {_JUDGED_LINES}, weeks AS (
  SELECT key, CAST(date_trunc('week', to_timestamp(ts_sec) AT TIME ZONE 'UTC') AS DATE) AS week, count(*) AS hits FROM valid GROUP BY ALL
), since AS (
  SELECT *, min(week) OVER (PARTITION BY key) AS first_week FROM weeks
), cohorts AS (
  SELECT first_week, CAST((week - first_week) // 7 AS INT) AS weeks_later, count(*) AS keys, CAST(sum(hits) AS BIGINT) AS hits FROM since GROUP BY ALL
)
SELECT first_week, weeks_later, max(keys) OVER (PARTITION BY first_week) AS new_keys, keys, hits, keys / max(keys) OVER (PARTITION BY first_week) AS share
FROM cohorts"""

REPORT_CORRECTIONS_SQL = f"""WITH {_DEDUP}, days AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, key, arrived_at AT TIME ZONE 'UTC' AS arrived FROM dedup
  WHERE event_time IS NOT NULL AND key IS NOT NULL
), final AS (
  SELECT day, key, count(*) AS hits, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, key) AS rank FROM days GROUP BY day, key
), published AS (
  SELECT day, key, count(*) AS hits, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, key) AS rank FROM days WHERE arrived < day + 1 GROUP BY day, key
)
SELECT day, key, CAST(CASE WHEN p.rank <= 10 THEN p.rank END AS INT) AS published_rank, CAST(CASE WHEN f.rank <= 10 THEN f.rank END AS INT) AS final_rank,
       coalesce(p.hits, 0) AS published_hits, f.hits AS final_hits
FROM final f LEFT JOIN published p USING (day, key) WHERE p.rank <= 10 OR f.rank <= 10"""

_PERIOD_STARTS = "unnest(['year', 'month', 'day', 'hour', 'minute', 'second']) AS grain"

_ALL_ANSWERS = f"""hits AS (
  SELECT grain, CAST(epoch(date_trunc(grain, to_timestamp(ts_sec) AT TIME ZONE 'UTC')) AS BIGINT) AS lbound, key, count(*) AS hits
  FROM (SELECT ts_sec, key, {_PERIOD_STARTS} FROM valid) GROUP BY ALL
), answers AS (
  SELECT grain, lbound, key, hits, row_number() OVER (PARTITION BY grain, lbound ORDER BY hits DESC, key) AS rank FROM hits
)"""

PRECOMPUTE_ANSWERS_SQL = f"WITH {_JUDGED_LINES}, {_ALL_ANSWERS} SELECT * FROM answers"

REFRESH_ANSWERS_SQL = f"""WITH {_JUDGED_LINES}, {_ALL_ANSWERS}, arrived AS (
  SELECT DISTINCT grain, CAST(epoch(date_trunc(grain, to_timestamp(ts_sec) AT TIME ZONE 'UTC')) AS BIGINT) AS lbound
  FROM (SELECT ts_sec, {_PERIOD_STARTS} FROM valid WHERE file_name NOT IN (SELECT file_name FROM loaded_files))
)
SELECT answers.*, arrived.grain IS NOT NULL AS refreshed FROM answers LEFT JOIN arrived USING (grain, lbound)"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every job whose answer SQL states exactly."""
    return {
        "read_log": READ_LOG_SQL,
        "parse_times": PARSE_TIMES_SQL,
        "validate_log": VALIDATE_LOG_SQL,
        "build_dictionary": BUILD_DICTIONARY_SQL,
        "encode_keys": ENCODE_KEYS_SQL,
        "decode_keys": DECODE_KEYS_SQL,
        "sort_by_time": SORT_BY_TIME_SQL,
        "time_spans": TIME_SPANS_SQL,
        "prefix_bounds": PREFIX_BOUNDS_SQL,
        "filter_range": FILTER_RANGE_SQL,
        "key_hits": KEY_HITS_SQL,
        "count_keys": COUNT_KEYS_SQL,
        "store_count_keys": COUNT_KEYS_SQL,
        "count_keys_fixed_year": COUNT_KEYS_FIXED_YEAR_SQL,
        "popular_keys": POPULAR_KEYS_SQL,
        "store_popular_keys": POPULAR_KEYS_SQL,
        "count_requests": COUNT_REQUESTS_SQL,
        "popular_requests": POPULAR_REQUESTS_SQL,
        "shared_events_popular": SHARED_EVENTS_POPULAR_SQL,
        "shared_events_count": SHARED_EVENTS_COUNT_SQL,
        "reject_summary": REJECT_SUMMARY_SQL,
        "duplicate_lines": DUPLICATE_LINES_SQL,
        "late_lines": LATE_LINES_SQL,
        "dictionary_gaps": DICTIONARY_GAPS_SQL,
        "dangling_key_ids": DANGLING_KEY_IDS_SQL,
        "unused_dictionary_keys": UNUSED_DICTIONARY_KEYS_SQL,
        "stored_popular_keys": STORED_POPULAR_KEYS_SQL,
        "pending_files": PENDING_FILES_SQL,
        "dedup_events": DEDUP_EVENTS_SQL,
        "events_count_keys": EVENTS_COUNT_KEYS_SQL,
        "events_popular_keys": EVENTS_POPULAR_KEYS_SQL,
        "events_by_collector": EVENTS_BY_COLLECTOR_SQL,
        "distinct_keys_by_period": DISTINCT_KEYS_BY_PERIOD_SQL,
        "period_rollup": PERIOD_ROLLUP_SQL,
        "popular_by_day": POPULAR_BY_DAY_SQL,
        "popular_by_hour": POPULAR_BY_HOUR_SQL,
        "hits_by_minute": HITS_BY_MINUTE_SQL,
        "hits_by_hour_of_day": HITS_BY_HOUR_OF_DAY_SQL,
        "key_first_last_seen": KEY_FIRST_LAST_SEEN_SQL,
        "new_keys_by_day": NEW_KEYS_BY_DAY_SQL,
        "distinct_keys_trailing_7d": DISTINCT_KEYS_TRAILING_7D_SQL,
        "trending_keys": TRENDING_KEYS_SQL,
        "busiest_hours": BUSIEST_HOURS_SQL,
        "extend_dictionary": EXTEND_DICTIONARY_SQL,
        "load_log": LOAD_LOG_SQL,
        "erase_searches": ERASE_SEARCHES_SQL,
        "merge_stores": MERGE_STORES_SQL,
        "incremental_load": INCREMENTAL_LOAD_SQL,
        "key_sessions": KEY_SESSIONS_SQL,
        "key_retention": KEY_RETENTION_SQL,
        "report_corrections": REPORT_CORRECTIONS_SQL,
        "key_refinements": KEY_REFINEMENTS_SQL,
        "site_traffic": SITE_TRAFFIC_SQL,
        "reconcile_log_events": RECONCILE_LOG_EVENTS_SQL,
        "collector_health": COLLECTOR_HEALTH_SQL,
    }
