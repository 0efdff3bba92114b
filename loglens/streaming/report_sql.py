"""Expected-result SQL (DuckDB dialect) for the final results of `loglens.streaming.jobs`.

Each constant states, over the `live_lines` table, what a streaming job holds
after reading the whole feed. Parsing is the same RE2 rendition as the batch
expected-result SQL.
"""

from __future__ import annotations

from loglens.plans.report_sql import FAILURES_MATCH, LEASE_MATCH, PARSED_LOG_LINES_SQL

PARSED_LIVE_LINES_SQL = PARSED_LOG_LINES_SQL.replace("FROM log_lines", "FROM live_lines")


def _with_parsed(body: str) -> str:
    return f"WITH parsed AS ({PARSED_LIVE_LINES_SQL})\n{body}"


STREAM_LEVEL_COUNTS_SQL = _with_parsed(
    "SELECT log_level, count(*) AS log_count FROM parsed GROUP BY log_level"
)
STREAM_LEVEL_REPORT_SQL = STREAM_LEVEL_COUNTS_SQL

STREAM_FAILURE_COUNTS_SQL = _with_parsed(
    f"SELECT 'lease' AS pattern_name, count(*) FILTER (WHERE {LEASE_MATCH}) AS log_count "
    f"FROM parsed UNION ALL "
    f"SELECT 'failures', count(*) FILTER (WHERE {FAILURES_MATCH}) FROM parsed"
)

STREAM_LATE_LINES_SQL = _with_parsed(
    """SELECT host, count(*) AS late_lines, max(epoch(arrived_at) - epoch(ts)) AS max_delay_seconds
FROM parsed WHERE ts IS NOT NULL AND arrived_at > ts + INTERVAL 10 MINUTE GROUP BY host"""
)

_ON_TIME = """
on_time AS (
  SELECT date_trunc('minute', ts) AS window_start,
         date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, log_level
  FROM parsed
  WHERE ts IS NOT NULL
    AND arrived_at <= date_trunc('minute', ts) + INTERVAL 1 MINUTE + INTERVAL 10 MINUTE)"""

STREAM_WINDOWED_LEVEL_COUNTS_SQL = _with_parsed(
    f", {_ON_TIME}\nSELECT window_start, window_end, log_level, count(*) AS log_count "
    "FROM on_time GROUP BY ALL"
)

STREAM_ERROR_ALERTS_SQL = _with_parsed(
    f", {_ON_TIME},\n"
    """m AS (SELECT window_start, window_end, count(*) AS line_count,
         count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL')) AS error_count
       FROM on_time GROUP BY ALL)
SELECT *, error_count / line_count AS error_share FROM m
WHERE line_count >= 10 AND error_count > 0.2 * line_count"""
)

STREAM_RESEND_FILTER_SQL = """
SELECT a.* FROM live_lines a
WHERE NOT EXISTS (
  SELECT 1 FROM live_lines b
  WHERE b.seq < a.seq AND b.value = a.value AND b.host IS NOT DISTINCT FROM a.host
    AND b.arrived_at >= a.arrived_at - INTERVAL 120 SECOND AND b.arrived_at <= a.arrived_at)
"""

STREAM_CRITICAL_ALERTS_SQL = (
    f"WITH kept AS ({STREAM_RESEND_FILTER_SQL}), "
    f"parsed AS ({PARSED_LOG_LINES_SQL.replace('FROM log_lines', 'FROM kept')}), "
    """
placed AS (SELECT *, trim(translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS machine FROM parsed),
context AS (SELECT e.seq, list(l.value ORDER BY l.seq) AS context FROM placed e JOIN placed l
            ON l.machine = e.machine AND l.seq < e.seq AND l.arrived_at BETWEEN e.arrived_at - INTERVAL 60 SECOND AND e.arrived_at
            WHERE e.log_level = 'FATAL' GROUP BY e.seq)
SELECT e.seq, e.arrived_at, e.host, h.role, h.rack, e.message, coalesce(context, []) AS context
FROM placed e LEFT JOIN context c ON c.seq = e.seq LEFT JOIN hosts h ON h.host = e.machine WHERE e.log_level = 'FATAL'"""
)

STREAM_LOG_INGEST_SQL = _with_parsed("SELECT * FROM parsed")

STREAM_HOST_SESSIONS_SQL = _with_parsed(
    """, keyed AS (SELECT * FROM parsed WHERE host IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                   OR date_diff('second', lag(ts) OVER (PARTITION BY host ORDER BY ts), ts) > 60
                 THEN 1 ELSE 0 END AS starts FROM keyed),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM marked)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS log_count,
       count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL')) AS error_count
FROM numbered GROUP BY host, sn"""
)

STREAM_NEW_ERRORS_SQL = _with_parsed(
    """, errors AS (SELECT *, regexp_replace(message, '[^\\t\\n\\x0B\\f\\r ]*[0-9][^\\t\\n\\x0B\\f\\r ]*', '<*>', 'g') AS template
       FROM parsed WHERE log_level IN ('ERROR', 'FATAL'))
SELECT template, seq, arrived_at, host, log_level, message FROM errors
QUALIFY row_number() OVER (PARTITION BY template ORDER BY seq) = 1"""
)
