"""Expected-result SQL (DuckDB dialect) for the reports in `loglens.plans.reports`.

Each constant states, over the raw tables registered as views under their own
names, what one report returns. The tests run both and compare. The SQL parses
lines with DuckDB's RE2 engine, written independently of the Java patterns in
`loglens.functions.parsing`, so a parser bug cannot cancel itself out.
"""

from __future__ import annotations


def _ascii_ci(phrase: str) -> str:
    """RE2 pattern matching `phrase` with ASCII letters in either case only."""
    out = []
    for ch in phrase:
        if ch.isascii() and ch.isalpha():
            out.append(f"[{ch.upper()}{ch.lower()}]")
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


_LEVELS = "INFO|WARN|ERROR|DEBUG|FATAL|TRACE"
_NOT_LINE_END = r"[^\r\n\x{85}\x{2028}\x{2029}]"
_JAVA_SPACE = r"[\t\n\x0B\f\r ]"

PARSED_LOG_LINES_SQL = rf"""
SELECT *,
  try_strptime(nullif(regexp_extract(value,
      '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})', 1), ''),
      '%Y-%m-%d %H:%M:%S') AS ts,
  coalesce(regexp_extract(value,
      '(?:^|[^\p{{L}}\p{{N}}_])({_LEVELS})(?:[^\p{{L}}\p{{N}}_]|$)', 1), '') AS log_level,
  coalesce(regexp_extract(value,
      '(?:{_LEVELS}){_JAVA_SPACE}(?:\[{_NOT_LINE_END}*?\]{_JAVA_SPACE})?({_NOT_LINE_END}*)', 1),
      '') AS message
FROM log_lines
"""

LEASE_MATCH = f"regexp_matches(message, '{_ascii_ci('Failed to renew lease')}')"
FAILURES_MATCH = f"regexp_matches(message, '{_ascii_ci('failures')}')"
REGISTERING_MATCH = f"regexp_matches(message, '{_ascii_ci('Registering')}')"
APP_ID_EXPR = (
    "CASE WHEN regexp_matches(message, '(?:application|job|attempt|container)_[0-9]{13}_[0-9]{4}') "
    "THEN 'application_' || regexp_extract(message, "
    "'(?:application|job|attempt|container)_([0-9]{13})_([0-9]{4,})', ['s', 'q']).s || '_' || "
    "regexp_extract(message, '(?:application|job|attempt|container)_([0-9]{13})_([0-9]{4,})', "
    "['s', 'q']).q END"
)


def _with_parsed(body: str) -> str:
    return f"WITH parsed AS ({PARSED_LOG_LINES_SQL})\n{body}"


PARSE_LOGS_SQL = _with_parsed("SELECT * FROM parsed")

LEVEL_DISTRIBUTION_SQL = _with_parsed(
    "SELECT log_level, count(*) AS log_count FROM parsed GROUP BY log_level"
)

HOST_LEVEL_DISTRIBUTION_SQL = _with_parsed(
    "SELECT host, log_level, count(*) AS log_count FROM parsed GROUP BY host, log_level"
)

_TIMELINE = """
timeline AS (
  SELECT date_trunc('minute', ts) AS window_start,
         date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
         log_level, count(*) AS log_count
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL)"""

LEVEL_TIMELINE_SQL = _with_parsed(f", {_TIMELINE}\nSELECT * FROM timeline")

ERROR_TIMELINE_SQL = _with_parsed(
    f", {_TIMELINE}\nSELECT window_start, log_count FROM timeline WHERE log_level = 'ERROR' "
    "ORDER BY window_start"
)

WARNING_TIMELINE_SQL = _with_parsed(
    f", {_TIMELINE}\nSELECT window_start, log_count FROM timeline WHERE log_level = 'WARN' "
    "ORDER BY window_start"
)


def _top(where: str, k: int = 10) -> str:
    return _with_parsed(
        f"SELECT message, count(*) AS log_count FROM parsed {where} GROUP BY message "
        f"ORDER BY log_count DESC, message LIMIT {k}"
    )


TOP_ERROR_MESSAGES_SQL = _top("WHERE log_level = 'ERROR'")
TOP_MESSAGES_SQL = _top("")
FAILURE_PATTERNS_SQL = _top(f"WHERE {FAILURES_MATCH}")

TOP_MESSAGE_LABELS_SQL = f"""
SELECT message, log_count, substring(message, 1, 50) || '...' AS short_message
FROM ({TOP_MESSAGES_SQL}) ORDER BY log_count DESC, message
"""

KEYWORD_SEARCH_SQL = _with_parsed(f"SELECT * FROM parsed WHERE {REGISTERING_MATCH}")
LEASE_FAILURES_SQL = _with_parsed(f"SELECT * FROM parsed WHERE {LEASE_MATCH}")
LEASE_FAILURE_COUNT_SQL = _with_parsed(
    f"SELECT count(*) AS log_count FROM parsed WHERE {LEASE_MATCH}"
)

COMBINED_FAILURES_SQL = _with_parsed(
    f"SELECT *, 'lease' AS pattern_name FROM parsed WHERE {LEASE_MATCH} "
    f"UNION ALL SELECT *, 'failures' AS pattern_name FROM parsed WHERE {FAILURES_MATCH}"
)

COMBINED_FAILURES_DISTINCT_SQL = _with_parsed(
    f"SELECT *, CASE WHEN {LEASE_MATCH} THEN 'lease' ELSE 'failures' END AS pattern_name "
    f"FROM parsed WHERE {LEASE_MATCH} OR {FAILURES_MATCH}"
)

FAILURE_TIMELINE_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS log_count
FROM ({COMBINED_FAILURES_SQL}) WHERE ts IS NOT NULL GROUP BY ALL ORDER BY window_start
"""

_STATS = """
stats AS (SELECT log_level, avg(log_count) AS mean_count, stddev_samp(log_count) AS stddev_count
          FROM timeline GROUP BY log_level)"""

LEVEL_VOLUME_STATS_SQL = _with_parsed(f", {_TIMELINE}, {_STATS}\nSELECT * FROM stats")

VOLUME_ANOMALIES_SQL = _with_parsed(
    f", {_TIMELINE}, {_STATS}\n"
    "SELECT t.window_start, t.window_end, t.log_level, t.log_count, s.mean_count, s.stddev_count "
    "FROM timeline t JOIN stats s USING (log_level) "
    "WHERE t.log_count > s.mean_count + 2 * s.stddev_count "
    "   OR t.log_count < s.mean_count - 2 * s.stddev_count"
)

ERROR_BURSTS_SQL = f"""
WITH high AS (
  SELECT window_start, window_end, log_count FROM ({VOLUME_ANOMALIES_SQL})
  WHERE log_level = 'ERROR' AND log_count > mean_count + 2 * stddev_count),
marked AS (
  SELECT *, CASE WHEN lag(window_end) OVER (ORDER BY window_start) = window_start
                 THEN 0 ELSE 1 END AS starts FROM high),
runs AS (SELECT *, sum(starts) OVER (ORDER BY window_start) AS run FROM marked)
SELECT min(window_start) AS burst_start, max(window_end) AS burst_end,
       count(*) AS minutes, CAST(sum(log_count) AS BIGINT) AS log_count
FROM runs GROUP BY run
"""

ROLLING_VOLUME_ANOMALIES_SQL = _with_parsed(
    f", {_TIMELINE},\n"
    """base AS (
  SELECT t.window_start, t.window_end, t.log_level, t.log_count,
         count(b.log_count) AS baseline_minutes, avg(b.log_count) AS baseline_mean,
         stddev_samp(b.log_count) AS baseline_stddev
  FROM timeline t JOIN timeline b
    ON b.log_level = t.log_level AND b.window_start >= t.window_start - INTERVAL 30 MINUTE
   AND b.window_start < t.window_start
  GROUP BY ALL)
SELECT * FROM base WHERE baseline_minutes >= 5 AND baseline_stddev > 0
  AND (log_count > baseline_mean + 3 * baseline_stddev
       OR log_count < baseline_mean - 3 * baseline_stddev)"""
)

HOST_VOLUME_ANOMALIES_SQL = _with_parsed(
    """, per AS (
  SELECT date_trunc('minute', ts) AS window_start, host, count(*) AS log_count
  FROM parsed WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY ALL),
st AS (SELECT host, avg(log_count) AS mean_count, stddev_samp(log_count) AS stddev_count
       FROM per GROUP BY host)
SELECT p.window_start, p.host, p.log_count, s.mean_count, s.stddev_count
FROM per p JOIN st s USING (host)
WHERE p.log_count > s.mean_count + 2 * s.stddev_count
   OR p.log_count < s.mean_count - 2 * s.stddev_count"""
)

ERROR_RATE_TIMELINE_SQL = _with_parsed(
    """SELECT date_trunc('minute', ts) AS window_start, count(*) AS line_count,
       count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL')) AS error_count,
       (count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL'))) / count(*) AS error_rate
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL"""
)

LEVEL_HOURLY_PIVOT_SQL = _with_parsed(
    """SELECT date_trunc('hour', ts) AS hour_start,
  count(*) FILTER (WHERE log_level = 'INFO') AS info,
  count(*) FILTER (WHERE log_level = 'WARN') AS warn,
  count(*) FILTER (WHERE log_level = 'ERROR') AS error,
  count(*) FILTER (WHERE log_level = 'DEBUG') AS debug,
  count(*) FILTER (WHERE log_level = 'FATAL') AS fatal,
  count(*) FILTER (WHERE log_level = 'TRACE') AS trace,
  count(*) FILTER (WHERE log_level = '') AS unleveled
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL"""
)

_GAPS = """
gaps AS (
  SELECT *, lag(ts) OVER (PARTITION BY {part} ORDER BY ts, line_id) AS prev_ts
  FROM parsed WHERE ts IS NOT NULL
  UNION ALL
  SELECT *, NULL::TIMESTAMP AS prev_ts FROM parsed WHERE ts IS NULL),
gapped AS (SELECT *, CAST(date_diff('second', prev_ts, ts) AS BIGINT) AS gap_seconds FROM gaps)"""

LEVEL_GAPS_SQL = _with_parsed(", " + _GAPS.format(part="log_level") + "\nSELECT * FROM gapped")
GLOBAL_GAPS_SQL = _with_parsed(", " + _GAPS.format(part="1") + "\nSELECT * FROM gapped")

_SESSIONS = """
breaks AS (SELECT ts, count(*) AS n FROM gapped WHERE gap_seconds > 60 GROUP BY ts),
sessions AS (
  SELECT g.*, CASE WHEN g.ts IS NULL THEN 0 ELSE
    (SELECT coalesce(sum(n), 0) FROM breaks b WHERE b.ts <= g.ts) END AS session_id
  FROM gapped g)"""

SESSIONIZE_SQL = _with_parsed(
    ", " + _GAPS.format(part="log_level") + ", " + _SESSIONS
    + "\nSELECT * REPLACE (CAST(session_id AS BIGINT) AS session_id) FROM sessions"
)

SESSION_SUMMARY_SQL = _with_parsed(
    ", " + _GAPS.format(part="log_level") + ", " + _SESSIONS
    + "\nSELECT CAST(session_id AS BIGINT) AS session_id, count(*) AS log_count, "
    "min(ts) AS session_start, max(ts) AS session_end FROM sessions GROUP BY session_id"
)

SESSION_LEVEL_COUNTS_SQL = _with_parsed(
    ", " + _GAPS.format(part="log_level") + ", " + _SESSIONS
    + "\nSELECT CAST(session_id AS BIGINT) AS session_id, log_level, count(*) AS log_count "
    "FROM sessions GROUP BY ALL"
)

INACTIVITY_SESSIONS_SQL = _with_parsed(
    ", " + _GAPS.format(part="1") + ", " + _SESSIONS
    + "\nSELECT CAST(session_id AS BIGINT) AS session_id, count(*) AS log_count, "
    "min(ts) AS session_start, max(ts) AS session_end FROM sessions GROUP BY session_id"
)


def _key_sessions(key_expr: str, extra_filter: str, measures: str, key_name: str) -> str:
    return _with_parsed(
        f""", rows AS (SELECT *, {key_expr} AS k FROM parsed),
keyed AS (SELECT * FROM rows WHERE k IS NOT NULL AND ts IS NOT NULL {extra_filter}),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY k ORDER BY ts) IS NULL
                   OR date_diff('second', lag(ts) OVER (PARTITION BY k ORDER BY ts), ts) > 60
                 THEN 1 ELSE 0 END AS starts FROM keyed),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY k ORDER BY ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM marked)
SELECT k AS {key_name}, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS log_count, {measures}
FROM numbered GROUP BY k, sn"""
    )


HOST_SESSIONS_SQL = _key_sessions(
    "host", "", "count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL')) AS error_count", "host"
)
APP_SESSIONS_SQL = _key_sessions(APP_ID_EXPR, "", "count(DISTINCT host) AS host_count", "app_id")

LOGGER_COUNTS_SQL = _with_parsed(
    "SELECT regexp_extract(message, '^([A-Za-z0-9_$]+(?:\\.[A-Za-z0-9_$]+)+): ', 1) AS logger, "
    "log_level, count(*) AS log_count FROM parsed GROUP BY ALL"
)

MESSAGE_TEMPLATES_SQL = _with_parsed(
    "SELECT log_level, regexp_replace(message, '[^\\t\\n\\x0B\\f\\r ]*[0-9][^\\t\\n\\x0B\\f\\r ]*', "
    "'<*>', 'g') AS template, count(*) AS log_count, count(DISTINCT message) AS distinct_messages "
    "FROM parsed GROUP BY ALL"
)

EXCEPTION_COUNTS_SQL = """
WITH lines AS (SELECT value, starts_with(value, 'Caused by: ') AS caused FROM log_lines
               WHERE value IS NOT NULL),
named AS (
  SELECT caused, regexp_extract(CASE WHEN caused THEN value[12:] ELSE value END,
           '^([A-Za-z0-9_$]+(?:\\.[A-Za-z0-9_$]+)+)', 1) AS name FROM lines)
SELECT name AS exception_class, count(*) AS log_count,
       count(*) FILTER (WHERE caused) AS caused_by_count
FROM named WHERE regexp_matches(name, '(Exception|Error)$') GROUP BY name
"""

TOP_MESSAGES_PER_HOST_SQL = _with_parsed(
    """, c AS (SELECT host, message, count(*) AS log_count FROM parsed
           WHERE log_level IN ('ERROR', 'FATAL') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY log_count DESC, message) AS msg_rank
      FROM c)
SELECT host, CAST(msg_rank AS INTEGER) AS msg_rank, message, log_count FROM r WHERE msg_rank <= 3"""
)

FIRST_ERROR_PER_APP_SQL = _with_parsed(
    f""", a AS (SELECT *, {APP_ID_EXPR} AS app_id FROM parsed)
SELECT app_id, arg_min(ts, (ts, line_id)) AS ts, arg_min(line_id, (ts, line_id)) AS line_id,
       arg_min(host, (ts, line_id)) AS host, arg_min(log_level, (ts, line_id)) AS log_level,
       arg_min(message, (ts, line_id)) AS message
FROM a WHERE app_id IS NOT NULL AND ts IS NOT NULL AND log_level IN ('ERROR', 'FATAL')
GROUP BY app_id"""
)

APP_RUN_LATEST_SQL = """
SELECT run_id, app_id, user_name, queue, am_host, submitted_at, updated_at, state,
       final_status, finished_at, containers
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY updated_at DESC, run_id DESC) AS rn
      FROM app_runs) WHERE rn = 1
"""

USER_APP_OUTCOMES_SQL = f"""
SELECT user_name, final_status, count(*) AS apps FROM ({APP_RUN_LATEST_SQL}) GROUP BY ALL
"""

APP_LOG_SUMMARY_SQL = _with_parsed(
    f""", a AS (SELECT *, {APP_ID_EXPR} AS app_id FROM parsed),
per AS (SELECT app_id, count(*) AS lines,
               count(*) FILTER (WHERE log_level IN ('ERROR', 'FATAL')) AS error_lines,
               min(ts) AS first_ts, max(ts) AS last_ts
        FROM a WHERE app_id IS NOT NULL GROUP BY app_id)
SELECT l.app_id, l.state, l.final_status, coalesce(p.lines, 0) AS lines,
       coalesce(p.error_lines, 0) AS error_lines, p.first_ts, p.last_ts
FROM ({APP_RUN_LATEST_SQL}) l LEFT JOIN per p USING (app_id)"""
)

PARSE_QUALITY_REPORT_SQL = _with_parsed(
    """SELECT file_path, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE ts IS NULL) AS untimed,
  count(*) FILTER (WHERE log_level = '') AS unleveled,
  count(*) FILTER (WHERE message = '') AS empty_message
FROM parsed GROUP BY file_path"""
)

DELIVERY_QUALITY_BY_HOST_SQL = _with_parsed(
    """SELECT host, count(*) AS lines, count(*) - count(DISTINCT line_id) AS redelivered,
  count(*) FILTER (WHERE ts IS NOT NULL AND shipped_at > ts + INTERVAL 10 MINUTE) AS late_lines,
  max(epoch(shipped_at) - epoch(ts)) AS max_lag_seconds
FROM parsed GROUP BY host"""
)

_ONE_PER_LINE = """
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS rn FROM parsed)
         WHERE rn = 1)"""

LEVEL_TRANSITIONS_SQL = _with_parsed(
    f", {_ONE_PER_LINE},"
    """
pairs AS (SELECT lag(log_level) OVER (PARTITION BY file_path ORDER BY byte_offset, line_id)
                   AS from_level, log_level AS to_level
          FROM once WHERE ts IS NOT NULL)
SELECT from_level, to_level, count(*) AS transitions FROM pairs
WHERE from_level IS NOT NULL GROUP BY ALL"""
)

MULTILINE_RECORDS_SQL = _with_parsed(
    f", {_ONE_PER_LINE},"
    """
marked AS (SELECT *, max(CASE WHEN ts IS NOT NULL THEN byte_offset END) OVER (
             PARTITION BY file_path ORDER BY byte_offset, line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry FROM once)
SELECT file_path,
  arg_min(line_id, (byte_offset, line_id)) AS first_line_id, min(byte_offset) AS first_offset,
  CASE WHEN entry IS NOT NULL THEN arg_min(ts, (byte_offset, line_id)) END AS ts,
  CASE WHEN entry IS NOT NULL THEN arg_min(log_level, (byte_offset, line_id)) ELSE '' END
    AS log_level,
  CASE WHEN entry IS NOT NULL THEN arg_min(message, (byte_offset, line_id)) ELSE '' END
    AS message,
  count(*) AS line_count,
  coalesce(list(value ORDER BY byte_offset, line_id) FILTER (
    WHERE entry IS NULL OR byte_offset <> entry), []) AS continuation
FROM marked GROUP BY file_path, entry"""
)

ROLE_LEVEL_TIMELINE_SQL = _with_parsed(
    """SELECT date_trunc('minute', p.ts) AS window_start, coalesce(h.role, 'unknown') AS role,
       p.log_level, count(*) AS log_count
FROM parsed p LEFT JOIN hosts h ON p.host = h.host
WHERE p.ts IS NOT NULL GROUP BY ALL"""
)

LEVEL_ROLLUP_SQL = _with_parsed(
    """, j AS (SELECT coalesce(h.cluster, 'unknown') AS cluster, coalesce(h.role, 'unknown') AS role,
              coalesce(p.host, '') AS host, p.log_level
       FROM parsed p LEFT JOIN hosts h ON p.host = h.host)
SELECT 3 AS depth, cluster, role, host, log_level, count(*) AS log_count FROM j GROUP BY ALL
UNION ALL SELECT 2, cluster, role, NULL, log_level, count(*) FROM j GROUP BY ALL
UNION ALL SELECT 1, cluster, NULL, NULL, log_level, count(*) FROM j GROUP BY ALL
UNION ALL SELECT 0, NULL, NULL, NULL, log_level, count(*) FROM j GROUP BY ALL"""
)

SILENT_HOSTS_SQL = """
SELECT host, role, rack FROM hosts
WHERE decommissioned_at IS NULL
  AND host NOT IN (SELECT DISTINCT trim(lower(host), ' ') FROM log_lines WHERE host IS NOT NULL)
"""

UNKNOWN_HOSTS_SQL = """
SELECT l.host, count(*) AS lines,
       bool_or(trim(lower(l.host), ' ') IN (SELECT host FROM hosts)) AS cleaned_match
FROM log_lines l WHERE l.host IS NOT NULL AND l.host NOT IN (SELECT host FROM hosts)
GROUP BY l.host
UNION ALL
SELECT NULL, count(*), false FROM log_lines WHERE host IS NULL HAVING count(*) > 0
"""

FAILURE_CORRELATION_SQL = _with_parsed(
    f""", per AS (
  SELECT date_trunc('minute', ts) AS m,
         count(*) FILTER (WHERE {LEASE_MATCH}) AS a,
         count(*) FILTER (WHERE {FAILURES_MATCH}) AS b
  FROM parsed WHERE ts IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM per),
series AS (SELECT coalesce(a, 0) AS a, coalesce(b, 0) AS b FROM span LEFT JOIN per USING (m))
SELECT count(*) AS minutes, CAST(sum(a) AS BIGINT) AS lease_lines,
       CAST(sum(b) AS BIGINT) AS failure_lines,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN corr(a, b) END
         AS correlation
FROM series"""
)

GAP_QUANTILES_SQL = _with_parsed(
    ", " + _GAPS.format(part="log_level") + """,
g AS (SELECT log_level, CAST(gap_seconds AS DOUBLE) AS gap FROM gapped WHERE gap_seconds IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY log_level ORDER BY gap) AS pos,
             count(*) OVER (PARTITION BY log_level) AS n FROM g)
SELECT log_level, max(n) AS gaps,
  min(gap) FILTER (WHERE pos >= 0.5 * n) AS p50,
  min(gap) FILTER (WHERE pos >= 0.9 * n) AS p90,
  min(gap) FILTER (WHERE pos >= 0.99 * n) AS p99
FROM r GROUP BY log_level"""
)

KEYWORD_FREQUENCY_SQL = _with_parsed(
    """, numbered AS (SELECT row_number() OVER () AS rid, message FROM parsed),
w AS (SELECT rid, unnest(regexp_extract_all(message, '\\p{L}+')) AS raw FROM numbered),
ok AS (SELECT rid, lower(raw) AS word FROM w WHERE length(raw) >= 3)
SELECT word, count(*) AS token_count, count(DISTINCT rid) AS line_count FROM ok GROUP BY word
ORDER BY token_count DESC, word LIMIT 100"""
)

BATCH_LOG_REPORT_SQL = SESSION_SUMMARY_SQL
SESSION_SUMMARY_CSV_SQL = SESSION_SUMMARY_SQL

PARSED_LOG_TABLE_SQL = _with_parsed(
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS rn "
    "FROM parsed WHERE value IS NOT NULL) WHERE rn = 1"
)

LEVEL_TIMELINE_REFRESH_SQL = f"""
WITH parsed AS ({PARSED_LOG_TABLE_SQL})
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end,
       log_level, count(*) AS log_count
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""

CONNECTION_FAILURE_COMPONENTS_SQL = _with_parsed(
    """, targets AS (
  SELECT trim(lower(host), ' ') AS src,
         unnest(regexp_extract_all(message,
           '(?:Connection refused to |Retrying connect to server: )([^:/\\t\\n\\x0B\\f\\r ]+)', 1)) AS t
  FROM parsed WHERE host IS NOT NULL),
edges AS (SELECT src, trim(lower(t), ' ') AS dst FROM targets WHERE t <> ''),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach AS (
  WITH RECURSIVE r(node, origin) AS (
    SELECT src, src FROM und
    UNION
    SELECT und.dst, r.origin FROM r JOIN und ON r.node = und.src)
  SELECT node, min(origin) AS component FROM r GROUP BY node)
SELECT node AS host, component, count(*) OVER (PARTITION BY component) AS component_size FROM reach"""
)

VOLUME_FORECAST_SQL = _with_parsed(
    f", {_TIMELINE},\n"
    """spans AS (SELECT log_level, min(window_start) AS lo, (SELECT max(window_start) FROM timeline) AS hi
          FROM timeline GROUP BY 1),
grid AS (SELECT log_level, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS window_start FROM spans),
dense AS (SELECT g.log_level, g.window_start, coalesce(t.log_count, 0) AS log_count
          FROM grid g LEFT JOIN timeline t USING (log_level, window_start)),
lookback AS (
  SELECT *,
    count(*) OVER w AS n,
    avg(log_count) OVER w AS forecast,
    coalesce(stddev_samp(log_count) OVER w, 0) AS sd
  FROM dense
  WINDOW w AS (PARTITION BY log_level ORDER BY window_start
               RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)),
banded AS (SELECT *, 3 * greatest(sd, sqrt(forecast), 1.0) AS band FROM lookback WHERE n = 15)
SELECT window_start, log_level, log_count, forecast,
       greatest(forecast - band, 0.0) AS lower, forecast + band AS upper,
       log_count < greatest(forecast - band, 0.0) OR log_count > forecast + band AS flagged
FROM banded"""
)

MESSAGE_TEMPLATE_CLUSTERS_SQL = _with_parsed(
    """, templated AS (
  SELECT regexp_replace(message, '[^\\t\\n\\x0B\\f\\r ]*[0-9][^\\t\\n\\x0B\\f\\r ]*', '<*>', 'g') AS template,
         message FROM parsed),
per_template AS (SELECT template, count(*) AS log_count, min(message) AS example
                 FROM templated GROUP BY template),
tokens AS (SELECT template, log_count, string_split(template, ' ') AS toks FROM per_template),
positions AS (SELECT template, log_count, toks, unnest(range(1, len(toks) + 1)) AS pos FROM tokens),
candidates AS (
  SELECT template, log_count, len(toks) AS width,
         array_to_string(list_transform(toks, lambda tok, i: CASE WHEN i = pos THEN '<*>' ELSE tok END), ' ')
           AS cluster
  FROM positions WHERE toks[pos] <> '<*>'),
sizes AS (SELECT width, cluster, count(DISTINCT template) AS members, sum(log_count) AS lines
          FROM candidates GROUP BY ALL HAVING count(DISTINCT template) >= 2),
best AS (
  SELECT template, arg_min(cluster, (-lines, -members, cluster)) AS cluster
  FROM candidates JOIN sizes USING (width, cluster) GROUP BY template),
assigned AS (SELECT p.*, coalesce(b.cluster, p.template) AS cluster
             FROM per_template p LEFT JOIN best b USING (template)),
named AS (SELECT *, CASE WHEN count(*) OVER (PARTITION BY cluster) = 1 THEN template ELSE cluster END AS cluster_template
          FROM assigned)
SELECT cluster_template, count(*) AS templates, CAST(sum(log_count) AS BIGINT) AS log_count, min(example) AS example
FROM named GROUP BY 1"""
)

_TEMPLATE = "regexp_replace(message, '[^\\t\\n\\x0B\\f\\r ]*[0-9][^\\t\\n\\x0B\\f\\r ]*', '<*>', 'g')"
_MACHINE = "trim(translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')"

# Every error is compared with every warning of its host; an error counts once per warning template.
ERROR_PRECURSORS_SQL = _with_parsed(
    f""", l AS (SELECT row_number() OVER () AS id, {_MACHINE} AS host, ts, log_level, {_TEMPLATE} AS template
       FROM parsed WHERE host IS NOT NULL AND ts IS NOT NULL),
errors AS (SELECT * FROM l WHERE log_level IN ('ERROR', 'FATAL')),
warnings AS (SELECT DISTINCT host, ts, template FROM l WHERE log_level = 'WARN'),
pairs AS (SELECT DISTINCT w.template AS w, e.template AS e, e.id FROM errors e JOIN warnings w
          ON e.host = w.host AND w.ts BETWEEN e.ts - INTERVAL 60 SECOND AND e.ts - INTERVAL 1 SECOND),
usual AS (SELECT w, count(*) / (SELECT count(*) FROM errors) AS usual_share FROM pairs GROUP BY w),
kinds AS (SELECT template AS e, count(*) AS error_lines FROM errors GROUP BY ALL)
SELECT w AS warning_template, e AS error_template, count(*) AS preceded_errors, error_lines,
       count(*) / error_lines AS share, usual_share, count(*) / error_lines / usual_share AS lift
FROM pairs JOIN usual USING (w) JOIN kinds USING (e) GROUP BY w, e, error_lines, usual_share"""
)

INCIDENT_REPORT_SQL = _with_parsed(
    f""", bursts AS ({ERROR_BURSTS_SQL}),
errors AS (SELECT *, {_TEMPLATE} AS template, {APP_ID_EXPR} AS app_id FROM parsed WHERE log_level = 'ERROR' AND ts IS NOT NULL),
placed AS (SELECT e.*, burst_start, burst_end FROM errors e LEFT JOIN bursts ON ts >= burst_start AND ts < burst_end),
outside AS (SELECT template, count(*) AS n FROM placed WHERE burst_start IS NULL GROUP BY ALL),
kinds AS (SELECT burst_start, burst_end, template, count(*) AS log_count, min(ts) AS first_ts,
                 count(DISTINCT host) AS host_count, count(DISTINCT app_id) AS app_count
          FROM placed WHERE burst_start IS NOT NULL GROUP BY ALL)
SELECT k.*, log_count / sum(log_count) OVER (PARTITION BY burst_start) AS burst_share,
       coalesce(n, 0) / nullif((SELECT sum(n) FROM outside), 0) AS usual_share
FROM kinds k LEFT JOIN outside USING (template)"""
)

# For every period between two changes of a queue, the applications that run throughout it.
QUEUE_LOAD_SQL = f"""
WITH runs AS (SELECT trim(lower(queue), ' ') AS queue, submitted_at, finished_at, containers FROM ({APP_RUN_LATEST_SQL})
              WHERE finished_at IS NULL OR finished_at > submitted_at),
changes AS (SELECT queue, submitted_at AS moment FROM runs UNION SELECT queue, finished_at FROM runs WHERE finished_at IS NOT NULL),
periods AS (SELECT queue, moment AS period_start, lead(moment) OVER (PARTITION BY queue ORDER BY moment) AS period_end FROM changes)
SELECT queue, period_start, period_end, count(*) AS running_apps, CAST(sum(containers) AS BIGINT) AS running_containers
FROM periods JOIN runs USING (queue)
WHERE submitted_at <= period_start AND (finished_at IS NULL OR finished_at > period_start) GROUP BY ALL
"""

MERGED_LOG_SQL = _with_parsed(
    f", {_ONE_PER_LINE},"
    """
entries AS (SELECT *, last_value(ts IGNORE NULLS) OVER (
              PARTITION BY file_path ORDER BY byte_offset, line_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_ts
            FROM once WHERE value IS NOT NULL)
SELECT row_number() OVER (ORDER BY entry_ts NULLS FIRST, file_path, byte_offset, line_id) AS position,
       line_id, file_path, entry_ts, value
FROM entries"""
)

FAILED_APP_REPORT_SQL = f"""
WITH errors AS (SELECT *, {APP_ID_EXPR} AS app_id, {_TEMPLATE} AS template
                FROM ({MULTILINE_RECORDS_SQL}) WHERE log_level IN ('ERROR', 'FATAL')),
kinds AS (SELECT app_id, template, count(*) AS n FROM errors GROUP BY ALL),
main AS (SELECT app_id, arg_min(template, (-n, template)) AS main_error, max(n) AS main_error_count FROM kinds GROUP BY app_id),
totals AS (SELECT app_id, count(*) AS error_count, min(ts) AS first_error_ts, max(ts) AS last_error_ts,
                  count(DISTINCT file_path) AS file_count FROM errors GROUP BY app_id),
below AS (SELECT app_id, unnest(continuation) AS value FROM errors),
named AS (SELECT app_id, regexp_extract(CASE WHEN starts_with(value, 'Caused by: ') THEN value[12:] ELSE value END,
                                        '^([A-Za-z0-9_$]+(?:\\.[A-Za-z0-9_$]+)+)', 1) AS name FROM below),
traces AS (SELECT app_id, list_sort(list(DISTINCT name)) AS exceptions
           FROM named WHERE regexp_matches(name, '(Exception|Error)$') GROUP BY app_id)
SELECT app_id, user_name, queue, final_status, finished_at, coalesce(error_count, 0) AS error_count, first_error_ts, last_error_ts,
       coalesce(file_count, 0) AS file_count, main_error, coalesce(main_error_count, 0) AS main_error_count, coalesce(exceptions, []) AS exceptions
FROM ({APP_RUN_LATEST_SQL}) LEFT JOIN totals USING (app_id) LEFT JOIN main USING (app_id) LEFT JOIN traces USING (app_id)
WHERE final_status IN ('FAILED', 'KILLED')
"""

# The first pattern that a message contains decides, wherever in the message it stands.
TASK_ATTEMPTS_SQL = _with_parsed(
    f", {_ONE_PER_LINE},"
    """
tried AS (
  SELECT line_id, ts,
    regexp_extract(message, 'Assigned container (container_\\w*) to (attempt_\\w*) on ([^\\t\\n\\x0B\\f\\r ]+)', ['c', 'a', 'h']) AS s,
    regexp_extract(message, '(attempt_\\w*) TaskAttempt Transitioned from RUNNING to SUCCEEDED', 1) AS good,
    regexp_extract(message, 'Diagnostics report from (attempt_\\w*)', 1) AS report,
    regexp_extract(message, 'Task (attempt_\\w*) failed', 1) AS bad
  FROM once WHERE ts IS NOT NULL),
events AS (
  SELECT *, coalesce(nullif(s.a, ''), nullif(good, ''), nullif(report, ''), nullif(bad, '')) AS attempt_id,
         CASE WHEN s.a <> '' THEN NULL WHEN good <> '' THEN 'SUCCEEDED' ELSE 'FAILED' END AS outcome
  FROM tried),
followed AS (
  SELECT *, lead(outcome) OVER w AS next_outcome, lead(ts) OVER w AS next_ts
  FROM events WHERE attempt_id IS NOT NULL WINDOW w AS (PARTITION BY attempt_id ORDER BY ts, line_id)),
ended AS (SELECT *, CASE WHEN next_outcome IS NOT NULL THEN next_ts END AS ended_at FROM followed WHERE outcome IS NULL)
SELECT line_id, attempt_id, s.c AS container_id, s.h AS host, ts AS assigned_at, ended_at,
       next_outcome AS outcome, CAST(date_diff('second', ts, ended_at) AS BIGINT) AS seconds
FROM ended"""
)
