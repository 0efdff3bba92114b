"""The Spark parser against a plain-Python parser written from the parsing rules.

Lines are assembled at random from the pieces that make parsing hard: level
names with and without word boundaries, brackets, tabs, carriage returns and
other line breaks, valid and impossible dates, non-ASCII letters.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens import parse_logs

LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "FATAL", "TRACE")
SPACE = " \t\n\x0b\f\r"
LINE_END = "\r\n\x85\u2028\u2029"
# Fragments of made-up log lines, including malformed dates and stray line breaks.
PIECES = [
    *LEVELS, "WARNING", "info", "x", "_", "7", "é", "名", " ", "  ", "\t", "\r", "\n", "\u2028",
    "[", "]", "[main]", "] ", "2024-01-01 10:00:00", "2024-02-30 10:00:00", "2024-01-01T10:00:00",
    ",123", ":", "Caused by: ", "\u2028", "\u2029", "\x85", "\x0b", "\f",
]


def _word_char(c: str) -> bool:
    return c.isalpha() or c.isdigit() or c == "_"


def expected(value):
    if value is None:
        return None, "", ""
    ts = None
    for i in range(len(value) - 18):
        s = value[i:i + 19]
        shape = all(ch.isascii() and ch.isdigit() for k, ch in enumerate(s) if k not in (4, 7, 10, 13, 16))
        if shape and s[4] == "-" and s[7] == "-" and s[10] == " " and s[13] == ":" and s[16] == ":":
            try:
                ts = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ts = None
            break
    level = ""
    for i in range(len(value)):
        hit = next((lv for lv in LEVELS if value.startswith(lv, i)), None)
        if hit and (i == 0 or not _word_char(value[i - 1])) and (
            i + len(hit) == len(value) or not _word_char(value[i + len(hit)])
        ):
            level = hit
            break
    message = ""
    for i in range(len(value)):
        hit = next((lv for lv in LEVELS if value.startswith(lv, i)), None)
        j = i + len(hit) if hit else None
        if hit and j < len(value) and value[j] in SPACE:
            rest = value[j + 1:]
            if rest.startswith("["):
                for k in range(1, len(rest) - 1):
                    if rest[k] in LINE_END:
                        break
                    if rest[k] == "]" and rest[k + 1] in SPACE:
                        rest = rest[k + 2:]
                        break
            cut = min((rest.index(c) for c in LINE_END if c in rest), default=len(rest))
            message = rest[:cut]
            break
    return ts, level, message


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=300, max_size=300))
def test_parser_matches_rules(spark, lines):
    rows = [(i, v) for i, v in enumerate(lines)] + [(len(lines), None)]
    got = {r.i: (r.ts, r.log_level, r.message) for r in parse_logs(
        spark.createDataFrame(rows, "i int, value string")).collect()}
    for i, v in rows:
        assert got[i] == expected(v), repr(v)
