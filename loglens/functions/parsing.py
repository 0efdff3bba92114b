"""Column expressions that split a raw log line into event time, level and message.

Each field is an independent, case-sensitive, leftmost regex search over the raw
line, so no line is ever dropped: a field that cannot be found becomes NULL
(time) or '' (level, message). Everything here is a built-in JVM expression, so
parsing stays inside whole-stage codegen and works the same in batch and
streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six level names a line may carry, in the order the message search tries them.
LEVELS = ("INFO", "WARN", "ERROR", "DEBUG", "FATAL", "TRACE")

_ALTERNATION = "|".join(LEVELS)

# First 'yyyy-MM-dd HH:mm:ss' anywhere in the line (ASCII digits only; an ISO 'T'
# separator does not match, and any fraction of a second is ignored).
TIMESTAMP_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"

# First level name standing as a whole word: no letter, digit or underscore on
# either side, so 'WARNING', 'SYSINFO' and 'info' give no level.
LEVEL_PATTERN = rf"(?<![\p{{L}}\p{{N}}_])({_ALTERNATION})(?![\p{{L}}\p{{N}}_])"

# Text after the first level name (even inside a word) followed by one
# whitespace character, skipping an optional '[thread] ' prefix. Java's '.' stops
# at CR, LF, U+0085, U+2028 and U+2029, which ends the message there.
MESSAGE_PATTERN = rf"(?:{_ALTERNATION})\s(?:\[.*?\]\s)?(.*)"


def event_time(value: Column) -> Column:
    """First date-time in the line as TIMESTAMP_NTZ; NULL when absent or invalid.

    Only the first match is tried: an impossible date such as 2025-02-30 gives
    NULL even if a valid one follows.
    """
    return F.regexp_extract(value, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def log_level(value: Column) -> Column:
    """First whole-word level name, or '' (also for a NULL line)."""
    return F.coalesce(F.regexp_extract(value, LEVEL_PATTERN, 1), F.lit(""))


def message(value: Column) -> Column:
    """Text after the first level name and optional thread, or ''."""
    return F.coalesce(F.regexp_extract(value, MESSAGE_PATTERN, 1), F.lit(""))


def parsed_columns(value: Column) -> dict[str, Column]:
    """The three parsed fields, keyed by their output names."""
    return {"ts": event_time(value), "log_level": log_level(value), "message": message(value)}
