"""String expressions over parsed log fields: searches, ids, templates and names.

All of them are built-in Spark expressions (regex, string and higher-order array
functions), evaluated in the JVM per row with no Python round trip.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases of the two failure searches and the keyword search, with their names.
LEASE_PHRASE = "Failed to renew lease"
FAILURES_PHRASE = "failures"
REGISTERING_KEYWORD = "Registering"
FAILURE_PATTERNS = (("lease", LEASE_PHRASE), ("failures", FAILURES_PHRASE))

# Application ids in messages: a prefix, a 13-digit cluster stamp and a sequence
# number of at least four digits; all four prefixes name the same application.
APP_ID_PATTERN = r"(?:application|job|attempt|container)_([0-9]{13})_([0-9]{4,})(?![0-9])"

# A Java-style dotted name: two or more parts of letters, digits, '_' or '$'.
_NAME_PART = r"[A-Za-z0-9_$]+"
DOTTED_NAME = rf"{_NAME_PART}(?:\.{_NAME_PART})+"

# An exception line: optional 'Caused by: ', then a dotted name whose last part
# ends in Exception or Error, ending at the end of text or a non-name character.
EXCEPTION_PATTERN = (
    rf"^(Caused by: )?({_NAME_PART}(?:\.{_NAME_PART})*\.[A-Za-z0-9_$]*(?:Exception|Error))"
    r"(?![A-Za-z0-9_$]|\.[A-Za-z0-9_$])"
)

# Logger: the dotted name before the first ': ' of a message.
LOGGER_PATTERN = rf"^({DOTTED_NAME}): "

# Targets of failed connections, up to the next ':', '/' or white space.
CONNECTION_TARGET_PATTERN = r"(?:Connection refused to |Retrying connect to server: )([^:/\s]+)"

# A stated duration: up to 12 digits, at most one space and the unit, not part of a longer word or number.
DURATION_PATTERN = r"(?<![A-Za-z0-9_.])([0-9]{1,12}) ?(ms|seconds)(?![A-Za-z0-9_])"

TEMPLATE_MASK = "<*>"


def _ascii_case_insensitive(phrase: str) -> str:
    """Java regex matching `phrase` literally, folding ASCII letter case only."""
    return "(?i)" + "".join(re.escape(ch) if not ch.isalnum() else ch for ch in phrase)


def contains_ignoring_ascii_case(col: Column, phrase: str) -> Column:
    """True when `col` contains `phrase`, ignoring ASCII letter case only.

    Java's `(?i)` without UNICODE_CASE folds ASCII letters only, so non-ASCII
    letters still compare exactly.
    """
    return col.rlike(_ascii_case_insensitive(phrase))


def app_id(message_col: Column) -> Column:
    """'application_<stamp>_<seq>' from the first application-like id, else NULL."""
    stamp = F.regexp_extract(message_col, APP_ID_PATTERN, 1)
    seq = F.regexp_extract(message_col, APP_ID_PATTERN, 2)
    return F.when(stamp != "", F.concat(F.lit("application_"), stamp, F.lit("_"), seq))


def template(message_col: Column) -> Column:
    """Message with every whitespace-free run holding an ASCII digit replaced by '<*>'."""
    return F.regexp_replace(message_col, r"[^\s]*[0-9][^\s]*", TEMPLATE_MASK)


def logger_name(message_col: Column) -> Column:
    """Dotted component name before the first ': ' of the message, else ''."""
    return F.regexp_extract(message_col, LOGGER_PATTERN, 1)


def exception_class(value_col: Column) -> Column:
    """Exception type a stack-trace line names, else NULL."""
    name = F.regexp_extract(value_col, EXCEPTION_PATTERN, 2)
    return F.when(name != "", name)


def caused_by(value_col: Column) -> Column:
    """True when the line starts with 'Caused by: '."""
    return value_col.startswith("Caused by: ")


def host_key(host_col: Column) -> Column:
    """Host name as the inventory spells it: lower-cased, ASCII spaces trimmed."""
    return F.btrim(F.lower(host_col), F.lit(" "))


def machine(host_col: Column) -> Column:
    """Host name for comparing hosts: ASCII letters lower-cased, ASCII spaces around it trimmed."""
    return F.btrim(F.translate(host_col, ascii_uppercase, ascii_lowercase), F.lit(" "))


def duration_ms(message_col: Column) -> Column:
    """The first duration that the message states in 'ms' or 'seconds', in milliseconds, else NULL."""
    number = F.regexp_extract(message_col, DURATION_PATTERN, 1).try_cast("bigint")
    return number * F.when(F.regexp_extract(message_col, DURATION_PATTERN, 2) == "ms", 1).otherwise(1000)


def words(message_col: Column) -> Column:
    """Lower-cased runs of Unicode letters of at least three characters."""
    runs = F.regexp_extract_all(message_col, F.lit(r"(\p{L}+)"), 1)
    return F.transform(F.filter(runs, lambda w: F.char_length(w) >= 3), F.lower)


def short_label(message_col: Column, width: int = 50) -> Column:
    """First `width` characters followed by '...', appended even to short text."""
    return F.concat(F.substring(message_col, 1, width), F.lit("..."))
