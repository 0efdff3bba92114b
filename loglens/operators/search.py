"""Substring searches over messages.

Searches ignore the level and match substrings with ASCII case folding: a
line is evidence wherever the phrase appears. Several patterns are evaluated in
one scan, so a union of searches never reads the input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import FAILURE_PATTERNS, contains_ignoring_ascii_case
from loglens.operators.frequency import line_count


def search(logs: DataFrame, phrase: str) -> DataFrame:
    """Records whose message contains `phrase`, ignoring ASCII case."""
    return logs.where(contains_ignoring_ascii_case(F.col("message"), phrase))


def match_count(logs: DataFrame, phrase: str, weight: str | None = None) -> DataFrame:
    """One row, `log_count`: the number of lines matching `phrase` (0 if none); `weight` as in `line_count`."""
    return search(logs, phrase).agg(line_count(weight)).fillna(0)


def match_patterns(
    logs: DataFrame,
    patterns: Sequence[tuple[str, str]] = FAILURE_PATTERNS,
    distinct: bool = False,
) -> DataFrame:
    """Records matching any of `patterns`, tagged with `pattern_name`.

    With `distinct=False` a record appears once per matching pattern (UNION ALL
    semantics); with `distinct=True` once, under its first matching pattern.
    Identical records are never merged: repeated lines are real events.
    """
    hits = [
        F.when(contains_ignoring_ascii_case(F.col("message"), phrase), F.lit(name))
        for name, phrase in patterns
    ]
    if distinct:
        return logs.withColumn("pattern_name", F.coalesce(*hits)).where(
            F.col("pattern_name").isNotNull()
        )
    names = F.filter(F.array(*hits), lambda n: n.isNotNull())
    return logs.withColumn("pattern_name", F.explode(names))


def pattern_counts(
    logs: DataFrame, patterns: Sequence[tuple[str, str]] = FAILURE_PATTERNS
) -> DataFrame:
    """Matches per pattern (a record counts once per pattern it matches).

    Every pattern gets a row, with 0 when nothing matches.
    """
    sums = [
        F.count_if(contains_ignoring_ascii_case(F.col("message"), phrase)).alias(name)
        for name, phrase in patterns
    ]
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in patterns)
    return logs.agg(*sums).selectExpr(
        f"stack({len(patterns)}, {stack}) as (pattern_name, log_count)"
    )
