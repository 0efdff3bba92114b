"""Frequency tables: counts by level, message, host, component and template.

All counts are `groupBy(...).agg(count)`, which Spark runs as a partial
(map-side) aggregation followed by a final one, so a hot key collapses to one
row per task before the shuffle. Top-k uses `orderBy(...).limit(k)`, which Spark
plans as `TakeOrderedAndProject`: each task keeps only its best k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import text as tx


def line_count(weight: str | None = None) -> Column:
    """Number of lines as `log_count`: the rows, or the sum of a count column if rows are counts already."""
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return n.alias("log_count")


def level_counts(logs: DataFrame, by: Sequence[str] = ("log_level",), weight: str | None = None) -> DataFrame:
    """Lines per distinct value of `by`, as `log_count`; `weight` as in `line_count`."""
    return logs.groupBy(*by).agg(line_count(weight))


def top_messages(logs: DataFrame, k: int = 10, level: str | None = None, weight: str | None = None) -> DataFrame:
    """The k most frequent exact messages, ties broken by message.

    `level` keeps only rows of exactly that level before counting; `weight` as in `line_count`.
    """
    if level is not None:
        logs = logs.where(F.col("log_level") == level)
    counts = level_counts(logs, by=("message",), weight=weight)
    return counts.orderBy(F.desc("log_count"), F.asc("message")).limit(k)


def shorten(top: DataFrame, width: int = 50) -> DataFrame:
    """Add `short_message`: the first `width` characters plus '...'."""
    return top.withColumn("short_message", tx.short_label(F.col("message"), width)).orderBy(
        F.desc("log_count"), F.asc("message")
    )


# Hash slices a group's messages are ranked in before the final per-group ranking.
TOP_K_SLICES = 256


def top_messages_per_group(
    logs: DataFrame, group: str, k: int = 3, levels: Sequence[str] = ("ERROR", "FATAL")
) -> DataFrame:
    """Per value of `group`, its k most frequent messages among `levels`.

    Counting happens first (partial aggregation). Ranking is two-level: the
    top k within each (group, hash slice of the message), then the top k of
    those at most `TOP_K_SLICES * k` candidates per group. Top-k of a union is
    the top-k of the parts' top-ks, so this is exact, and a group with a huge
    message vocabulary is ranked by many tasks instead of one.
    """
    counts = (
        logs.where(F.col("log_level").isin(*levels))
        .groupBy(group, "message")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )
    order = [F.desc("log_count"), F.asc("message")]
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("message"), F.lit(TOP_K_SLICES)))
    local = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    return (
        local.withColumn("msg_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
        .where(F.col("msg_rank") <= k)
        .select(group, "msg_rank", "message", "log_count")
    )


def logger_counts(logs: DataFrame) -> DataFrame:
    """Rows per (logging component, level); '' when the message names none."""
    return level_counts(
        logs.select(tx.logger_name(F.col("message")).alias("logger"), "log_level"),
        by=("logger", "log_level"),
    )


def message_templates(logs: DataFrame) -> DataFrame:
    """Rows and distinct messages per (level, template with numbers masked)."""
    return (
        logs.select("log_level", "message", tx.template(F.col("message")).alias("template"))
        .groupBy("log_level", "template")
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.count_distinct("message").alias("distinct_messages"),
        )
    )


def keyword_frequency(logs: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased words (letter runs of 3+ characters).

    The words of a row are sorted, so the first of each run of equal words
    counts the line and every one counts as a token, all in one aggregation.
    """
    marked = F.transform(
        "w", lambda word, i: F.struct(word.alias("word"), (~F.get("w", i - 1).eqNullSafe(word)).alias("first"))
    )
    return (
        logs.select(F.array_sort(tx.words(F.col("message"))).alias("w"))
        .select(F.inline(marked))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("token_count"), F.count_if("first").alias("line_count"))
        .orderBy(F.desc("token_count"), F.asc("word"))
        .limit(k)
    )


def exception_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows naming each exception type, and how many of them were 'Caused by: '."""
    named = lines.where(F.col(value_col).isNotNull()).select(
        tx.exception_class(F.col(value_col)).alias("exception_class"),
        tx.caused_by(F.col(value_col)).alias("caused"),
    )
    return (
        named.where(F.col("exception_class").isNotNull())
        .groupBy("exception_class")
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.count_if(F.col("caused")).alias("caused_by_count"),
        )
    )
