"""Stateful aggregations over a parsed stream of log lines.

All of them are built-in streaming aggregations: Spark keeps their state in
its state store, partitioned by the grouping key and checkpointed with the
query, so a restart continues exactly where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import FAILURE_PATTERNS, contains_ignoring_ascii_case
from loglens.functions.timefn import as_instant, as_wall_clock, minute_start, plus_minutes, seconds_between
from loglens.operators.trends import ERROR_LEVELS


PART_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, log_level string, "
    "seen_minute timestamp_ntz, log_count long, error_count long"
)


def seen_at() -> Column:
    """When a line can first have been seen: its own time, or its arrival if that is earlier."""
    return as_instant(F.least("ts", "arrived_at"))


def running_level_counts(parsed: DataFrame) -> DataFrame:
    """Lines per level since the query started (event time plays no part)."""
    return parsed.groupBy("log_level").agg(F.count(F.lit(1)).alias("log_count"))


def running_pattern_counts(parsed: DataFrame, patterns=FAILURE_PATTERNS) -> DataFrame:
    """Matches per failure pattern since the query started; one row per pattern.

    A line matching several patterns counts for each. Patterns are exploded
    before aggregating, so patterns without matches have no state; callers
    that need zeros add them when reading (as `jobs.stream_failure_counts` does).
    """
    hits = [
        F.when(contains_ignoring_ascii_case(F.col("message"), phrase), F.lit(name))
        for name, phrase in patterns
    ]
    names = F.filter(F.array(*hits), lambda n: n.isNotNull())
    return (
        parsed.select(F.explode(names).alias("pattern_name"))
        .groupBy("pattern_name")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )


def late_lines_by_host(parsed: DataFrame, threshold_minutes: int = 10) -> DataFrame:
    """Per host (NULL is a group): lines arriving over `threshold_minutes` after their time."""
    late = parsed.where(
        F.col("ts").isNotNull()
        & (F.col("arrived_at") > plus_minutes(F.col("ts"), threshold_minutes))
    )
    return late.groupBy("host").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(seconds_between(F.col("ts"), F.col("arrived_at"))).alias("max_delay_seconds"),
    )


def windowed_counts(
    parsed: DataFrame, lateness_minutes: int = 10, slack_minutes: int = 5
) -> DataFrame:
    """Per-minute (window, level) counts accepting lines up to `lateness_minutes` late.

    A line counts only if it arrived at most `lateness_minutes` after its
    minute ended; the test is per line, so the result does not depend on
    micro-batch boundaries. The watermark (lateness plus a small `slack_minutes`
    margin) lets Spark drop state for minutes that can no longer change. It
    follows the earlier of a line's own time and its arrival, so a line dated in
    the future cannot push it ahead of lines still on time. Such a line is
    counted apart, under the minute it arrived in: `seen_minute` is part of the
    key, and `read_minute_counts` adds the parts up. Columns: window_start,
    window_end, log_level, seen_minute, log_count, error_count (ERROR and FATAL lines).
    """
    on_time = parsed.where(F.col("arrived_at") <= plus_minutes(minute_start(F.col("ts")), lateness_minutes + 1))
    delay = f"{lateness_minutes + slack_minutes} minutes"
    return (
        on_time.select("log_level", minute_start(F.col("ts")).alias("window_start"), seen_at().alias("_seen"))
        .withWatermark("_seen", delay)
        .groupBy("window_start", "log_level", F.window("_seen", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.count_if(F.col("log_level").isin(*ERROR_LEVELS)).alias("error_count"),
        )
        .select(
            "window_start",
            plus_minutes(F.col("window_start"), 1).alias("window_end"),
            "log_level",
            as_wall_clock(F.col("w.start")).alias("seen_minute"),
            "log_count",
            "error_count",
        )
    )


def read_minute_counts(spark: SparkSession, counts_dir: str, upto: int | None = None) -> DataFrame:
    """Current per-minute level counts stored by an update sink, up to batch `upto` if given.

    Of each part the newest batch counts; the parts of a minute and level are added up.
    """
    rows = spark.read.schema(f"{PART_SCHEMA}, batch_id long").parquet(counts_dir)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    parts = rows.groupBy("window_start", "window_end", "log_level", "seen_minute").agg(
        F.max_by(F.struct("log_count", "error_count"), "batch_id").alias("n")
    )
    return parts.groupBy("window_start", "window_end", "log_level").agg(
        F.sum("n.log_count").alias("log_count"), F.sum("n.error_count").alias("error_count")
    )
