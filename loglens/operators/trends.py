"""Time series of line counts: per-minute buckets, hourly tables and rates.

Buckets are half-open and epoch-aligned. Empty buckets are absent rather than
zero, so a series only grows with the data that exists. Counting is a plain
partial + final aggregation keyed by the bucket, so it scales with the number
of occupied buckets, not with the line volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import LEVELS
from loglens.functions.timefn import MINUTE, hour_start, minute_bucket
from loglens.operators.frequency import line_count

ERROR_LEVELS = ("ERROR", "FATAL")


def timeline(
    logs: DataFrame, every: str = MINUTE, by: Sequence[str] = ("log_level",), weight: str | None = None
) -> DataFrame:
    """Lines per (bucket, *by): `window_start, window_end, *by, log_count`.

    Untimed records fall in no bucket. `weight` names a count column if rows are counts already.
    """
    return (
        logs.where(F.col("ts").isNotNull())
        .groupBy(minute_bucket(F.col("ts"), every).alias("w"), *by)
        .agg(line_count(weight))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *by,
            "log_count",
        )
    )


def level_trend(logs: DataFrame, level: str, every: str = MINUTE) -> DataFrame:
    """Per-bucket counts of one exact level, in time order.

    Catalyst moves the level filter below the aggregation, into the scan stage.
    """
    return trend_of(timeline(logs, every), level)


def trend_of(series: DataFrame, level: str) -> DataFrame:
    """One level's buckets out of a `timeline`, in time order."""
    return series.where(F.col("log_level") == level).select("window_start", "log_count").orderBy("window_start")


def error_rate_timeline(logs: DataFrame, levels: Sequence[str] = ERROR_LEVELS) -> DataFrame:
    """Per minute: all timed lines, lines of `levels` and their share."""
    is_error = F.col("log_level").isin(*levels)
    return (
        logs.where(F.col("ts").isNotNull())
        .groupBy(minute_bucket(F.col("ts")).start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_if(is_error).alias("error_count"))
        .withColumn("error_rate", F.col("error_count") / F.col("line_count"))
    )


def level_hourly_pivot(logs: DataFrame) -> DataFrame:
    """Hour by level table: one count column per level, `unleveled` for ''.

    The pivot values are fixed (the parser yields no other levels), so this is
    one aggregation with conditional counts, not a data-dependent pivot.
    """
    columns = [F.count_if(F.col("log_level") == lv).alias(lv.lower()) for lv in LEVELS]
    columns.append(F.count_if(F.col("log_level") == "").alias("unleveled"))
    return (
        logs.where(F.col("ts").isNotNull())
        .groupBy(hour_start(F.col("ts")).alias("hour_start"))
        .agg(*columns)
        .select("hour_start", "info", "warn", "error", "debug", "fatal", "trace", "unleveled")
    )
