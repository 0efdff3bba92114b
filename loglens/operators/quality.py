"""Data-quality reports on shipped lines: parse failures, re-deliveries, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timefn import plus_minutes, seconds_between


def parse_quality_report(logs: DataFrame) -> DataFrame:
    """Per log file: rows, distinct line ids and rows failing each parse step."""
    return logs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("ts").isNull()).alias("untimed"),
        F.count_if(F.col("log_level") == "").alias("unleveled"),
        F.count_if(F.col("message") == "").alias("empty_message"),
    )


def delivery_quality_by_host(logs: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Per reporting host (NULL hosts form one group): volume, re-deliveries, lateness.

    A line is late when it was shipped more than `late_minutes` after its
    event time.
    """
    late = F.col("ts").isNotNull() & (F.col("shipped_at") > plus_minutes(F.col("ts"), late_minutes))
    return logs.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_id")).alias("redelivered"),
        F.count_if(late).alias("late_lines"),
        F.max(seconds_between(F.col("ts"), F.col("shipped_at"))).alias("max_lag_seconds"),
    )
