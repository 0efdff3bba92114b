"""Analyses that follow the physical order of lines inside each log file.

Order within a file is `byte_offset`. A busy daemon's file can hold a large
share of all lines, so ordered scans are bucketed by ranges of byte offsets
(see `loglens.operators.ordered`) instead of running one window per file.
Re-delivered copies (exact duplicates) are removed first with a partial
aggregation, which collapses even a large group of copies map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordered import carry_forward, lag_in_order, number_rows

# Byte range of one ordered-scan bucket (16 MiB of log text, ~100k lines).
OFFSET_BUCKET_BYTES = 1 << 24

_ORDER = ["byte_offset", "line_id"]


def _offset_bucket() -> Column:
    return F.floor(F.col("byte_offset") / F.lit(OFFSET_BUCKET_BYTES))


def one_per_line(logs: DataFrame) -> DataFrame:
    """One row per `line_id`.

    Re-deliveries are exact copies of the line, so removing duplicate rows
    leaves one row per line id; as a whole-row distinct this is a hash
    aggregation with a map-side combine.
    """
    return logs.distinct()


def carry_in_file(lines: DataFrame, value: str, out: str) -> DataFrame:
    """Add `out`: the last non-NULL `value` at or before each line of its file."""
    return carry_forward(lines, ["file_path"], _ORDER, _offset_bucket(), value, out)


def level_transitions(logs: DataFrame) -> DataFrame:
    """Counts of (from_level, to_level) for consecutive timed lines of a file.

    Untimed lines between two timed lines are skipped.
    """
    timed = one_per_line(
        logs.where(F.col("ts").isNotNull()).select("file_path", "byte_offset", "line_id", "log_level")
    )
    pairs = lag_in_order(timed, ["file_path"], _ORDER, _offset_bucket(), "log_level", "from_level")
    return (
        pairs.where(F.col("from_level").isNotNull())
        .groupBy("from_level", F.col("log_level").alias("to_level"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def multiline_records(logs: DataFrame) -> DataFrame:
    """Group continuation lines (untimed, e.g. stack traces) under their timed head.

    Each timed line starts an entry; following untimed lines of the same file
    join it. Lines before a file's first timed line form one entry without a
    head. `continuation` lists the non-head values in file order, NULLs kept.
    A file without any timed line becomes one row.
    """
    timed = F.col("ts").isNotNull()
    # a head is shown by its message and any other line by its value, so each line carries one text
    text = F.when(timed, F.col("message")).otherwise(F.col("value"))
    level = F.when(timed, F.col("log_level"))
    lines = one_per_line(
        logs.select("file_path", "byte_offset", "line_id", "ts", level.alias("log_level"), text.alias("text"))
    )
    lines = lines.withColumn("_head_at", F.when(timed, F.col("byte_offset")))
    tagged = carry_in_file(lines, "_head_at", "_entry")
    is_head = F.col("_head_at").isNotNull()
    entries = tagged.groupBy("file_path", "_entry").agg(
        F.min(
            F.struct(
                "byte_offset",
                "line_id",
                F.col("ts"),
                F.col("log_level"),
                F.when(is_head, F.col("text")).alias("message"),
            )
        ).alias("first"),
        F.count(F.lit(1)).alias("line_count"),
        F.collect_list(F.when(~is_head, F.struct("byte_offset", "line_id", F.col("text").alias("value")))).alias("tail"),
    )
    headed = F.col("_entry").isNotNull()
    return entries.select(
        "file_path",
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.byte_offset").alias("first_offset"),
        F.when(headed, F.col("first.ts")).alias("ts"),
        F.when(headed, F.col("first.log_level")).otherwise(F.lit("")).alias("log_level"),
        F.when(headed, F.col("first.message")).otherwise(F.lit("")).alias("message"),
        "line_count",
        F.transform(F.array_sort("tail"), lambda t: t["value"]).alias("continuation"),
    )


def merged_log(logs: DataFrame) -> DataFrame:
    """All files' lines as one chronological log: `position, line_id, file_path, entry_ts, value`.

    A timed line and the untimed ones after it in its file form an entry, which takes
    the timed line's time as `entry_ts` (NULL before a file's first timed line). Entries
    follow each other by time, NULL first, then by file and by place in the file; the
    lines of an entry stay together. `position` counts from 1. Rows without text and
    re-delivered copies are left out.
    """
    lines = logs.where(F.col("value").isNotNull()).select("line_id", "file_path", "byte_offset", "value", "ts")
    timed = F.col("ts").isNotNull()
    # only untimed lines take their text through the scan of each file; timed ones pass on their time alone
    scanned = lines.withColumn("value", F.when(~timed, F.col("value")))
    untimed = carry_in_file(scanned, "ts", "entry_ts").where(~timed)
    entries = lines.where(timed).withColumn("entry_ts", F.col("ts")).unionByName(untimed).drop("ts")
    order = [F.asc_nulls_first("entry_ts"), "file_path", *_ORDER]
    # copies of a line share its place in the log, so they meet in one range
    lines = one_per_line(entries.repartitionByRange(*order))
    numbered = number_rows(lines, order, "position", ["line_id", "file_path", "entry_ts", "value"])
    return numbered.select("position", "line_id", "file_path", "entry_ts", "value")


def write_merged_log(merged: DataFrame, path: str) -> None:
    """Write the merged log's lines as text files whose name order is the order of the log."""
    merged.orderBy("position").select("value").write.mode("errorifexists").text(path)
