"""Streaming jobs over the live feed, and their results read back as tables.

Every job reads the feed with a declared schema, parses each line with the
batch parser, keeps its state in Spark's checkpointed state store and writes
through an idempotent sink, so it can be stopped and restarted from its
checkpoint at any time without losing or repeating lines.

The `stream_*` functions run a job until it has caught up with the feed
(`availableNow`) in a new folder under the session's checkpoint folder, then
return the job's result as a batch DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.text import FAILURE_PATTERNS
from loglens.operators.parse import parse_logs
from loglens.plans.workspace import new_work_dir
from loglens.sources.tables import LIVE_LINES_SCHEMA, read_hosts
from loglens.streaming import alerts, counts
from loglens.streaming.anomalies import FLAG_SCHEMA, anomaly_sink
from loglens.streaming.critical import critical_alert_sink, read_critical_alerts
from loglens.streaming.host_sessions import host_session_sink, read_sessions
from loglens.streaming.new_errors import new_error_sink, read_new_errors
from loglens.streaming.resends import resend_filter_sink
from loglens.streaming.sinks import (
    read_last_snapshot,
    read_latest_rows,
    read_snapshots,
    run_until_caught_up,
    snapshot_sink,
    update_sink,
)
from loglens.streaming.sources import stream_live_lines, stream_socket_lines, stream_text_lines

LEVEL_COUNT_SCHEMA = T.StructType(
    [T.StructField("log_level", T.StringType()), T.StructField("log_count", T.LongType())]
)
PATTERN_COUNT_SCHEMA = T.StructType(
    [T.StructField("pattern_name", T.StringType()), T.StructField("log_count", T.LongType())]
)
LATE_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("max_delay_seconds", T.DoubleType()),
    ]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("log_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        *LIVE_LINES_SCHEMA.fields,
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)



# --- jobs ------------------------------------------------------------------------


def level_snapshots_job(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Running level counts; after every micro-batch the complete counts are
    stored as snapshot `batch_id + 1`, so numbering continues after a restart
    and a replayed batch replaces its own snapshot."""
    writer = (
        counts.running_level_counts(parse_logs(lines))
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot_sink(sink_dir))
    )
    if once:
        return run_until_caught_up(writer, checkpoint_dir)
    return writer.option("checkpointLocation", checkpoint_dir).start()


def ingest_job(lines: DataFrame, table_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append every line, parsed, to a Parquet records table (exactly once per line).

    The file sink commits each batch in its metadata log together with the
    checkpoint, so readers never see a partial or repeated batch.
    """
    writer = parse_logs(lines).writeStream.format("parquet").outputMode("append").option(
        "path", table_dir
    )
    if once:
        return run_until_caught_up(writer, checkpoint_dir)
    return writer.option("checkpointLocation", checkpoint_dir).start()


def read_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records committed by `ingest_job`."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_dir)


# --- one-shot reports ---------------------------------------------------------------


def _run_snapshots(spark: SparkSession, tables_dir: str, agg, purpose: str) -> str:
    work = new_work_dir(spark, purpose)
    writer = (
        agg(parse_logs(stream_live_lines(spark, tables_dir)))
        .writeStream.outputMode("complete")
        .foreachBatch(snapshot_sink(f"{work}/sink"))
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return f"{work}/sink"


def stream_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running level counts over the live feed."""
    sink = _run_snapshots(spark, tables_dir, counts.running_level_counts, "stream_level_counts")
    return read_last_snapshot(spark, sink, LEVEL_COUNT_SCHEMA)


def stream_level_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the numbered-snapshot job over the feed and return its final snapshot."""
    work = new_work_dir(spark, "stream_level_report")
    level_snapshots_job(stream_live_lines(spark, tables_dir), f"{work}/sink", f"{work}/checkpoint")
    return read_last_snapshot(spark, f"{work}/sink", LEVEL_COUNT_SCHEMA)


def stream_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running counts of lease failures and general failures (0 when none)."""
    sink = _run_snapshots(spark, tables_dir, counts.running_pattern_counts, "stream_failure_counts")
    found = read_last_snapshot(spark, sink, PATTERN_COUNT_SCHEMA)
    names = spark.createDataFrame([(name,) for name, _ in FAILURE_PATTERNS], "pattern_name string")
    return names.join(found, "pattern_name", "left").select(
        "pattern_name", F.coalesce("log_count", F.lit(0)).cast("bigint").alias("log_count")
    )


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-host counts and worst delay of lines arriving over 10 minutes late."""
    sink = _run_snapshots(spark, tables_dir, counts.late_lines_by_host, "stream_late_lines")
    return read_last_snapshot(spark, sink, LATE_SCHEMA)


def _windowed(spark: SparkSession, tables_dir: str, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    writer = (
        counts.windowed_counts(parse_logs(stream_live_lines(spark, tables_dir)))
        .writeStream.outputMode("update")
        .foreachBatch(update_sink(f"{work}/sink"))
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return counts.read_minute_counts(spark, f"{work}/sink")


def stream_windowed_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute level counts of the feed, lines over 10 minutes late dropped."""
    return _windowed(spark, tables_dir, "stream_windowed_level_counts").select(
        "window_start", "window_end", "log_level", "log_count"
    )


def stream_error_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for minutes where errors exceed a fifth of at least ten lines.

    Each alert is emitted once, in the micro-batch where its minute became
    final; minutes still open when the whole feed has been read are judged on
    their complete counts at the end.
    """
    work = new_work_dir(spark, "stream_error_alerts")
    writer = (
        alerts.minute_counts(parse_logs(stream_live_lines(spark, tables_dir)))
        .writeStream.outputMode("update")
        .foreachBatch(alerts.alert_sink(f"{work}/open", f"{work}/alerts"))
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    alerts.flush_alerts(spark, f"{work}/open", f"{work}/alerts")
    return alerts.read_alerts(spark, f"{work}/alerts")


def stream_resend_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without lines the collector sent twice within 120 seconds."""
    work = new_work_dir(spark, "stream_resend_filter")
    writer = stream_live_lines(spark, tables_dir).writeStream.foreachBatch(
        resend_filter_sink(f"{work}/out", f"{work}/state")
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return spark.read.schema(LIVE_LINES_SCHEMA).parquet(f"{work}/out").select(
        *LIVE_LINES_SCHEMA.fieldNames()
    )


def stream_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records table after ingesting the whole feed."""
    work = new_work_dir(spark, "stream_log_ingest")
    ingest_job(stream_live_lines(spark, tables_dir), f"{work}/table", f"{work}/checkpoint")
    return read_records(spark, f"{work}/table")


def stream_new_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert for each kind of error, from the first line of the feed that showed it."""
    work = new_work_dir(spark, "stream_new_errors")
    writer = stream_live_lines(spark, tables_dir).writeStream.foreachBatch(
        new_error_sink(f"{work}/alerts", f"{work}/known")
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return read_new_errors(spark, f"{work}/alerts")


def stream_critical_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per FATAL line of the feed, with its host's place and its last minute."""
    work = new_work_dir(spark, "stream_critical_alerts")
    writer = stream_live_lines(spark, tables_dir).writeStream.foreachBatch(
        critical_alert_sink(f"{work}/alerts", f"{work}/state", read_hosts(spark, tables_dir))
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return read_critical_alerts(spark, f"{work}/alerts")


def stream_host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-host activity sessions kept current batch by batch over the whole feed."""
    work = new_work_dir(spark, "stream_host_sessions")
    writer = stream_live_lines(spark, tables_dir).writeStream.foreachBatch(
        host_session_sink(f"{work}/sessions")
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    return read_sessions(spark, f"{work}/sessions")


def stream_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose level volume left the running baseline while the feed arrived."""
    work = new_work_dir(spark, "stream_volume_anomalies")
    writer = (
        counts.windowed_counts(parse_logs(stream_live_lines(spark, tables_dir)))
        .writeStream.outputMode("update")
        .foreachBatch(anomaly_sink(f"{work}/state", f"{work}/flags"))
    )
    run_until_caught_up(writer, f"{work}/checkpoint")
    latest = read_latest_rows(spark, f"{work}/flags", FLAG_SCHEMA, ["window_start", "log_level"])
    return latest.where("flagged").drop("flagged")


def level_snapshots(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All snapshots written by `level_snapshots_job`."""
    return read_snapshots(spark, sink_dir, LEVEL_COUNT_SCHEMA)


def feed_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The stream of lines that the command line names."""
    if args.text:
        return stream_text_lines(spark, args.text)
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return stream_socket_lines(spark, host, int(port))
    return stream_live_lines(spark, args.source)


def main(argv: list[str] | None = None) -> None:
    """Long-lived entry point: numbered level-count snapshots of a live feed."""
    parser = argparse.ArgumentParser(description="Running level counts of a live log feed")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder holding live_lines.parquet")
    source.add_argument("--text", help="folder where plain-text log files arrive")
    source.add_argument("--socket", help="host:port to read lines from; a restart can't replay them")
    parser.add_argument("--sink", required=True, help="folder for numbered snapshots")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (keep it to resume)")
    parser.add_argument("--once", action="store_true", help="stop after catching up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("loglens-stream-level-report").getOrCreate()
    query = level_snapshots_job(feed_of(spark, args), args.sink, args.checkpoint, once=args.once)
    if not args.once:
        query.awaitTermination()


if __name__ == "__main__":
    main()
