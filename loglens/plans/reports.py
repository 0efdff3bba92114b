"""Ready-made reports over a folder of log tables.

Each function takes a session and the folder holding `log_lines.parquet` (and,
where needed, `hosts.parquet` and `app_runs.parquet`), and returns a lazy
DataFrame. They are thin compositions of `loglens.operators`; use them as
examples of how the operators fit together, or call them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import (
    FAILURES_PHRASE,
    LEASE_PHRASE,
    REGISTERING_KEYWORD,
    contains_ignoring_ascii_case,
)
from loglens.functions.timefn import minute_bucket
from loglens.operators import (
    anomalies,
    approx,
    apps,
    attempts,
    clusters,
    failures,
    files,
    forecast,
    frequency,
    graph,
    incidents,
    inventory,
    outcomes,
    quality,
    queues,
    search,
    sessions,
    trends,
)
from loglens.operators.checkpoints import materialize
from loglens.operators.parse import parse_logs as parse
from loglens.plans import batch_report, tables
from loglens.plans.workspace import new_work_dir
from loglens.sources.files import SESSION_SUMMARY_SCHEMA, read_csv, write_csv
from loglens.sources.tables import read_app_runs, read_hosts, read_log_lines, read_past_app_lines, read_past_apps

TOP_K = 10
SESSION_GAP_SECONDS = 60
SIGMAS = 2.0


def logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipped line, parsed."""
    return parse(read_log_lines(spark, tables_dir))


# --- parsing and frequencies -------------------------------------------------


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its event time, level and message."""
    return logs(spark, tables_dir)


def level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per level, '' included."""
    return frequency.level_counts(logs(spark, tables_dir))


def host_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (reporting host as written, level)."""
    return frequency.level_counts(logs(spark, tables_dir), by=("host", "log_level"))


def top_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent ERROR messages."""
    return frequency.top_messages(logs(spark, tables_dir), TOP_K, level="ERROR")


def top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent messages of any level."""
    return frequency.top_messages(logs(spark, tables_dir), TOP_K)


def top_message_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent messages with a 50-character display label."""
    return frequency.shorten(top_messages(spark, tables_dir))


def top_messages_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's three most frequent ERROR and FATAL messages."""
    return frequency.top_messages_per_group(logs(spark, tables_dir), "host", k=3)


def logger_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (logging component, level)."""
    return frequency.logger_counts(logs(spark, tables_dir))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct messages per (level, message template)."""
    return frequency.message_templates(logs(spark, tables_dir))


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words in messages."""
    return frequency.keyword_frequency(logs(spark, tables_dir), k=100)


def exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception types named by stack-trace lines."""
    return frequency.exception_counts(read_log_lines(spark, tables_dir))


# --- searches ------------------------------------------------------------------


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose message mentions 'Registering' in any ASCII case."""
    return search.search(logs(spark, tables_dir), REGISTERING_KEYWORD)


def failure_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent messages mentioning 'failures'."""
    return frequency.top_messages(search.search(logs(spark, tables_dir), FAILURES_PHRASE), TOP_K)


def lease_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines reporting a failed lease renewal."""
    return search.search(logs(spark, tables_dir), LEASE_PHRASE)


def lease_failure_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lease renewal failure lines."""
    return search.match_count(logs(spark, tables_dir), LEASE_PHRASE)


def combined_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lease and general failures, a line matching both listed under each."""
    return search.match_patterns(logs(spark, tables_dir))


def combined_failures_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure lines, each once under its first matching pattern."""
    return search.match_patterns(logs(spark, tables_dir), distinct=True)


def failure_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined failure lines per minute, double-counted lines included."""
    return trends.timeline(combined_failures(spark, tables_dir), by=()).orderBy("window_start")


def failure_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of lease and general failures per minute.

    Every minute from the first to the last timed minute takes part, with 0
    for minutes without matches.
    """
    parsed = logs(spark, tables_dir).where(F.col("ts").isNotNull())
    per_minute = parsed.groupBy(minute_bucket(F.col("ts")).start.alias("m")).agg(
        F.count_if(contains_ignoring_ascii_case(F.col("message"), LEASE_PHRASE)).alias("a"),
        F.count_if(contains_ignoring_ascii_case(F.col("message"), FAILURES_PHRASE)).alias("b"),
    )
    return anomalies.series_correlation(per_minute)


# --- time series and anomalies -------------------------------------------------


def level_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (minute, level)."""
    return trends.timeline(logs(spark, tables_dir))


def error_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERROR lines per minute, in time order."""
    return trends.level_trend(logs(spark, tables_dir), "ERROR")


def warning_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARN lines per minute, in time order."""
    return trends.level_trend(logs(spark, tables_dir), "WARN")


def error_rate_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ERROR and FATAL lines per minute."""
    return trends.error_rate_timeline(logs(spark, tables_dir))


def level_hourly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by level table of line counts."""
    return trends.level_hourly_pivot(logs(spark, tables_dir))


def role_level_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute line counts by host role and level."""
    return inventory.role_level_timeline(logs(spark, tables_dir), read_hosts(spark, tables_dir))


def level_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of per-minute counts per level."""
    return anomalies.volume_stats(level_timeline(spark, tables_dir))


def volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(minute, level) counts outside two deviations of the level's mean."""
    return anomalies.anomalies(level_timeline(spark, tables_dir), sigmas=SIGMAS)


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive minutes with abnormally many ERROR lines."""
    high = volume_anomalies(spark, tables_dir).where(
        (F.col("log_level") == "ERROR")
        & (F.col("log_count") > F.col("mean_count") + F.lit(SIGMAS) * F.col("stddev_count"))
    )
    return anomalies.bursts(high)


def incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which kinds of error each burst consists of, and whom they touch."""
    return incidents.incident_report(logs(spark, tables_dir), error_bursts(spark, tables_dir))


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which warnings come within a minute before which errors on the same host."""
    return incidents.error_precursors(logs(spark, tables_dir))


def rolling_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(minute, level) counts far from the trailing half-hour baseline."""
    return anomalies.rolling_anomalies(level_timeline(spark, tables_dir))


def host_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(minute, host) counts outside two deviations of the host's own mean."""
    parsed = logs(spark, tables_dir).where(F.col("host").isNotNull())
    series = trends.timeline(parsed, by=("host",))
    return anomalies.keyed_anomalies(series, ["host"], SIGMAS).select(
        "window_start", "host", "log_count", "mean_count", "stddev_count"
    )


# --- gaps and sessions ---------------------------------------------------------


def level_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the time since the previous line of its level."""
    return sessions.with_gaps(logs(spark, tables_dir))


def global_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with the time since the previous line of any level."""
    return sessions.with_gaps(logs(spark, tables_dir), gap_by=())


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its gap and session id (a level's silence opens a session)."""
    return sessions.sessionize(logs(spark, tables_dir), SESSION_GAP_SECONDS)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and time bounds of every session."""
    counts = sessions.session_counts(logs(spark, tables_dir), SESSION_GAP_SECONDS)
    return sessions.session_summary(counts)


def session_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level mix of every session."""
    counts = sessions.session_counts(logs(spark, tables_dir), SESSION_GAP_SECONDS)
    return sessions.session_level_counts(counts)


def session_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session summary exported to a new CSV folder and read back."""
    path = new_work_dir(spark, "session_summary_csv")
    write_csv(session_summary(spark, tables_dir), path)
    return read_csv(spark, path, SESSION_SUMMARY_SCHEMA)


def inactivity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions split by any silence of over 60 seconds across all lines."""
    counts = sessions.session_counts(
        logs(spark, tables_dir), SESSION_GAP_SECONDS, gap_by=(), keep=()
    )
    return sessions.session_summary(counts)


def host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per host, with their error and fatal lines."""
    parsed = logs(spark, tables_dir)
    out = sessions.activity_sessions(
        parsed, "host", SESSION_GAP_SECONDS, flag=F.col("log_level").isin(*trends.ERROR_LEVELS)
    )
    return out.select(
        "host", "session_start", "session_end", "log_count", F.col("flag_count").alias("error_count")
    )


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per application, with the hosts that logged them."""
    parsed = apps.with_app_id(logs(spark, tables_dir))
    out = sessions.activity_sessions(parsed, "app_id", SESSION_GAP_SECONDS, distinct_col="host")
    return out.select(
        "app_id", "session_start", "session_end", "log_count",
        F.col("distinct_count").alias("host_count"),
    )


def gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, p90 and p99 of the gaps between lines of each level."""
    return approx.gap_quantiles(sessions.second_counts(logs(spark, tables_dir)))


# --- files, quality and inventory -----------------------------------------------


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often one level follows another in the same file."""
    return files.level_transitions(logs(spark, tables_dir))


def multiline_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack traces and other continuation lines joined to their timed line."""
    return files.multiline_records(logs(spark, tables_dir))


def merged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log files as one chronological log, also written as text files into a new folder."""
    merged = files.merged_log(logs(spark, tables_dir))
    files.write_merged_log(merged, new_work_dir(spark, "merged_log"))
    return merged


def task_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each task attempt ran, how it ended and how long it took."""
    return attempts.task_attempts(logs(spark, tables_dir))


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows failing each parse step, and re-deliveries."""
    return quality.parse_quality_report(logs(spark, tables_dir))


def delivery_quality_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: volume, re-delivered lines and lines shipped late."""
    return quality.delivery_quality_by_host(logs(spark, tables_dir))


def level_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts by cluster, role, host and level with subtotals."""
    return inventory.level_rollup(logs(spark, tables_dir), read_hosts(spark, tables_dir))


def silent_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-service hosts that wrote no line."""
    return inventory.silent_hosts(read_log_lines(spark, tables_dir), read_hosts(spark, tables_dir))


def unknown_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported host names missing from the inventory."""
    return inventory.unknown_hosts(read_log_lines(spark, tables_dir), read_hosts(spark, tables_dir))


def connection_failure_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts grouped into clusters linked by failed connections."""
    return graph.connected_components(graph.connection_edges(logs(spark, tables_dir)))


# --- applications ---------------------------------------------------------------


def user_app_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications per (user, final status)."""
    return apps.user_app_outcomes(apps.latest_app_runs(read_app_runs(spark, tables_dir)))


def queue_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and containers running in each queue, from change to change."""
    return queues.queue_load(apps.latest_app_runs(read_app_runs(spark, tables_dir)))


def app_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application's state with its log volume and errors."""
    latest = apps.latest_app_runs(read_app_runs(spark, tables_dir))
    return apps.app_log_summary(logs(spark, tables_dir), latest)


def failed_app_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each failed or killed application with its errors and the exceptions in their stack traces."""
    latest = apps.latest_app_runs(read_app_runs(spark, tables_dir))
    return failures.failed_app_report(logs(spark, tables_dir), latest)


def first_error_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ERROR or FATAL line naming each application."""
    return apps.first_error_per_app(logs(spark, tables_dir))


# --- bounded-memory summaries ---------------------------------------------------


def approx_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct messages per level."""
    return approx.approx_distinct(logs(spark, tables_dir), ["log_level"], "message", "approx_messages")


def approx_top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages holding a large share of all lines, with their counts."""
    return approx.heavy_hitters(logs(spark, tables_dir))


def approx_distinct_hosts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting hosts per minute."""
    return approx.distinct_hosts_per_minute(logs(spark, tables_dir))


def shipping_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping delay distribution per hour of event time."""
    return approx.shipping_lag_quantiles(logs(spark, tables_dir))


def operation_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durations that messages state, per hour and kind of message."""
    return approx.operation_durations(logs(spark, tables_dir))


def sample_lines_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About a thousand random lines of each level (all lines of rarer levels)."""
    return approx.stratified_sample(logs(spark, tables_dir))


# --- stored tables and whole jobs ------------------------------------------------


def parsed_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every shipped line into a new parsed-log table and return the table."""
    root = new_work_dir(spark, "parsed_log_table")
    return tables.land_parsed_logs(read_log_lines(spark, tables_dir), root)


def level_timeline_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the lines, then fold their per-minute level counts into a stored timeline."""
    landed = parsed_log_table(spark, tables_dir)
    return tables.refresh_level_timeline(landed, new_work_dir(spark, "level_timeline"))


def app_run_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every application state record into a new current-state table."""
    root = new_work_dir(spark, "app_run_latest")
    return tables.upsert_app_runs(read_app_runs(spark, tables_dir), root)


def batch_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole batch report into a new folder; return the exported session summary."""
    return batch_report.run_batch_report(spark, tables_dir, new_work_dir(spark, "batch_log_report"))


# --- learned views ----------------------------------------------------------------


def message_template_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates merged when they differ in a single word."""
    return clusters.template_clusters(logs(spark, tables_dir))


def volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute level volumes, silent minutes included, against a trailing forecast, with misses flagged."""
    series = materialize(level_timeline(spark, tables_dir))
    return forecast.with_silent_minutes(forecast.volume_forecast(series), series)


def app_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status of every application of earlier weeks, as predicted from the lines it logged."""
    lines = parse(read_past_app_lines(spark, tables_dir))
    return outcomes.predict_outcomes(lines, read_past_apps(spark, tables_dir), "app_key")
