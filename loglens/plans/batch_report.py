"""The whole log report as one batch job, over shipped lines or plain text files.

Every line is parsed once into a records table. The records are then reduced to three
shared tables: lines per level and message, lines per session, level and second, and
failures. Two smaller ones follow from these: lines per level and minute, and the most
frequent messages. Most reports are computed from the shared tables, and only those that
list lines read the records again. Each report is written as Parquet under
`<output>/reports/<name>`, a few independent Spark jobs at a time, and the session summary
also as a CSV folder with a header at `<output>/session_summary_csv`.

Run it as a job from where the package can be imported:

    python -m loglens.plans.batch_report --input <tables folder> --output <new folder>
    python -m loglens.plans.batch_report --text <log file or folder> --output <new folder>
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import FAILURES_PHRASE, LEASE_PHRASE, REGISTERING_KEYWORD
from loglens.operators import anomalies, frequency, search, sessions, trends
from loglens.operators.parse import parse_logs
from loglens.plans.store import path_exists
from loglens.sources.files import SESSION_SUMMARY_SCHEMA, read_csv, read_text_logs, write_csv
from loglens.sources.tables import read_log_lines

SESSION_GAP_SECONDS = 60
# Reports submitted to Spark at the same time; each is an independent job.
CONCURRENT_REPORTS = 4


def reports_of(
    records: DataFrame, messages: DataFrame, seconds: DataFrame, failures: DataFrame, minutes: DataFrame, top: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Every side report by name that isn't one of the given tables itself.

    `messages` counts lines per level and message, `seconds` per session, level and
    second (as `sessions.session_counts`), and `failures` lists the lines of
    `search.match_patterns`. `minutes` is the `trends.timeline` of the levels, and `top`
    holds the `frequency.top_messages`.
    """
    n = "log_count"
    return {
        "level_distribution": lambda: frequency.level_counts(seconds, weight=n),
        "error_timeline": lambda: trends.trend_of(minutes, "ERROR"),
        "warning_timeline": lambda: trends.trend_of(minutes, "WARN"),
        "top_error_messages": lambda: frequency.top_messages(messages, 10, level="ERROR", weight=n),
        "keyword_search": lambda: search.search(records, REGISTERING_KEYWORD),
        "top_message_labels": lambda: frequency.shorten(top),
        "failure_patterns": lambda: frequency.top_messages(search.search(messages, FAILURES_PHRASE), 10, weight=n),
        "lease_failure_count": lambda: search.match_count(messages, LEASE_PHRASE, weight=n),
        "lease_failures": lambda: failures.where(F.col("pattern_name") == "lease").drop("pattern_name"),
        "failure_timeline": lambda: trends.timeline(failures, by=()).orderBy("window_start"),
        "level_volume_stats": lambda: anomalies.volume_stats(minutes),
        "volume_anomalies": lambda: anomalies.anomalies(minutes),
        "sessionize": lambda: sessions.sessionize(
            records, SESSION_GAP_SECONDS, tiebreak="line_id" if "line_id" in records.columns else None, counts=seconds
        ),
        "session_level_counts": lambda: sessions.session_level_counts(seconds),
    }


def run_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """Run every report over `lines` (with a `value` column) into `output_dir`; return the session summary.

    Fails before doing any work when the CSV target already exists.
    """
    spark, out = lines.sparkSession, output_dir.rstrip("/")
    csv_path = f"{out}/session_summary_csv"
    if path_exists(spark, csv_path):
        raise FileExistsError(f"{csv_path} already exists")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    records = stored(parse_logs(lines), "records")
    with ThreadPoolExecutor(max_workers=CONCURRENT_REPORTS) as pool:
        shared = [
            pool.submit(lambda: stored(frequency.level_counts(records, by=("log_level", "message")), "shared/messages")),
            pool.submit(lambda: stored(sessions.session_counts(records, SESSION_GAP_SECONDS), "shared/seconds")),
            pool.submit(lambda: stored(search.match_patterns(records), "reports/combined_failures")),
        ]
        messages, seconds, failures = [table.result() for table in shared]
        smaller = [
            pool.submit(lambda: stored(trends.timeline(seconds, weight="log_count"), "shared/minutes")),
            pool.submit(lambda: stored(frequency.top_messages(messages, 10, weight="log_count"), "reports/top_messages")),
        ]
        minutes, top = [table.result() for table in smaller]
        reports = reports_of(records, messages, seconds, failures, minutes, top)
        list(pool.map(lambda name: stored(reports[name](), f"reports/{name}"), reports))
    write_csv(sessions.session_summary(seconds), csv_path)
    return read_csv(spark, csv_path, SESSION_SUMMARY_SCHEMA)


def run_batch_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """`run_report` over the shipped lines of the tables folder `input_dir`."""
    return run_report(read_log_lines(spark, input_dir), output_dir)


def run_text_report(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """`run_report` over the lines of a plain-text log file, or of all files in a folder.

    Such lines have no id, host or file; every line counts, equal ones too.
    """
    return run_report(read_text_logs(spark, path), output_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder holding log_lines.parquet")
    source.add_argument("--text", help="plain-text log file, or a folder of them")
    parser.add_argument("--output", required=True, help="new folder for records and reports")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("loglens-batch-report").getOrCreate()
    run = run_text_report if args.text else run_batch_report
    print(f"sessions: {run(spark, args.text or args.input, args.output).count()}")


if __name__ == "__main__":
    main()
