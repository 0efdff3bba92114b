"""File-order analyses, plain-text reading and CSV round trips."""

import datetime as dt
import os

import pytest

from compare import diff_bags, rows_of_spark

from loglens.operators import files, frequency
from loglens.operators.parse import parse_logs
from loglens.plans import batch_report
from loglens.sources.files import SESSION_SUMMARY_SCHEMA, read_csv, read_text_logs, write_csv

T = dt.datetime(2024, 1, 1)


def _lines(spark, rows):
    return parse_logs(
        spark.createDataFrame(rows, "line_id bigint, file_path string, byte_offset bigint, value string")
    )


# Made-up log file lines: a stray continuation, a stack trace, a NULL delivery.
ROWS = [
    (1, "f1", 0, "stray continuation"),
    (2, "f1", 10, "2024-01-01 00:00:01 ERROR [m] boom"),
    (3, "f1", 20, "\tat a.B.c(B.java:1)"),
    (3, "f1", 20, "\tat a.B.c(B.java:1)"),
    (4, "f1", 30, None),
    (5, "f1", 40, "2024-01-01 00:00:02 INFO [m] fine"),
    (6, "f2", 0, "2024-01-01 00:00:03 WARN [m] w"),
    (7, "f2", 5, "2024-01-01 00:00:04 WARN [m] w2"),
]


def test_multiline_records(spark):
    got = sorted(tuple(r) for r in files.multiline_records(_lines(spark, ROWS)).collect())
    assert got == [
        ("f1", 1, 0, None, "", "", 1, ["stray continuation"]),
        ("f1", 2, 10, dt.datetime(2024, 1, 1, 0, 0, 1), "ERROR", "boom", 3, ["\tat a.B.c(B.java:1)", None]),
        ("f1", 5, 40, dt.datetime(2024, 1, 1, 0, 0, 2), "INFO", "fine", 1, []),
        ("f2", 6, 0, dt.datetime(2024, 1, 1, 0, 0, 3), "WARN", "w", 1, []),
        ("f2", 7, 5, dt.datetime(2024, 1, 1, 0, 0, 4), "WARN", "w2", 1, []),
    ]


def test_level_transitions_skip_untimed_lines(spark):
    got = sorted(tuple(r) for r in files.level_transitions(_lines(spark, ROWS)).collect())
    assert got == [("ERROR", "INFO", 1), ("WARN", "WARN", 1)]


def test_transitions_across_offset_buckets(spark, monkeypatch):
    monkeypatch.setattr(files, "OFFSET_BUCKET_BYTES", 2)
    rows = [(i, "f", i, f"2024-01-01 00:00:0{i} {lv} x") for i, lv in enumerate(["INFO", "WARN", "INFO", "ERROR", "INFO"])]
    got = sorted(tuple(r) for r in files.level_transitions(_lines(spark, rows)).collect())
    assert got == [("ERROR", "INFO", 1), ("INFO", "ERROR", 1), ("INFO", "WARN", 1), ("WARN", "INFO", 1)]


def test_text_reader_splits_on_lf_cr_and_crlf(spark, scratch):
    os.makedirs(f"{scratch}/logs/a")
    with open(f"{scratch}/logs/a/one.log", "wb") as fh:
        fh.write(b"2024-01-01 00:00:00 INFO a\r\n2024-01-01 00:00:01 WARN b\rtail\n\nlast\n")
    with open(f"{scratch}/logs/two.log", "wb") as fh:
        fh.write("2024-01-01 00:00:02 ERROR [t] é\n".encode())
    got = sorted(r.value for r in read_text_logs(spark, f"{scratch}/logs").collect())
    assert got == ["", "2024-01-01 00:00:00 INFO a", "2024-01-01 00:00:01 WARN b",
                   "2024-01-01 00:00:02 ERROR [t] é", "last", "tail"]


def test_csv_round_trip_and_refuses_existing_target(spark, scratch):
    rows = [(0, 5, T, T + dt.timedelta(seconds=9)), (1, 2, None, None)]
    df = spark.createDataFrame(rows, SESSION_SUMMARY_SCHEMA)
    path = f"{scratch}/summary"
    write_csv(df, path)
    header = [open(os.path.join(path, f)).readline() for f in os.listdir(path) if f.endswith(".csv")]
    assert set(header) == {"session_id,log_count,session_start,session_end\n"}
    body = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "2024-01-01 00:00:00,2024-01-01 00:00:09" in body and "1,2,," in body
    assert sorted(tuple(r) for r in read_csv(spark, path, SESSION_SUMMARY_SCHEMA).collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_batch_job_entry_point_and_existing_target(spark, data_dir, scratch):
    from loglens.plans import batch_report

    out = f"{scratch}/report"
    batch_report.main(["--input", f"{data_dir}/sf0.001", "--output", out])
    assert os.path.isdir(f"{out}/reports/volume_anomalies") and os.path.isdir(f"{out}/session_summary_csv")
    assert len(os.listdir(f"{out}/reports")) == 16
    with pytest.raises(FileExistsError):
        batch_report.run_batch_report(spark, f"{data_dir}/sf0.001", out)


def test_reports_of_the_batch_job_equal_the_single_ones(spark, data_dir, scratch):
    from loglens.plans import batch_report, reports

    folder = f"{data_dir}/sf0.001"
    batch_report.run_batch_report(spark, folder, scratch + "/report")
    names = os.listdir(f"{scratch}/report/reports")
    assert len(names) == 16
    for name in names:
        single = getattr(reports, name)(spark, folder)
        delivered = spark.read.schema(single.schema).parquet(f"{scratch}/report/reports/{name}")
        assert diff_bags(rows_of_spark(delivered), rows_of_spark(single)) == "", name


def test_jobs_over_plain_text_files(spark, scratch):
    from loglens.plans import batch_report
    from loglens.streaming import jobs

    os.makedirs(f"{scratch}/logs/node")
    parts = {  # made-up lines with all kinds of line ends
        "a.log": "2024-01-01 00:00:01 INFO [m] x: one\n2024-01-01 00:00:01 INFO [m] x: one\r\n\tat trace\r\r2024-01-01 00:05:00 INFO two",
        "node/b.log": "2024-01-01 00:00:30 WARN Failed to renew lease: failures\n\n",
    }
    for name, text in parts.items():
        with open(f"{scratch}/logs/{name}", "w", newline="") as file:
            file.write(text)
    batch_report.main(["--text", f"{scratch}/logs", "--output", f"{scratch}/report"])
    summary = read_csv(spark, f"{scratch}/report/session_summary_csv", SESSION_SUMMARY_SCHEMA).collect()
    assert sorted((row.session_id, row.log_count) for row in summary) == [(0, 6), (1, 1)]
    assert len(os.listdir(f"{scratch}/report/reports")) == 16
    assert spark.read.parquet(f"{scratch}/report/reports/combined_failures").columns == ["value", "ts", "log_level", "message", "pattern_name"]

    arguments = ["--text", f"{scratch}/logs", "--sink", f"{scratch}/sink", "--checkpoint", f"{scratch}/ck", "--once"]
    jobs.main(arguments)
    with open(f"{scratch}/logs/node/c.log", "w") as file:
        file.write("late DEBUG line\n")
    jobs.main(arguments)
    found = sorted(tuple(row) for row in jobs.level_snapshots(spark, f"{scratch}/sink").collect())
    assert found == [(1, "", 3), (1, "INFO", 3), (1, "WARN", 1), (2, "", 3), (2, "DEBUG", 1), (2, "INFO", 3), (2, "WARN", 1)]


def test_multiline_entries_span_offset_buckets(spark, monkeypatch):
    monkeypatch.setattr(files, "OFFSET_BUCKET_BYTES", 2)
    rows = [
        (1, "f", 0, "2024-01-01 00:00:01 ERROR [m] boom"),
        (2, "f", 1, "\tat a"),
        (3, "f", 2, "\tat b"),
        (4, "f", 3, "\tat c"),
        (5, "f", 4, "\tat d"),
        (6, "f", 5, "2024-01-01 00:00:02 INFO [m] ok"),
        (7, "f", 6, "tail"),
    ]
    got = sorted((r.first_line_id, r.line_count, r.continuation) for r in files.multiline_records(_lines(spark, rows)).collect())
    assert got == [(1, 5, ["\tat a", "\tat b", "\tat c", "\tat d"]), (6, 2, ["tail"])]


def test_a_line_shipped_twice_joins_its_record_once(spark):
    rows = [(0, 1, "head", "2020-01-01 00:00:00", "INFO", "head", 1)] + [(9, 2, "at x", None, "", "at x", at) for at in (1, 2)]
    logs = spark.createDataFrame(
        rows, "byte_offset long, line_id long, value string, ts string, log_level string, message string, shipped int"
    ).selectExpr("'a.log' AS file_path", "* EXCEPT (ts)", "CAST(ts AS timestamp_ntz) AS ts")
    record = files.multiline_records(logs).first()
    assert (record.message, record.line_count, record.continuation) == ("head", 2, ["at x"])


def test_stored_records_of_the_text_report_are_compressed_well(spark, tmp_path):
    (tmp_path / "a.log").write_text("20/01/01 00:00:00 INFO A: made-up line\n")
    batch_report.run_text_report(spark, str(tmp_path / "a.log"), str(tmp_path / "out"))
    assert list((tmp_path / "out" / "records").glob("*.zstd.parquet"))


def test_minutes_and_top_messages_are_computed_once_for_all_reports(spark, scratch, monkeypatch):
    times = ["00:00:01 INFO a", "00:00:01 INFO a", "00:00:59 WARN b", "00:01:00 ERROR c"]
    lines = spark.createDataFrame([(f"2024-01-01 {t}",) for t in times] + [("INFO a",), ("",), (None,)], "value string")
    top_messages, ranked = frequency.top_messages, []
    monkeypatch.setattr(frequency, "top_messages", lambda *a, **k: ranked.append(a) or top_messages(*a, **k))
    batch_report.run_report(lines, f"{scratch}/report")
    assert len(ranked) == 3  # all messages, those of errors, those that mention failures

    def stored(name, *columns):
        return sorted(tuple(row) for row in spark.read.parquet(f"{scratch}/report/{name}").select(*columns).collect())

    assert stored("shared/minutes", "log_level", "log_count") == [("ERROR", 1), ("INFO", 2), ("WARN", 1)]
    assert stored("reports/level_distribution", "*") == [("", 2), ("ERROR", 1), ("INFO", 3), ("WARN", 1)]
    assert stored("reports/top_message_labels", "short_message", "log_count") == [("...", 2), ("a...", 3), ("b...", 1), ("c...", 1)]
