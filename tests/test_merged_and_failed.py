"""Merged log files, failed applications, task attempts and critical alerts on small made-up logs."""

import datetime as dt
import glob
import random

import pytest

from loglens.operators import attempts, failures, files
from loglens.operators.parse import parse_logs
from loglens.sources.tables import LIVE_LINES_SCHEMA, LOG_LINES_SCHEMA
from loglens.streaming.critical import critical_alert_sink, read_critical_alerts

T = dt.datetime(2024, 1, 1)
APP = "application_1234567890123_000"


def stamp(seconds):
    return f"{T + dt.timedelta(seconds=seconds)}"


def log_of(spark, texts):
    """Parsed lines of made-up files: {path: texts}; ids follow the order given."""
    rows, line_id = [], 0
    for path, lines in texts.items():
        for place, text in enumerate(lines):
            line_id += 1
            rows.append((line_id, "h", path, 100 * place, T, text))
    random.Random(1).shuffle(rows)
    return parse_logs(spark.createDataFrame(rows + rows[:2], LOG_LINES_SCHEMA).repartition(3))  # two lines delivered twice


def test_merged_log_keeps_traces_with_their_lines(spark, scratch):
    logs = log_of(spark, {
        "/b": [f"{stamp(5)} INFO b1", "\tat b1", f"{stamp(3)} INFO b2", f"{stamp(5)} INFO b3", "\tat b3"],
        "/a": ["before any time", None, f"{stamp(5)} INFO a1", "\tat a1", ""],
    })
    merged = files.merged_log(logs)
    expected = ["before any time", f"{stamp(3)} INFO b2", f"{stamp(5)} INFO a1", "\tat a1", "", f"{stamp(5)} INFO b1", "\tat b1", f"{stamp(5)} INFO b3", "\tat b3"]
    found = merged.orderBy("position").collect()
    assert [row.value for row in found] == expected
    assert [row.position for row in found] == list(range(1, 10))
    files.write_merged_log(merged, f"{scratch}/log")
    written = "".join(open(path).read() for path in sorted(glob.glob(f"{scratch}/log/part-*")))
    assert written == "\n".join(expected) + "\n"
    with pytest.raises(Exception, match="(?i)already exists"):
        files.write_merged_log(merged, f"{scratch}/log")


def test_merged_log_scans_files_without_the_text_of_timed_lines(spark, monkeypatch):
    scanned, carry = [], files.carry_in_file
    monkeypatch.setattr(files, "carry_in_file", lambda lines, *names: scanned.append(lines) or carry(lines, *names))
    merged = files.merged_log(log_of(spark, {"/a": [f"{stamp(2)} INFO a1", "\tat a1", f"{stamp(1)} INFO a2"]}))
    assert {row.value for row in scanned[0].collect()} == {None, "\tat a1"}
    assert [row.value for row in merged.orderBy("position").collect()] == [f"{stamp(1)} INFO a2", f"{stamp(2)} INFO a1", "\tat a1"]


def test_merged_log_of_nothing(spark):
    assert files.merged_log(log_of(spark, {"/a": [None]})).count() == 0


def test_failed_applications_and_their_traces(spark):
    logs = log_of(spark, {
        "/a": [
            f"{stamp(9)} ERROR {APP}1 lost 7", "java.io.IOException: no", "\tat x", "Caused by: a.b.BadError", f"{stamp(10)} INFO fine", "c.NotItsError",
            f"{stamp(8)} ERROR gone job_1234567890123_0001", f"{stamp(7)} FATAL {APP}1 lost 8",
        ],
        "/b": ["early.FirstError", f"{stamp(20)} ERROR gone job_1234567890123_0001", "java.io.IOException", f"{stamp(1)} ERROR {APP}2 x", f"{stamp(1)} ERROR no application", "d.OtherError"],
    })
    latest = spark.createDataFrame(
        [(f"{APP}1", "u", "q", "FAILED", T), (f"{APP}2", "u", "q", "SUCCEEDED", T), (f"{APP}3", "u", "q", "KILLED", None), (f"{APP}4", "u", "q", None, None)],
        "app_id string, user_name string, queue string, final_status string, finished_at timestamp_ntz",
    )
    found = {row.app_id: tuple(row)[5:] for row in failures.failed_app_report(logs, latest).collect()}
    at = [T + dt.timedelta(seconds=s) for s in (7, 20)]
    assert found == {
        f"{APP}1": (4, *at, 2, "<*> lost <*>", 2, ["a.b.BadError", "java.io.IOException"]),
        f"{APP}3": (0, None, None, 0, None, 0, []),
    }


def test_attempts_end_with_their_next_event(spark):
    start, good = "Assigned container container_{0} to attempt_{0} on {1}", "attempt_{0} TaskAttempt Transitioned from RUNNING to SUCCEEDED"
    logs = log_of(spark, {"/a": [
        f"{stamp(0)} INFO {start.format('a', 'n1:80 now')}", f"{stamp(7000)} INFO {good.format('a')}",
        f"{stamp(1)} INFO {start.format('b', 'n1')}", f"{stamp(2)} INFO {start.format('b', 'n2')}", f"{stamp(2)} WARN Task attempt_b failed", f"{stamp(9)} INFO {good.format('b')}",
        f"{stamp(3)} INFO {start.format('c', 'n3')}", f"{stamp(4)} INFO Diagnostics report from attempt_cc", f"INFO {good.format('c')}",
        f"{stamp(5)} INFO {good.format('d')}",
    ]})
    found = {row.host: (row.attempt_id, row.container_id, row.outcome, row.seconds) for row in attempts.task_attempts(logs).where("host != 'n1'").collect()}
    assert found == {
        "n1:80": ("attempt_a", "container_a", "SUCCEEDED", 7000), "n2": ("attempt_b", "container_b", "FAILED", 0), "n3": ("attempt_c", "container_c", None, None),
    }
    again = attempts.task_attempts(logs).where("host = 'n1'").collect()
    assert [(row.attempt_id, row.ended_at) for row in again] == [("attempt_b", None)]


def test_critical_alerts_don_t_depend_on_batches(spark, scratch):
    choose, rows, at = random.Random(6), [], 0
    for seq in range(150):
        at += choose.choice([0, 3, 20, 61])
        rows.append((seq, T + dt.timedelta(seconds=at), choose.choice(["Node ", "node", "b", None]), f"{stamp(0)} {choose.choice(['FATAL', 'INFO', 'WARN'])} m{choose.randrange(4)}"))
    hosts = spark.createDataFrame([("node", "worker", "r1")], "host string, role string, rack string")

    def recent(row, other, seconds):
        return other[0] < row[0] and 0 <= (row[1] - other[1]).total_seconds() <= seconds

    def name(row):
        return row[2] and row[2].strip().lower()

    kept = [row for row in rows if not any(recent(row, other, 120) and other[2:] == row[2:] for other in rows)]
    expected = {
        row[0]: (row[3][-2:], "worker" if name(row) == "node" else None, [other[3] for other in kept if row[2] and name(other) == name(row) and recent(row, other, 60)])
        for row in kept if "FATAL" in row[3]
    }
    assert expected
    for batches in ([150], [1, 40, 41, 97, 150]):
        where, start = f"{scratch}/{len(batches)}", 0
        for batch_id, end in enumerate(batches):
            sink = critical_alert_sink(f"{where}/alerts", f"{where}/state", hosts)  # restarted each time
            for _ in range(2 if batch_id == 2 else 1):  # one batch is replayed
                sink(spark.createDataFrame(rows[start:end], LIVE_LINES_SCHEMA), batch_id)
            start = end
        assert {row.seq: (row.message, row.role, row.context) for row in read_critical_alerts(spark, f"{where}/alerts").collect()} == expected
