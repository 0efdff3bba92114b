"""Streaming jobs: restarts from the checkpoint, batch boundaries, resends."""

import datetime as dt
import glob
import os
import random
import time

from pyspark.sql import functions as F

from loglens.operators.parse import parse_logs
from loglens.sources.tables import LIVE_LINES_SCHEMA
from loglens.streaming import counts, jobs
from loglens.streaming.resends import STATE_SCHEMA, drop_resends, resend_filter_sink
from loglens.streaming.sinks import read_latest_rows, run_until_caught_up, update_sink
from loglens.streaming.sources import stream_parquet_lines, stream_socket_lines

T = dt.datetime(2024, 1, 1)


def _feed(spark, folder, rows):
    """Append rows as new files, dated after every earlier file so they are read in order."""
    before = set(glob.glob(f"{folder}/*.parquet"))
    spark.createDataFrame(rows, LIVE_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    stamp = time.time() + len(before)
    for path in sorted(set(glob.glob(f"{folder}/*.parquet")) - before):
        os.utime(path, (stamp, stamp))


def _line(seq, level, secs=0, arrive=0, host="h"):
    """A made-up live-feed line."""
    return (seq, T + dt.timedelta(seconds=arrive), host, f"2024-01-01 00:00:{secs:02d} {level} [t] m{seq}")


def test_snapshots_continue_after_restart(spark, scratch):
    feed, sink, ck = f"{scratch}/feed", f"{scratch}/sink", f"{scratch}/ck"
    _feed(spark, feed, [_line(1, "INFO"), _line(2, "WARN"), _line(3, "INFO")])
    jobs.level_snapshots_job(stream_parquet_lines(spark, feed), sink, ck)
    _feed(spark, feed, [_line(4, "INFO"), _line(5, "ERROR")])
    jobs.level_snapshots_job(stream_parquet_lines(spark, feed), sink, ck)
    got = sorted(tuple(r) for r in jobs.level_snapshots(spark, sink).collect())
    assert got == [(1, "INFO", 2), (1, "WARN", 1), (2, "ERROR", 1), (2, "INFO", 3), (2, "WARN", 1)]


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    _feed(spark, feed, [_line(i, "INFO") for i in range(5)])
    jobs.ingest_job(stream_parquet_lines(spark, feed), table, ck)
    jobs.ingest_job(stream_parquet_lines(spark, feed), table, ck)
    _feed(spark, feed, [_line(i, "WARN") for i in range(5, 8)])
    jobs.ingest_job(stream_parquet_lines(spark, feed), table, ck)
    seqs = sorted(r.seq for r in jobs.read_records(spark, table).collect())
    assert seqs == list(range(8))


def test_windowed_counts_do_not_depend_on_batch_boundaries(spark, scratch):
    rnd = random.Random(7)
    rows = []
    for seq in range(300):
        secs = rnd.randint(0, 3000)
        delay = rnd.choice([1, 5, 30, 700, 1500])
        ev = T + dt.timedelta(seconds=secs)
        rows.append((seq, ev + dt.timedelta(seconds=delay), "h",
                     f"{ev:%Y-%m-%d %H:%M:%S} {rnd.choice(['INFO', 'ERROR'])} [t] x"))
    rows.sort(key=lambda r: r[1])
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    feed = f"{scratch}/feed"
    for k in range(0, 300, 100):
        _feed(spark, feed, rows[k:k + 100])
    lines = spark.readStream.schema(LIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    writer = counts.windowed_counts(parse_logs(lines)).writeStream.outputMode("update").foreachBatch(
        update_sink(f"{scratch}/sink"))
    run_until_caught_up(writer, f"{scratch}/ck")
    got = sorted(tuple(r)[:4] for r in read_latest_rows(spark, f"{scratch}/sink", jobs.WINDOW_SCHEMA,
                                                        ["window_start", "log_level"]).collect())
    want = {}
    for _, arrived, _, value in rows:
        ev = dt.datetime.strptime(value[:19], "%Y-%m-%d %H:%M:%S")
        start = ev.replace(second=0)
        end = start + dt.timedelta(minutes=1)
        if arrived <= end + dt.timedelta(minutes=10):
            key = (start, end, value.split()[2])
            want[key] = want.get(key, 0) + 1
    assert got == sorted((*k, v) for k, v in want.items())


def test_resend_filter_matches_plain_definition(spark, scratch):
    rnd = random.Random(3)
    rows, t = [], 0
    for seq in range(200):
        t += rnd.choice([0, 5, 40, 90])
        host = rnd.choice(["a", "b", None])
        rows.append((seq, T + dt.timedelta(seconds=t), host, rnd.choice(["x", "y", "z"])))
    feed = f"{scratch}/feed"
    for k in range(0, 200, 70):
        _feed(spark, feed, rows[k:k + 70])
    lines = spark.readStream.schema(LIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    writer = lines.writeStream.foreachBatch(resend_filter_sink(f"{scratch}/out", f"{scratch}/state"))
    run_until_caught_up(writer, f"{scratch}/ck")
    got = sorted(r.seq for r in spark.read.schema(LIVE_LINES_SCHEMA).parquet(f"{scratch}/out").collect())
    want = [
        s for s, a, h, v in rows
        if not any(s2 < s and h2 == h and v2 == v and a - dt.timedelta(seconds=120) <= a2 <= a
                   for s2, a2, h2, v2 in rows)
    ]
    assert got == want


def test_resend_state_is_the_last_arrival_of_recent_lines(spark):
    def at(seconds):
        return None if seconds is None else T + dt.timedelta(seconds=seconds)

    before = [("a", "old", at(0)), ("a", "x", at(79)), (None, "x", at(80)), ("b", "y", at(100))]
    arrived = [(1, 130, "b", "y"), (2, 200, None, None), (2, 200, None, None), (3, 150, "b", "y"), (4, None, "c", "z")]
    batch = spark.createDataFrame([(seq, at(t), host, value) for seq, t, host, value in arrived], LIVE_LINES_SCHEMA)
    kept, state = drop_resends(batch, spark.createDataFrame(before, STATE_SCHEMA), 120)
    assert sorted(row.seq for row in kept.collect()) == [2, 2, 4]
    assert {tuple(row) for row in state.collect()} == {(None, "x", at(80)), ("b", "y", at(150)), (None, None, at(200))}
    assert "Join" not in state._jdf.queryExecution().executedPlan().toString()  # the order of the lines is not worked out again


def test_socket_source_is_lazy(spark):
    df = stream_socket_lines(spark, "localhost", 9)
    assert df.isStreaming and df.columns == ["value"]


def test_error_alert_thresholds(spark):
    from loglens.streaming.alerts import alerts_of

    rows = [
        (T, T + dt.timedelta(minutes=1), 10, 3),
        (T + dt.timedelta(minutes=1), T + dt.timedelta(minutes=2), 5, 5),
        (T + dt.timedelta(minutes=2), T + dt.timedelta(minutes=3), 10, 2),
    ]
    minutes = "window_start timestamp_ntz, window_end timestamp_ntz, line_count long, error_count long"
    got = alerts_of(spark.createDataFrame(rows, minutes)).collect()
    assert [(r.line_count, r.error_count, r.error_share) for r in got] == [(10, 3, 0.3)]


def test_alerts_are_emitted_once_when_final(spark, scratch):
    from loglens.streaming import alerts

    rows, seq = [], 0
    for minute in range(40):
        errors = 6 if minute in (3, 4, 25) else 1
        for k in range(12):
            ev = T + dt.timedelta(minutes=minute, seconds=k)
            level = "ERROR" if k < errors else "INFO"
            rows.append((seq, ev + dt.timedelta(seconds=30), "h", f"{ev:%Y-%m-%d %H:%M:%S} {level} [t] x"))
            seq += 1
    feed = f"{scratch}/feed"
    for k in range(0, len(rows), 160):
        _feed(spark, feed, rows[k:k + 160])
    lines = spark.readStream.schema(LIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    writer = alerts.minute_counts(parse_logs(lines)).writeStream.outputMode("update").foreachBatch(
        alerts.alert_sink(f"{scratch}/counts", f"{scratch}/alerts"))
    run_until_caught_up(writer, f"{scratch}/ck")
    early = spark.read.schema("window_start timestamp_ntz").option("recursiveFileLookup", "true").parquet(
        f"{scratch}/alerts")
    assert sorted(r.window_start.minute for r in early.collect()) == [3, 4, 25]
    alerts.flush_alerts(spark, f"{scratch}/counts", f"{scratch}/alerts")
    got = sorted((r.window_start.minute, r.line_count, r.error_count) for r in alerts.read_alerts(
        spark, f"{scratch}/alerts").collect())
    assert got == [(3, 12, 6), (4, 12, 6), (25, 12, 6)]


def test_running_baseline_judgement_matches_plain_definition(spark):
    from statistics import mean, stdev

    from loglens.streaming.anomalies import judge

    rnd = random.Random(5)
    hist = []
    for lv in ("INFO", "ERROR"):
        for m in range(40):
            if rnd.random() < 0.8:
                hist.append((T + dt.timedelta(minutes=m), T + dt.timedelta(minutes=m + 1), lv,
                             rnd.choice([5, 6, 7, 8]) if m != 30 else 40, 0))
    history = spark.createDataFrame(hist, jobs.WINDOW_SCHEMA)
    got = {(r.window_start, r.log_level): r.flagged for r in judge(history, 3.0, 5).where(F.minute("window_start") >= 20).collect()}
    for ws, _, lv, c, _ in hist:
        if ws.minute < 20:
            continue
        before = [h[3] for h in hist if h[2] == lv and h[0] < ws]
        sd = stdev(before) if len(before) > 1 else 0
        want = len(before) >= 5 and sd > 0 and abs(c - mean(before)) > 3 * sd
        assert got[(ws, lv)] == want


def test_text_stream_counts_levels_of_landing_files(spark, scratch):
    from loglens.streaming.sources import stream_text_lines

    os.makedirs(f"{scratch}/in/a")
    with open(f"{scratch}/in/a/x.log", "w") as fh:
        fh.write("2024-01-01 00:00:00 INFO a\n\tat x.Y(Y.java:1)\n2024-01-01 00:00:01 WARN b\r\n")
    query = jobs.level_snapshots_job(stream_text_lines(spark, f"{scratch}/in"), f"{scratch}/sink", f"{scratch}/ck")
    assert query.lastProgress is not None
    got = sorted(tuple(r) for r in jobs.level_snapshots(spark, f"{scratch}/sink").collect())
    assert got == [(1, "", 1), (1, "INFO", 1), (1, "WARN", 1)]


def test_stream_job_entry_point_resumes(spark, scratch):
    feed = f"{scratch}/tables/live_lines.parquet"
    _feed(spark, feed, [_line(1, "INFO"), _line(2, "ERROR")])
    args = ["--source", f"{scratch}/tables", "--sink", f"{scratch}/sink", "--checkpoint", f"{scratch}/ck", "--once"]
    jobs.main(args)
    _feed(spark, feed, [_line(3, "ERROR")])
    jobs.main(args)
    got = sorted(tuple(r) for r in jobs.level_snapshots(spark, f"{scratch}/sink").collect())
    assert got == [(1, "ERROR", 1), (1, "INFO", 1), (2, "ERROR", 2), (2, "INFO", 1)]


def test_host_sessions_merge_late_lines_exactly(spark, scratch):
    from loglens.streaming.host_sessions import host_session_sink, read_sessions

    rnd = random.Random(9)
    events = []
    for host in ("a", "b", None):
        t = 0
        for _ in range(60):
            t += rnd.choice([1, 5, 30, 59, 60, 61, 200])
            events.append((host, t, rnd.choice(["INFO", "ERROR"])))
    arrivals = sorted(events, key=lambda e: e[1] + rnd.choice([0, 0, 5, 900, 2700]))
    rows = [(i, T + dt.timedelta(seconds=10_000 + i), h, f"{T + dt.timedelta(seconds=s):%Y-%m-%d %H:%M:%S} {lv} [t] x")
            for i, (h, s, lv) in enumerate(arrivals)]
    feed = f"{scratch}/feed"
    for k in range(0, len(rows), 60):
        _feed(spark, feed, rows[k:k + 60])
    lines = spark.readStream.schema(LIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    run_until_caught_up(lines.writeStream.foreachBatch(host_session_sink(f"{scratch}/state")), f"{scratch}/ck")
    got = sorted(tuple(r) for r in read_sessions(spark, f"{scratch}/state").collect())
    want = []
    for host in ("a", "b"):
        times = sorted((s, lv) for h, s, lv in events if h == host)
        cur = None
        for s, lv in times:
            if cur is None or s - cur[1] > 60:
                if cur:
                    want.append((host, _ts(cur[0]), _ts(cur[1]), cur[2], cur[3]))
                cur = [s, s, 0, 0]
            cur[1] = s
            cur[2] += 1
            cur[3] += lv == "ERROR"
        want.append((host, _ts(cur[0]), _ts(cur[1]), cur[2], cur[3]))
    assert got == sorted(want)


def _ts(s):
    return T + dt.timedelta(seconds=s)


def test_future_dated_line_does_not_drop_lines_on_time(spark, scratch):
    from loglens.streaming import alerts
    from loglens.streaming.anomalies import FLAG_SCHEMA, anomaly_sink

    rows = [(i, _ts(5 * i + 1), "h", f"{_ts(5 * i):%Y-%m-%d %H:%M:%S} ERROR [t] x") for i in range(480)]
    rows.insert(100, (999, rows[100][1], "h", "2031-01-01 00:00:00 ERROR [t] clock runs ahead"))
    feed = f"{scratch}/feed"
    for k in range(0, len(rows), 80):
        _feed(spark, feed, rows[k:k + 80])
    lines = parse_logs(spark.readStream.schema(LIVE_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed))
    writer = counts.windowed_counts(lines).writeStream.outputMode("update")
    run_until_caught_up(writer.foreachBatch(anomaly_sink(f"{scratch}/state", f"{scratch}/flags")), f"{scratch}/ck")
    found = read_latest_rows(spark, f"{scratch}/flags", FLAG_SCHEMA, ["window_start", "log_level"]).collect()
    assert sorted(r.log_count for r in found) == [1] + [12] * 40
    # every earlier minute is in the baseline, those settled since included
    assert sorted(r.baseline_minutes for r in found if r.window_start.year == T.year) == list(range(40))
    writer = alerts.minute_counts(lines).writeStream.outputMode("update")
    run_until_caught_up(writer.foreachBatch(alerts.alert_sink(f"{scratch}/open", f"{scratch}/alerts")), f"{scratch}/ck2")
    alerts.flush_alerts(spark, f"{scratch}/open", f"{scratch}/alerts")
    assert [r.line_count for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()] == [12] * 40


def test_state_of_minutes_does_not_grow_and_a_replay_changes_nothing(spark, scratch):
    from loglens.streaming import alerts
    from loglens.streaming.anomalies import FLAG_SCHEMA, OPEN_SCHEMA, anomaly_sink
    from loglens.streaming.state import BatchState

    def flags():
        return sorted(tuple(r) for r in read_latest_rows(spark, f"{scratch}/flags", FLAG_SCHEMA, ["window_start", "log_level"]).collect())

    def alerted():
        return sorted(tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect())

    volumes = [30 if m == 90 else 11 + m % 3 for m in range(100)]
    by_level = [(_ts(60 * m), _ts(60 * m + 60), "ERROR", _ts(60 * m), n, n) for m, n in enumerate(volumes)]
    by_minute = [(start, end, seen, n, n, end) for start, end, _, seen, n, _ in by_level]
    for k in range(0, 100, 20):
        for _ in range(2):  # the second time as after a failure, with new sinks
            judge = anomaly_sink(f"{scratch}/state", f"{scratch}/flags")
            judge(spark.createDataFrame(by_level[k:k + 20], counts.PART_SCHEMA), k // 20)
            alert = alerts.alert_sink(f"{scratch}/open", f"{scratch}/alerts")
            alert(spark.createDataFrame(by_minute[k:k + 20], alerts.PART_SCHEMA), k // 20)
            seen = flags(), alerted()
            assert seen == (flags(), alerted())
    assert BatchState(f"{scratch}/state/minutes", OPEN_SCHEMA).before(spark).count() < 40
    assert BatchState(f"{scratch}/open", alerts.PART_SCHEMA).before(spark).count() < 40
    found = flags()
    assert [(r[3], r[4], r[7]) for r in found] == [(n, m, m == 90) for m, n in enumerate(volumes)]
    alerts.flush_alerts(spark, f"{scratch}/open", f"{scratch}/alerts")
    assert [r[2] for r in alerted()] == volumes
