"""Gaps and sessions: hand-written cases and brute-force comparisons."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from loglens.operators import sessions

BASE = dt.datetime(2024, 1, 1)


def _t(s):
    return None if s is None else BASE + dt.timedelta(seconds=s)


# (line_id, t, level, gap_seconds, session_id)
SESSION_CASE = [
    (1, 0, "INFO", None, 0),
    (2, 0, "WARN", None, 0),
    (3, 5, "ERROR", None, 0),
    (4, 60, "INFO", 60, 0),
    (5, 69, "INFO", 9, 0),
    (6, 70, "INFO", 1, 2),
    (7, 70, "WARN", 70, 2),
    (8, 70, "ERROR", 65, 2),
    (9, 131, "INFO", 61, 3),
    (10, 500, "FATAL", None, 3),
    (11, None, "INFO", None, 0),
]


def _frame(spark, rows):
    return spark.createDataFrame(
        [(i, _t(t), lv) for i, t, lv, *_ in rows], "line_id bigint, ts timestamp_ntz, log_level string"
    )


def test_sessionize_case(spark):
    out = {r.line_id: r for r in sessions.sessionize(_frame(spark, SESSION_CASE)).collect()}
    for line_id, _, _, gap, sid in SESSION_CASE:
        assert (out[line_id].gap_seconds, out[line_id].session_id) == (gap, sid), line_id


def test_summary_case(spark):
    counts = sessions.session_counts(_frame(spark, SESSION_CASE))
    got = sorted(tuple(r) for r in sessions.session_summary(counts).collect())
    assert got == [(0, 6, _t(0), _t(69)), (2, 3, _t(70), _t(70)), (3, 2, _t(131), _t(500))]


def test_summary_from_rows_equals_summary_from_counts(spark):
    df = _frame(spark, SESSION_CASE)
    a = sorted(tuple(r) for r in sessions.session_summary(sessions.sessionize(df), weight=None).collect())
    b = sorted(tuple(r) for r in sessions.session_summary(sessions.session_counts(df)).collect())
    assert a == b


def _brute_gaps(rows, by_level):
    """Plain definition: lag over (ts, line_id) within the group, copies in any order."""
    out = []
    timed = sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1], r[0]))
    last = {}
    for r in timed:
        key = r[2] if by_level else None
        prev = last.get(key)
        out.append((r[0], r[1], r[2], prev, None if prev is None else int((r[1] - prev).total_seconds())))
        last[key] = r[1]
    out += [(r[0], None, r[2], None, None) for r in rows if r[1] is None]
    return sorted(out, key=repr)


def _brute_sessions(gapped, gap):
    breaks = sorted(r[1] for r in gapped if r[4] is not None and r[4] > gap)
    res = []
    for r in gapped:
        sid = 0 if r[1] is None else sum(1 for b in breaks if b <= r[1])
        res.append((*r, sid))
    return sorted(res, key=repr)


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.05 else _t(rnd.choice([rnd.randint(0, 4000), rnd.randint(0, 86400 * 3)]))
        lv = rnd.choice(["INFO", "INFO", "WARN", "ERROR", "", "FATAL"])
        rows.append((rnd.randint(0, n // 2), t, lv))
    # repeated rows: exact copies of some lines
    rows += [rows[j] for j in rnd.sample(range(len(rows)), 40)]
    dedup = {}
    for r in rows:
        dedup.setdefault(r[0], r)
    return [dedup[r[0]] for r in rows]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("by_level", [True, False])
def test_gaps_equal_plain_definition(spark, seed, by_level):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp_ntz, log_level string")
    gap_by = ("log_level",) if by_level else ()
    got = sorted(
        (tuple(r) for r in sessions.with_gaps(df, gap_by=gap_by).select(
            "line_id", "ts", "log_level", "prev_ts", "gap_seconds").collect()),
        key=repr,
    )
    assert got == _brute_gaps(rows, by_level)


@pytest.mark.parametrize("seed", [4, 5])
def test_sessions_equal_plain_definition(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp_ntz, log_level string")
    got = sorted(
        (tuple(r) for r in sessions.sessionize(df, 60).select(
            "line_id", "ts", "log_level", "prev_ts", "gap_seconds", "session_id").collect()),
        key=repr,
    )
    assert got == _brute_sessions(_brute_gaps(rows, True), 60)


def test_group_of_copies_has_one_first_line(spark):
    rows = [(7, _t(10), "INFO")] * 10 + [(8, _t(200), "INFO")] * 2 + [(9, None, "INFO")] * 5
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp_ntz, log_level string")
    out = sessions.with_gaps(df).collect()
    assert len(out) == 17
    line7 = sorted((r.gap_seconds is None, r.gap_seconds) for r in out if r.line_id == 7)
    assert line7 == [(False, 0)] * 9 + [(True, None)]
    line8 = sorted(r.gap_seconds for r in out if r.line_id == 8)
    assert line8 == [0, 190]


def test_activity_sessions(spark):
    rows = [("h1", _t(0)), ("h1", _t(60)), ("h1", _t(121)), ("h2", _t(5)), (None, _t(1)), ("h1", None)]
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz").withColumn("log_level", F.lit("ERROR"))
    got = sorted(tuple(r) for r in sessions.activity_sessions(df, "host").collect())
    assert got == [("h1", _t(0), _t(60), 2), ("h1", _t(121), _t(121), 1), ("h2", _t(5), _t(5), 1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "line_id bigint, ts timestamp_ntz, log_level string")
    assert sessions.sessionize(df).count() == 0
    assert sessions.session_summary(sessions.session_counts(df)).count() == 0


def test_lag_keeps_null_values_of_the_previous_row(spark):
    from loglens.operators.ordered import lag_in_order

    rows = [("g", 1, "a"), ("g", 2, None), ("g", 3, "c"), ("g", 4, "d"), ("h", 1, None), ("h", 5, "e")]
    df = spark.createDataFrame(rows, "g string, pos long, v string")
    out = lag_in_order(df, ["g"], ["pos"], F.floor(F.col("pos") / 2), "v", "prev")
    got = sorted((r.g, r.pos, r.prev) for r in out.collect())
    assert got == [("g", 1, None), ("g", 2, "a"), ("g", 3, None), ("g", 4, "c"), ("h", 1, None), ("h", 5, None)]


def test_untimed_lines_stay_in_session_zero_beside_times_before_1970(spark):
    old = dt.datetime(1969, 12, 25)
    rows = [(i, old + dt.timedelta(minutes=5 * i), "INFO") for i in range(200)] + [(1000 + i, None, "INFO") for i in range(500)]
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp_ntz, log_level string")
    out = sessions.sessionize(df).collect()
    assert {(r.session_id, r.gap_seconds) for r in out if r.ts is None} == {(0, None)}
    assert sorted(r.session_id for r in out if r.ts is not None) == list(range(200))


def test_sessions_without_a_tiebreak_column(spark):
    df = _frame(spark, SESSION_CASE).drop("line_id")
    got = sorted((r.ts is None, r.session_id) for r in sessions.sessionize(df, tiebreak=None).collect())
    assert got == sorted((t is None, sid) for _, t, _, _, sid in SESSION_CASE)


def test_lines_are_shuffled_once(spark):
    wide = _frame(spark, SESSION_CASE).withColumn("value", F.concat("log_level", F.lit(" text")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = sessions.sessionize(wide)._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = query.explainString(mode)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[[^\]]*value#", plan)) == 1


@pytest.mark.parametrize("seed", [6, 7])
def test_stored_counts_spare_another_pass_over_the_lines(spark, monkeypatch, seed):
    lines = spark.createDataFrame(_random_rows(seed), "line_id bigint, ts timestamp_ntz, log_level string")
    lines = lines.unionByName(_frame(spark, [(900, 70, None), (901, None, None), (901, None, None)]))
    want = sorted((tuple(r) for r in sessions.sessionize(lines).collect()), key=repr)
    counts = sessions.session_counts(lines)
    monkeypatch.delattr(sessions, "materialize")  # the seconds of the lines are neither collected nor stored again
    assert sorted((tuple(r) for r in sessions.sessionize(lines, counts=counts).collect()), key=repr) == want
