"""Searches, top-k ties, windows and anomaly bounds on hand-written rows."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from loglens.operators import anomalies, frequency, search, trends


def _msgs(spark, messages):
    """Records with made-up messages, one per entry."""
    return spark.createDataFrame(
        [(i, m, "INFO", None) for i, m in enumerate(messages)],
        "line_id bigint, message string, log_level string, ts timestamp_ntz",
    )


def test_union_double_counts_and_distinct_keeps_first(spark):
    df = _msgs(spark, ["2 failures", "FAILED TO RENEW LEASE", "Failed to renew lease after failures", "one failure"])
    union = search.match_patterns(df)
    assert sorted(r.pattern_name for r in union.collect()) == ["failures", "failures", "lease", "lease"]
    distinct = search.match_patterns(df, distinct=True)
    assert sorted((r.line_id, r.pattern_name) for r in distinct.collect()) == [
        (0, "failures"), (1, "lease"), (2, "lease"),
    ]


def test_search_folds_ascii_case_only(spark):
    df = _msgs(spark, ["Unregistering x", "REGISTERING y", "regİstering z", "registeri"])
    assert sorted(r.line_id for r in search.search(df, "Registering").collect()) == [0, 1]


def test_match_count_is_zero_row_when_nothing_matches(spark):
    assert [tuple(r) for r in search.match_count(_msgs(spark, ["a"]), "zzz").collect()] == [(0,)]


def test_pattern_counts_report_zero(spark):
    got = {r.pattern_name: r.log_count for r in search.pattern_counts(_msgs(spark, ["2 failures"])).collect()}
    assert got == {"lease": 0, "failures": 1}


def test_top_k_ties_by_message_and_label(spark):
    df = _msgs(spark, ["b", "b", "a", "a", "c"])
    top = frequency.top_messages(df, k=1)
    assert [tuple(r) for r in top.collect()] == [("a", 2)]
    assert [r.short_message for r in frequency.shorten(top).collect()] == ["a..."]
    long = frequency.shorten(frequency.top_messages(_msgs(spark, ["x" * 60, ""]), 2))
    assert sorted(r.short_message for r in long.collect()) == ["...", "x" * 50 + "..."]


def test_window_edges(spark):
    rows = [(dt.datetime(2024, 1, 1, 10, 0, 59), "INFO"), (dt.datetime(2024, 1, 1, 10, 1, 0), "INFO"), (None, "INFO")]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, log_level string")
    got = sorted(tuple(r) for r in trends.timeline(df).collect())
    assert got == [
        (dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 1), "INFO", 1),
        (dt.datetime(2024, 1, 1, 10, 1), dt.datetime(2024, 1, 1, 10, 2), "INFO", 1),
    ]


ANOMALY_SERIES = {
    "ERROR": [1, 1, 1, 1, 1, 7],
    "INFO": [7, 7, 7, 7, 7, 1],
    "WARN": [1, 1, 1, 1, 100],
    "DEBUG": [3, 3, 3],
    "FATAL": [5],
}


def test_anomaly_bounds_by_level(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [
        (base + dt.timedelta(minutes=i), base + dt.timedelta(minutes=i + 1), lv, c)
        for lv, counts in ANOMALY_SERIES.items()
        for i, c in enumerate(counts)
    ]
    series = spark.createDataFrame(rows, "window_start timestamp_ntz, window_end timestamp_ntz, log_level string, log_count bigint")
    stats = {r.log_level: (r.mean_count, r.stddev_count) for r in anomalies.volume_stats(series).collect()}
    assert stats["ERROR"][0] == pytest.approx(2) and stats["ERROR"][1] == pytest.approx(2.449490, abs=1e-6)
    assert stats["WARN"][1] == pytest.approx(44.274146, abs=1e-6)
    assert stats["DEBUG"][1] == 0 and stats["FATAL"][1] is None
    flagged = sorted((r.log_level, r.log_count) for r in anomalies.anomalies(series).collect())
    assert flagged == [("ERROR", 7), ("INFO", 1)]


def test_bounds_exactly_on_the_line_are_not_flagged(spark):
    df = spark.createDataFrame([(5, 3.0, 1.0), (1, 3.0, 1.0), (6, 3.0, 1.0)], "c long, m double, s double")
    got = sorted(r.c for r in df.where(anomalies.outside_bounds("c", "m", "s", 2.0)).collect())
    assert got == [6]


def test_bursts_join_adjacent_minutes(spark):
    base = dt.datetime(2024, 1, 1)
    mins = [0, 1, 2, 5, 7, 8]
    rows = [(base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m + 1), 10) for m in mins]
    df = spark.createDataFrame(rows, "window_start timestamp_ntz, window_end timestamp_ntz, log_count bigint")
    got = sorted((r.burst_start.minute, r.minutes, r.log_count) for r in anomalies.bursts(df).collect())
    assert got == [(0, 3, 30), (5, 1, 10), (7, 2, 20)]


def test_keyword_frequency_counts_tokens_and_lines(spark):
    df = _msgs(spark, ["Disk disk DISK ok", "disk full", "ab ÉTÉ été"])
    got = {r.word: (r.token_count, r.line_count) for r in frequency.keyword_frequency(df).collect()}
    assert got["disk"] == (4, 2) and got["full"] == (1, 1) and got["été"] == (2, 1) and "ok" not in got


def test_templates_mask_digit_runs(spark):
    df = _msgs(spark, ["took 31 ms on node-7", "took 5 ms on node-9", ""])
    got = sorted(tuple(r) for r in frequency.message_templates(df).collect())
    assert got == [("INFO", "", 1, 1), ("INFO", "took <*> ms on <*>", 2, 2)]


def test_exception_names(spark):
    lines = [
        "java.io.IOException: boom", "Caused by: a.b.FooError", "\tat x.y.Z(Z.java:1)",
        "x.YException.more", "NoDots Exception", "app.BadExceptionX here", None,
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(tuple(r) for r in frequency.exception_counts(df).collect())
    assert got == [("a.b.FooError", 1, 1), ("java.io.IOException", 1, 0)]


def test_logger_names(spark):
    df = _msgs(spark, ["io.grid.Foo: hi", "plain: text", "io.grid.Foo:no space", "a.b: c: d"])
    got = sorted((r.logger, r.log_count) for r in frequency.logger_counts(df).collect())
    assert got == [("", 2), ("a.b", 1), ("io.grid.Foo", 1)]


def test_timeline_sum_equals_timed_rows(spark, data_dir):
    from loglens.plans import reports

    tl = reports.level_timeline(spark, f"{data_dir}/sf0.001")
    logs = reports.logs(spark, f"{data_dir}/sf0.001")
    assert tl.agg(F.sum("log_count")).first()[0] == logs.where(F.col("ts").isNotNull()).count()


def test_correlation_counts_silent_minutes(spark):
    at = [dt.datetime(2024, 1, 1, 0, m) for m in (0, 1, 4)]
    series = spark.createDataFrame(list(zip(at, (1, 2, 0), (2, 3, 1))), "m timestamp_ntz, a bigint, b bigint")
    got = anomalies.series_correlation(series).first()
    assert (got.minutes, got.lease_lines, got.failure_lines) == (5, 3, 6)
    assert got.correlation == pytest.approx(statistics.correlation([1, 2, 0, 0, 0], [2, 3, 0, 0, 1]))
    old = spark.createDataFrame([(dt.datetime(1, 1, 1), 0, 1)], series.schema)
    assert anomalies.series_correlation(series.unionByName(old)).first().minutes > 10**9
    same = series.select("m", F.lit(1).alias("a"), "b")
    assert anomalies.series_correlation(same).first().correlation is not None  # silent minutes differ from the others
    assert anomalies.series_correlation(same.where("m < '2024-01-01 00:02:00'")).first().correlation is None
    assert tuple(anomalies.series_correlation(series.where("false")).first()) == (0, None, None, None)
