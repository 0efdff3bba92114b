"""What comes before errors, what bursts consist of, queue load, stated durations and new kinds of error."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.functions.text import duration_ms
from loglens.operators import approx, incidents, queues
from loglens.operators.parse import parse_logs
from loglens.plans import reports
from loglens.sources.tables import LIVE_LINES_SCHEMA
from loglens.streaming.new_errors import new_error_sink, read_new_errors

T = dt.datetime(2024, 1, 1)


def made_up_logs(spark, rows):
    """Parsed lines of the given (host, seconds after the start, level, text); the text is made up."""
    values = [(host, f"{T + dt.timedelta(seconds=s)} {level} {text}") for host, s, level, text in rows]
    return parse_logs(spark.createDataFrame(values, "host string, value string").repartition(3))


def test_warnings_count_from_1_to_60_seconds_before_an_error(spark):
    warnings = [("Node-A ", 100, "WARN", "disk slow"), ("node-a", 100, "WARN", "disk slow"), ("b", 100, "WARN", "disk slow"), (None, 159, "WARN", "x")]
    errors = [(" NODE-a", second, "ERROR", f"lost {second}") for second in (99, 100, 101, 160, 161)] + [("c", 101, "FATAL", "gone"), (None, 101, "ERROR", "lost 1")]
    found = incidents.error_precursors(made_up_logs(spark, warnings + errors)).collect()
    assert [tuple(row) for row in found] == [("disk slow", "lost <*>", 2, 5, 0.4, pytest.approx(1 / 3), pytest.approx(1.2))]


def test_precursors_equal_comparing_all_lines(spark):
    choose = random.Random(4)
    rows = [(choose.choice("ab"), choose.randrange(900), choose.choice(["WARN", "ERROR", "FATAL", "INFO"]), choose.choice(["x", "y", "z z"])) for _ in range(400)]
    expected = defaultdict(int)
    for host, second, level, text in rows:
        if level in ("ERROR", "FATAL"):
            for kind in {t for h, s, l, t in rows if h == host and l == "WARN" and 1 <= second - s <= 60}:
                expected[kind, text] += 1
    found = incidents.error_precursors(made_up_logs(spark, rows)).collect()
    assert {(row.warning_template, row.error_template): row.preceded_errors for row in found} == expected


def test_kinds_of_a_burst_add_up_to_it(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    bursts = {row.burst_start: row.log_count for row in reports.error_bursts(spark, folder).collect()}
    kinds = reports.incident_report(spark, folder).groupBy("burst_start").agg(F.sum("log_count").alias("n"), F.sum("burst_share").alias("share"))
    found = {row.burst_start: (row.n, round(row.share, 9)) for row in kinds.collect()}
    assert bursts and found == {start: (n, 1) for start, n in bursts.items()}


def test_without_lines_outside_bursts_nothing_is_usual(spark):
    logs = made_up_logs(spark, [("a", 5, "ERROR", "application_1234567890123_0001 died"), ("b", 70, "ERROR", "other")])
    bursts = spark.createDataFrame([(T, T + dt.timedelta(minutes=2), 2)], "burst_start timestamp_ntz, burst_end timestamp_ntz, minutes long")
    found = {row.template: (row.log_count, row.host_count, row.app_count, row.burst_share, row.usual_share) for row in incidents.incident_report(logs, bursts).collect()}
    assert found == {"<*> died": (1, 1, 1, 0.5, None), "other": (1, 1, 0, 0.5, None)}
    assert incidents.incident_report(logs, bursts.limit(0)).count() == 0


def test_queue_load_from_change_to_change(spark):
    def at(hours):
        return None if hours is None else T + dt.timedelta(hours=hours)

    runs = [("Default ", 1, 3, 10), ("default", 2, 3, 1), (" DEFAULT", 3, 40, 5), ("default", 50, None, 2), ("default", 60, 60, 9), ("etl", 1, 2, 1), ("etl", 2, 3, 1)]
    latest = spark.createDataFrame([(q, at(a), at(b), n) for q, a, b, n in runs], "queue string, submitted_at timestamp_ntz, finished_at timestamp_ntz, containers int")
    found = sorted(tuple(row) for row in queues.queue_load(latest).collect())
    assert found == [
        ("default", at(1), at(2), 1, 10), ("default", at(2), at(3), 2, 11), ("default", at(3), at(40), 1, 5), ("default", at(50), None, 1, 2),
        ("etl", at(1), at(2), 1, 1), ("etl", at(2), at(3), 1, 1),
    ]


@pytest.mark.parametrize(
    "message, expected",
    [("took 12 ms", 12), ("took 12ms, then 3 seconds", 12), ("3 seconds", 3000), ("1.5 seconds", None), ("x12 ms", None), ("12 msec", None),
     ("12  ms", None), ("1234567890123 ms", None), ("in -7 ms", 7), ("12 MS or 4 ms", 4), ("", None)],
)
def test_stated_durations(spark, message, expected):
    assert spark.createDataFrame([(message,)], "m string").select(duration_ms(F.col("m"))).first()[0] == expected


def test_duration_quantiles_stay_within_a_percent(spark):
    choose = random.Random(9)
    took = [int(choose.lognormvariate(5, 2)) for _ in range(20000)] + [7]
    logs = made_up_logs(spark, [("a", 0, "INFO", f"Done in {ms} ms") for ms in took] + [("a", 3600, "INFO", "Done in 2 seconds"), ("a", 0, "INFO", "Done")])
    first, second = approx.operation_durations(logs).orderBy("hour_start").collect()
    ranked = sorted(took)
    assert (first.template, first.operations, first.max_ms) == ("Done in <*> ms", len(took), ranked[-1])
    assert first.mean_ms == pytest.approx(sum(took) / len(took))
    assert ranked[int(0.94 * len(took))] <= first.p95_ms <= ranked[int(0.96 * len(took)) + 1]
    assert (second.template, second.operations, second.mean_ms, second.p95_ms) == ("Done in <*> seconds", 1, 2000, 2000)


def test_heavy_hitters_among_many_rare_messages(spark):
    counts = {f"common {i}": 1000 * i for i in range(1, 6)}
    rare = spark.range(200_000).select(F.concat(F.lit("rare "), F.col("id")).alias("message"))
    common = spark.createDataFrame(list(counts.items()), "message string, n int").select("message", F.explode(F.sequence(F.lit(1), "n"))).select("message")
    logs = rare.unionByName(common).repartition(5)
    found = {row.message: row.est_count for row in approx.heavy_hitters(logs).collect()}
    assert set(found) == {"common 2", "common 3", "common 4", "common 5"}  # of 215,000 rows, 0.75% are 1,613
    assert all(abs(n - counts[message]) < 0.05 * counts[message] for message, n in found.items())
    assert "hashpartitioning(message" not in approx.heavy_hitters(logs)._jdf.queryExecution().toString()


def made_up_feed(spark, rows):
    return spark.createDataFrame([(seq, T, "h", f"2024-01-01 00:00:00 {level} {text}") for seq, level, text in rows], LIVE_LINES_SCHEMA)


def test_a_kind_of_error_raises_one_alert_ever(spark, scratch):
    alerts, known = f"{scratch}/alerts", f"{scratch}/known"
    assert read_new_errors(spark, alerts).count() == 0
    first = made_up_feed(spark, [(3, "ERROR", "lost 3"), (2, "FATAL", "lost 2"), (4, "INFO", "new"), (5, "ERROR", "gone")])
    later = made_up_feed(spark, [(6, "ERROR", "gone"), (7, "ERROR", "lost 7"), (8, "ERROR", "fresh"), (9, "ERROR", "fresh")])
    sink = new_error_sink(alerts, known)
    sink(first, 0)
    sink(later, 1)
    sink = new_error_sink(alerts, known)  # restarted, with the last batch replayed
    sink(later, 1)
    for batch_id in range(2, 8):
        sink(later, batch_id)
    sink(made_up_feed(spark, [(20, "ERROR", "last")]), 8)
    found = sorted((row.seq, row.template, row.log_level) for row in read_new_errors(spark, alerts).collect())
    assert found == [(2, "lost <*>", "FATAL"), (5, "gone", "ERROR"), (8, "fresh", "ERROR"), (20, "last", "ERROR")]
