"""Template clusters, volume forecasts and the outcome model on hand-made input."""

import datetime as dt
import random

from pyspark.sql import functions as F

from loglens.operators import clusters, forecast, outcomes
from loglens.operators.apps import with_app_id
from loglens.plans import reports

T = dt.datetime(2024, 1, 1)


def test_templates_differing_in_one_word_merge(spark):
    msgs = ["user alice logged in", "user bob logged in", "user carol logged in",
            "disk 7 full", "disk 9 full", "totally different line here", "user alice logged out"]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    got = {r.cluster_template: (r.templates, r.log_count) for r in clusters.template_clusters(df).collect()}
    assert got["user <*> logged in"] == (3, 3)
    assert got["disk <*> full"] == (1, 2)
    assert got["totally different line here"] == (1, 1)
    assert got["user alice logged out"] == (1, 1)
    assert sum(v[1] for v in got.values()) == len(msgs)


def test_forecast_flags_spikes_and_fills_silence(spark):
    counts = [10] * 20 + [60] + [10] * 5 + [0] * 3 + [10] * 2
    rows = [(T + dt.timedelta(minutes=i), "INFO", c) for i, c in enumerate(counts) if c]
    series = spark.createDataFrame(rows, "window_start timestamp_ntz, log_level string, log_count bigint")
    out = {r.window_start: r for r in forecast.volume_forecast(series).collect()}
    assert len(out) == len(counts) - 15
    assert out[T + dt.timedelta(minutes=20)].flagged
    assert out[T + dt.timedelta(minutes=26)].log_count == 0
    assert not out[T + dt.timedelta(minutes=19)].flagged


def test_forecast_watches_a_level_that_falls_silent(spark):
    rows = [(T + dt.timedelta(minutes=i), "INFO", 20) for i in range(40)]
    rows += [(T + dt.timedelta(minutes=i), "WARN", 20) for i in range(20)]
    rows += [(dt.datetime(1, 1, 1), "INFO", 1)]  # a line with a broken clock
    series = spark.createDataFrame(rows, "window_start timestamp_ntz, log_level string, log_count bigint")
    out = {(r.log_level, r.window_start): r for r in forecast.volume_forecast(series).collect()}
    assert out["WARN", T + dt.timedelta(minutes=20)].flagged
    assert out["WARN", T + dt.timedelta(minutes=34)].log_count == 0
    assert ("WARN", T + dt.timedelta(minutes=35)) not in out
    assert not out["INFO", T + dt.timedelta(minutes=39)].flagged


def test_every_silent_minute_can_be_listed(spark):
    rows = [(T, "FATAL", 1), (T + dt.timedelta(days=2), "FATAL", 1), (T + dt.timedelta(days=2, minutes=5), "INFO", 1)]
    series = spark.createDataFrame(rows, "window_start timestamp_ntz, log_level string, log_count bigint")
    out = forecast.with_silent_minutes(forecast.volume_forecast(series), series).collect()
    assert sorted(r.window_start for r in out) == [T + dt.timedelta(minutes=m) for m in range(15, 2 * 1440 + 6)]
    assert {(r.log_count, r.forecast, r.upper) for r in out if r.window_start < T + dt.timedelta(days=2) and r.forecast == 0} == {(0, 0.0, 3.0)}


def test_outcome_model_learns_a_clear_signal(spark):
    rnd = random.Random(11)
    lines, runs = [], []
    for a in range(120):
        app = f"application_1748822400000_{a:04d}"
        failed = a % 3 == 0
        n_err = rnd.randint(20, 30) if failed else rnd.randint(0, 2)
        for i in range(10 + n_err):
            level = "ERROR" if i < n_err else "INFO"
            lines.append((f"h{a % 7}", T + dt.timedelta(seconds=i), level, f"task for {app} step {i}"))
        runs.append((app, "FAILED" if failed else "SUCCEEDED"))
    logs = spark.createDataFrame(lines, "host string, ts timestamp_ntz, log_level string, message string")
    latest = spark.createDataFrame(runs, "app_id string, final_status string")
    pred = outcomes.predict_outcomes(with_app_id(logs), latest).collect()
    assert len(pred) == 120
    held = [r for r in pred if r.holdout]
    assert held and sum(r.final_status == r.predicted_status for r in held) / len(held) >= 0.9


def test_outcome_model_beats_the_commonest_outcome_on_held_out_applications(spark, data_dir):
    held = reports.app_outcome_model(spark, f"{data_dir}/sf0.01").where("holdout")
    right, commonest = held.agg(
        F.avg(F.expr("int(final_status = predicted_status)")), F.avg(F.expr("int(final_status = 'SUCCEEDED')"))
    ).first()
    assert right >= 0.85 > commonest


def test_outcome_model_predicts_running_and_silent_applications(spark):
    apps = [(a, None if a == 0 else "FAILED" if a % 2 else "KILLED") for a in range(60)]
    lines = [(a, None, "disk broken" if status == "FAILED" else None) for a, status in apps if a < 50] + [(None, "INFO", "disk broken")]
    got = outcomes.predict_outcomes(
        spark.createDataFrame(lines, "app long, log_level string, message string"),
        spark.createDataFrame(apps, "app long, final_status string"),
        "app",
    ).collect()
    assert sorted(r.app for r in got) == list(range(60))
    assert {r.predicted_status for r in got if r.app < 50 and r.app % 2} == {"FAILED"}
    assert {r.predicted_status for r in got if r.app % 2 == 0} == {"KILLED"}
    assert next(r.final_status for r in got if r.app == 0) is None


def test_outcome_model_without_finished_applications_predicts_nothing(spark):
    lines = spark.createDataFrame([(1, "INFO", "started")], "app long, log_level string, message string")
    running = spark.createDataFrame([(1, None)], "app long, final_status string")
    assert [(r.app, r.predicted_status, r.confidence) for r in outcomes.predict_outcomes(lines, running, "app").collect()] == [(1, None, None)]
    assert outcomes.predict_outcomes(lines, running.where("false"), "app").count() == 0
