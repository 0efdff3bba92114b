"""Stored tables: re-runs, overlapping inputs and batch-order independence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators.parse import parse_logs
from loglens.operators.trends import timeline
from loglens.plans import tables
from loglens.sources.tables import read_app_runs, read_log_lines


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_is_idempotent_and_merges_overlaps(spark, data_dir, scratch):
    lines = read_log_lines(spark, f"{data_dir}/odd")
    first = lines.where(F.pmod("line_id", F.lit(3)) != 0)
    tables.land_parsed_logs(first, scratch)
    tables.land_parsed_logs(lines, scratch)
    out = tables.land_parsed_logs(lines, scratch)
    expected = parse_logs(lines.dropDuplicates(["line_id"]).where(F.col("value").isNotNull()))
    assert out.count() == out.select("line_id").distinct().count()
    assert _bag(out) == _bag(expected)
    quarantined = tables.read_quarantine(spark, scratch)
    assert quarantined.count() == lines.where(F.col("value").isNull()).select("line_id").distinct().count()


def test_timeline_refresh_in_batches_equals_one_run(spark, data_dir, scratch):
    records = parse_logs(read_log_lines(spark, f"{data_dir}/sf0.001")).where(F.col("value").isNotNull())
    for k in range(3):
        tables.refresh_level_timeline(records.where(F.pmod("line_id", F.lit(3)) == k), scratch)
    again = tables.refresh_level_timeline(records.where(F.pmod("line_id", F.lit(3)) == 1), scratch)
    assert _bag(again) == _bag(timeline(records.dropDuplicates(["line_id"])))


def test_timeline_refresh_counts_each_line_id_once(spark, scratch):
    ids = [0, 1, -1, 7, 8, 32767, 32768, 32769, -32768, -32769, 2**62, -(2**62)]
    for k in range(1, len(ids) + 1):  # every run brings one new id and all earlier ones, twice
        rows = [(i, dt.datetime(2025, 6, 2), "INFO") for i in ids[:k]] * 2 + [(99, None, "INFO")]
        found = tables.refresh_level_timeline(spark.createDataFrame(rows, "line_id long, ts timestamp_ntz, log_level string"), scratch)
        assert [r.log_count for r in found.collect()] == [k]


def test_app_upserts_ignore_order_and_stale_records(spark, data_dir, scratch):
    runs = read_app_runs(spark, f"{data_dir}/odd")
    newest_first = runs.where(F.col("state") != "RUNNING")
    tables.upsert_app_runs(newest_first, f"{scratch}/a")
    a = tables.upsert_app_runs(runs.where(F.col("state") == "RUNNING"), f"{scratch}/a")
    b = tables.upsert_app_runs(runs, f"{scratch}/b")
    assert _bag(a) == _bag(b)
    assert a.count() == runs.select("app_id").distinct().count()


def test_materialized_tables_live_under_the_checkpoint_folder(spark):
    from loglens.operators.checkpoints import checkpoint_root, materialize

    df = materialize(spark.range(3))
    assert sorted(r.id for r in df.collect()) == [0, 1, 2]
    root = checkpoint_root(spark).replace("file:", "")
    assert df.inputFiles() and all(root in f for f in df.inputFiles())


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_timeline_refresh_twice_changes_nothing_in_any_time_zone(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        hours = ["2025-03-09 01:30:00", "2025-03-09 02:30:00", "2025-03-09 03:30:00", "2025-11-02 01:30:00"]  # clocks change
        rows = spark.createDataFrame(list(enumerate(hours)), "line_id long, t string").select(
            "line_id", F.col("t").cast("timestamp_ntz").alias("ts"), F.lit("INFO").alias("log_level")
        )
        for _ in range(2):
            found = tables.refresh_level_timeline(rows, f"{scratch}/timeline").collect()
            assert [r.log_count for r in found] == [1] * 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
