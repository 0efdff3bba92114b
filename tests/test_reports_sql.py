"""Every report against its expected-result SQL in DuckDB, on the smallest and the odd tables."""

import pytest

from compare import diff_bags, duck, rows_of_duck, rows_of_spark
from loglens.plans import report_sql, reports
from loglens.streaming import jobs
from loglens.streaming import report_sql as stream_sql

BATCH = sorted(
    n[:-4].lower() for n in dir(report_sql) if n.endswith("_SQL") and not n.startswith("PARSED")
)
STREAM = sorted(
    n[:-4].lower() for n in dir(stream_sql) if n.endswith("_SQL") and not n.startswith("PARSED")
)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_report_matches_sql(spark, data_dir, tables, name):
    folder = f"{data_dir}/{tables}"
    df = getattr(reports, name)(spark, folder)
    cols, want = rows_of_duck(duck(folder), getattr(report_sql, f"{name.upper()}_SQL"))
    assert df.columns == cols
    assert diff_bags(rows_of_spark(df), want) == ""


@pytest.mark.parametrize("name", STREAM)
def test_stream_result_matches_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    df = getattr(jobs, name)(spark, folder)
    cols, want = rows_of_duck(duck(folder), getattr(stream_sql, f"{name.upper()}_SQL"))
    assert df.columns == cols
    assert diff_bags(rows_of_spark(df), want) == ""


def test_counts_sum_to_row_count(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = reports.logs(spark, folder).count()
    for name in ("level_distribution", "host_level_distribution", "session_summary"):
        assert reports_sum(getattr(reports, name)(spark, folder)) == total
    rollup = reports.level_rollup(spark, folder)
    for depth in range(4):
        assert reports_sum(rollup.where(f"depth = {depth}")) == total


def reports_sum(df):
    return sum(r.log_count for r in df.select("log_count").collect())
