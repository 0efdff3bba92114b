"""Plan shape: no Python in the hot path, filters and columns pushed to the scan,
no unpartitioned exchange over raw lines, and the bounded broadcast where promised."""

import pytest

from loglens.plans import reports

ROW_LEVEL = ["parse_logs", "level_distribution", "level_timeline", "top_messages", "keyword_search",
             "combined_failures", "volume_anomalies", "level_gaps", "sessionize", "multiline_records",
             "level_transitions", "host_level_distribution", "message_templates"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ROW_LEVEL)
def test_no_python_udfs(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["level_gaps", "sessionize", "global_gaps", "level_transitions",
                                  "multiline_records", "top_messages_per_host"])
def test_no_single_partition_exchange_over_lines(spark, data_dir, name):
    """The only unpartitioned exchanges allowed sit over per-bucket totals (one row per day)."""
    lines = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "Aggregate(key" in below and "=[_bucket" in below, below


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.level_distribution(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<value:string>" in plan


def test_host_filter_is_pushed_to_scan(spark, data_dir):
    plan = _plan(reports.host_volume_anomalies(spark, f"{data_dir}/sf0.001"))
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(host)" in pushed


def test_level_statistics_are_broadcast(spark, data_dir):
    plan = _plan(reports.volume_anomalies(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastExchange" in plan


def test_top_k_keeps_only_k_rows_per_task(spark, data_dir):
    plan = _plan(reports.top_messages(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
