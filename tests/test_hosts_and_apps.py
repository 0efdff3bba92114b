"""Log volume joined with the host inventory and with application records, on hand-made rows."""

import datetime as dt

import pytest

from loglens.operators import apps, inventory

T = dt.datetime(2025, 6, 2)
APP = "application_1748822400000_0001"


@pytest.fixture(scope="module")
def hosts(spark):
    rows = [("a", "r1", "worker", "x", None), ("b", "r1", "worker", "x", None), ("c", "r2", "master", "x", None), ("d", "r2", "worker", "x", T)]
    return spark.createDataFrame(rows, "host string, rack string, role string, cluster string, decommissioned_at timestamp_ntz")


@pytest.fixture(scope="module")
def logs(spark):
    rows = [
        (1, "a", T, "INFO", f"start {APP}"),
        (2, "a", T + dt.timedelta(seconds=59), "INFO", "idle"),
        (3, "B ", T + dt.timedelta(seconds=60), "ERROR", f"later {APP}"),
        (5, None, T + dt.timedelta(seconds=30), "FATAL", f"second by id {APP}"),
        (4, "zz", T + dt.timedelta(seconds=30), "ERROR", f"first {APP}"),
        (6, "a", None, "ERROR", f"without time {APP}"),
    ]
    return spark.createDataFrame(rows, "line_id long, host string, ts timestamp_ntz, log_level string, message string")


def test_silent_hosts_are_in_service_and_wrote_nothing_under_any_spelling(logs, hosts):
    assert [tuple(r) for r in inventory.silent_hosts(logs, hosts).collect()] == [("c", "master", "r2")]


def test_unknown_hosts_say_whether_cleaning_helps(logs, hosts):
    assert {tuple(r) for r in inventory.unknown_hosts(logs, hosts).collect()} == {("B ", 1, True), ("zz", 1, False), (None, 1, False)}


def test_roles_come_from_exact_host_names(logs, hosts):
    assert {tuple(r) for r in inventory.role_level_timeline(logs, hosts).collect()} == {
        (T, "worker", "INFO", 2), (T, "unknown", "FATAL", 1), (T, "unknown", "ERROR", 1), (T + dt.timedelta(minutes=1), "unknown", "ERROR", 1),
    }


def test_rollup_has_subtotals_at_each_depth(logs, hosts):
    found = {tuple(r) for r in inventory.level_rollup(logs, hosts).collect()}
    assert {(0, None, None, None, "ERROR", 3), (1, "unknown", None, None, "ERROR", 2), (2, "x", "worker", None, "INFO", 2),
            (3, "x", "worker", "a", "INFO", 2), (3, "unknown", "unknown", "", "FATAL", 1)} <= found
    assert {sum(r[5] for r in found if r[0] == depth) for depth in range(4)} == {6}


def test_first_error_is_the_earliest_timed_one_and_ties_go_to_the_least_id(logs):
    assert [(r.app_id, r.line_id) for r in apps.first_error_per_app(logs).collect()] == [(APP, 4)]


def test_applications_without_lines_keep_their_row(spark, logs):
    latest = spark.createDataFrame([(APP, "u", "FINISHED", "FAILED"), ("application_1_1", "u", "RUNNING", None)],
                                   "app_id string, user_name string, state string, final_status string")
    found = {r.app_id: (r.lines, r.error_lines, r.first_ts, r.last_ts) for r in apps.app_log_summary(logs, latest).collect()}
    assert found == {APP: (5, 4, T, T + dt.timedelta(seconds=60)), "application_1_1": (0, 0, None, None)}
    assert {tuple(r) for r in apps.user_app_outcomes(latest).collect()} == {("u", "FAILED", 1), ("u", None, 1)}
