"""Parsing edge cases: three independent leftmost searches, nothing dropped."""

import datetime as dt

import pytest

from loglens import parse_logs

AT = "2024-01-01 10:00:00"
T0 = dt.datetime(2024, 1, 1, 10, 0, 0)

# Log lines made up for the test, several deliberately malformed.
CASES = [
    (f"{AT},978 INFO [main] app.Boot: ready", T0, "INFO", "app.Boot: ready"),
    (f"{AT} WARN no thread", T0, "WARN", "no thread"),
    (f"{AT} INFO [main] saw ERROR twice", T0, "INFO", "saw ERROR twice"),
    (f"{AT} DEBUG [pool[1]] got [x] back", T0, "DEBUG", "got [x] back"),
    (f"{AT} TRACE [a [b] c] text", T0, "TRACE", "c] text"),
    (f"{AT} INFO  [main] padded", T0, "INFO", " [main] padded"),
    (f"{AT} INFO [main]", T0, "INFO", "[main]"),
    (f"{AT} ERROR: colon", T0, "ERROR", ""),
    (f"{AT} WARNING disk low", T0, "", ""),
    (f"{AT} info lower case", T0, "", ""),
    (f"{AT} SYSINFO cpu", T0, "", "cpu"),
    ("FATAL [main] no time", None, "FATAL", "no time"),
    ("2024-01-01T10:00:00 INFO iso", None, "INFO", "iso"),
    ("2024-02-30 10:00:00 INFO bad date", None, "INFO", "bad date"),
    ("2024-02-30 10:00:00 then 2024-01-01 10:00:00 INFO first invalid wins", None, "INFO",
     "first invalid wins"),
    ("    at app.Task.run(Task.java)", None, "", ""),
    ("", None, "", ""),
    (None, None, "", ""),
    (f"\ufeff{AT} INFO bom first", T0, "INFO", "bom first"),
    (f"{AT} INFO ends with cr\r", T0, "INFO", "ends with cr"),
    (f"{AT} INFO stops at\u2028separator", T0, "INFO", "stops at"),
    (f"{AT} éINFO x WARN y", T0, "WARN", "x WARN y"),
    (f"{AT} INFO_X DEBUG z", T0, "DEBUG", "z"),
    (f"{AT} INFO\tTabbed", T0, "INFO", "Tabbed"),
    (f"{AT} ERROR [t] ünïcödé 名前", T0, "ERROR", "ünïcödé 名前"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(CASES)], "i int, value string")
    return {r.i: r for r in parse_logs(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fields(parsed, i):
    _, ts, level, message = CASES[i]
    row = parsed[i]
    assert (row.ts, row.log_level, row.message) == (ts, level, message)


def test_keeps_input_columns_and_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "line_id bigint, value string")
    out = parse_logs(df)
    assert out.columns == ["line_id", "value", "ts", "log_level", "message"]
    assert out.count() == 3


def test_types(spark):
    df = parse_logs(spark.createDataFrame([("x",)], "value string"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "timestamp_ntz", "string", "string",
    ]


def test_no_python_udfs_in_plan(spark):
    df = parse_logs(spark.createDataFrame([("x",)], "value string"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
