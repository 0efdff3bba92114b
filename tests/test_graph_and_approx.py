"""Connected components against union-find; approximate reports within bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import graph
from loglens.plans import reports


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    sizes = Counter(comp.values())
    return sorted((n, comp[n], sizes[comp[n]]) for n in nodes)


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "h")]
    df = spark.createDataFrame(edges, "src string, dst string")
    both = df.unionByName(df.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    got = sorted(tuple(r) for r in graph.connected_components(both).collect())
    assert got == _union_find(edges)


def test_components_from_logs(spark, data_dir):
    logs = reports.logs(spark, f"{data_dir}/sf0.01")
    edges = [(r.src, r.dst) for r in graph.connection_edges(logs).collect()]
    got = sorted(tuple(r) for r in reports.connection_failure_components(spark, f"{data_dir}/sf0.01").collect())
    assert got == _union_find(edges)


def _exact_quantile(values, q):
    values = sorted(values)
    for i, v in enumerate(values, 1):
        if i >= q * len(values):
            return v
    return values[-1]


def test_approx_reports_within_bounds(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    logs = reports.logs(spark, d)
    exact = {r.log_level: r.n for r in logs.groupBy("log_level").agg(F.count_distinct("message").alias("n")).collect()}
    for r in reports.approx_distinct_messages(spark, d).collect():
        assert abs(r.approx_messages - exact[r.log_level]) <= 0.05 * exact[r.log_level]
    counts = Counter(r.message for r in logs.select("message").collect())
    n = sum(counts.values())
    hitters = {r.message: r.est_count for r in reports.approx_top_messages(spark, d).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in hitters and abs(hitters[m] - c) <= 0.05 * c
        if c < 0.005 * n:
            assert m not in hitters


def test_shipping_lag_quantiles_within_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    rows = reports.logs(spark, d).where(F.col("ts").isNotNull()).select(
        reports.approx.hour_start(F.col("ts")).alias("h"),
        reports.approx.seconds_between(F.col("ts"), F.col("shipped_at")).alias("lag"),
    ).collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.h, []).append(r.lag)
    for r in reports.shipping_lag_quantiles(spark, d).collect():
        lags = by_hour[r.hour_start]
        assert r.lines == len(lags) and math.isclose(r.max_lag, max(lags))
        for q, est in ((0.5, r.p50), (0.99, r.p99)):
            assert _exact_quantile(lags, max(q - 0.01, 0)) <= est <= _exact_quantile(lags, min(q + 0.01, 1))


def test_stratified_sample_bounds_and_seed(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    sizes = {r.log_level: r["count"] for r in reports.logs(spark, d).groupBy("log_level").count().collect()}
    a = reports.sample_lines_by_level(spark, d)
    got = Counter(r.log_level for r in a.collect())
    for level, n in sizes.items():
        f = min(1.0, 1000 / n)
        if n <= 1000:
            assert got[level] == n
        assert abs(got[level] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    b = reports.sample_lines_by_level(spark, d)
    assert sorted(r.line_id for r in a.collect()) == sorted(r.line_id for r in b.collect())
