"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import duration_ms, template
from loglens.functions.timefn import hour_start, minute_bucket, seconds_between

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Size parameter of the mergeable quantile sketches; rank errors stay near 0.2%.
QUANTILE_SKETCH_SIZE = 1600
# Accuracy of percentile_approx: rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, out: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct `col` values per `by`, as DOUBLE."""
    return df.groupBy(*by).agg(
        F.approx_count_distinct(col, rsd=DISTINCT_RSD).cast("double").alias(out)
    )


def distinct_hosts_per_minute(logs: DataFrame) -> DataFrame:
    """Estimated distinct reporting hosts per minute (NULL hosts and times skipped)."""
    rows = logs.where(F.col("ts").isNotNull() & F.col("host").isNotNull()).withColumn(
        "window_start", minute_bucket(F.col("ts")).start
    )
    return approx_distinct(rows, ["window_start"], "host", "approx_hosts")


def heavy_hitters(logs: DataFrame, col: str = "message", support: float = 0.0075, counters: int = 50_000) -> DataFrame:
    """Values holding about `support` of all rows or more, with their estimated counts.

    Every task keeps a frequent-items sketch of at most `counters` values, however
    many there are, and only the sketches are merged, so no value is shuffled by
    itself. An estimate is off by at most a few of the rows that each counter stands
    for: with the defaults well under 0.02% of all rows, which is under 5% of
    the count of any value that holds at least 0.5%.
    """
    most = int(1 / support)
    found = logs.agg(F.expr(f"approx_top_k(`{col}`, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("_n"))
    return found.select(F.inline("top"), "_n").where(F.col("count") >= F.lit(support) * F.col("_n")).select(
        F.col("item").alias(col), F.col("count").cast("double").alias("est_count")
    )


def operation_durations(logs: DataFrame) -> DataFrame:
    """Per hour and message template, how long the operations took that messages tell of.

    `operations`, `mean_ms` and `max_ms` are exact. `p95_ms` comes from a quantile
    sketch of bounded size per group, whose rank is off by well under 1%. Sketches of
    the same template merge, so an hour with most of the lines is no single task.
    """
    stated = logs.where(F.col("ts").isNotNull()).select(
        hour_start(F.col("ts")).alias("hour_start"), template(F.col("message")).alias("template"), duration_ms(F.col("message")).alias("ms")
    )
    return (
        stated.where(F.col("ms").isNotNull())
        .groupBy("hour_start", "template")
        .agg(
            F.count(F.lit(1)).alias("operations"), F.avg("ms").alias("mean_ms"), F.max("ms").alias("max_ms"),
            F.kll_sketch_agg_bigint("ms", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("hour_start", "template", "operations", "mean_ms", "max_ms",
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.95)).cast("double").alias("p95_ms"))
    )


def weighted_quantiles(
    dist: DataFrame, by: Sequence[str], value: str, weight: str, qs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Exact quantiles of a weighted distribution, one row per `by`.

    `dist` holds (by, value, weight) with distinct values per group; the
    quantile at q is the smallest value whose cumulative weight reaches q·n.
    The window runs per group over distinct values only.
    """
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = dist.withColumn("_cum", F.sum(weight).over(w)).withColumn(
        "_n", F.sum(weight).over(Window.partitionBy(*by))
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).cast("double").alias(name)
        for q, name in zip(qs, names)
    ]
    return ranked.groupBy(*by).agg(F.max("_n").cast("bigint").alias("_count"), *picks)


def gap_quantiles(gap_keys: DataFrame) -> DataFrame:
    """Median and tails of the gaps between consecutive lines of each level.

    `gap_keys` comes from `sessions.second_counts`: lines per (level, second)
    with the level's previous occupied second. The first line of a second has
    the gap to that previous second, every other line of the second a gap of
    0, so the exact distribution needs no line-level work.
    """
    first = gap_keys.where(F.col("prev_second").isNotNull()).select(
        "log_level",
        seconds_between(F.col("prev_second"), F.col("ts")).alias("gap"),
        F.lit(1).cast("bigint").alias("w"),
    )
    rest = gap_keys.select(
        "log_level", F.lit(0.0).alias("gap"), (F.col("log_count") - 1).cast("bigint").alias("w")
    ).where(F.col("w") > 0)
    dist = first.unionByName(rest).groupBy("log_level", "gap").agg(F.sum("w").alias("w"))
    q = weighted_quantiles(dist, ["log_level"], "gap", "w", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("log_level", F.col("_count").alias("gaps"), "p50", "p90", "p99")


def shipping_lag_quantiles(logs: DataFrame) -> DataFrame:
    """Per hour of event time: lines, approximate median and p99 lag, exact max."""
    rows = logs.where(F.col("ts").isNotNull()).select(
        hour_start(F.col("ts")).alias("hour_start"),
        seconds_between(F.col("ts"), F.col("shipped_at")).alias("lag"),
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max("lag").alias("max_lag"),
    ).select("hour_start", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_lag")


def stratified_sample(
    logs: DataFrame, by: str = "log_level", per_group: int = 1000, seed: int = 42
) -> DataFrame:
    """Bernoulli sample keeping about `per_group` rows of each `by` value.

    Each row is kept with probability min(1, per_group / n) of its group, so
    groups at or below `per_group` rows are complete. Group sizes come from a
    partial aggregate. For the level (at most seven values) the per-group
    rates are broadcast, which also ties each row's random draw to its scan
    position, so a seed repeats the sample; other keys are joined as Spark
    chooses.
    """
    sizes = logs.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    rates = sizes.select(by, F.least(F.lit(1.0), F.lit(float(per_group)) / F.col("_n")).alias("_f"))
    cols = logs.columns
    rates = rates.withColumnRenamed(by, "_key")
    if by == "log_level":
        rates = F.broadcast(rates)
    keyed = logs.join(rates, logs[by].eqNullSafe(F.col("_key")), "inner")
    return keyed.where(F.rand(seed) < F.col("_f")).select(*cols)
