"""Volume statistics and outlier tests over per-minute count series.

The series are already aggregated (one row per occupied bucket and key), so
every step here works on data whose size depends on the time span and the
number of keys, never on the raw line volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timefn import minute_number


def volume_stats(series: DataFrame, by: Sequence[str] = ("log_level",)) -> DataFrame:
    """Mean and sample standard deviation of `log_count` per key.

    Empty buckets are absent, not zero. A key with one bucket has a NULL
    deviation; a constant key has 0.
    """
    return series.groupBy(*by).agg(
        F.avg("log_count").alias("mean_count"),
        F.stddev_samp("log_count").alias("stddev_count"),
    )


def outside_bounds(count: str, mean: str, stddev: str, sigmas: float) -> F.Column:
    """Strictly outside mean ± sigmas·stddev; NULL or zero deviation never is.

    Comparing against bounds (instead of dividing by the deviation) avoids a
    division by zero, which raises under ANSI mode.
    """
    c, m, s = F.col(count), F.col(mean), F.col(stddev)
    return (s > 0) & ((c > m + F.lit(sigmas) * s) | (c < m - F.lit(sigmas) * s))


# Keys whose value domain is fixed by the parser: at most seven levels.
BOUNDED_KEYS = (("log_level",),)


def anomalies(
    series: DataFrame,
    by: Sequence[str] = ("log_level",),
    sigmas: float = 2.0,
) -> DataFrame:
    """Series rows outside `sigmas` standard deviations of their key's mean.

    The baseline covers the whole series and includes the tested bucket. The
    statistics table has one row per key; when the key is the level (six names
    plus '', a bound fixed by the parser), it is broadcast, so the series is
    never shuffled for the join. For any other key the join is left to Spark,
    which broadcasts only below its size threshold and falls back to a shuffle
    join beyond it.
    """
    stats = volume_stats(series, by)
    if tuple(by) in BOUNDED_KEYS:
        stats = F.broadcast(stats)
    return (
        series.join(stats, list(by), "inner")
        .where(outside_bounds("log_count", "mean_count", "stddev_count", sigmas))
        .select(*series.columns, "mean_count", "stddev_count")
    )


def keyed_anomalies(series: DataFrame, by: Sequence[str], sigmas: float = 2.0) -> DataFrame:
    """Like `anomalies`, for keys with an unbounded domain (hosts, users).

    The per-key mean and deviation come from a window over the series
    partitioned by the key: each key's partition holds at most one row per
    bucket of the time span, so no raw lines are involved.
    """
    w = Window.partitionBy(*by)
    return (
        series.withColumn("mean_count", F.avg("log_count").over(w))
        .withColumn("stddev_count", F.stddev_samp("log_count").over(w))
        .where(outside_bounds("log_count", "mean_count", "stddev_count", sigmas))
    )


def rolling_anomalies(
    series: DataFrame,
    by: Sequence[str] = ("log_level",),
    lookback_minutes: int = 30,
    min_buckets: int = 5,
    sigmas: float = 3.0,
) -> DataFrame:
    """Buckets far from the trailing baseline of the same key.

    The baseline is the key's buckets starting in [start - lookback, start),
    empty buckets absent. Buckets with fewer than `min_buckets` baseline
    buckets are skipped.
    """
    minute_no = minute_number(F.col("window_start"))
    w = Window.partitionBy(*by).orderBy("_minute").rangeBetween(-lookback_minutes, -1)
    return (
        series.withColumn("_minute", minute_no)
        .withColumn("baseline_minutes", F.count(F.lit(1)).over(w))
        .withColumn("baseline_mean", F.avg("log_count").over(w))
        .withColumn("baseline_stddev", F.stddev_samp("log_count").over(w))
        .where(F.col("baseline_minutes") >= min_buckets)
        .where(outside_bounds("log_count", "baseline_mean", "baseline_stddev", sigmas))
        .drop("_minute")
    )


def bursts(flagged: DataFrame) -> DataFrame:
    """Maximal runs of back-to-back buckets (each starts where the last ended).

    Gaps-and-islands: within a run, bucket number minus rank is constant. The
    input is already reduced to flagged buckets, at most one per minute.
    """
    minute_no = minute_number(F.col("window_start"))
    order = Window.orderBy("window_start")
    runs = flagged.withColumn("_island", minute_no - F.row_number().over(order))
    return runs.groupBy("_island").agg(
        F.min("window_start").alias("burst_start"),
        F.max("window_end").alias("burst_end"),
        F.count(F.lit(1)).alias("minutes"),
        F.sum("log_count").cast("bigint").alias("log_count"),
    ).drop("_island")


def series_correlation(per_minute: DataFrame) -> DataFrame:
    """Pearson correlation of columns `a` and `b` over all minutes from the first `m` to the last.

    Minutes without a row count as 0, so sums over the rows and the number of
    minutes in the span suffice. NULL if either series is constant. Also
    returns the number of minutes and both sums.
    """
    sums = per_minute.agg(
        F.coalesce(F.max(minute_number(F.col("m"))) - F.min(minute_number(F.col("m"))) + 1, F.lit(0)).alias("minutes"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(x).cast("bigint").alias(x) for x in "ab"],
        *[F.sum(F.col(x).cast("double") * F.col(y)).alias(x + y) for x, y in ("aa", "bb", "ab")],
        *[(F.min(x) == F.max(x)).alias(f"level_{x}") for x in "ab"],
    )
    n = F.col("minutes")

    def spread(x: str, y: str) -> Column:
        return F.col(x + y) - F.col(x).cast("double") * F.col(y) / n

    def varies(x: str) -> Column:
        return ~F.col(f"level_{x}") | ((F.col("rows") < n) & (F.col(x) > 0))

    return sums.select(
        "minutes", F.col("a").alias("lease_lines"), F.col("b").alias("failure_lines"),
        F.when(varies("a") & varies("b"), spread("a", "b") / F.sqrt(spread("a", "a") * spread("b", "b"))).alias("correlation"),
    )
