"""Per-minute volume forecasts and the minutes that miss them.

The forecast for a minute is the mean of the same level's previous
`lookback_minutes` minutes, silent minutes counting as zero, and its band is
`sigmas` times the larger of their sample deviation and the Poisson noise of
the forecast (so a flat series does not flag every small wobble). Minutes
before a full lookback are not forecast.

Minutes without lines and without any line in their lookback have nothing to
forecast and are left out. So the series holds at most `lookback_minutes` more
minutes for each occupied one, however far apart the first and last line are.
`with_silent_minutes` adds them where every minute is wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timefn import minute_number
from loglens.operators.checkpoints import materialize


def watched_minutes(series: DataFrame, lookback_minutes: int, by: str = "log_level") -> DataFrame:
    """`by, window_start, log_count`: occupied minutes and the `lookback_minutes` after each, 0 where silent.

    The last minute is that of the whole input, so a level that falls silent
    while others go on is watched too.
    """
    end = series.agg(F.max("window_start")).scalar()
    after = F.sequence("window_start", F.col("window_start") + F.make_dt_interval(mins=F.lit(lookback_minutes)), F.expr("INTERVAL 1 MINUTE"))
    counts = F.transform(after, lambda at: F.struct(at.alias("at"), F.when(at == F.col("window_start"), F.col("log_count")).otherwise(0).alias("n")))
    return (
        series.select(by, F.explode(counts).alias("minute"))
        .where(F.col("minute.at") <= end)
        .groupBy(by, F.col("minute.at").alias("window_start"))
        .agg(F.sum("minute.n").alias("log_count"))
    )


def volume_forecast(
    series: DataFrame, lookback_minutes: int = 15, sigmas: float = 3.0, by: str = "log_level"
) -> DataFrame:
    """`window_start, log_level, log_count, forecast, lower, upper, flagged` per minute."""
    watched = watched_minutes(materialize(series), lookback_minutes, by).withColumn("_m", minute_number(F.col("window_start")))
    w = Window.partitionBy(by).orderBy("_m").rangeBetween(-lookback_minutes, -1)
    squares = F.greatest(F.col("_squares") - F.col("_sum") * F.col("forecast"), F.lit(0.0))
    band = F.greatest(F.sqrt(squares / (lookback_minutes - 1)), F.sqrt("forecast"), F.lit(1.0)) * F.lit(sigmas)
    return (
        watched.withColumn("_first", F.min("_m").over(Window.partitionBy(by)))
        .withColumn("_sum", F.coalesce(F.sum("log_count").over(w), F.lit(0)))
        .withColumn("_squares", F.coalesce(F.sum(F.col("log_count") * F.col("log_count")).over(w), F.lit(0)))
        .where(F.col("_m") >= F.col("_first") + lookback_minutes)
        .withColumn("forecast", F.col("_sum") / lookback_minutes)
        .withColumn("lower", F.greatest(F.col("forecast") - band, F.lit(0.0)))
        .withColumn("upper", F.col("forecast") + band)
        .withColumn(
            "flagged", (F.col("log_count") < F.col("lower")) | (F.col("log_count") > F.col("upper"))
        )
        .select("window_start", by, "log_count", "forecast", "lower", "upper", "flagged")
    )


def with_silent_minutes(forecasts: DataFrame, series: DataFrame, lookback_minutes: int = 15, sigmas: float = 3.0, by: str = "log_level") -> DataFrame:
    """`forecasts` of `series` and the minutes they leave out, up to the last minute of the whole input.

    The days of each key are dealt over tasks before their minutes are listed, so
    no row and no task holds the whole span.
    """
    end = series.agg(F.max("window_start").alias("_end"))
    spans = series.groupBy(by).agg((F.min("window_start") + F.make_dt_interval(mins=F.lit(lookback_minutes))).alias("_start")).crossJoin(F.broadcast(end))
    days = spans.where("_start <= _end").select(
        by, "_start", "_end", F.explode(F.sequence(F.col("_start").cast("date"), F.col("_end").cast("date"))).alias("_day")
    )
    minutes = days.repartition(by, "_day").select(
        by, "_start", "_end", "_day", F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("_minute")
    ).withColumn("window_start", F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("_minute")))
    known = forecasts.select(F.col(by).alias("_by"), F.col("window_start").alias("_at"))
    silent = minutes.where("window_start between _start and _end").join(
        known, F.col(by).eqNullSafe(F.col("_by")) & (F.col("window_start") == F.col("_at")), "left_anti"
    )
    return forecasts.unionByName(
        silent.select(
            "window_start", by, F.lit(0).cast("bigint").alias("log_count"), F.lit(0.0).alias("forecast"), F.lit(0.0).alias("lower"),
            F.lit(float(sigmas)).alias("upper"), F.lit(False).alias("flagged"),
        )
    )
