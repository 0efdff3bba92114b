"""Error-share alerts over the live feed, each emitted once when its minute is final.

A line counts toward its event-time minute only if it arrived at most
`lateness_minutes` after the minute ended, so a minute is final once the feed's
arrival high-water mark has passed `window_end + lateness`: no later line can
change it. A state table holds the counts of open minutes. Every micro-batch
brings them up to date, emits alerts for the minutes that became final with it,
and leaves those out of the next batch's state, so its work depends on the open
minutes and not on the length of the feed. A replayed batch starts from the same
state and recomputes the same alerts into the same folder. When a finite feed has
been read completely, `flush_alerts` judges the minutes still open on their
complete counts, so every minute is judged exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.timefn import as_wall_clock, minute_start, plus_minutes
from loglens.operators.trends import ERROR_LEVELS
from loglens.streaming.counts import seen_at
from loglens.streaming.state import BatchState

MIN_LINES = 10
MIN_SHARE = 0.2

PART_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, seen_minute timestamp_ntz, "
    "line_count long, error_count long, last_arrival timestamp_ntz"
)

ALERT_COLUMNS = ["window_start", "window_end", "line_count", "error_count", "error_share"]


def minute_counts(parsed: DataFrame, lateness_minutes: int = 10, slack_minutes: int = 5) -> DataFrame:
    """Streaming per-minute line and error counts of lines arriving in time.

    Also keeps the latest arrival per minute, from which the feed's arrival
    high-water mark is read. The watermark (lateness plus slack) releases state
    for minutes that can no longer change; as in `counts.windowed_counts` a line
    dated in the future is counted apart, under the minute it was seen in.
    """
    minute = minute_start(F.col("ts"))
    rows = parsed.where(F.col("arrived_at") <= plus_minutes(minute, lateness_minutes + 1))
    return (
        rows.select("log_level", "arrived_at", minute.alias("window_start"), seen_at().alias("_seen"))
        .withWatermark("_seen", f"{lateness_minutes + slack_minutes} minutes")
        .groupBy("window_start", F.window("_seen", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("log_level").isin(*ERROR_LEVELS)).alias("error_count"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select(
            "window_start",
            plus_minutes(F.col("window_start"), 1).alias("window_end"),
            "line_count",
            "error_count",
            "last_arrival",
            as_wall_clock(F.col("w.start")).alias("seen_minute"),
        )
    )


def alerts_of(minutes: DataFrame) -> DataFrame:
    """Minutes with at least `MIN_LINES` lines of which more than `MIN_SHARE` are errors."""
    return (
        minutes.where(
            (F.col("line_count") >= MIN_LINES)
            & (F.col("error_count") > F.lit(MIN_SHARE) * F.col("line_count"))
        )
        .withColumn("error_share", F.col("error_count") / F.col("line_count"))
        .select(*ALERT_COLUMNS)
    )


def _deadline(lateness_minutes: int) -> Column:
    """The last arrival time that still counts toward a minute."""
    return plus_minutes(F.col("window_end"), lateness_minutes)


def whole_minutes(parts: DataFrame) -> DataFrame:
    """Minutes with the counts of their parts added up."""
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("line_count").alias("line_count"), F.sum("error_count").alias("error_count")
    )


def alert_sink(
    state_dir: str, alerts_dir: str, lateness_minutes: int = 10
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: bring open minutes up to date, emit alerts for newly final ones."""
    minutes, alerts_root = BatchState(state_dir, PART_SCHEMA), alerts_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = minutes.before(spark, batch_id)
        judged_until = stored.agg(F.max("last_arrival")).scalar()
        both = stored.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
        newest = F.max_by(F.struct("line_count", "error_count", "last_arrival"), "_new").alias("n")
        still_open = both.where(judged_until.isNull() | (_deadline(lateness_minutes) >= judged_until))
        parts = still_open.groupBy("window_start", "window_end", "seen_minute").agg(newest)
        minutes.save(parts.select("window_start", "window_end", "seen_minute", "n.*"), batch_id)
        current = minutes.before(spark, batch_id + 1)
        final = current.where(_deadline(lateness_minutes) < current.agg(F.max("last_arrival")).scalar())
        alerts_of(whole_minutes(final)).write.mode("overwrite").parquet(f"{alerts_root}/batch_id={batch_id}")

    return process


def flush_alerts(spark: SparkSession, state_dir: str, alerts_dir: str, lateness_minutes: int = 10) -> None:
    """After a finite feed is fully read: alerts for minutes that never became final."""
    current = BatchState(state_dir, PART_SCHEMA).before(spark)
    still_open = current.where(_deadline(lateness_minutes) >= current.agg(F.max("last_arrival")).scalar())
    alerts_of(whole_minutes(still_open)).write.mode("overwrite").parquet(f"{alerts_dir.rstrip('/')}/end_of_feed")


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert emitted so far."""
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("line_count", T.LongType()),
            T.StructField("error_count", T.LongType()),
            T.StructField("error_share", T.DoubleType()),
        ]
    )
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(alerts_dir)
