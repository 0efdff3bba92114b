"""Per-host activity sessions maintained as the live feed arrives.

A host's session ends after a silence of more than `gap_seconds` in event
time. Every micro-batch stores the sessions that its own lines form, under its
batch id: it reads nothing that earlier batches left, so its work does not grow
with the feed, and a replayed batch replaces its own rows. Sessions of different
batches that overlap, or lie within the gap of each other, are joined when the
table is read. Joining is exact in any order, so the result equals the sessions
of every line received so far, late lines of any age included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.timefn import whole_seconds_between
from loglens.operators.parse import parse_logs
from loglens.operators.trends import ERROR_LEVELS
from loglens.plans.store import path_exists

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("log_count", T.LongType()),
        T.StructField("error_count", T.LongType()),
    ]
)


def joined_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of each host, those at most `gap_seconds` apart joined into one.

    They are put in order by start; one opens a new session where it starts more
    than the gap after the latest end before it.
    """
    in_order = Window.partitionBy("host").orderBy("session_start", "session_end")
    reach = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.isNull() | (whole_seconds_between(reach, F.col("session_start")) > gap_seconds)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = sessions.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(so_far))
    return (
        numbered.groupBy("host", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("log_count").cast("bigint").alias("log_count"),
            F.sum("error_count").cast("bigint").alias("error_count"),
        )
        .select(*SESSION_SCHEMA.fieldNames())
    )


def host_session_sink(sessions_dir: str, gap_seconds: int = 60) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing the sessions of each batch of raw feed lines."""
    root = sessions_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        seconds = (
            parse_logs(batch)
            .where(F.col("host").isNotNull() & F.col("ts").isNotNull())
            .groupBy("host", F.col("ts").alias("session_start"))
            .agg(
                F.max("ts").alias("session_end"),
                F.count(F.lit(1)).alias("log_count"),
                F.count_if(F.col("log_level").isin(*ERROR_LEVELS)).alias("error_count"),
            )
        )
        joined_sessions(seconds, gap_seconds).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return process


def read_sessions(spark: SparkSession, sessions_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Sessions of every line that `host_session_sink` has stored so far, with the same gap."""
    if not path_exists(spark, sessions_dir):
        return spark.createDataFrame([], SESSION_SCHEMA)
    stored = spark.read.schema(SESSION_SCHEMA).parquet(sessions_dir)
    return joined_sessions(stored.select(*SESSION_SCHEMA.fieldNames()), gap_seconds)
