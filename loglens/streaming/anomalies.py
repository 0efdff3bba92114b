"""Flag per-minute level volumes against a running baseline as the feed arrives.

The stream keeps per-minute level counts (`counts.windowed_counts`, update
mode). Every micro-batch judges each minute that it changed against the running
baseline of its level: all earlier minutes of that level seen so far. A minute is
flagged when at least `min_minutes` earlier minutes exist and its count lies
strictly outside mean ± `sigmas`·stddev of them. Flags are stored under the batch
id, so a replayed batch replaces its own output; a minute's latest flag wins when
read.

Two state tables carry the history. Minutes that can still change are kept one by
one; those that no line can reach any more are folded into one row of sums per
level. A batch therefore reads and writes the minutes of the last quarter of an
hour, however long the feed has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.timefn import plus_minutes
from loglens.operators.anomalies import outside_bounds
from loglens.streaming.counts import PART_SCHEMA
from loglens.streaming.state import BatchState

OPEN_SCHEMA = f"{PART_SCHEMA}, changed boolean"
FOLDED_SCHEMA = "log_level string, until timestamp_ntz, minutes long, total decimal(38,0), squares decimal(38,0)"

FLAG_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("log_count", T.LongType()),
        T.StructField("baseline_minutes", T.LongType()),
        T.StructField("baseline_mean", T.DoubleType()),
        T.StructField("baseline_stddev", T.DoubleType()),
        T.StructField("flagged", T.BooleanType()),
    ]
)


def sums(minutes: DataFrame) -> DataFrame:
    """`minutes` with what a baseline needs of each: 1, its count and the count's square."""
    count = F.col("log_count").cast("decimal(18,0)")
    return minutes.withColumns({"minutes": F.lit(1).cast("long"), "total": count, "squares": count * count})


def judge(
    minutes: DataFrame, sigmas: float, min_minutes: int, folded: DataFrame | None = None
) -> DataFrame:
    """Every row of `minutes` with its level's baseline over the earlier ones.

    `folded` holds the sums of still earlier minutes, one row per level. Sums are
    exact, so that a baseline without any variation has a deviation of zero.
    """
    rows = sums(minutes)
    if folded is not None:
        first = folded.withColumn("window_start", F.col("until")).drop("until")
        rows = rows.unionByName(first, allowMissingColumns=True)
    earlier = Window.partitionBy("log_level").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    n, total, squares = (F.sum(c).over(earlier) for c in ("minutes", "total", "squares"))
    spread = F.col("_n") * F.col("_squares") - F.col("_total") * F.col("_total")
    judged = rows.withColumns({"_n": F.coalesce(n, F.lit(0)), "_total": total, "_squares": squares}).where("window_end is not null")
    variance = spread.cast("double") / (F.col("_n") * (F.col("_n") - 1))
    judged = judged.withColumns(
        {
            "baseline_minutes": F.col("_n"),
            "baseline_mean": F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n")),
            "baseline_stddev": F.when(F.col("_n") > 1, F.sqrt(variance)),
        }
    )
    flagged = (F.col("baseline_minutes") >= min_minutes) & outside_bounds(
        "log_count", "baseline_mean", "baseline_stddev", sigmas
    )
    return judged.withColumn("flagged", F.coalesce(flagged, F.lit(False)))


def anomaly_sink(
    state_dir: str, flags_dir: str, sigmas: float = 3.0, min_minutes: int = 5, settled_minutes: int = 15
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: flags for the minutes that a batch of changed counts holds.

    A minute is settled once the feed has moved `settled_minutes` past its end,
    which is when the stream drops its own state of it.
    """
    root, flags_root = state_dir.rstrip("/"), flags_dir.rstrip("/")
    parts, sums_of_settled = BatchState(f"{root}/minutes", OPEN_SCHEMA), BatchState(f"{root}/settled", FOLDED_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folded = sums_of_settled.before(spark, batch_id)
        both = (
            parts.before(spark, batch_id)
            .withColumn("changed", F.lit(False))
            .unionByName(batch.withColumn("changed", F.lit(True)))
            .join(F.broadcast(folded.select("log_level", "until")), "log_level", "left")  # a row per level
            .where("until is null or window_start > until")
        )
        newest = both.groupBy("window_start", "window_end", "log_level", "seen_minute").agg(
            F.max_by(F.struct("log_count", "error_count"), "changed").alias("n"), F.max("changed").alias("changed")
        )
        parts.save(newest.select("window_start", "window_end", "log_level", "seen_minute", "n.*", "changed"), batch_id)

        current = parts.before(spark, batch_id + 1)
        minutes = current.groupBy("window_start", "window_end", "log_level").agg(
            F.sum("log_count").alias("log_count"), F.max("changed").alias("changed")
        )
        judge(minutes, sigmas, min_minutes, folded).where("changed").select(*FLAG_SCHEMA.fieldNames()).write.mode(
            "overwrite"
        ).parquet(f"{flags_root}/batch_id={batch_id}")

        settled = minutes.where(plus_minutes(F.col("window_end"), settled_minutes) <= current.agg(F.max("seen_minute")).scalar())
        both_sums = folded.unionByName(sums(settled).withColumn("until", F.col("window_start")).select(*folded.columns))
        merged = both_sums.groupBy("log_level").agg(
            F.max("until").alias("until"), *[F.sum(c).alias(c) for c in ("minutes", "total", "squares")]
        )
        sums_of_settled.save(merged.select(*[F.col(f.name).cast(f.dataType) for f in folded.schema]), batch_id)

    return process
