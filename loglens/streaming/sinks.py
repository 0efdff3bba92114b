"""Idempotent micro-batch sinks and readers for their output.

`foreachBatch` delivers each micro-batch at least once: after a failure Spark
replays the last uncommitted batch with the same `batch_id`. These sinks write
every batch to a folder named after its batch id, replacing any earlier
attempt, so a replay never duplicates output. Batch ids continue across
restarts from the same checkpoint, so numbering continues too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def snapshot_sink(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each complete result as snapshot batch_id + 1."""
    root = sink_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_number={batch_id + 1}")

    return write


def update_sink(sink_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each batch's changed rows under its batch id."""
    root = sink_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def read_snapshots(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """All snapshots of a `snapshot_sink`: `batch_number` plus the result columns."""
    full = T.StructType([*schema.fields, T.StructField("batch_number", T.LongType())])
    return spark.read.schema(full).parquet(sink_dir).select("batch_number", *schema.fieldNames())


def read_last_snapshot(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot of a `snapshot_sink` (the complete result so far)."""
    snaps = read_snapshots(spark, sink_dir, schema)
    last = snaps.agg(F.max("batch_number").alias("batch_number"))
    return snaps.join(F.broadcast(last), "batch_number", "left_semi").select(*schema.fieldNames())


def read_latest_rows(
    spark: SparkSession, sink_dir: str, schema: T.StructType, key: list[str]
) -> DataFrame:
    """Current rows of an `update_sink`: per key, the row of the newest batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(sink_dir)
    newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return (
        rows.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(*schema.fieldNames())
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Process everything available now from the checkpointed position, then stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
