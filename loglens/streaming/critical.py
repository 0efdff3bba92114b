"""Alerts on critical errors in the live feed, with what their host logged just before.

Every micro-batch first drops resent lines, then looks for FATAL ones and joins them
with the host's lines of the last minute. Two small tables go from batch to batch: the
last arrival of recent lines, to recognise resends, and the kept lines of the last
minute, to serve as context. Both forget what no later line can need. Arrival times are
taken to follow the order of the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import machine
from loglens.functions.timefn import minute_number, seconds_between
from loglens.operators.parse import parse_logs
from loglens.plans.store import path_exists
from loglens.sources.tables import LIVE_LINES_SCHEMA
from loglens.streaming.resends import STATE_SCHEMA, drop_resends
from loglens.streaming.state import BatchState

ALERT_SCHEMA = "seq long, arrived_at timestamp_ntz, host string, role string, rack string, message string, context array<string>"
CONTEXT_SECONDS = 60


def critical_alerts(lines: DataFrame, earlier: DataFrame, hosts: DataFrame) -> DataFrame:
    """One alert per FATAL line of `lines`.

    `role` and `rack` are those of the inventory row for the line's host, NULL without
    one. `context` holds the texts of the same host's lines, in `lines` or `earlier`, that
    came before it in the feed and at most 60 seconds earlier, in feed order.

    Errors meet lines through the minute of their arrival, so a host's lines of other
    times are never compared.
    """
    fatal = parse_logs(lines).where(F.col("log_level") == "FATAL").withColumn("machine", machine(F.col("host")))
    minute = minute_number(F.col("arrived_at"))
    asked = fatal.select(
        F.col("seq").alias("error_seq"), F.col("arrived_at").alias("error_at"), "machine",
        F.explode(F.array(minute - 1, minute)).alias("minute"),
    )
    logged = lines.unionByName(earlier).select("seq", "arrived_at", "value", machine(F.col("host")).alias("machine"), minute.alias("minute"))
    age = seconds_between(F.col("arrived_at"), F.col("error_at"))
    context = (
        asked.join(logged, ["machine", "minute"])
        .where((F.col("seq") < F.col("error_seq")) & age.between(0, CONTEXT_SECONDS))
        .groupBy("error_seq")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("found"))
        .select(F.col("error_seq").alias("seq"), F.col("found.value").alias("context"))
    )
    inventory = hosts.select(F.col("host").alias("machine"), "role", "rack")
    return fatal.join(context, "seq", "left").join(inventory, "machine", "left").select(
        "seq", "arrived_at", "host", "role", "rack", "message",
        F.coalesce("context", F.array().cast("array<string>")).alias("context"),
    )


def critical_alert_sink(
    alerts_dir: str, state_root: str, hosts: DataFrame, horizon_seconds: int = 120
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing the alerts of each batch to a folder named after it.

    A replayed batch reads the same state as at first and replaces its own alerts.
    """
    root = alerts_dir.rstrip("/")
    sent, recent = BatchState(f"{state_root}/sent", STATE_SCHEMA), BatchState(f"{state_root}/recent", LIVE_LINES_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*LIVE_LINES_SCHEMA.fieldNames()).persist()
        kept, remembered = drop_resends(batch, sent.before(spark, batch_id), horizon_seconds)
        kept, earlier = kept.persist(), recent.before(spark, batch_id)
        critical_alerts(kept, earlier, hosts).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        lines = kept.unionByName(earlier)
        newest = lines.agg(F.max("arrived_at")).scalar()
        recent.save(lines.where(seconds_between(F.col("arrived_at"), newest) <= CONTEXT_SECONDS), batch_id)
        sent.save(remembered, batch_id)
        kept.unpersist()
        batch.unpersist()

    return process


def read_critical_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert raised so far."""
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", "true").parquet(alerts_dir)
