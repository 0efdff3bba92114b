"""Alerts on kinds of error that the live feed has not shown before.

A kind of error is a message template of an ERROR or FATAL line. Every micro-batch
reduces its errors to the first line of each template and raises an alert for those
templates that no earlier batch has met. The templates met so far are kept without
expiry, as one small table that grows with the kinds of error, not with the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import template
from loglens.operators.parse import parse_logs
from loglens.operators.trends import ERROR_LEVELS
from loglens.plans.store import path_exists
from loglens.streaming.state import BatchState

ALERT_SCHEMA = "template string, seq long, arrived_at timestamp_ntz, host string, log_level string, message string"


def first_of_each_kind(lines: DataFrame) -> DataFrame:
    """The ERROR or FATAL line with the least `seq` of each message template."""
    errors = parse_logs(lines).where(F.col("log_level").isin(*ERROR_LEVELS))
    first = errors.groupBy(template(F.col("message")).alias("template")).agg(
        F.min(F.struct("seq", "arrived_at", "host", "log_level", "message")).alias("line")
    )
    return first.select("template", "line.*")


def new_error_sink(alerts_dir: str, state_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing one alert per template met for the first time.

    Alerts of batch N go to a folder named after N, and the templates known after it
    are version N of the state, so a replayed batch raises the same alerts again in the
    same place. A batch without new templates writes nothing.
    """
    root, known = alerts_dir.rstrip("/"), BatchState(state_root, "template string")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        met = known.before(spark, batch_id)
        new = first_of_each_kind(batch).join(met, "template", "left_anti").persist()
        if not new.isEmpty():
            new.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
            known.save(met.unionByName(new.select("template")), batch_id)
        new.unpersist()

    return process


def read_new_errors(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every alert raised so far."""
    if not path_exists(spark, alerts_dir):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", "true").parquet(alerts_dir)
