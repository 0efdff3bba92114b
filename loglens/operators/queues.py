"""Load of the scheduler's queues over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timefn import day_of
from loglens.operators.checkpoints import materialize
from loglens.operators.ordered import lag_in_order, running_sum

NEVER = "9999-12-31 23:59:59"


def queue_load(latest: DataFrame) -> DataFrame:
    """Applications and containers that each queue had running, from one change to the next.

    `latest` has one row per application. It runs from `submitted_at` up to, not
    including, `finished_at`, or without end if that is NULL; one that finished before
    it began is left out. Queue names are compared without case and padding. A change
    is any time at which an application of the queue starts or ends; each period between
    two changes in which something runs is one row, and `period_end` is NULL for what
    never ends.

    Starts and ends are added up per queue and time, and the running sums are scanned
    by queue and day, so a queue with most of the applications is no single task.
    """
    runs = latest.select(
        F.btrim(F.lower("queue"), F.lit(" ")).alias("queue"),
        F.col("submitted_at").alias("start"),
        F.coalesce("finished_at", F.lit(NEVER).cast("timestamp_ntz")).alias("end"),
        F.col("containers").cast("bigint").alias("containers"),
    ).where(F.col("end") > F.col("start"))
    both = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("apps"), F.col("containers").alias("containers")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("apps"), (-F.col("containers")).alias("containers")),
    )
    changes = materialize(
        runs.select("queue", F.inline(both)).groupBy("queue", "at").agg(F.sum("apps").alias("apps"), F.sum("containers").alias("containers"))
    )
    day = day_of(F.col("at"))
    running = running_sum(changes, ["queue"], "at", day, "apps", "running_apps")
    running = running_sum(running, ["queue"], "at", day, "containers", "running_containers")
    state = running.select("queue", "at", F.struct("at", "running_apps", "running_containers").alias("state"))
    periods = lag_in_order(state, ["queue"], ["at"], day, "state", "before")
    return periods.where("before.running_apps > 0").select(
        "queue",
        F.col("before.at").alias("period_start"),
        F.when(F.col("at") < F.lit(NEVER).cast("timestamp_ntz"), F.col("at")).alias("period_end"),
        F.col("before.running_apps").alias("running_apps"),
        F.col("before.running_containers").alias("running_containers"),
    )
