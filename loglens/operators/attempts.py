"""Task attempts: where each one ran, how it ended and how long it took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timefn import epoch_seconds, whole_seconds_between
from loglens.operators.ordered import lag_in_order

# The messages that start and end an attempt. Ids go as far as letters, digits and '_' do.
_ATTEMPT = "(attempt_[A-Za-z0-9_]*)"
ASSIGNED = rf"Assigned container (container_[A-Za-z0-9_]*) to {_ATTEMPT} on (\S+)"
SUCCEEDED = f"{_ATTEMPT} TaskAttempt Transitioned from RUNNING to SUCCEEDED"
FAILED = (f"Diagnostics report from {_ATTEMPT}", f"Task {_ATTEMPT} failed")

_BUCKET_SECONDS = 3600


def task_attempts(logs: DataFrame) -> DataFrame:
    """One row per assignment of a container to a task attempt, with the attempt's end.

    `line_id, attempt_id, container_id, host, assigned_at` come from the line that
    reports the assignment. If the attempt's next event is its end, `outcome`
    (SUCCEEDED or FAILED), `ended_at` and `seconds` say how and when it came; else they
    are NULL. Untimed lines and re-delivered copies don't count.
    """

    def part(pattern: str, group: int = 1):
        return F.nullif(F.regexp_extract("message", pattern, group), F.lit(""))

    found = logs.where(F.col("ts").isNotNull() & F.col("message").contains("attempt_")).select(
        "line_id", "ts", part(ASSIGNED, 2).alias("started"), part(ASSIGNED).alias("container_id"), part(ASSIGNED, 3).alias("host"),
        part(SUCCEEDED).alias("succeeded"), F.coalesce(*[part(pattern) for pattern in FAILED]).alias("failed"),
    )
    ending = F.when(F.col("succeeded").isNotNull(), "SUCCEEDED").otherwise("FAILED")
    events = (
        found.select(
            "line_id", "ts", F.coalesce("started", "succeeded", "failed").alias("attempt_id"), "container_id", "host",
            F.when(F.col("started").isNull(), ending).alias("outcome"),
        )
        .where(F.col("attempt_id").isNotNull())
        .distinct()
        # read backwards, the next event is the previous one
        .select("*", (-epoch_seconds(F.col("ts"))).alias("_back"), (-F.col("line_id")).alias("_back_id"), F.struct("outcome", "ts").alias("_event"))
    )
    followed = lag_in_order(events, ["attempt_id"], ["_back", "_back_id"], F.floor(F.col("_back") / _BUCKET_SECONDS), "_event", "_next")
    ended_at = F.when(F.col("_next.outcome").isNotNull(), F.col("_next.ts"))
    return followed.where(F.col("outcome").isNull()).select(
        "line_id", "attempt_id", "container_id", "host", F.col("ts").alias("assigned_at"), ended_at.alias("ended_at"),
        F.col("_next.outcome").alias("outcome"), whole_seconds_between(F.col("ts"), ended_at).alias("seconds"),
    )
