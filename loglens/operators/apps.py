"""Applications: latest state records, outcomes and the lines that mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import app_id
from loglens.operators.trends import ERROR_LEVELS

APP_RUN_COLUMNS = (
    "run_id",
    "app_id",
    "user_name",
    "queue",
    "am_host",
    "submitted_at",
    "updated_at",
    "state",
    "final_status",
    "finished_at",
    "containers",
)


def latest_app_runs(runs: DataFrame) -> DataFrame:
    """One row per app_id: its record with the greatest (updated_at, run_id).

    A max over a struct led by the ordering keys is a plain partial aggregate,
    so a long-running application with many records costs one row per task.
    Re-delivered records (equal but for run_id) cannot change the result.
    """
    rest = [c for c in APP_RUN_COLUMNS if c not in ("updated_at", "run_id", "app_id")]
    latest = runs.groupBy("app_id").agg(
        F.max(F.struct("updated_at", "run_id", *rest)).alias("r")
    )
    return latest.select(
        *[F.col("app_id") if c == "app_id" else F.col(f"r.{c}").alias(c) for c in APP_RUN_COLUMNS]
    )


def user_app_outcomes(latest: DataFrame) -> DataFrame:
    """Applications per (user, final status); NULL status means still running."""
    return latest.groupBy("user_name", "final_status").agg(F.count(F.lit(1)).alias("apps"))


def with_app_id(logs: DataFrame) -> DataFrame:
    """Add `app_id` named by the message (application, job, attempt or container id)."""
    return logs.withColumn("app_id", app_id(F.col("message")))


def app_log_summary(logs: DataFrame, latest: DataFrame) -> DataFrame:
    """Each known application's state with its line and error counts and time span."""
    per_app = (
        with_app_id(logs)
        .where(F.col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("log_level").isin(*ERROR_LEVELS)).alias("error_lines"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return latest.select("app_id", "state", "final_status").join(per_app, "app_id", "left").select(
        "app_id",
        "state",
        "final_status",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("error_lines", F.lit(0)).cast("bigint").alias("error_lines"),
        "first_ts",
        "last_ts",
    )


def first_error_per_app(logs: DataFrame) -> DataFrame:
    """Per application, its earliest ERROR or FATAL line (ties by least line_id)."""
    errors = with_app_id(logs).where(
        F.col("app_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("log_level").isin(*ERROR_LEVELS)
    )
    first = errors.groupBy("app_id").agg(
        F.min(F.struct("ts", "line_id", "host", "log_level", "message")).alias("f")
    )
    return first.select(
        "app_id", "f.ts", "f.line_id", "f.host", "f.log_level", "f.message"
    )
