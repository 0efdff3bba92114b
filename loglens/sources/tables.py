"""Readers for the log tables, always with declared schemas.

Declaring the schema keeps reads independent of file footers and lets Spark
prune columns and push filters into the Parquet scan. Each table is stored as
`<folder>/<name>.parquet` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("shipped_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

LIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("host", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("rack", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("commissioned_at", T.TimestampNTZType()),
        T.StructField("decommissioned_at", T.TimestampNTZType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

APP_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("am_host", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("final_status", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("containers", T.IntegerType()),
    ]
)

PAST_APPS_SCHEMA = T.StructType(
    [
        T.StructField("app_key", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("final_status", T.StringType()),
    ]
)

PAST_APP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_key", T.LongType()),
        T.StructField("app_key", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "live_lines": LIVE_LINES_SCHEMA,
    "hosts": HOSTS_SCHEMA,
    "app_runs": APP_RUNS_SCHEMA,
    "past_apps": PAST_APPS_SCHEMA,
    "past_app_lines": PAST_APP_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the log tables from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw shipped log lines: the batch input."""
    return read_table(spark, folder, "log_lines")


def read_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster host inventory."""
    return read_table(spark, folder, "hosts")


def read_app_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Application state records from the resource manager."""
    return read_table(spark, folder, "app_runs")


def read_past_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Applications of earlier weeks and how they ended."""
    return read_table(spark, folder, "past_apps")


def read_past_app_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that the applications of earlier weeks logged."""
    return read_table(spark, folder, "past_app_lines")
