"""Streaming sources of raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.sources.tables import LIVE_LINES_SCHEMA

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def table_glob(folder: str, name: str) -> str:
    """A path matching exactly table `name` in `folder`, stored as a file or a folder.

    The streaming file source lists a folder or a glob; a bare file path is
    rejected, so the last character is written as a one-letter class.
    """
    stem = f"{folder.rstrip('/')}/{name}.parquet"
    return f"{stem[:-1]}[{stem[-1]}]"


def stream_live_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The live feed `live_lines` of `folder` as a stream, with its declared schema.

    New Parquet files landing under the table are picked up as they arrive;
    the file source is replayable, so a query restarted from its checkpoint
    neither loses nor repeats a line.
    """
    reader = spark.readStream.schema(LIVE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(folder, "live_lines"))


def stream_parquet_lines(spark: SparkSession, path: str, schema: T.StructType = LIVE_LINES_SCHEMA) -> DataFrame:
    """Any folder of Parquet line files as a stream with a declared schema."""
    return spark.readStream.schema(schema).parquet(path)


def stream_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-text log files landing under `folder`, one row per line: `value string`.

    A line ends at LF, CR or CRLF. Files are picked up as they appear and are
    replayable, so a restarted query resumes from its checkpoint.
    """
    return spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").text(folder)


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read as a TCP client of `host:port`: `value string`.

    A socket cannot replay, so a restarted query may lose lines; prefer a file
    or message-queue source where recovery matters.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
