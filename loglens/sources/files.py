"""Plain-text log files in, CSV reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

SESSION_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("log_count", T.LongType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
    ]
)

# Time format of CSV reports: zone-less, to the second.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_text_logs(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per physical line of every file under `paths`: `value string`.

    A line ends at LF, CR or CRLF; a final line break adds no empty line.
    Files are found recursively and no partition columns are inferred, so
    folder names never leak into the records. Large files are split across
    tasks by Spark.
    """
    return (
        spark.read.schema(TEXT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(list(paths))
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as a CSV folder with a header line.

    Times are written as 'yyyy-MM-dd HH:mm:ss' and NULLs as empty fields. The
    default mode fails, writing nothing, when `path` already exists.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by `write_csv` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
