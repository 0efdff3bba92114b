"""Stored tables kept current by repeatable batch jobs.

* `land_parsed_logs`: raw shipped lines into a typed table of parsed records,
  one row per `line_id`, NULL deliveries quarantined. Re-runs and overlapping
  inputs add only unseen line ids, so the append-only table needs no versions.
* `refresh_level_timeline`: merge the per-minute level counts of newly landed
  records into a stored count table, remembering which line ids were counted.
* `upsert_app_runs`: keep one current state record per application.

The count and upsert jobs write a new committed version per run
(`loglens.plans.store`), so a failed run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.operators.apps import latest_app_runs
from loglens.operators.parse import parse_logs
from loglens.operators.trends import timeline
from loglens.plans.store import VersionedTable, path_exists
from loglens.sources.tables import APP_RUNS_SCHEMA, LOG_LINES_SCHEMA

PARSED_SCHEMA = T.StructType(
    [
        *LOG_LINES_SCHEMA.fields,
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

TIMELINE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("log_level", T.StringType()),
        T.StructField("log_count", T.LongType()),
    ]
)

# Line ids already counted: a bitmap for each range of ids.
_COUNTED_SCHEMA = "id_range long, ids binary"

_SHIP_DATE = "ship_date"


def _records_path(root: str) -> str:
    return f"{root.rstrip('/')}/records"


def _quarantine_path(root: str) -> str:
    return f"{root.rstrip('/')}/quarantine"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_parsed_table(spark: SparkSession, root: str) -> DataFrame:
    """All records landed so far in the parsed-log table at `root`."""
    stored = T.StructType([*PARSED_SCHEMA.fields, T.StructField(_SHIP_DATE, T.DateType())])
    return _read_or_empty(spark, _records_path(root), stored).select(*PARSED_SCHEMA.fieldNames())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the parsed-log table at `root` that arrived with a NULL value."""
    return _read_or_empty(spark, _quarantine_path(root), LOG_LINES_SCHEMA)


def land_parsed_logs(lines: DataFrame, root: str) -> DataFrame:
    """Append unseen lines of `lines` to the parsed-log table at `root`; return the table.

    Copies sharing a line_id are identical (including `shipped_at`), so they
    collapse to one row with a partial aggregation, and the stored records are
    partitioned by ship date: a run compares its lines only with the stored
    line ids of the ship dates it carries. Lines whose value is NULL go,
    whole, to the quarantine. Because every run adds only line ids not yet
    stored, re-running after a failure, or on the same or an overlapping input,
    converges to one row per line id.
    """
    spark = lines.sparkSession
    dated = lines.select(*LOG_LINES_SCHEMA.fieldNames(), F.col("shipped_at").cast("date").alias(_SHIP_DATE))
    # one value per day shipped, as text: Python dates would depend on the time zone
    dates = [F.lit(r[0]).cast("date") for r in dated.select(F.col(_SHIP_DATE).cast("string")).distinct().collect()]
    stored = T.StructType([*PARSED_SCHEMA.fields, T.StructField(_SHIP_DATE, T.DateType())])
    known = _read_or_empty(spark, _records_path(root), stored).where(F.col(_SHIP_DATE).isin(dates))
    with_value = dated.where(F.col("value").isNotNull()).dropDuplicates(["line_id"])
    fresh = with_value.join(known.select(_SHIP_DATE, "line_id"), [_SHIP_DATE, "line_id"], "left_anti")
    parse_logs(fresh).write.mode("append").partitionBy(_SHIP_DATE).parquet(_records_path(root))
    held = _read_or_empty(spark, _quarantine_path(root), LOG_LINES_SCHEMA)
    nulls = lines.select(*LOG_LINES_SCHEMA.fieldNames()).where(F.col("value").isNull()).dropDuplicates(["line_id"])
    nulls.join(held.select("line_id"), "line_id", "left_anti").write.mode("append").parquet(_quarantine_path(root))
    return read_parsed_table(spark, root)


def read_level_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-minute level counts at `root`."""
    table = VersionedTable(spark, root)
    latest = table.latest()
    if latest is None:
        return spark.createDataFrame([], TIMELINE_SCHEMA)
    return spark.read.schema(TIMELINE_SCHEMA).parquet(table.part_path(latest, "counts"))


def refresh_level_timeline(records: DataFrame, root: str) -> DataFrame:
    """Merge counts of not-yet-counted timed records into the stored timeline.

    Counted line ids are remembered as bitmaps, one bit per id. Each run reads the
    bitmaps and counts of the version before it, counts the records whose bit is
    not set, and writes both anew as a committed version, so what a run reads does
    not grow with the number of runs. Re-running a batch changes nothing. Only the
    newest version is ever read; older ones may be deleted.
    """
    spark = records.sparkSession
    table = VersionedTable(spark, root)
    latest = table.latest()
    version = table.next_version()
    counted = (
        spark.createDataFrame([], _COUNTED_SCHEMA)
        if latest is None
        else spark.read.schema(_COUNTED_SCHEMA).parquet(table.part_path(latest, "counted"))
    )
    timed = records.where(F.col("ts").isNotNull()).withColumns(
        {"id_range": F.bitmap_bucket_number("line_id"), "bit": F.bitmap_bit_position("line_id")}
    )
    byte = F.conv(F.hex(F.substring("ids", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.getbit(byte, F.col("bit").bitwiseAND(7).cast("int")) == 1
    fresh = timed.dropDuplicates(["line_id"]).join(counted, "id_range", "left").where(F.col("ids").isNull() | ~known)

    new_ids = timed.groupBy("id_range").agg(F.bitmap_construct_agg("bit").alias("ids"))
    counted.unionByName(new_ids).groupBy("id_range").agg(F.bitmap_or_agg("ids").alias("ids")).write.mode(
        "overwrite"
    ).parquet(table.part_path(version, "counted"))
    merged = (
        read_level_timeline(spark, root)
        .unionByName(timeline(fresh))
        .groupBy("window_start", "window_end", "log_level")
        .agg(F.sum("log_count").cast("bigint").alias("log_count"))
    )
    merged.write.mode("overwrite").parquet(table.part_path(version, "counts"))
    table.commit(version)
    return read_level_timeline(spark, root)


def read_app_runs_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored current record per application at `root`."""
    table = VersionedTable(spark, root)
    latest = table.latest()
    if latest is None:
        return spark.createDataFrame([], APP_RUNS_SCHEMA)
    return spark.read.schema(APP_RUNS_SCHEMA).parquet(table.part_path(latest, "latest"))


def upsert_app_runs(updates: DataFrame, root: str) -> DataFrame:
    """Merge application state records into the stored one-row-per-app table.

    Stored and new records compete on (updated_at, run_id); an update older
    than the stored record loses and is ignored. The result does not depend on
    how records are split into batches or in which order batches arrive.
    """
    spark = updates.sparkSession
    table = VersionedTable(spark, root)
    version = table.next_version()
    stored = read_app_runs_table(spark, root)
    merged = latest_app_runs(stored.unionByName(updates.select(*APP_RUNS_SCHEMA.fieldNames())))
    merged.write.mode("overwrite").parquet(table.part_path(version, "latest"))
    table.commit(version)
    return read_app_runs_table(spark, root)
