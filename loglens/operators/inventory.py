"""Join log volume with the host inventory.

Line-level data is always aggregated to (host, ...) first; only those
aggregates meet the inventory. The inventory join carries no hint: Spark
broadcasts the inventory when its measured size is under the broadcast
threshold and uses a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import host_key
from loglens.functions.timefn import minute_bucket

UNKNOWN = "unknown"


def with_roles(counts: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add `role` and `cluster` by exact host name; 'unknown' when unmatched or NULL.

    `counts` is already aggregated per host, so the NULL-host rows are few and
    simply find no match in the left join.
    """
    inv = hosts.select("host", "role", "cluster")
    return counts.join(inv, "host", "left").withColumns(
        {
            "role": F.coalesce("role", F.lit(UNKNOWN)),
            "cluster": F.coalesce("cluster", F.lit(UNKNOWN)),
        }
    )


def role_level_timeline(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per-minute line counts by host role and level."""
    per_host = (
        logs.where(F.col("ts").isNotNull())
        .groupBy(minute_bucket(F.col("ts")).start.alias("window_start"), "host", "log_level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        with_roles(per_host, hosts)
        .groupBy("window_start", "role", "log_level")
        .agg(F.sum("n").cast("bigint").alias("log_count"))
    )


def level_rollup(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Counts by (cluster, role, host, level) with subtotals up the hierarchy.

    `depth` is 3 for host rows, 2 for role, 1 for cluster and 0 for the level
    total; columns outside a row's grouping are NULL. NULL hosts count as ''.
    """
    per_host = logs.groupBy("host", "log_level").agg(F.count(F.lit(1)).alias("n"))
    named = with_roles(per_host, hosts).withColumn("host", F.coalesce("host", F.lit("")))
    sets = [
        ["cluster", "role", "host", "log_level"],
        ["cluster", "role", "log_level"],
        ["cluster", "log_level"],
        ["log_level"],
    ]
    rolled = named.groupingSets(sets, "cluster", "role", "host", "log_level").agg(
        F.sum("n").cast("bigint").alias("log_count"),
        F.grouping("cluster").alias("_gc"),
        F.grouping("role").alias("_gr"),
        F.grouping("host").alias("_gh"),
    )
    depth = (F.lit(3) - F.col("_gc") - F.col("_gr") - F.col("_gh")).cast("int")
    return rolled.select(
        depth.alias("depth"), "cluster", "role", "host", "log_level", "log_count"
    )


def reported_hosts(logs: DataFrame) -> DataFrame:
    """Distinct cleaned host names that wrote at least one line."""
    return logs.where(F.col("host").isNotNull()).select(host_key(F.col("host")).alias("host")).distinct()


def silent_hosts(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """In-service inventory hosts that wrote no line at all (names cleaned)."""
    in_service = hosts.where(F.col("decommissioned_at").isNull()).select("host", "role", "rack")
    return in_service.join(reported_hosts(logs), "host", "left_anti")


def unknown_hosts(logs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Reported host values absent from the inventory, and whether cleaning matches.

    NULL reported hosts get one row of their own, never matching.
    """
    counts = logs.groupBy("host").agg(F.count(F.lit(1)).alias("lines"))
    inv = hosts.select("host")
    named = counts.where(F.col("host").isNotNull()).join(inv, "host", "left_anti")
    cleaned = inv.select(F.col("host").alias("_clean"), F.lit(True).alias("_hit")).distinct()
    named = named.join(cleaned, host_key(F.col("host")) == F.col("_clean"), "left").select(
        "host", "lines", F.coalesce("_hit", F.lit(False)).alias("cleaned_match")
    )
    unnamed = counts.where(F.col("host").isNull()).select(
        "host", "lines", F.lit(False).alias("cleaned_match")
    )
    return named.unionByName(unnamed)
