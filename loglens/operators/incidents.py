"""What errors have to do with each other: warnings that come before them, and what bursts consist of.

Both analyses compare times, but never pair raw lines. Lines are first counted per
minute and message template, and minutes are then joined by equality, so the work
after the first aggregation grows with the different templates of a minute, not with
its lines. A busy host or a burst is spread over its minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.text import app_id, machine, template
from loglens.functions.timefn import epoch_seconds, minute_start
from loglens.operators.checkpoints import materialize
from loglens.operators.trends import ERROR_LEVELS


def error_precursors(logs: DataFrame) -> DataFrame:
    """How much more often errors of a kind follow a kind of warning than errors do in general.

    A warning template precedes an error if the error's host logged it 1 to 60
    seconds before. One row per pair of `warning_template` and `error_template` with
    at least one such error: `preceded_errors`, all `error_lines` of the template,
    their quotient `share`, the `usual_share` of all errors that the warning precedes,
    and `lift`, the quotient of both shares. An error counts once per warning template.

    Within a minute, a warning's first second decides for errors after it; its last
    second decides for errors of the next minute. These two are all that is kept of it.
    """
    at = epoch_seconds(F.col("ts"))
    seconds = materialize(
        logs.where(F.col("host").isNotNull() & F.col("ts").isNotNull() & F.col("log_level").isin("WARN", *ERROR_LEVELS))
        .groupBy(
            machine(F.col("host")).alias("host"),
            F.floor(at / 60).alias("minute"),
            F.pmod(at, F.lit(60)).alias("second"),
            (F.col("log_level") == "WARN").alias("warns"),
            template(F.col("message")).alias("template"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    errors = seconds.where("not warns")
    per_minute = errors.groupBy("host", "minute", F.col("template").alias("error_template")).agg(
        F.collect_list(F.struct("second", "n")).alias("seconds")
    )
    warned = seconds.where("warns").groupBy("host", "minute", F.col("template").alias("warning_template")).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    nothing = F.lit(None).cast("bigint")
    before = (
        warned.select("host", "minute", "warning_template", "first", nothing.alias("last"))
        .unionByName(warned.select("host", (F.col("minute") + 1).alias("minute"), "warning_template", nothing.alias("first"), "last"))
        .groupBy("host", "minute", "warning_template")
        .agg(F.coalesce(F.min("first"), F.lit(60)).alias("first"), F.coalesce(F.max("last"), F.lit(-1)).alias("last"))
    )
    preceded = F.filter("seconds", lambda s: (s["second"] > F.col("first")) | (s["second"] <= F.col("last")))
    pairs = materialize(
        per_minute.join(before, ["host", "minute"])
        .select("warning_template", "error_template", F.aggregate(preceded, F.lit(0).cast("bigint"), lambda sum, s: sum + s["n"]).alias("n"))
        .where("n > 0")
        .groupBy("warning_template", "error_template")
        .agg(F.sum("n").alias("preceded_errors"))
    )
    usual = pairs.groupBy("warning_template").agg((F.sum("preceded_errors") / errors.agg(F.sum("n")).scalar()).alias("usual_share"))
    of_kind = errors.groupBy(F.col("template").alias("error_template")).agg(F.sum("n").alias("error_lines"))
    share = F.col("preceded_errors") / F.col("error_lines")
    return pairs.join(of_kind, "error_template").join(usual, "warning_template").select(
        "warning_template", "error_template", "preceded_errors", "error_lines",
        share.alias("share"), "usual_share", (share / F.col("usual_share")).alias("lift"),
    )


def incident_report(logs: DataFrame, bursts: DataFrame) -> DataFrame:
    """The kinds of ERROR lines inside each burst, and how unusual their share is.

    `bursts` holds disjoint periods of whole minutes (`burst_start`, `burst_end`,
    `minutes`), as `anomalies.bursts` returns them. One row per burst and message
    template in it: `log_count`, `first_ts`, `host_count`, `app_count`, the template's
    share of the burst's lines, and its `usual_share` of the lines outside all bursts
    (NULL if there are none).

    A line finds its burst through its minute.
    """
    lines = (
        logs.where((F.col("log_level") == "ERROR") & F.col("ts").isNotNull())
        .groupBy(
            minute_start(F.col("ts")).alias("minute"), template(F.col("message")).alias("template"),
            "host", app_id(F.col("message")).alias("app_id"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))
    )
    minutes = bursts.select("burst_start", "burst_end", F.explode(F.sequence(F.lit(0), F.col("minutes") - 1)).alias("nth")).select(
        "burst_start", "burst_end",
        (F.col("burst_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("nth").cast("int"))).alias("minute"),
    )
    kinds = materialize(
        lines.join(minutes, "minute", "left")
        .groupBy("burst_start", "burst_end", "template")
        .agg(
            F.sum("n").alias("log_count"), F.min("first_ts").alias("first_ts"),
            F.count_distinct("host").alias("host_count"), F.count_distinct("app_id").alias("app_count"),
        )
    )
    outside = kinds.where("burst_start is null").select("template", F.col("log_count").alias("usual"))
    burst = Window.partitionBy("burst_start")
    return kinds.where("burst_start is not null").join(outside, "template", "left").select(
        "burst_start", "burst_end", "template", "log_count", "first_ts", "host_count", "app_count",
        (F.col("log_count") / F.sum("log_count").over(burst)).alias("burst_share"),
        (F.coalesce("usual", F.lit(0)) / outside.agg(F.sum("usual")).scalar()).alias("usual_share"),
    )
