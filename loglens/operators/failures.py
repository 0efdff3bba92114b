"""Why applications failed: their errors, and the exceptions in the stack traces below them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import app_id, exception_class, template
from loglens.operators.checkpoints import materialize
from loglens.operators.files import carry_in_file, one_per_line
from loglens.operators.trends import ERROR_LEVELS

FAILED_STATUSES = ("FAILED", "KILLED")


def app_errors(logs: DataFrame) -> DataFrame:
    """`app_id, file_path, ts, template, exception` of the errors that name an application.

    An ERROR or FATAL line has its time and message template. Each exception that the
    untimed lines below it name has a row of its own, without time and template. Only
    timed lines and those that name an exception are ordered, and no text goes with them.
    """
    timed = F.col("ts").isNotNull()
    error = timed & F.col("log_level").isin(*ERROR_LEVELS)
    lines = one_per_line(
        logs.select(
            "file_path", "byte_offset", "line_id", "ts",
            # '' stands for a timed line that is no application's error: it ends the entry before it
            F.when(timed, F.coalesce(F.when(error, app_id(F.col("message"))), F.lit(""))).alias("_head"),
            F.when(error & app_id(F.col("message")).isNotNull(), template(F.col("message"))).alias("template"),
            F.when(~timed, exception_class(F.col("value"))).alias("exception"),
        ).where("ts is not null or exception is not null")
    )
    return carry_in_file(lines, "_head", "app_id").where("app_id != ''").select(
        "app_id", "file_path", F.when(timed, F.col("ts")).alias("ts"), "template", "exception"
    )


def failed_app_report(logs: DataFrame, latest: DataFrame) -> DataFrame:
    """Every failed or killed application of `latest` with what its errors say.

    `error_count`, `first_error_ts`, `last_error_ts` and `file_count` describe its ERROR
    and FATAL lines; `main_error` is their most frequent message template (the first in
    order among equals) and `main_error_count` how many have it; `exceptions` are the
    exception types in the stack traces below them, in order. An application without
    errors has counts of 0, no times, no main error and no exceptions.
    """
    errors = materialize(
        app_errors(logs).groupBy("app_id", "template", "exception", "file_path").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
        )
    )
    heads = errors.where("template is not null")
    kinds = heads.groupBy("app_id", "template").agg(F.sum("n").alias("n"))
    main = kinds.groupBy("app_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "template")).alias("main"))
    totals = heads.groupBy("app_id").agg(
        F.sum("n").alias("error_count"), F.min("first").alias("first_error_ts"), F.max("last").alias("last_error_ts"),
        F.count_distinct("file_path").alias("file_count"),
    )
    traces = errors.groupBy("app_id").agg(F.array_sort(F.collect_set("exception")).alias("exceptions"))
    failed = latest.where(F.col("final_status").isin(*FAILED_STATUSES)).select("app_id", "user_name", "queue", "final_status", "finished_at")

    def number(column: str):
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return failed.join(totals, "app_id", "left").join(main, "app_id", "left").join(traces, "app_id", "left").select(
        *failed.columns, number("error_count").alias("error_count"), "first_error_ts", "last_error_ts",
        number("file_count").alias("file_count"), F.col("main.template").alias("main_error"),
        F.coalesce(-F.col("main.less"), F.lit(0)).cast("bigint").alias("main_error_count"),
        F.coalesce("exceptions", F.array().cast("array<string>")).alias("exceptions"),
    )
