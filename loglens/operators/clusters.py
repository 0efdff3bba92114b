"""Message template clusters: templates that differ in one token are one cluster.

Digit masking (`functions.text.template`) already folds numbers and ids. Many
messages still vary in a word (a host name, a state, a user). Two templates
with the same number of tokens that differ in exactly one position are merged,
with that position replaced by `<*>`.

All work runs on the table of distinct templates, which is a partial
aggregate of the lines, so its size depends on the message vocabulary, not on
the line volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import TEMPLATE_MASK, template
from loglens.operators.checkpoints import materialize


def template_clusters(logs: DataFrame) -> DataFrame:
    """One row per cluster: `cluster_template, templates, log_count, example`.

    Each template joins the candidate cluster (its template with one token
    masked) that covers the most lines, then the most templates, then the
    smallest cluster text. A template that no other joins keeps its own text.
    """
    per_template = materialize(
        logs.groupBy(template(F.col("message")).alias("template")).agg(
            F.count(F.lit(1)).alias("log_count"), F.min("message").alias("example")
        )
    )
    tokens = per_template.select(
        "template", "log_count", F.split(F.col("template"), " ").alias("tokens")
    )
    candidates = tokens.select(
        "template",
        "log_count",
        F.size("tokens").alias("width"),
        F.posexplode("tokens").alias("pos", "token"),
        "tokens",
    ).where(F.col("token") != TEMPLATE_MASK)
    masked = F.array_join(
        F.transform(
            "tokens", lambda tok, i: F.when(i == F.col("pos"), F.lit(TEMPLATE_MASK)).otherwise(tok)
        ),
        " ",
    )
    candidates = candidates.select("template", "log_count", "width", masked.alias("cluster"))
    sizes = candidates.groupBy("width", "cluster").agg(
        F.count_distinct("template").alias("members"), F.sum("log_count").alias("lines")
    ).where(F.col("members") >= 2)
    best = (
        candidates.join(sizes, ["width", "cluster"], "inner")
        .groupBy("template")
        .agg(
            F.min(F.struct(-F.col("lines"), -F.col("members"), F.col("cluster"))).alias("pick")
        )
        .select("template", F.col("pick.cluster").alias("cluster"))
    )
    assigned = per_template.join(best, "template", "left").withColumn(
        "cluster_template", F.coalesce("cluster", "template")
    )
    joined = assigned.groupBy("cluster_template").agg(
        F.count(F.lit(1)).alias("templates"), F.sum("log_count").alias("log_count"), F.min("example").alias("example"),
        F.min("template").alias("only"),
    )
    # the own text of a template left alone can be the name of another cluster, which it then belongs to
    return joined.groupBy(
        F.when(F.col("templates") == 1, F.col("only")).otherwise(F.col("cluster_template")).alias("cluster_template")
    ).agg(
        F.sum("templates").alias("templates"), F.sum("log_count").alias("log_count"), F.min("example").alias("example")
    )
