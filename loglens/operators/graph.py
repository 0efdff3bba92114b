"""Host clusters linked by failed connections reported in the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import CONNECTION_TARGET_PATTERN, host_key
from loglens.operators.checkpoints import materialize


def connection_edges(logs: DataFrame) -> DataFrame:
    """Distinct undirected edges (src, dst) between cleaned host names.

    An edge joins the reporting host to each target named after 'Connection
    refused to ' or 'Retrying connect to server: '. Both directions are emitted.
    """
    targets = F.regexp_extract_all(F.col("message"), F.lit(CONNECTION_TARGET_PATTERN), 1)
    raw = (
        logs.where(F.col("host").isNotNull())
        .select(host_key(F.col("host")).alias("src"), F.explode(targets).alias("t"))
        .select("src", host_key(F.col("t")).alias("dst"))
        .where(F.col("dst") != "")
    )
    both = raw.unionByName(raw.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`host, component, component_size` for every node that has an edge.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of that
    label, so chains collapse in a logarithmic number of rounds. Labels only
    ever decrease and are node names of the same component, so the fixed point
    labels every node with the smallest name in its component. Each round is a
    distributed join and aggregation whose result is written under the
    session's checkpoint folder, which keeps plans short and survives executor
    loss; only the "anything changed?" probe reaches the driver. Rounds run
    until nothing changes, which always happens because labels only decrease.
    """
    edges = materialize(edges.select("src", "dst"))
    labels = materialize(
        edges.groupBy(F.col("src").alias("node")).agg(F.least(F.first("src"), F.min("dst")).alias("label"))
    )
    done = False
    while not done:
        offered = (
            edges.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = stepped.alias("a").join(
            stepped.select(F.col("node").alias("_via"), F.col("label").alias("_far")),
            F.col("a.label") == F.col("_via"),
            "left",
        ).select("node", F.least("label", F.coalesce("_far", "label")).alias("label"))
        updated = materialize(jumped)
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        )
        done = changed.limit(1).count() == 0
        labels = updated
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("host"), F.col("label").alias("component"), "component_size"
    )
