"""Written intermediate tables for results that several steps read.

Spark recomputes a DataFrame for every consumer unless an identical exchange
can be reused, and column pruning often makes the consumers' plans differ. Small
derived tables (one row per occupied second or bucket) that feed several steps
are therefore written once as Parquet under the shared folder the session names
in `spark.checkpoint.dir` and read back. One job computes them; every consumer
then gets a pruned, vectorized scan, and their lineage is cut, so a lost
executor never forces a recomputation from raw input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    `spark.checkpoint.dir` if the session sets it, else the folder given to
    `SparkContext.setCheckpointDir`; raises when neither is set, rather than
    falling back to a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as a new Parquet table under the checkpoint folder now; return a reader.

    Meant for derived tables whose size is bounded by keys and time span, not
    by line volume.
    """
    path = f"{checkpoint_root(df.sparkSession)}/loglens-tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
