"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

Jobs that need scratch output (checkpoints, stand-in tables, sinks of a
finished stream) put it under the folder the session names in
`spark.checkpoint.dir`, which on a cluster is shared storage every executor
can reach. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from loglens.operators.checkpoints import checkpoint_root

__all__ = ["checkpoint_root", "new_work_dir"]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run of `purpose`."""
    return f"{checkpoint_root(spark)}/loglens/{purpose}-{uuid.uuid4().hex}"
