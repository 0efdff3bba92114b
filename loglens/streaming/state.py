"""State that a micro-batch job carries from batch to batch in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.plans.store import VersionedTable


class BatchState:
    """A table of which each micro-batch reads the version before it and writes its own.

    Versions are named after batch ids, so a batch that is replayed finds the same
    state as at first and replaces its own. A batch that changes nothing need not
    write a version. Of the versions written by this object only the newest two stay
    (a replay needs the one before), so that neither the folder nor a batch's work
    grows with the number of batches.
    """

    def __init__(self, root: str, schema: str, part: str = "state"):
        self.root, self.schema, self.part = root, schema, part
        self.own: list[int] = []

    def before(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The newest state older than batch `batch_id`, or the newest of all; empty if there is none."""
        table = VersionedTable(spark, self.root)
        versions = [v for v in table.committed_versions() if batch_id is None or v < batch_id]
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(table.part_path(versions[-1], self.part))

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Store `state` as the outcome of batch `batch_id`."""
        table = VersionedTable(state.sparkSession, self.root)
        state.write.mode("overwrite").parquet(table.part_path(batch_id, self.part))
        table.commit(batch_id)
        self.own = [*[v for v in self.own if v != batch_id], batch_id]
        while len(self.own) > 2:
            table.remove(self.own.pop(0))
