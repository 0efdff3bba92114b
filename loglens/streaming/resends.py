"""Drop lines a collector sent twice within a short horizon.

A line is a resend when an earlier line (smaller `seq`) with the same host
(NULL equal to NULL) and value arrived at most `horizon_seconds` before it; that
earlier line may itself be a resend. The filter runs inside `foreachBatch`
with ordinary batch operators: the remembered state (the last arrival of each
recent (host, value)) is a small Parquet table written per batch id, so a
replayed batch recomputes exactly the same output and state, and keys older
than the horizon are forgotten at every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.timefn import seconds_between
from loglens.operators.ordered import lag_in_order
from loglens.sources.tables import LIVE_LINES_SCHEMA
from loglens.streaming.state import BatchState

STATE_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Ranges of `seq` scanned together when ordering one (host, value) key.
_SEQ_BUCKET = 1 << 20


def drop_resends(
    batch: DataFrame, remembered: DataFrame, horizon_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """(kept lines of `batch`, state to remember) given the state before it.

    The state needs no order: it is the last arrival of each line, among those within
    the horizon of the newest arrival of all.
    """
    state_rows = remembered.select(
        "host", "value", "arrived_at", F.lit(-1).cast("bigint").alias("seq"), F.lit(True).alias("_old")
    )
    rows = batch.select("host", "value", "arrived_at", "seq", F.lit(False).alias("_old"))
    arrivals = state_rows.unionByName(rows)
    ordered = lag_in_order(
        arrivals,
        ["host", "value"],
        ["seq"],
        F.floor(F.col("seq") / F.lit(_SEQ_BUCKET)),
        "arrived_at",
        "_prev_arrival",
    )
    resend = F.col("_prev_arrival").isNotNull() & (
        seconds_between(F.col("_prev_arrival"), F.col("arrived_at")) <= horizon_seconds
    )
    kept_seq = ordered.where(~F.col("_old") & ~resend).select("seq")
    kept = batch.join(kept_seq, "seq", "left_semi")
    high_water = arrivals.agg(F.max("arrived_at")).scalar()
    recent = arrivals.where(seconds_between(F.col("arrived_at"), high_water) <= horizon_seconds)
    return kept, recent.groupBy("host", "value").agg(F.max("arrived_at").alias("arrived_at"))


def resend_filter_sink(
    out_dir: str, state_root: str, horizon_seconds: int = 120
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing non-resent lines of each batch to `out_dir`.

    State after batch N is version N of the table at `state_root`; batch N
    reads the newest committed version before N, so replays are idempotent.
    """
    out, sent = out_dir.rstrip("/"), BatchState(state_root, STATE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LIVE_LINES_SCHEMA.fieldNames()).persist()
        kept, state = drop_resends(batch, sent.before(batch.sparkSession, batch_id), horizon_seconds)
        kept.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        sent.save(state, batch_id)
        batch.unpersist()

    return process
