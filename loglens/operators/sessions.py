"""Gaps between lines and gap-based sessions.

Event time has one-second resolution, so every question about "the previous
line" reduces to distinct (group, second) keys: within one second of one group,
every line but the first (by tie-break) has a gap of 0, and the first line's
predecessor is the group's previous occupied second. All ordered work runs on
those keys through the bucketed scans of `loglens.operators.ordered`; the key
tables are small (bounded by the time span, not the line count) and are
checkpointed once, so raw lines are read once for the keys and once more for
the final equi-join back to them.

Untimed lines bypass the join, so they never pile up under a NULL key in one task.

Sessions by level follow the classic log-report definition: a line is a *break*
when the previous line of its level is more than `gap_seconds` older, and a
line's session id is the number of breaks of any level at or before its time.
`gap_by=()` gives conventional inactivity sessions over all lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.timefn import day_of, whole_seconds_between
from loglens.operators.checkpoints import materialize
from loglens.operators.ordered import carry_forward, lag_in_order, running_sum


def _day_bucket() -> Column:
    return day_of(F.col("ts"))


def _is_break(gap_seconds: int) -> Column:
    return F.col("_prev_second").isNotNull() & (
        whole_seconds_between(F.col("_prev_second"), F.col("ts")) > gap_seconds
    )


def _session_ids(keys: DataFrame, gap_seconds: int) -> DataFrame:
    """(ts, session_id): breaks of any group at or before each occupied second."""
    per_second = keys.groupBy("ts").agg(
        F.sum(_is_break(gap_seconds).cast("bigint")).alias("_breaks")
    )
    return running_sum(per_second, (), "ts", _day_bucket(), "_breaks", "session_id").drop(
        "_breaks"
    )


def _second_keys(
    logs: DataFrame, gap_by: Sequence[str], gap_seconds: int | None, counts: DataFrame | None = None
) -> DataFrame:
    """Per (gap_by, second): previous occupied second of the group, session id.

    `counts` as in `sessionize`; it already has the seconds and their session ids.
    """
    if counts is not None:
        keys = counts.where(F.col("ts").isNotNull()).select(*gap_by, "ts", "session_id")
        return lag_in_order(keys, gap_by, ["ts"], _day_bucket(), "ts", "_prev_second")
    keys = materialize(logs.where(F.col("ts").isNotNull()).select(*gap_by, "ts").distinct())
    keys = lag_in_order(keys, gap_by, ["ts"], _day_bucket(), "ts", "_prev_second")
    if gap_seconds is not None:
        keys = materialize(keys)
        keys = keys.join(_session_ids(keys, gap_seconds), "ts", "inner")
    return keys


def _attach_previous(
    logs: DataFrame, keys: DataFrame, gap_by: Sequence[str], tiebreak: str | None, extra: Sequence[str]
) -> DataFrame:
    """Add prev_ts, gap_seconds and `extra` to every line.

    Lines are numbered within their (gap_by, second) and joined to its key on the
    same columns, so their text is shuffled once. The first line of a second gets
    the group's previous second, the others their own. Untimed lines take no part
    in either step; they get NULLs (and session 0).
    """
    second = Window.partitionBy(*gap_by, "ts").orderBy(tiebreak or F.lit(0))
    timed = (
        logs.where(F.col("ts").isNotNull())
        .withColumn("_nth", F.row_number().over(second))
        .join(keys, [*gap_by, "ts"], "left")
        .withColumn("prev_ts", F.when(F.col("_nth") == 1, F.col("_prev_second")).otherwise(F.col("ts")))
    )
    untimed = logs.where(F.col("ts").isNull()).withColumn("prev_ts", F.lit(None).cast("timestamp_ntz"))
    untimed = untimed.withColumns({c: F.lit(0).cast("bigint") for c in extra})
    columns = [*logs.columns, "prev_ts", whole_seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_seconds"), *extra]
    return timed.select(*columns).unionByName(untimed.select(*columns))


def with_gaps(
    logs: DataFrame, gap_by: Sequence[str] = ("log_level",), tiebreak: str | None = "line_id"
) -> DataFrame:
    """Add `prev_ts` and `gap_seconds`: time since the previous line of the group.

    Lines are ordered by (ts, tiebreak) within each `gap_by` group; `gap_by=()`
    makes all lines one group, and without a `tiebreak` column (text logs have
    none) lines of one second come in any order. A group's first timed line and every untimed
    line get NULLs. One output row per input row.
    """
    keys = _second_keys(logs, gap_by, None)
    return _attach_previous(logs, keys, gap_by, tiebreak, ())


def sessionize(
    logs: DataFrame,
    gap_seconds: int = 60,
    gap_by: Sequence[str] = ("log_level",),
    tiebreak: str | None = "line_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """`with_gaps` plus `session_id`: breaks (gap > gap_seconds) at or before ts.

    Ids start at 0, lines in the same second share an id, two breaks in one
    second skip a number, and untimed lines belong to session 0.

    A caller that has stored the `session_counts` of the same lines, with the same
    `gap_seconds` and with `keep` equal to `gap_by`, can pass them as `counts`: the lines
    are then not read again to find their seconds.
    """
    keys = _second_keys(logs, gap_by, gap_seconds, counts)
    return _attach_previous(logs, keys, gap_by, tiebreak, ("session_id",))


def second_counts(logs: DataFrame, gap_by: Sequence[str] = ("log_level",)) -> DataFrame:
    """Timed lines per (gap_by, second), with `prev_second`: the group's previous occupied second."""
    counted = materialize(
        logs.where(F.col("ts").isNotNull())
        .groupBy(*gap_by, "ts")
        .agg(F.count(F.lit(1)).alias("log_count"))
    )
    return lag_in_order(counted, gap_by, ["ts"], _day_bucket(), "ts", "prev_second")


def session_counts(
    logs: DataFrame,
    gap_seconds: int = 60,
    gap_by: Sequence[str] = ("log_level",),
    keep: Sequence[str] = ("log_level",),
) -> DataFrame:
    """Sessionized line counts per (keep, ts): `*keep, ts, log_count, session_id`.

    Equivalent to counting `sessionize` output by (keep, ts, session_id), but
    computed from one aggregate of the lines; raw lines are never joined.
    Untimed lines appear with ts NULL in session 0. Feed it to
    `session_summary` or `session_level_counts`.
    """
    keys_cols = list(dict.fromkeys([*gap_by, *keep]))
    counted = materialize(
        logs.groupBy(*keys_cols, "ts").agg(F.count(F.lit(1)).alias("log_count"))
    )
    timed = counted.where(F.col("ts").isNotNull())
    seconds = timed.select(*gap_by, "ts").distinct()
    seconds = lag_in_order(seconds, gap_by, ["ts"], _day_bucket(), "ts", "_prev_second")
    ids = _session_ids(seconds, gap_seconds)
    timed_ids = timed.join(ids, "ts", "inner")
    untimed = counted.where(F.col("ts").isNull()).withColumn("session_id", F.lit(0).cast("bigint"))
    return timed_ids.unionByName(untimed).select(*keep, "ts", "log_count", "session_id")


def session_summary(sessions: DataFrame, weight: str | None = "log_count") -> DataFrame:
    """Per session: line count and first and last event time (NULLs ignored).

    `weight` names a count column (as produced by `session_counts`); pass None
    when each row of `sessions` is one line (as produced by `sessionize`).
    """
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return sessions.groupBy("session_id").agg(
        n.alias("log_count"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
    )


def session_level_counts(sessions: DataFrame, weight: str | None = "log_count") -> DataFrame:
    """Lines per (session, level)."""
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return sessions.groupBy("session_id", "log_level").agg(n.alias("log_count"))


def session_starts(per_second: DataFrame, key: str, gap_seconds: int = 60) -> DataFrame:
    """Add `session_start` to distinct (key, ts) rows: per-key activity sessions.

    A session starts at a key's first second and at each second more than
    `gap_seconds` after the key's previous one (exactly `gap_seconds` continues
    it). Both scans are bucketed by day, so a hot key spreads over many tasks.
    """
    prev = materialize(
        lag_in_order(per_second, [key], ["ts"], _day_bucket(), "ts", "_prev_second")
    )
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev_second").isNull() | _is_break(gap_seconds), F.col("ts"))
    )
    return carry_forward(starts, [key], ["ts"], _day_bucket(), "_start", "session_start").drop(
        "_prev_second", "_start"
    )


def activity_sessions(
    records: DataFrame,
    key: str,
    gap_seconds: int = 60,
    flag: Column | None = None,
    distinct_col: str | None = None,
) -> DataFrame:
    """Conventional per-key sessions: `key, session_start, session_end, log_count, ...`.

    `flag` (a boolean column) adds `flag_count`, the lines where it holds;
    `distinct_col` adds `distinct_count`, the distinct non-NULL values of that
    column in the session. Lines are pre-aggregated per (key, second) before
    any ordered scan, and that aggregate is checkpointed once.
    """
    rows = records.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    fine_keys = [key, "ts"] + ([distinct_col] if distinct_col else [])
    aggs = [F.count(F.lit(1)).alias("_n")]
    if flag is not None:
        aggs.append(F.count_if(flag).alias("_flags"))
    fine = materialize(rows.groupBy(*fine_keys).agg(*aggs))
    per_second = fine.select(key, "ts").distinct()
    starts = session_starts(per_second, key, gap_seconds)
    mapped = fine.join(starts, [key, "ts"], "inner")
    out = [
        F.max("ts").alias("session_end"),
        F.sum("_n").cast("bigint").alias("log_count"),
    ]
    if flag is not None:
        out.append(F.sum("_flags").cast("bigint").alias("flag_count"))
    if distinct_col:
        out.append(F.count_distinct(distinct_col).alias("distinct_count"))
    return mapped.groupBy(key, "session_start").agg(*out)
