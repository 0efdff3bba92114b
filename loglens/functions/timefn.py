"""Time arithmetic on zone-less (TIMESTAMP_NTZ) event times.

Every function works on wall-clock values and is independent of the session
time zone: differences come from interval subtraction (never `timestampdiff`,
which converts through the session zone), and truncation comes from `window`
or field extraction, never from `date_trunc`, which returns a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = "1 minute"


def minute_bucket(ts: Column, every: str = MINUTE) -> Column:
    """Half-open, epoch-aligned tumbling bucket struct<start, end> of `ts`."""
    return F.window(ts, every)


def minute_start(ts: Column) -> Column:
    """`ts` truncated to the minute, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def hour_start(ts: Column) -> Column:
    """`ts` truncated to the hour, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def plus_minutes(ts: Column, minutes: int) -> Column:
    """`ts` shifted by a whole number of minutes."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Wall-clock seconds from `earlier` to `later`, with fraction, as DOUBLE."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)").cast("double")


def whole_seconds_between(earlier: Column, later: Column) -> Column:
    """Wall-clock seconds from `earlier` to `later`, truncated to BIGINT."""
    return (later - earlier).cast("interval second").cast("decimal(20,6)").cast("bigint")


def day_of(ts: Column) -> Column:
    """Calendar day of `ts` (wall clock), used to bucket ordered scans."""
    return ts.cast("date")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def minute_number(ts: Column) -> Column:
    """Whole minutes from the epoch to `ts` (wall clock), for range frames."""
    return F.floor(whole_seconds_between(_epoch(), ts) / 60).cast("bigint")


def as_instant(ts: Column) -> Column:
    """Zone-less `ts` as a TIMESTAMP instant, reading the wall clock as UTC.

    Streaming watermarks need a TIMESTAMP column. This conversion is plain
    arithmetic on the wall clock (whole seconds), so it is the same in every
    session time zone and never shifts around daylight-saving changes.
    """
    return F.timestamp_seconds(whole_seconds_between(_epoch(), ts))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of `as_instant`: a TIMESTAMP instant back to the zone-less wall clock."""
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall clock of `ts`, as BIGINT."""
    return whole_seconds_between(_epoch(), ts)
