"""Ordered scans (lag, running sum, carry-forward) that stay parallel.

A window partitioned by a low-cardinality key (a level, a host, a file) or by
nothing at all sends every row of that key to one task. These helpers split
each group into buckets of the order column (a day of event time, a range of
byte offsets), run the window inside `(group, bucket)`, and stitch bucket
boundaries with a small per-bucket table: one row per occupied bucket, scanned
in a second window partitioned by the group only. No task ever holds more than
one bucket of one group, and the stitch table grows with the span, not with
the row count.

Callers pass `bucket`, a column expression computed from the order columns that
is non-decreasing in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.checkpoints import materialize

_B = "_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def _join_on_bucket(rows: DataFrame, per_bucket: DataFrame, group: Sequence[str]) -> DataFrame:
    """Inner join on (group, bucket), treating NULL group values as equal."""
    renamed = per_bucket
    for c in [*group, _B]:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = [rows[c].eqNullSafe(renamed[f"_r_{c}"]) for c in [*group, _B]]
    return rows.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in [*group, _B]])


def lag_in_order(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: `value` of the previous row in `order` within `group`."""
    b = _with_bucket(df, bucket)
    within = Window.partitionBy(*group, _B).orderBy(*order)
    b = b.withColumn("_lag_in", F.lag(value).over(within)).withColumn(
        "_first_in", F.row_number().over(within) == 1
    )
    tails = b.groupBy(*group, _B).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_tail")
    )
    tails = tails.withColumn(
        "_lag_prev", F.lag("_tail").over(Window.partitionBy(*group).orderBy(_B))
    ).drop("_tail")
    return (
        _join_on_bucket(b, tails, group)
        .withColumn(out, F.when(F.col("_first_in"), F.col("_lag_prev")).otherwise(F.col("_lag_in")))
        .drop("_lag_in", "_first_in", "_lag_prev", _B)
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    bucket: Column,
    amount: str,
    out: str,
) -> DataFrame:
    """Add `out`: sum of `amount` over rows of the group with order value <= own."""
    b = _with_bucket(df, bucket)
    within = (
        Window.partitionBy(*group, _B)
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = b.withColumn("_sum_in", F.sum(amount).over(within))
    totals = b.groupBy(*group, _B).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn(
        "_sum_prev", F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    ).drop("_total")
    return (
        _join_on_bucket(b, totals, group)
        .withColumn(out, (F.col("_sum_in") + F.col("_sum_prev")).cast("bigint"))
        .drop("_sum_in", "_sum_prev", _B)
    )


def carry_forward(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: the last non-NULL `value` at or before each row within `group`."""
    b = _with_bucket(df, bucket)
    within = (
        Window.partitionBy(*group, _B)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = b.withColumn("_cf_in", F.last(value, ignorenulls=True).over(within))
    # One row per occupied bucket: its last non-NULL value (NULL if it has none).
    ranked = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order]))
    tails = b.groupBy(*group, _B).agg(F.max_by(F.col(value), ranked).alias("_tail"))
    earlier = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.withColumn("_cf_prev", F.last("_tail", ignorenulls=True).over(earlier)).drop(
        "_tail"
    )
    return (
        _join_on_bucket(b, carry, group)
        .withColumn(out, F.coalesce("_cf_in", "_cf_prev"))
        .drop("_cf_in", "_cf_prev", _B)
    )


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str, columns: Sequence[str]) -> DataFrame:
    """`columns` and `out`: 1, 2, 3 and so on over all rows in `order`, without gaps.

    Rows are sorted by ranges and stored with their place inside their range; the
    sizes of the ranges then say where each one's numbers begin.
    """
    stored = materialize(df.orderBy(*order).select(*columns, F.monotonically_increasing_id().alias("_place")))
    part = F.shiftright("_place", 33)  # Spark numbers the rows of a partition from a multiple of 2^33
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_before"))
    number = F.col("_before") + F.col("_place") - F.shiftleft("_part", 33) + 1
    # one row per sort range, of which there are no more than shuffle partitions
    return stored.withColumn("_part", part).join(F.broadcast(before), "_part").select(*columns, number.alias(out))
