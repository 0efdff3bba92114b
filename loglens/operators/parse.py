"""Turn raw lines into log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.parsing import parsed_columns


def parse_logs(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `ts`, `log_level` and `message` parsed from `value_col`.

    Every input row is kept, with its own columns unchanged. The expression is a
    pure projection, so Catalyst collapses it into the scan's codegen stage and
    prunes any field a downstream query does not use. The same function serves
    batch and streaming inputs.
    """
    return lines.withColumns(parsed_columns(F.col(value_col)))


def timed(logs: DataFrame) -> DataFrame:
    """Records that carry an event time."""
    return logs.where(F.col("ts").isNotNull())
