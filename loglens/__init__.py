"""loglens: log analytics on Spark DataFrames.

Raw log lines become typed records (`parse_logs`), and composable
`DataFrame -> DataFrame` operators compute level distributions, per-minute
trends, frequent messages, keyword and failure searches, volume anomalies,
gap-based sessions, file-order analyses and host/application reports. The same
parsing and counting code runs in Structured Streaming.

Operators never create a session, collect rows or change configuration; they
build plans from built-in Spark expressions; some write small intermediate
tables while being called.
"""

from loglens.operators.parse import parse_logs

__all__ = ["parse_logs"]
