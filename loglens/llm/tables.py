"""Helpers shared by the corpus operators: written tables and result columns."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.checkpoints import checkpoint_root


def new_folder(spark, purpose: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


_noted: list[list[str]] = []


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """The paths of all tables that `store` writes inside the block."""
    paths: list[str] = []
    _noted.append(paths)
    try:
        yield paths
    finally:
        _noted.remove(paths)


def remove_tables(spark, paths: list[str]) -> None:
    """Delete tables noted by `tables_made`, once nothing reads them any more."""
    while paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, purpose: str) -> str:
    """Write `df` as a compressed Parquet table in the shared folder and return its path."""
    path = new_folder(df.sparkSession, purpose)
    for paths in _noted:
        paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df`, written once and read back.

    Cuts the lineage: what was expensive to compute, or must not change when a
    task runs again, is computed once, and later steps read only the columns they use.
    """
    return df.sparkSession.read.schema(df.schema).parquet(store(df, purpose))


def packed(df: DataFrame) -> Column:
    """All columns of `df` as one struct, so that they cannot clash with working columns."""
    if not df.columns:
        return F.struct(F.lit(None).cast("string").alias("_none"))
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str], **results: Column) -> DataFrame:
    """`columns` out of the struct column `row`, followed by the named results.

    An input column whose name equals a result's, in any case, gives way to the result.
    """
    taken = {name.lower() for name in results}
    kept = [F.col(row)[name].alias(name) for name in columns if name.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])


def once_per_process(key: tuple, make: Callable[[], Any]) -> Any:
    """`make()`, called once in each Python process and kept for later tasks there.

    Functions arrive anew with every task, and their module's variables with them;
    vocabularies are too costly to load each time.
    """
    kept = sys.__dict__.setdefault("_loglens_llm", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
