"""From raw documents to packed training sequences, stage by stage.

A stage's result must be written before the next stage over the same folder starts:
the next one removes the intermediate tables that the result was read from, which
would otherwise pile up to several copies of the corpus.

The stages set how many rows of the session Spark hands to Python at once. Ten thousand
whole texts, as by default, take hundreds of MB of an executor beside its heap.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import exact_dedup, languages, packing, simhash, substrings
from loglens.llm.tables import remove_tables, tables_made, written
from loglens.sources.tables import table_path

ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
read_by_last_stage: defaultdict[str, list[str]] = defaultdict(list)  # tables by the folder worked on


def stage(work: Stage) -> Stage:
    """`work` on few texts at a time, after the tables that only the stage before it needed are gone."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(ROWS_AT_ONCE)) <= TEXTS_AT_ONCE:
            spark.conf.set(ROWS_AT_ONCE, TEXTS_AT_ONCE)  # stays set, as the result is read later
        remove_tables(spark, read_by_last_stage[sf_dir])
        with tables_made() as made:
            result = work(spark, docs, sf_dir)
        read_by_last_stage[sf_dir] = made
        return result

    return run_stage


@stage
def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with the predicted language in `lang`.

    Documents without letters, and those whose language is too uncertain, go.
    """
    model = languages.train(docs.select("text", "lang"))
    found = docs.withColumn("_found", languages.predict(F.col("text"), model)).where("not _found.rejected")
    return found.withColumn("lang", F.col("_found.lang")).select(docs.columns)


@stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


@stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 400 bytes or more that occur more than once."""
    cut = substrings.without_repeats(docs, length=400)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of `sf_dir`; each stage reads what the one before it wrote."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, work in STAGES[:-1]:
        docs = written(work(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
