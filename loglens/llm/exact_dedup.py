"""Exact deduplication with keyed streaming state.

Documents pass once through a streaming aggregation whose state lives on disk
and never expires. For each content digest the state retains the digest, a
stable identifier (the largest document id seen) and the locator of that
document's content (its row in the written input). Digests seen more than once
are hits; their texts are then compared in full, so a digest collision cannot
join different texts. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.tables import new_folder, packed, store, unpacked, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # many small stores would reserve more than they hold
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",  # all stores of an executor share this much
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def seen_content(spark: SparkSession, path: str, id_type: str) -> DataFrame:
    """`digest, keep (id, row), copies` for the table of `digest, id, row` at `path`.

    The state is keyed by digest, kept on disk by the executors and checkpointed
    in the shared folder. A batch that runs again overwrites its own output, and
    later batches only ever raise a digest's values, so the largest are the last.
    """
    work = new_folder(spark, "seen")
    session = spark.newSession()  # its settings don't touch other queries of the caller
    for key, value in {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"), **STATE_ON_DISK}.items():
        session.conf.set(key, value)
    arriving = session.readStream.schema(f"digest binary, id {id_type}, row long").parquet(path)
    state = arriving.groupBy("digest").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("copies")
    )
    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work}/state")
        .trigger(availableNow=True)
        .foreachBatch(lambda new, n: new.write.mode("overwrite").parquet(f"{work}/out/batch={n}"))
        .start()
    )
    query.awaitTermination()
    return (
        spark.read.schema(state.schema).parquet(f"{work}/out")
        .groupBy("digest")
        .agg(F.max("keep").alias("keep"), F.max("copies").alias("copies"))
    )


def grouped(docs: DataFrame, text: str, doc_id: str, digest: Callable[[Column], Column]) -> DataFrame:
    """`doc, row, sha, keep, copies`: every row of `docs`, packed in `doc`, with its group of equal texts."""
    spark = docs.sparkSession
    content = normalized(F.col(f"`{text}`"))
    rows = docs.select(
        packed(docs).alias("doc"),
        F.col(f"`{doc_id}`").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        digest(content).alias("digest"),
        F.sha2(content, 256).alias("sha"),
    )
    path = store(rows, "documents")
    rows = spark.read.schema(rows.schema).parquet(path)
    if rows.isEmpty():
        return rows.select("doc", "row", "sha", F.struct("id", "row").alias("keep"), F.lit(0).cast("long").alias("copies"))
    groups = written(seen_content(spark, path, rows.schema["id"].dataType.simpleString()), "groups")

    content = normalized(F.col("doc")[text]).alias("content")
    texts = (
        rows.join(groups.where("copies > 1"), "digest", "left_semi")
        .groupBy("digest", content)
        .agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("copies"))
    )
    mixed = written(
        texts.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest"), "collisions"
    )
    columns = ["doc", "row", "sha", "keep", "copies"]
    if mixed.isEmpty():
        return rows.join(groups, "digest").select(columns)
    alike = rows.join(groups.join(mixed, "digest", "left_anti"), "digest")
    apart = rows.join(mixed, "digest", "left_semi").select("*", content).join(texts, ["digest", "content"])
    return alike.select(columns).unionByName(apart.select(columns))


def label_copies(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Every row of `docs` with `keep_id, group_size, kept, text_sha256`.

    Rows are copies of each other when their texts are identical after
    lower-casing A-Z; a null text equals an empty one. In each group the row
    with the largest id stays (a null id is smaller than any other; of rows that
    share the largest id one stays). `keep_id` is that row's id, `text_sha256`
    the digest of the lower-cased text. No row is dropped. An empty table gives
    an empty result. Input columns named like a result are replaced by it.
    """
    return unpacked(
        grouped(docs, text, doc_id, digest),
        "doc",
        docs.columns,
        keep_id=F.col("keep.id"),
        group_size=F.col("copies"),
        kept=F.col("row") == F.col("keep.row"),
        text_sha256=F.col("sha"),
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` without the rows that `label_copies` marks as not kept."""
    stay = grouped(docs, text, doc_id, sha256).where(F.col("row") == F.col("keep.row"))
    return unpacked(stay, "doc", docs.columns)
