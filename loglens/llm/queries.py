"""The corpus operators over a folder of tables, with the digests that make results easy to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (
    alignment, bpe, collocations, exact_dedup, html, languages, packing, simhash, substrings, token_counts, topk, warc,
)
from loglens.sources.tables import table_path


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats for 400 bytes or more anywhere in the corpus."""
    cut = substrings.remove_repeats(texts(spark, tables_dir), length=400)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    text = html.extract(F.col("html"), html.train_on(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    return packing.pack(texts(spark, tables_dir), capacity=2048).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that saw labels of three quarters of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.train(docs.where(~held_out).select("text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), languages.predict(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in the archives describes it."""
    return warc.archive_pages(spark.read.parquet(table_path(tables_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ids = texts(spark, tables_dir).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.withColumn("decoded", bpe.decode(F.col("ids"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = texts(spark, tables_dir).select("doc_id", simhash.fingerprint(F.col("text"), shingle_words=3).alias("fingerprint"))
    return simhash.label_near_copies(prints, max_bits=2).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others, in steps of 1/64."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).where(
        ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    )
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return topk.top_k(whole, F.col("vec_id") % 20 == 0, k=20)


def copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact_dedup.label_copies(texts(spark, tables_dir)).drop("text")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most strongly bound phrases of each language."""
    return collocations.collocations(spark.read.parquet(table_path(tables_dir, "documents")).select("text", "lang"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match over every document."""
    return alignment.align(texts(spark, tables_dir)).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it has more than 4096 tokens."""
    counted = texts(spark, tables_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.count_tokens(F.col("text")).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
