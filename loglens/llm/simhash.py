"""Near-duplicate groups by SimHash fingerprints and deletion-variant signatures.

A fingerprint sums up the word shingles of a text in 64 bits; near copies differ
in few of them. To find all fingerprints within `max_bits` of each other, the 64
bits are cut into `max_bits // 2 + 1` segments, few enough that at least one
segment of any such pair differs in at most one bit. Each segment is indexed as
it is and once for every bit with that bit deleted; an equality join on these
signatures finds every candidate pair, which is then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import packed, unpacked, written
from loglens.operators.graph import connected_components

BITS = 64


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Unsigned fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(n)), ">u8", n
    )
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(n, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of the text's shingles of `shingle_words` words.

    Words are separated by ASCII white space, A-Z count as lower case, repeated
    shingles count again. A text with fewer words is one shingle; a null text or
    one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(text, shingle_words) for text in (value.as_py() for value in texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return compute(text)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    n = max_bits // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def signed(bits: int) -> int:
    """The signed long with these 64 bits."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def signatures(prints: DataFrame, max_bits: int) -> DataFrame:
    """`print, key, side`: each segment whole (side 2) and with each single bit deleted.

    `side` is the deleted bit's value. Two segments that differ in just that bit
    share the key with sides 0 and 1; equal segments share the whole one. So each
    pair meets once for every segment that brings it together.
    """
    variants = []
    for s, (first, width) in enumerate(segments(max_bits)):
        part = F.shiftrightunsigned("print", first).bitwiseAND(F.lit(signed((1 << width) - 1)))
        variants.append(F.struct(F.xxhash64(part, F.lit(s), F.lit(-1)).alias("key"), F.lit(2).alias("side")))
        for bit in range(width):
            rest = part.bitwiseAND(F.lit(signed(~(1 << bit) & (1 << BITS) - 1)))
            side = F.when(part == rest, 0).otherwise(1)
            variants.append(F.struct(F.xxhash64(rest, F.lit(s), F.lit(bit)).alias("key"), side.alias("side")))
    return prints.select("print", F.explode(F.array(*variants)).alias("v")).select("print", "v.key", "v.side")


def links(prints: DataFrame, max_bits: int, dense: int = 1000) -> DataFrame:
    """`src, dst` between distinct fingerprints, connecting all that differ in at most `max_bits` bits.

    Pairs come from the equality join of signatures. A segment value shared by
    more than `dense` fingerprints would pair them all; the fingerprints that
    meet there are linked through their variants with `max_bits` deleted bits
    instead: all that share such a variant are within reach of each other, so
    each is linked to the smallest only. Both ways find every connection.

    Signatures and variants are many times the fingerprints, which Spark does not
    foresee; their joins are merge joins, so that neither is broadcast.
    """
    index = signatures(prints, max_bits)
    crowded = index.where("side = 2").groupBy("key").count().where(F.col("count") > dense).select("key")
    crowd = index.where("side = 2").join(crowded, "key", "left_semi").select("print").distinct()
    stars = None
    if not crowd.isEmpty():
        # segments one bit away from a crowded one share a deletion variant with it
        meeting = written(signatures(crowd, max_bits).select("key").distinct(), "crowded-keys")
        near = index.join(meeting, "key", "left_semi").select("print").distinct()
        masks = [signed(sum(1 << b for b in bits)) for bits in combinations(range(BITS), max_bits)]
        variants = near.select("print", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
            "print", "mask", F.col("print").bitwiseAND(F.bitwise_not("mask")).alias("rest")
        )
        lowest = variants.groupBy("mask", "rest").agg(F.min("print").alias("dst"), F.count(F.lit(1)).alias("n"))
        stars = variants.hint("merge").join(lowest.where("n > 1"), ["mask", "rest"]).where("print <> dst").select(
            F.col("print").alias("src"), "dst"
        )
        index = index.join(meeting, "key", "left_anti")
    here, there = index.where("side in (0, 2)"), index.where("side in (1, 2)").withColumnRenamed("print", "other")
    pairs = (
        here.alias("a")
        .hint("merge")
        .join(there.alias("b"), "key")
        .where((F.col("a.side") + F.col("b.side")).isin(1, 4) & (F.col("print") != F.col("other")))
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= max_bits)
        .select(F.col("print").alias("src"), F.col("other").alias("dst"))
    )
    found = pairs if stars is None else pairs.unionByName(stars)
    return found.unionByName(found.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def grouped(docs: DataFrame, fingerprint_column: str, doc_id: str, max_bits: int, dense: int) -> DataFrame:
    """`doc, name, smallest`: each row of `docs`, its own name, and that of the row that stands for its group."""
    rows = written(
        docs.select(
            packed(docs).alias("doc"),
            F.col(f"`{fingerprint_column}`").alias("print"),
            F.struct(F.col(f"`{doc_id}`").isNull().alias("unnamed"), F.col(f"`{doc_id}`").alias("id"),
                     F.monotonically_increasing_id().alias("row")).alias("name"),
        ),
        "fingerprints",
    )
    named = rows.where("print is not null")
    prints = written(named.groupBy("print").agg(F.min("name").alias("name")), "distinct-fingerprints")
    edges = links(prints.select("print"), max_bits, dense)
    groups = connected_components(edges).select(F.col("host").alias("print"), F.col("component").alias("group"))
    members = prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    smallest = members.groupBy("group").agg(F.min("name").alias("smallest"))
    labelled = named.join(members.select("print", "group").join(smallest, "group"), "print").select("doc", "name", "smallest")
    return labelled.unionByName(rows.where("print is null").select("doc", "name", F.col("name").alias("smallest")))


def label_near_copies(
    docs: DataFrame, fingerprint_column: str = "fingerprint", doc_id: str = "doc_id", max_bits: int = 2, dense: int = 1000
) -> DataFrame:
    """Every row of `docs` with `component_id` and `kept`.

    Rows are linked when their fingerprints differ in at most `max_bits` (1 to 3)
    bits; `component_id` is the smallest id reachable over such links, the row's
    own included (null only if no row there has an id). One row per component is
    `kept`: one with that id. Rows with fingerprint 0 are linked like any others; a
    row without fingerprint is a component of its own. An empty table gives an empty
    result. Input columns named like a result are replaced by it.
    """
    labelled = grouped(docs, fingerprint_column, doc_id, max_bits, dense)
    return unpacked(
        labelled, "doc", docs.columns,
        component_id=F.col("smallest.id"), kept=F.col("name.row") == F.col("smallest.row"),
    )


def drop_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` with one row of each component of near-duplicate texts."""
    marked = docs.select(
        packed(docs).alias("original"), F.col(f"`{doc_id}`").alias("id"), fingerprint(F.col(f"`{text}`"), shingle_words).alias("print")
    )
    return unpacked(label_near_copies(marked, "print", "id", max_bits).where("kept"), "original", docs.columns)
