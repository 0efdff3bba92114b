"""Packing of tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into pieces. What matters for packing is
only how many pieces of each length there are, at most one count per length, so
the plan is made from that histogram. For the longest piece left, the gap that it
leaves is looked up among the sums of one, two and three available lengths; a
combination that fills the gap exactly is used as often as its counts allow. The
few pieces without an exact complement are then placed by best fit. The plan says
which ranks of each length go where, and a join sends every piece to its place.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.tables import once_per_process, packed, unpacked, written

# How the vocabulary splits text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 500  # documents tokenized at a time, to keep little in memory


class ByteTokenizer:
    """Ids as `Tokenizer.encode(text, add_special_tokens=False)` of `byte_bpe_50k.json` gives them.

    Ordinary text is encoded from the same vocabulary's rank file, which is
    several times faster; texts that spell out a special token go to the tokenizer itself.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.file = os.path.join(folder, "byte_bpe_50k.json")
        with open(self.file, encoding="utf-8") as stored:
            self.special = [token["content"] for token in json.load(stored)["added_tokens"]]

    @cached_property
    def full(self) -> Tokenizer:
        """The tokenizer itself, loaded for the first text that needs it."""
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def pieces(docs: DataFrame, folder: str, capacity: int, end_id: int) -> DataFrame:
    """`doc, piece, start, length, ids, part, nth`: the token pieces of each `text`.

    `nth` counts the pieces of the same length within `part`, the task that made them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = once_per_process(("byte_bpe_50k", folder), lambda: ByteTokenizer(folder))
        seen, part = Counter(), TaskContext.get().partitionId()
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            rows: dict[str, list] = {name: [] for name in ("row", "piece", "start", "length", "ids", "nth")}
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = array("I", tokenizer.encode(text))
                ids.append(end_id)
                data, start, n = ids.tobytes(), 0, 0
                while start < len(ids):
                    length = (len(ids) - start) % capacity or capacity  # only the first piece may be shorter
                    for name, value in zip(rows, (row, n, start, length, data[4 * start : 4 * (start + length)], seen[length])):
                        rows[name].append(value)
                    seen[length] += 1
                    start, n = start + length, n + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(rows["row"], pa.int64())),
                    pa.array(rows["piece"], pa.int32()),
                    pa.array(rows["start"], pa.int64()),
                    pa.array(rows["length"], pa.int64()),
                    pa.array(rows["ids"], pa.binary()),
                    pa.array([part] * len(rows["row"]), pa.int64()),
                    pa.array(rows["nth"], pa.int64()),
                ],
                ["doc", "piece", "start", "length", "ids", "part", "nth"],
            )

    schema = f"doc {docs.schema['doc'].dataType.simpleString()}, piece int, start long, length long, ids binary, part long, nth long"
    return docs.mapInArrow(run, schema)


def complement(gap: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to `gap`, long ones first."""

    def pair(total: int, free: np.ndarray) -> tuple[int, int] | None:
        low = np.arange(1, total // 2 + 1)
        fits = np.flatnonzero((free[low] > 0) & (free[total - low] > 0) & ((low != total - low) | (free[low] > 1)))
        return (total - int(low[fits[0]]), int(low[fits[0]])) if len(fits) else None

    if counts[gap]:
        return (gap,)
    if two := pair(gap, counts):
        return two
    for first in np.flatnonzero(counts[: gap - 1])[::-1].tolist():
        free = counts.copy()
        free[first] -= 1
        if two := pair(gap - first, free):
            return (first, *two)
    return None


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, lengths inside each) for the given number of pieces of each length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    groups: list[tuple[int, tuple[int, ...]]] = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            others = complement(capacity - length, counts) if length < capacity else ()
            counts[length] += 1
            if others is None:
                best_fit(groups, int(counts[length]), length, capacity)
                counts[length] = 0
                break
            use = Counter((length, *others))
            times = min(int(counts[size]) // n for size, n in use.items())
            for size, n in use.items():
                counts[size] -= n * times
            groups.append((times, (length, *others)))
    return groups


def best_fit(groups: list[tuple[int, tuple[int, ...]]], left: int, length: int, capacity: int) -> None:
    """Add `left` pieces of `length` to the open sequences that they fill best, then to new ones."""
    while left:
        gaps = [(gap, i) for i, (_, inside) in enumerate(groups) if (gap := capacity - sum(inside)) >= length]
        if gaps:
            times, inside = groups.pop(min(gaps)[1])
            used = min(times, left)
            groups.append((used, (*inside, length)))
            if times > used:
                groups.append((times - used, inside))
        else:
            each = min(capacity // length, left)
            used = left // each
            groups.append((used, (length,) * each))
            used *= each
        left -= used


def places(groups: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, ranks, first sequence, offset): where the pieces of each length go, by rank."""
    used: Counter[int] = Counter()
    found, sequence = [], 0
    for times, inside in groups:
        offset = 0
        for length in inside:
            found.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return found


def pack(docs: DataFrame, text: str = "text", folder: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Each row of `docs` is tokenized whole (a null text is empty) and followed by
    `end_id`. Documents longer than `capacity` are cut into pieces of that length,
    the first of which may be shorter. The result has the other columns of `docs`, then
    `piece` (from 0), `start` (tokens of the document before it), `length`, `ids`
    (little-endian unsigned 32-bit), `sequence_id` and `offset`. The pieces of a
    sequence follow each other without gaps from offset 0. `folder` holds the
    vocabulary and defaults to the environment variable TOKENIZER_DIR.

    The driver sees one count for each length up to `capacity`, and the plan that
    is broadcast has at most a few rows for each length, whatever the corpus.
    """
    spark = docs.sparkSession
    rows = docs.select(packed(docs).alias("doc"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    if text in docs.columns:  # the text itself need not travel with every piece
        rows = rows.withColumn("doc", F.col("doc").dropFields(f"`{text}`") if len(docs.columns) > 1 else F.lit(None).cast("struct<_none:string>"))
    cut = written(pieces(rows, folder or os.environ["TOKENIZER_DIR"], capacity, end_id), "pieces")

    by_part = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = {row.length: row.n for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    where = spark.createDataFrame(
        places(plan(histogram, capacity)), "length long, first long, times long, sequence long, offset long"
    )
    rank = F.col("before") + F.col("nth")
    placed = (
        cut.join(before, ["length", "part"])
        .join(F.broadcast(where), "length")
        .where((rank >= F.col("first")) & (rank < F.col("first") + F.col("times")))
    )
    return unpacked(
        placed, "doc", [name for name in docs.columns if name != text],
        piece=F.col("piece"), start=F.col("start"), length=F.col("length"), ids=F.col("ids"),
        sequence_id=F.col("sequence") + rank - F.col("first"), offset=F.col("offset"),
    )
