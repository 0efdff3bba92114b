"""Removal of long passages that occur more than once in a corpus.

A repeated passage is any string of `length` bytes that starts at more than one
place. Comparing every start with every other would sort the whole corpus, so
texts are first parsed into phrases. A rolling hash runs over the text, and the
smallest hash inside a window of `length` bytes is the window's trigger; a phrase
is a run of windows with one trigger. The triggers depend on nothing but the
window's own bytes, so equal strings always lie in phrases with equal triggers.

The parse holds one row per phrase. Phrases whose trigger occurs once hold no
repeats. The dictionary holds each different phrase once, whatever the number of
its copies; a phrase that occurs twice repeats as a whole. Only where different
phrases share a trigger are the starts inside them put in order: each start is
named by its next `length` bytes (names of 1, 2, 4, ... bytes are combined in
pairs, as in building a suffix array by prefix doubling), and equal names next to
each other in the sorted names are repeats. The more repetitive the text, the
smaller the dictionary is against the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.tables import packed, unpacked, written

GRAM = 32  # bytes under the rolling hash that picks triggers


def names(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit name for the `length` bytes that start at each place of `data`."""
    multiply, mix = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = left ^ (left >> np.uint64(29))
        out *= mix
        out += right
        out ^= out >> np.uint64(32)
        return out

    found, size = (data.astype(np.uint64) + np.uint64(1)) * multiply, 1
    while 2 * size <= length:
        found, size = joined(found[:-size], found[size:]), 2 * size
    if size < length:  # two overlapping parts cover the rest
        rest = length - size
        found = joined(found[: len(found) - rest], found[rest:])
    return found


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    if size < width:
        values = np.minimum(values[: len(values) - (width - size)], values[width - size :])
    return values


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts, trigger, content name, and whether the trigger occurs again inside."""
    gram = min(GRAM, length)
    hashes = names(np.frombuffer(text, np.uint8), gram)
    triggers = smallest(hashes, length - gram + 1)
    begin = np.flatnonzero(np.concatenate(([True], triggers[1:] != triggers[:-1])))
    end = np.append(begin[1:], len(triggers))
    trigger = triggers[begin]
    content = np.empty(len(begin), np.uint64)
    again = np.empty(len(begin), bool)
    for i, (a, b) in enumerate(zip(begin.tolist(), end.tolist())):
        content[i] = xxhash.xxh3_64_intdigest(text[a : b + length - 1])
        again[i] = np.count_nonzero(hashes[a : b + length - gram] == trigger[i]) > 1
    return begin, end - begin, trigger, content, again


def digest(text: bytes) -> bytes:
    return xxhash.xxh3_128_digest(text)


def text_digest(text: str) -> Column:
    """Digest column of a text column, as `parse` names texts."""

    @F.arrow_udf("binary")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array((digest(value.as_py()) for value in texts.cast(pa.binary())), pa.binary())

    return compute(text)


def parse(docs: DataFrame, length: int) -> DataFrame:
    """`doc, start, starts, trigger, content, again`: the phrases of every `text` of at least `length` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for value in batch.column(0).cast(pa.binary()):  # one text at a time in memory
                text = value.as_py()
                if len(text) >= length:
                    found = phrases(text, length)
                    parts.append(([digest(text)] * len(found[0]), *found))
            if parts:
                doc, start, starts, trigger, content, again = zip(*parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for part in doc for d in part], pa.binary()),
                        pa.array(np.concatenate(start).astype(np.int32)),
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.array(np.concatenate(trigger).view(np.int64)),
                        pa.array(np.concatenate(content).view(np.int64)),
                        pa.array(np.concatenate(again)),
                    ],
                    ["doc", "start", "starts", "trigger", "content", "again"],
                )

    return docs.mapInArrow(run, "doc binary, start int, starts int, trigger long, content long, again boolean")


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2] - edges[::2]


def repeated_starts(table: pa.Table, length: int) -> pa.Table:
    """Starts inside phrases that occur once, which repeat in some phrase with the same trigger.

    `table` holds all different phrases of a set of triggers. Starts are ordered
    by trigger and name; neighbours that agree in both are repeats.
    """
    texts = table.column("bytes").to_pylist()
    starts = table.column("starts").to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes) - sizes
    phrase = np.repeat(np.arange(len(texts)), starts)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(starts) - starts, starts)
    name = names(np.frombuffer(b"".join(texts), np.uint8), length)[offsets[phrase] + inside]
    name ^= table.column("trigger").to_numpy().view(np.uint64)[phrase]
    order = np.argsort(name)
    equal = name[order[1:]] == name[order[:-1]]
    again = np.zeros(len(name), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    again &= table.column("copies").to_numpy()[phrase] == 1
    # a gap between phrases keeps the runs of neighbours apart
    spaced = np.zeros(len(name) + len(texts), bool)
    spaced[np.arange(len(name)) + phrase] = again
    first, count = runs_of(spaced)
    owner = np.searchsorted(np.cumsum(starts) + np.arange(1, len(texts) + 1), first, side="right")
    begin = first - owner - (np.cumsum(starts) - starts)[owner] + table.column("start").to_numpy()[owner]
    return pa.table(
        {
            "doc": table.column("doc").combine_chunks().take(pa.array(owner)),
            "start": pa.array(begin.astype(np.int32)),
            "starts": pa.array(count.astype(np.int32)),
        }
    )


def named_starts(phrases: DataFrame, length: int) -> DataFrame:
    """`doc, start, name, copies`: one row for each start inside the given phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = names(np.frombuffer(row["bytes"], np.uint8), length)
                n = len(found)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc"]] * n, pa.binary()),
                        pa.array(np.arange(row["start"], row["start"] + n, dtype=np.int32)),
                        pa.array(found.view(np.int64)),
                        pa.array(np.full(n, row["copies"])),
                    ],
                    ["doc", "start", "name", "copies"],
                )

    return phrases.mapInArrow(run, "doc binary, start int, name long, copies long")


def repeats(texts: DataFrame, length: int, per_task: int, crowded: int) -> DataFrame:
    """`doc, start, starts`: runs of starts, by text digest, whose next `length` bytes occur elsewhere too."""
    parsed = written(parse(texts, length), "phrases")
    dictionary = written(
        parsed.groupBy("trigger", "content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("doc", "start", "starts")).alias("one"),
            F.max("again").alias("again"),
        ),
        "dictionary",
    )
    whole = parsed.join(dictionary.where("copies > 1"), ["trigger", "content"], "left_semi").select("doc", "start", "starts")

    shared = (
        dictionary.groupBy("trigger")
        .agg(F.count(F.lit(1)).alias("different"), F.min("copies").alias("least"), F.max("again").alias("again"))
        .where("least = 1 and (different > 1 or again)")
    )
    wanted = dictionary.join(shared.select("trigger", "different"), "trigger").select(
        "one.doc", F.struct("one.start", "one.starts", "trigger", "copies", "different").alias("phrase")
    )
    cut = written(
        texts.select(text_digest("text").alias("doc"), "text")
        .join(wanted.groupBy("doc").agg(F.collect_list("phrase").alias("phrases")), "doc")
        .dropDuplicates(["doc"])
        .select("doc", F.encode("text", "utf-8").alias("data"), F.explode("phrases").alias("phrase"))
        .select("doc", "phrase.*", F.substring("data", F.col("phrase.start") + 1, F.col("phrase.starts") + length - 1).alias("bytes")),
        "shared-phrases",
    )
    tasks = cut.count() // per_task + 1
    columns = ["doc", "start", "starts", "trigger", "copies", "bytes"]
    few = (
        cut.where(F.col("different") <= crowded)
        .select(*columns, F.pmod(F.xxhash64("trigger"), F.lit(tasks)).alias("task"))
        .groupBy("task")
        .applyInArrow(lambda table: repeated_starts(table, length), "doc binary, start int, starts int")
    )
    many = named_starts(cut.where(F.col("different") > crowded).select(*columns), length)
    again = many.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    single = many.where("copies = 1").join(again, "name", "left_semi").select("doc", "start", F.lit(1).alias("starts"))
    return whole.unionByName(few).unionByName(single)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Sorted, disjoint spans that cover the same bytes; touching spans become one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:] - 1, len(reach) - 1)].tolist()))


def to_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span, extended to the UTF-8 characters that it cuts."""
    while start and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def remove_repeats(
    docs: DataFrame, text: str = "text", length: int = 400, per_task: int = 3000, crowded: int = 5000, characters: bool = False
) -> DataFrame:
    """Every row of `docs` with `removed` and `remaining`, its text without repeated passages.

    A byte of the UTF-8 text is removed if it lies in a string of `length` bytes
    that also starts anywhere else in the corpus, the same text included; all
    occurrences go, and strings are judged on the input. `removed` lists the
    maximal removed runs as (start, end) byte offsets; `remaining` (binary) holds
    the other bytes in order. A null text counts as empty and keeps its row, and
    so does a text that goes entirely. Strings never cross rows. With `characters`, a
    character of which only some bytes would go is removed as a whole.

    Phrases that share a trigger are compared in one task, about `per_task` of
    them at a time. Where more than `crowded` different phrases share one trigger,
    their starts are counted by name across all tasks instead.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = repeats(docs.select(content.alias("text")), length, per_task, crowded)
    spans = found.groupBy("doc").agg(F.collect_set(F.struct("start", "starts")).alias("spans"))

    @F.arrow_udf("removed array<struct<start: int, end: int>>, remaining binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, remaining = [], []
        for value, found in zip(texts.cast(pa.binary()), spans):
            data, gone = value.as_py(), []
            if found.is_valid and len(found):
                runs = found.values
                start = runs.field("start").to_numpy().astype(np.int64)
                gone = merged(start, start + runs.field("starts").to_numpy() + length - 1)
            if characters:
                gone = [to_characters(data, a, b) for a, b in gone]
            kept, at = [], 0
            for a, b in gone:
                kept.append(data[at:a])
                at = b
            kept.append(data[at:])
            removed.append([{"start": a, "end": b} for a, b in gone])
            remaining.append(b"".join(kept))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(remaining, pa.binary())], ["removed", "remaining"])

    rows = docs.select(packed(docs).alias("doc"), content.alias("text")).withColumn("digest", text_digest("text"))
    result = rows.join(spans.withColumnRenamed("doc", "digest"), "digest", "left").select("doc", cut("text", "spans").alias("cut"))
    return unpacked(result, "doc", docs.columns, removed=F.col("cut.removed"), remaining=F.col("cut.remaining"))


def without_repeats(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """`docs` with repeated passages cut out of `text`, same columns and rows.

    A character of which only some bytes were removed goes as a whole. A null
    text without anything to remove stays null.
    """
    marked = remove_repeats(docs.select(packed(docs).alias("original"), F.col(f"`{text}`").alias("text")), "text", length, characters=True)
    left = F.when(F.size("removed") > 0, F.col("remaining").cast("string")).otherwise(F.col("text"))
    rows = marked.select("original", left.alias("left"))
    return rows.select(*[F.col("left").alias(c) if c == text else F.col("original")[c].alias(c) for c in docs.columns])
