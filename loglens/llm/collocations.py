"""Word collocations of a corpus, mined from a prefix-free parse.

Texts are cut into chunks where their own words say so: a word whose last letters
hash to a trigger begins a new chunk. A chunk also holds the few words after it that
a phrase begun inside may reach. Equal passages therefore fall into equal chunks,
wherever they stand. The dictionary holds each different chunk once, with its
frequency in the parse; phrases are counted inside the dictionary, weighted by that
frequency, and only where they begin before the overlap, so none counts twice.

Only frequent phrases matter, and all parts of a frequent phrase are frequent. Word
pairs are therefore counted first, by hash. The frequent ones go into a Bloom filter of
fixed size, and longer phrases are only counted where all their pairs pass it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.tables import written

LONGEST = 4  # words of a phrase
CHUNK_WORDS = 16  # mean number of words between triggers
FLUSH = 1 << 22  # bytes of chunks handed on at a time
BLOCK = 1 << 24  # bytes of chunks whose phrases are counted together
FILTER_BITS = 27  # the filter of frequent pairs has 2 to the power of this bits
SLICES = 256  # parts of a language that are ranked on their own first
UNKNOWN = "und"
# Pieces end at . , ; : ! ? and line ends; tabs and spaces separate words.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


def words_of(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of the piece of each word."""
    blank = np.ones(len(letters) + 2, np.int8)
    blank[1:-1] = (letters == ord(" ")) | (letters == ord("\n"))
    edges = np.flatnonzero(np.diff(blank))
    return edges[::2], edges[1::2], np.searchsorted(np.flatnonzero(letters == ord("\n")), edges[::2])


def chunks_of(text: str) -> tuple[list[bytes], np.ndarray]:
    """The text's overlapping chunks, and how many words of each come before its overlap."""
    data = text.encode().lower().translate(MARKS)
    letters = np.frombuffer(data, np.uint8)
    start, end, piece = words_of(letters)
    if not len(start):
        return [], np.empty(0, np.int64)
    code = np.zeros(len(start), np.uint32)
    for back in range(1, 5):
        at = end - back
        code = code * np.uint32(257) + np.where(at >= start, letters[np.maximum(at, 0)], 0).astype(np.uint32)
    triggers = (code * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(CHUNK_WORDS) == 0
    triggers[0] = True
    first = np.flatnonzero(triggers)
    stop = np.append(first[1:], len(start))
    reach = np.minimum(stop + LONGEST - 1, np.searchsorted(piece, piece[stop - 1], side="right"))
    return [data[a:b] for a, b in zip(start[first].tolist(), end[reach - 1].tolist())], stop - first


def parse(docs: DataFrame) -> DataFrame:
    """`lang, core, chunk` for every chunk of each `lang, text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, cores, chunks, size = [], [], [], 0
            for i, (lang, text) in enumerate(zip(batch.column("lang"), batch.column("text"))):
                found, core = chunks_of(text.as_py())
                langs += [lang.as_py()] * len(found)
                cores.append(core)
                chunks += found
                size += sum(map(len, found))
                if chunks and (size >= FLUSH or i == len(batch) - 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(langs, pa.string()), pa.array(np.concatenate(cores)), pa.array(chunks, pa.binary()).cast(pa.string())],
                        ["lang", "core", "chunk"],
                    )
                    langs, cores, chunks, size = [], [], [], 0

    return docs.mapInArrow(run, "lang string, core long, chunk string")


@dataclass
class Block:
    """The words of many chunks: their codes, languages, pieces, weights, and which lie before the overlap."""

    words: pa.Array
    langs: pa.Array
    code: np.ndarray
    lang: np.ndarray
    piece: np.ndarray
    times: np.ndarray
    counted: np.ndarray

    def begins(self, length: int) -> np.ndarray:
        """Where a phrase of `length` words fits into a piece."""
        fits = np.zeros(len(self.code), bool)
        if len(fits) >= length:
            fits[: len(fits) - length + 1] = self.piece[: len(fits) - length + 1] == self.piece[length - 1 :]
        return fits

    def pair_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with its language and the word after it."""
        mix = np.uint64(0x9E3779B97F4A7C15)
        word, lang = (
            np.fromiter((xxhash.xxh3_64_intdigest(value) for value in values.cast(pa.binary()).to_pylist()), np.uint64, len(values))
            for values in (self.words, self.langs)
        )
        word = word[self.code]
        found = word * mix + np.append(word[1:], np.uint64(0))
        found = (found ^ (found >> np.uint64(31))) * mix + lang[self.lang]
        return (found ^ (found >> np.uint64(29))) * mix


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The dictionary's `lang, core, chunk, times` in blocks of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= BLOCK:
            yield block_of(pa.Table.from_batches(held))
            held = []
    if held and sum(map(len, held)):
        yield block_of(pa.Table.from_batches(held))


def block_of(table: pa.Table) -> Block:
    chunks = table.column("chunk").cast(pa.binary()).to_pylist()
    data = b"\n".join(chunks)
    start, _, piece = words_of(np.frombuffer(data, np.uint8))
    size = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
    first = np.searchsorted(start, np.cumsum(size) - size)
    chunk = np.repeat(np.arange(len(chunks)), np.diff(np.append(first, len(start))))
    words = pa.array(data.split(), pa.binary()).dictionary_encode()
    langs = table.column("lang").combine_chunks().dictionary_encode()
    return Block(
        words.dictionary, langs.dictionary, words.indices.to_numpy().astype(np.int64), langs.indices.to_numpy().astype(np.int64)[chunk],
        piece, table.column("times").to_numpy()[chunk], np.arange(len(start)) - first[chunk] < table.column("core").to_numpy()[chunk],
    )


def pair_counts(dictionary: DataFrame) -> DataFrame:
    """`pair, n`: how often the word pairs of each hash occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            at = block.begins(2) & block.counted
            pair, place = np.unique(block.pair_hashes()[at], return_inverse=True)
            n = np.bincount(place, block.times[at], len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n)], ["pair", "n"])

    return dictionary.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def filter_places(pair: Column) -> Column:
    """The bits, counted from 1, that stand for a pair in the filter."""
    return F.array(*[F.shiftrightunsigned(pair, 64 - FILTER_BITS * (i + 1)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1 for i in range(2)])


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """The filter as bytes; its size doesn't depend on the number of pairs."""
    place = pairs.select(F.explode(filter_places(F.col("pair"))).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = np.zeros((max(1, (1 << FILTER_BITS) >> 15), 4096), np.uint8)
    for row in parts.collect():
        found[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


def passing(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Which pairs may be frequent; every frequent one is among them."""
    passed = np.ones(len(pairs), bool)
    for i in range(2):
        place = (pairs >> np.uint64(64 - FILTER_BITS * (i + 1))) & np.uint64((1 << FILTER_BITS) - 1)
        passed &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return passed


def phrase_counts(dictionary: DataFrame, bits: np.ndarray) -> DataFrame:
    """`lang, words, phrase, a`: exact counts of all words, and of longer phrases whose pairs all pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            often = passing(bits, block.pair_hashes())
            for length in range(1, LONGEST + 1):
                at = block.begins(length) & block.counted
                for i in range(length - 1):
                    at[: len(at) - i] &= often[i:]
                at = np.flatnonzero(at)
                key = block.lang[at]
                for i in range(length):  # small numbers for the phrases so far keep the next product within 64 bits
                    _, one, key = np.unique(key * len(block.words) + block.code[at + i], return_index=True, return_inverse=True)
                n = np.bincount(key, block.times[at], len(one)).astype(np.int64)
                parts = [block.words.take(pa.array(block.code[at[one] + i])) for i in range(length)]
                phrase = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
                langs = block.langs.take(pa.array(block.lang[at[one]]))
                yield pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(one), length)), phrase, pa.array(n)], ["lang", "words", "phrase", "a"])

    found = dictionary.mapInArrow(run, "lang string, words long, phrase string, a long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("a").alias("a"))


def scored(frequent: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its weakest cut: `lang, phrase, words, a, l, r, score`."""
    words, k = F.split("phrase", " ", -1), F.col("k")
    cuts = frequent.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), k.cast("int")), " ").alias("first"),
        F.array_join(F.slice(words, k.cast("int") + 1, (F.col("words") - k).cast("int")), " ").alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    # decimals, since the product may pass 64 bits
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, part_of: int = 80, k: int = 2000
) -> DataFrame:
    """`lang, rank, phrase, a, l, r, n, score`: the `k` most strongly bound phrases of each language.

    Texts are lower-cased (A-Z only) and split at . , ; : ! ? and line ends; words are
    separated by spaces and tabs, and a phrase lies within one piece. A candidate has 2
    to 4 words and occurs at least `least` times (`a`). Of the ways to cut it in two,
    the one with the lowest score counts, the shortest first part among equals; `l` and
    `r` are how often its parts occur, and the score is 2,000,000 a / (l + r), rounded
    down. A phrase goes if it lies in a longer candidate that occurs at least
    `part_of` percent as often. `n` is the number of words of the language. Ties in score
    go to the larger `a`, then to the phrase that sorts first.

    A null text is empty, a null language is `und`, and repeated rows count again. Other
    columns are ignored. Texts of any length are read whole, in memory of some dozen
    times their size. A table without frequent phrases gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    dictionary = written(parse(texts).groupBy("lang", "core", "chunk").agg(F.count(F.lit(1)).alias("times")), "chunks")
    bits = pair_filter(pair_counts(dictionary).where(F.col("n") >= least))
    frequent = written(phrase_counts(dictionary, bits).where(F.col("a") >= least), "frequent-phrases")
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("core") * F.col("times")).alias("n"))

    words, part = F.split("phrase", " ", -1), F.col("length").cast("int")
    inside = (
        frequent.where("words > 2")
        .select("*", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("from"))
        .groupBy("lang", F.array_join(F.slice(words, F.col("from").cast("int"), part), " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    wide = "decimal(25, 0)"
    kept = scored(frequent).join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer").cast(wide) < part_of * F.col("a").cast(wide))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SLICES))
    best = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = best.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
