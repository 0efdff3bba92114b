"""Alignment of the tokens of two vocabularies over the same texts.

Each text is tokenized whole by both. Where tokens of both end at the same byte, a
group of tokens ends. A run of texts is aligned at once in a few passes over all of
its tokens, and nothing is kept for later texts, so memory doesn't grow with them.

How often two tokens are linked in the whole corpus is counted from the different
links of each text. Texts are handled in blocks: a block asks once for the counts of
all links that it holds, so that a link found in every text travels once per block.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loglens.llm.packing import ByteTokenizer
from loglens.llm.tables import once_per_process, packed, unpacked, written

PIECES = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space among the pieces
REMEMBERED = 1 << 17  # token ids remembered until their texts are aligned together; only speed depends on it
WIDE = 64  # links of a group from which equal ones are counted before they are listed
LINKS = 1 << 20  # different links of texts that make a block
RIGHT = 1 << 32  # a link is the left id times this, plus the right id

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "links": [], "times": []}


class Aligner:
    """Byte-level tokens on the left, pieces on the right, both over a space and the text."""

    def __init__(self, folder: str):
        self.left = once_per_process(("byte_bpe_50k", folder), lambda: ByteTokenizer(folder)).fast
        self.right = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        left = [self.left.decode_single_token_bytes(i) for i in range(self.left.n_vocab)]
        right = [
            b"?" if self.right.is_byte(i) else self.right.id_to_piece(i).replace(MARK, " ").encode() for i in range(len(self.right))
        ]
        self.left_size, self.right_size = np.array(list(map(len, left))), np.array(list(map(len, right)))
        # each id as text inside a group, and at the end of its side
        self.spelled = np.array(
            [f"{i}{end}" for i in range(len(left)) for end in ",|"] + [f"{i}{end}" for i in range(len(right)) for end in ",;"], object
        )

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both vocabularies, or None if the pieces don't give the text back.

        Both keep every byte, but for a mark that the text itself spells out: its
        piece stands for a space, which is shorter.
        """
        marked = " " + text
        right = np.array(self.right.encode(text), np.int32)
        if self.right_size[right].sum() != len(marked.encode()):
            return None
        return np.array(self.left.encode_ordinary(marked), np.int32), right

    def together(self, ids: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
        """Tokens, groups and different links with their numbers of each text, given its ids."""
        left, right = (np.concatenate(side).astype(np.int64) for side in zip(*ids))
        n_left, n_right = (np.array(list(map(len, side))) for side in zip(*ids))
        ends_left, ends_right = np.cumsum(self.left_size[left]), np.cumsum(self.right_size[right])
        # every text has as many bytes on both sides, so its end is also the end of a group
        ends = np.zeros((2, ends_left[-1] + 1), bool)
        ends[0, ends_left], ends[1, ends_right] = True, True
        last_left, last_right = ends[1, ends_left], ends[0, ends_right]
        to_left, to_right = np.flatnonzero(last_left) + 1, np.flatnonzero(last_right) + 1
        of_left, of_right = np.diff(to_left, prepend=0), np.diff(to_right, prepend=0)
        from_left, from_right = to_left - of_left, to_right - of_right
        text_ends = np.searchsorted(to_left, np.cumsum(n_left)) + 1  # in groups
        n_groups = np.diff(text_ends, prepend=0)
        owner, pairs = np.repeat(np.arange(len(ids)), n_groups), of_left * of_right

        # the ids of a group follow each other, left ones first
        order = np.empty(len(left) + len(right), np.int64)
        order[np.arange(len(left)) + np.repeat(from_right, of_left)] = 2 * left + last_left
        order[np.arange(len(right)) + np.repeat(to_left, of_right)] = 2 * (len(self.left_size) + right) + last_right

        few = np.flatnonzero(pairs <= WIDE)
        group = np.repeat(few, pairs[few])
        nth = np.arange(len(group)) - np.repeat(np.cumsum(pairs[few]) - pairs[few], pairs[few])
        x, y = left[from_left[group] + nth // of_right[group]], right[from_right[group] + nth % of_right[group]]
        parts = [(owner[group], x * RIGHT + y, np.ones(len(group), np.int64))]
        for g in np.flatnonzero(pairs > WIDE).tolist():
            x, n = np.unique(left[from_left[g] : to_left[g]], return_counts=True)
            y, m = np.unique(right[from_right[g] : to_right[g]], return_counts=True)
            parts.append((np.full(len(x) * len(y), owner[g]), np.add.outer(x * RIGHT, y).ravel(), np.outer(n, m).ravel()))
        text, link, times = map(np.concatenate, zip(*parts))
        by_link = np.lexsort((link, text))
        text, link, times = text[by_link], link[by_link], times[by_link]
        first = np.flatnonzero(np.concatenate(([True], (link[1:] != link[:-1]) | (text[1:] != text[:-1]))))
        link, times = link[first], np.add.reduceat(times, first)

        found, at, seen = [], 0, 0
        link_ends, n_links = np.searchsorted(text[first], np.arange(len(ids)), side="right"), np.add.reduceat(pairs, text_ends - n_groups)
        for a, b, groups, total, end in zip(*(x.tolist() for x in (n_left, n_right, n_groups, n_links, link_ends))):
            groups_text = "".join(self.spelled[order[at : at + a + b]].tolist())[:-1]
            found.append({
                "n_a": a, "n_b": b, "n_groups": groups, "n_links": total, "groups_sha256": sha256(groups_text.encode()).hexdigest(),
                "links": link[seen:end], "times": times[seen:end],
            })
            at, seen = at + a + b, end
        return found

    def aligned(self, texts: Iterable[str | None]) -> Iterator[dict]:
        """Each text's tokens, groups and different links with their numbers."""
        waiting, size = [], 0

        def results() -> Iterator[dict]:
            known = [ids for ids in waiting if ids is not None]
            found = iter(self.together(known) if known else [])
            return (NOTHING if ids is None else next(found) for ids in waiting)

        for text in texts:
            waiting.append(self.tokens(text) if text else None)
            size += sum(map(len, waiting[-1] or ()))
            if size > REMEMBERED:
                yield from results()
                waiting, size = [], 0
        yield from results()


def align_texts(docs: DataFrame, folder: str) -> DataFrame:
    """`doc, n_a, n_b, n_groups, n_links, groups_sha256, links, times, block` for each `doc, text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once_per_process(("alignment", folder), lambda: Aligner(folder))
        block, held = TaskContext.get().partitionId() << 32, 0

        def rows(doc: pa.Array, found: list[dict]) -> pa.RecordBatch:
            columns = {name: pa.array([row[name] for row in found]) for name in NOTHING if name not in ("links", "times")}
            lists = pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays(
                [doc, *columns.values(), *[pa.array([row[name] for row in found], lists) for name in ("links", "times")],
                 pa.array([block] * len(found), pa.int64())],
                ["doc", *columns, "links", "times", "block"],
            )

        for batch in batches:
            found, first = [], 0
            for i, row in enumerate(aligner.aligned(value.as_py() for value in batch.column("text"))):
                found.append(row)
                held += len(row["links"])
                if held >= LINKS:
                    yield rows(batch.column("doc").slice(first, len(found)), found)
                    block, held, found, first = block + 1, 0, [], i + 1
            if found:
                yield rows(batch.column("doc").slice(first, len(found)), found)

    schema = f"doc {docs.schema['doc'].dataType.simpleString()}, {RESULT}, links array<long>, times array<long>, block long"
    return docs.mapInArrow(run, schema)


def link_counts(texts: DataFrame) -> DataFrame:
    """`link, texts, best`: in how many texts each link occurs, and whether no link of its left token occurs in more."""
    counts = written(texts.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("texts")), "link-counts")
    left = F.shiftright("link", 32).alias("left")
    highest = counts.groupBy(left).agg(F.max("texts").alias("highest"))
    return counts.select("link", "texts", left).join(highest, "left").select("link", "texts", (F.col("texts") == F.col("highest")).alias("best"))


def align(docs: DataFrame, text: str = "text", folder: str | None = None) -> DataFrame:
    """Every row of `docs` with how the tokens of two vocabularies match over its text.

    Both tokenize a space and the whole text: `n_a` byte-level tokens and `n_b`
    pieces. Where tokens of both end together, a group ends; all tokens of a group
    are linked with each other (`n_groups`, `n_links`). `groups_sha256` is the digest
    of the ids, as `a1,a2|b1;a3|b2,b3`. A link counts as often as there are rows in the
    corpus that hold it: `count_sum` adds that up over the row's links, and `n_best` is
    how many of them are the most frequent ones of their left token, ties included.

    Special tokens spelled out in a text are ordinary text. A null or empty text, and
    one that the pieces don't give back byte by byte, has no tokens: all numbers are 0
    and the digest is ''. Repeated rows count again. Long texts are aligned whole, in
    memory of some dozen times their size. An empty table gives an empty result. Input
    columns named like a result are replaced by it. `folder` holds the vocabularies and
    defaults to TOKENIZER_DIR.
    """
    rows = docs.select(packed(docs).alias("doc"), F.col(f"`{text}`").alias("text"))
    texts = written(align_texts(rows, folder or os.environ["TOKENIZER_DIR"]), "aligned-texts")
    asked = texts.select(F.col("block").alias("asking"), F.explode("links").alias("link")).distinct().join(link_counts(texts), "link")
    asked = asked.select(*[F.col(name).alias(name) for name in asked.columns])  # columns of their own beside those of `texts`

    def rate(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("link").to_numpy())
        link, texts, best = (counts.column(name).to_numpy()[order] for name in ("link", "texts", "best"))
        lists = rows.column("links").combine_chunks()
        place = np.searchsorted(link, lists.flatten().to_numpy())
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy())

        def per_row(values: np.ndarray) -> pa.Array:
            sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.concatenate(([0], ends))]
            return pa.array(np.diff(sums))

        found = rows.drop_columns(["links", "times", "block"])
        return found.append_column("n_best", per_row(times * best[place])).append_column("count_sum", per_row(times * texts[place]))

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in texts.schema if field.name not in ("links", "times", "block"))
    rated = texts.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(rate, f"{kept}, n_best long, count_sum long")
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return unpacked(rated, "doc", docs.columns, **{name: F.col(name) for name in results})
