"""Byte-pair encoding of words by speculation and verification.

Exact byte-pair merging replays the merge list on every word. Instead, a greedy
longest match proposes tokens for a word. The proposal is what merging would give
if, and only if, merging each two neighbouring tokens on their own leaves exactly
those two. Whether a pair is compatible in this way is looked up for all pairs of
a batch at once in a table that grows as new pairs turn up. Only words with an
incompatible pair are merged exactly.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.tables import once_per_process

FILE = "word_bpe_49k.json"
SPACE = r"\t-\r \x85\xa0  -     　"  # Unicode white space
# How the vocabulary splits normalized text into words; white space is dropped.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
END = "</w>"
SLICE = 1 << 20  # characters whose words are looked up together
ROWS = 500  # texts decoded at a time
REMEMBERED = 400_000  # words kept in a process; only speed depends on it


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order,
    get the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return [chr(byte) if byte in plain else chr(0x100 + others.index(byte)) for byte in range(256)]


def settings(folder: str) -> dict:
    """The vocabulary file."""
    with open(os.path.join(folder, FILE), encoding="utf-8") as file:
        return json.load(file)


def token_texts(stored: dict) -> list[str]:
    """The token of each id, special ones included."""
    ids = stored["model"]["vocab"] | {token["content"]: token["id"] for token in stored["added_tokens"]}
    tokens = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return tokens


class WordTokenizer:
    """Ids as `Tokenizer.encode(text, add_special_tokens=False)` of the vocabulary file gives them."""

    def __init__(self, folder: str):
        stored = settings(folder)
        self.exact = Tokenizer.from_file(os.path.join(folder, FILE)).model
        self.vocabulary: dict[str, int] = stored["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(stored["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.tokens = token_texts(stored)
        self.lone = len(self.tokens)  # stands for an end mark without a letter
        self.matcher = ahocorasick.Automaton()
        self.matcher.add_word("\n", (self.lone, True))
        for token, i in self.vocabulary.items():
            body = token.removesuffix(END)
            self.matcher.add_word(body + "\n" * (body != token), (i, body != token))
        self.matcher.make_automaton()
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters()) if byte != ord("\n")}
        self.pairs, self.compatible = np.empty(0, np.int64), np.empty(0, bool)
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Exact merging: the lowest-ranked pair first, the leftmost of equals."""
        last = len(self.ranks)
        while len(symbols) > 1:
            ranks = list(map(self.ranks.get, zip(symbols, symbols[1:]), repeat(last)))
            lowest = min(ranks)
            if lowest == last:
                break
            at = ranks.index(lowest)
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        """A token's or word's letters; an end mark belongs to the last."""
        body = token.removesuffix(END)
        letters = list(body)
        if body != token:
            letters[-1] += END
        return letters

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match over all words: token ids, and which of them end a word.

        A word whose last letters match only without the end mark ends in a lone
        mark, which no pair is compatible with.
        """
        spelled = "".join([word + "\n" for word in words]).encode().decode("latin-1").translate(self.letters)
        found = list(self.matcher.iter_long(spelled))
        ids = np.fromiter((token for _, (token, _) in found), np.int64, len(found))
        return ids, np.fromiter((last for _, (_, last) in found), bool, len(found))

    def judge(self, pair: int) -> bool:
        """Whether merging leaves the two tokens of a pair (or the one token before an empty place) as they are."""
        left, right = divmod(pair, self.lone + 2)
        if self.lone in (left, right):
            return False
        expected = [self.tokens[i] for i in (left, right) if i <= self.lone]
        return self.merge([letter for token in expected for letter in self.symbols(token)]) == expected

    def verified(self, pairs: np.ndarray) -> np.ndarray:
        """Which pairs are compatible; pairs not met before are judged and remembered."""
        new = np.setdiff1d(pairs, self.pairs)
        if len(new):
            judged = np.fromiter(map(self.judge, new.tolist()), bool, len(new))
            merged = np.concatenate([self.pairs, new])
            order = np.argsort(merged)
            self.pairs, self.compatible = merged[order], np.concatenate([self.compatible, judged])[order]
        return self.compatible[np.searchsorted(self.pairs, pairs)]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        left, last = self.propose(words)
        word = np.cumsum(last) - last
        stops = np.cumsum(np.bincount(word, minlength=len(words)))
        right = np.append(left[1:], 0)
        right[last] = self.lone + 1
        alone = last & np.append(True, last[:-1])
        checked = ~last | alone  # neighbours, and tokens that are words by themselves
        good = self.verified(left[checked] * (self.lone + 2) + right[checked])
        failed = set(word[checked][~good].tolist())
        data, start = left.astype(np.int32).tobytes(), 0
        for i, (text, stop) in enumerate(zip(words, stops.tolist())):
            if i in failed:
                self.known[text] = self.merged(text)
            else:
                self.known[text] = data[4 * start : 4 * stop]
            start = stop

    def merged(self, word: str) -> bytes:
        """Ids of a word by exact merging."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.exact.tokenize(spelled)], np.int32).tobytes()

    def words(self, text: str) -> list[str]:
        # the vocabulary lower-cases letter by letter, without a special form of sigma at the end of words
        return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The 32-bit ids of each text."""
        split = []
        for text in texts:
            if self.special_split and self.special_split.search(text):
                parts = self.special_split.split(text)
                split.append([self.special[part] if i % 2 else self.words(part) for i, part in enumerate(parts)])
            else:
                split.append([self.words(text)])
        met = {word for parts in split for part in parts if isinstance(part, list) for word in part}
        new = [word for word in met if word not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(met)
        if new:
            self.learn(new)
        ids = self.known.__getitem__
        return [
            b"".join([b"".join(map(ids, part)) if isinstance(part, list) else np.int32(part).tobytes() for part in parts])
            for parts in split
        ]


def loaded(folder: str) -> WordTokenizer:
    return once_per_process((FILE, folder), lambda: WordTokenizer(folder))


def slices(texts: Iterable[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(text: Column, folder: str | None = None) -> Column:
    """Token ids (array of int) of each whole text; a null text counts as empty.

    Equal to the vocabulary's own tokenizer without added special tokens,
    truncation or padding; special tokens spelled out in a text get their ids.
    `folder` holds the vocabulary file and defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf("array<int>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded(folder)
        for batch in batches:
            for part in slices(value.as_py() for value in batch):
                found = tokenizer.encode(part)
                offsets = np.cumsum([0, *map(len, found)]) // 4
                yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return compute(F.coalesce(text, F.lit("")))


def decode(ids: Column, folder: str | None = None) -> Column:
    """The text of token ids: their tokens, special ones included, joined by spaces; null ids give an empty text."""
    folder = folder or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf("string")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = once_per_process((FILE, folder, "tokens"), lambda: pa.array(token_texts(settings(folder))))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                ids = batch.slice(start, ROWS)
                offsets = pc.subtract(ids.offsets, ids.offsets[0])
                yield pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids.flatten())), " ")

    return compute(F.coalesce(ids, F.array().cast("array<int>")))
