"""Token counts of whole texts, without their token ids.

No token of the vocabulary spans the start of a word, so a text falls into
pre-tokens (white space and the word after it) that are tokenized independently.
The pieces of each different pre-token are counted once; a text's count is the sum
over its pre-tokens of their frequency times their pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from operator import mul

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loglens.llm.bpe import slices
from loglens.llm.tables import once_per_process

FILE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in the vocabulary
PRE_TOKEN = re.compile(f"[ {MARK}]+[^ {MARK}]*")
REMEMBERED = 500_000  # pre-tokens kept in a process; only speed depends on it
LONG = 100  # characters of a pre-token beyond which it is not kept


class PieceCounter:
    """Counts as `len(SentencePieceProcessor.encode(text))` of the vocabulary file gives them."""

    def __init__(self, folder: str):
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder, FILE))
        for i in range(len(self.pieces)):
            if MARK in self.pieces.id_to_piece(i).lstrip(MARK):
                raise ValueError(f"{FILE} has tokens that span words; texts can't be counted word by word")
        self.known = {MARK: 1, " ": 1}

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > REMEMBERED:
            self.known = {MARK: 1, " ": 1}
        known = self.known
        # the vocabulary puts a space before every text that isn't empty
        frequencies = [Counter(PRE_TOKEN.findall(" " + text)) if text else Counter() for text in texts]
        new = list({token for found in frequencies for token in found if token not in known})
        # each is encoded as a text of its own, which gets its first space back
        known.update(zip(new, map(len, self.pieces.encode([token[1:] for token in new], num_threads=1))))
        totals = [sum(map(mul, found.values(), map(known.__getitem__, found))) for found in frequencies]
        for token in new:
            if len(token) > LONG:
                del known[token]
        return totals


def count_tokens(text: Column, folder: str | None = None) -> Column:
    """How many tokens each whole text has, as a long, without begin, end or added tokens.

    Special tokens spelled out in a text are ordinary text. A null or empty text has
    none; texts of any length are counted whole, in memory of a few times their
    size. Equal texts get equal counts. `folder` holds the vocabulary file and
    defaults to TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = once_per_process((FILE, folder, "counts"), lambda: PieceCounter(folder))
        for batch in batches:
            for part in slices(value.as_py() for value in batch):
                yield pa.array(counter.count(part), pa.int64())

    return compute(F.coalesce(text, F.lit("")))
