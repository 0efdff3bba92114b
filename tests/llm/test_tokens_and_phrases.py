"""Token counts, token alignment and collocations against brute force on small made-up texts."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loglens.llm import alignment, bpe, collocations, token_counts

ODD = [
    None, "", " ", "  ", "\n", "a", "a ", " a", "the the  the", "<s> </s><unk><0x41><|endoftext|>", "▁a▁▁b c▁", "x" * 3000, "漢字　\x1c½\x85x",
    "\U0001f600!? é", "\x00a\r\n", "tie", "tie", "123456789 " * 50, "aaaa bbbb" * 300,
]


def pieces():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def made_up(n, seed=5):
    choose = random.Random(seed)
    parts = [" ", " ", "▁", "a", "the", "The", " and", "\n", "\t", "é", "日本", "\U0001f600", "</s>", "xxxxxxxxx", ".", "12", "ing", "tion"]
    return ["".join(choose.choice(parts) for _ in range(choose.randrange(12))) for _ in range(n)]


def test_token_counts_equal_the_librarys(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 300)
    texts = [*ODD, *made_up(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    rows = docs.select("id", token_counts.count_tokens(F.col("text")).alias("n")).collect()
    exact = pieces()
    assert {row.id: row.n for row in rows} == {i: len(exact.encode(text or "")) for i, text in enumerate(texts)}
    assert docs.limit(0).select(token_counts.count_tokens(F.col("text"))).collect() == []


def brute_force_alignment(texts):
    """Groups and links by walking over both token lists of each text."""
    left = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(bpe.byte_letters())}
    right, found = pieces(), []
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append([])
            continue
        groups, group, ends = [], ([], []), [0, 0]
        queue = sorted([(sum(map(len, bytes_a[: i + 1])), 0, i) for i in range(len(a))] + [(sum(map(len, bytes_b[: i + 1])), 1, i) for i in range(len(b))])
        for end, side, i in queue:
            group[side].append((a, b)[side][i])
            ends[side] = end
            if ends[0] == ends[1]:
                groups.append(group)
                group = ([], [])
        found.append(groups)
    return found


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS", 500)
    monkeypatch.setattr(alignment, "REMEMBERED", 2000)
    texts = [*ODD, *made_up(400)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, n_a string").repartition(3)
    expected = brute_force_alignment(texts)
    links = [Counter((a, b) for left, right in groups for a in left for b in right) for groups in expected]
    held = Counter(link for found in links for link in found)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    rows = alignment.align(docs).collect()
    assert sorted(row.id for row in rows) == list(range(len(texts)))
    for row in rows:
        groups, mine = expected[row.id], links[row.id]
        ids = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        assert row.text == texts[row.id]
        assert (row.n_a, row.n_b) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        assert (row.n_groups, row.n_links) == (len(groups), sum(mine.values()))
        assert row.groups_sha256 == (sha256(ids.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(n for link, n in mine.items() if held[link] == highest[link[0]])
        assert row.count_sum == sum(n * held[link] for link, n in mine.items())
    assert alignment.align(docs.limit(0)).collect() == []


def test_aligning_more_texts_keeps_no_more_memory():
    aligner = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    tracemalloc.start()
    try:
        for n in range(4000):  # made-up words, different in every text
            for _ in aligner.aligned([f"w{n}x{n * n} q{n * 7919}"]):
                pass
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 1 << 20


def brute_force_collocations(docs, least, k):
    """Counts of all phrases, then every rule as stated."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        candidates = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        dropped = {
            phrase[i : i + n]
            for phrase, a in candidates.items() for n in range(2, len(phrase)) for i in range(len(phrase) - n + 1)
            if 100 * a >= 80 * found[phrase[i : i + n]]
        }
        ranked = []
        for phrase in candidates.keys() - dropped:
            a = candidates[phrase]
            cuts = [(2000000 * a // (found[phrase[:j]] + found[phrase[j:]]), j) for j in range(1, len(phrase))]
            score, j = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:j]], found[phrase[j:]]))
        for rank, (score, a, phrase, first, rest) in enumerate(sorted(ranked)[:k], 1):
            rows.append((lang, rank, phrase.decode(), -a, first, rest, sizes[lang], -score))
    return sorted(rows)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 3000)
    choose = random.Random(3)
    words = ["New", "york", "city", "is", "é", "\x1c", "a.b", "the", "The", "x" * 50, "b", "c"]
    passage = "one two three four five six seven eight nine ten eleven twelve! " * 3
    texts = ["".join(choose.choice(words) + choose.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(choose.randrange(40))) for _ in range(300)]
    rows = [(text + passage * (i % 5 == 0), choose.choice(["en", "de", None, "und"])) for i, text in enumerate(texts)]
    rows += [(None, "en"), ("", "fr"), (" .\n", "fr"), ("again and again " * 2000, "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(3)
    for least, k in ((3, 2000), (10, 7)):
        found = collocations.collocations(docs, least=least, k=k)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == brute_force_collocations(rows, least, k)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_every_frequent_pair_passes_the_filter(spark):
    pairs = [random.Random(1).getrandbits(64) - 2**63 for _ in range(1000)]
    frame = spark.createDataFrame([(pair,) for pair in pairs], "pair long")
    import numpy as np

    bits, others = collocations.pair_filter(frame), np.arange(1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert collocations.passing(bits, np.array(pairs).view(np.uint64)).all()
    assert collocations.passing(bits, others).mean() < 0.01
