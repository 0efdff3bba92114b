"""Exact, near-duplicate and repeated-passage removal against brute force on small made-up texts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from loglens.llm import exact_dedup, simhash, substrings

ODD = [None, "", " ", "A", "a", "É", "é", "x" * 5000, "x" * 5000, "tie", "Tie", "tie"]


def documents(spark, texts, ids=None):
    """Rows with columns named like results and working columns."""
    rows = [(i, text, "mine", -1) for i, text in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, row int").repartition(3)


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 1))])
def test_copies_are_equal_texts_even_if_digests_collide(spark, digest):
    texts = ODD * 3 + [str(i % 40) for i in range(100)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lowered(text)].append(i)
    found = exact_dedup.label_copies(documents(spark, texts), digest=digest).collect()
    assert len(found) == len(texts)
    for row in found:
        same = groups[lowered(row.text)]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.row == -1  # a column that only the input has stays as it is


def test_one_of_repeated_rows_and_null_ids_stays(spark):
    docs = documents(spark, ["a", "a", "A", "b", "b"], [7, 7, None, None, None])
    kept = exact_dedup.label_copies(docs).where("kept").collect()
    assert sorted((row.text.lower(), row.doc_id or 0) for row in kept) == [("a", 7), ("b", 0)]
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs).count() == 2


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).where("false")
    assert exact_dedup.label_copies(none).count() == 0
    assert simhash.drop_near_copies(none).count() == 0
    assert substrings.without_repeats(none).count() == 0


def reachable(prints, max_bits):
    """Smallest id reachable over links of at most `max_bits` differing bits, by trying all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if group[a] != group[b] and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= max_bits:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("dense", [1000, 2])
def test_near_copies_are_all_fingerprints_within_reach(spark, max_bits, dense):
    if (max_bits, dense) == (3, 2):
        pytest.skip("41,664 variants per fingerprint")
    choose = random.Random(max_bits)
    prints = [0, 0, -1, 2**63 - 1]
    for _ in range(25):  # chains of fingerprints that drift away from a start
        at = choose.getrandbits(64)
        for _ in range(choose.randrange(1, 6)):
            prints.append(at - 2**64 if at >> 63 else at)
            for _ in range(choose.randrange(5)):
                at ^= 1 << choose.randrange(64)
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    found = simhash.label_near_copies(rows, max_bits=max_bits, dense=dense).collect()
    assert {row.doc_id: row.component_id for row in found} == reachable(dict(enumerate(prints)), max_bits)
    assert sorted(row.doc_id for row in found if row.kept) == sorted({row.component_id for row in found})


def test_signatures_of_fingerprints_are_never_broadcast(spark, capsys):
    prints = spark.range(40).select(F.col("id").alias("print"))
    simhash.links(prints, max_bits=2, dense=5).explain()  # with crowded segments
    simhash.links(prints, max_bits=2).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "Inner" in line]
    assert len(joins) >= 2 and all("SortMergeJoin" in join for join in joins)


def test_fingerprint_counts_majorities_of_shingle_bits(spark):
    texts = [None, " \n", "One two", "one TWO", "a b c a b c a b c", "a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    by_id = {row.id: row.p for row in docs.select("id", simhash.fingerprint(F.col("text")).alias("p")).collect()}
    assert by_id[0] == by_id[1] == 0
    assert by_id[2] == by_id[3] == docs.select(F.xxhash64(F.lit("one two"))).first()[0]  # the same hash, in Spark
    shingles = ["a b c", "b c a", "c a b", "a b c", "b c a", "c a b", "a b c"]
    hashes = [docs.select(F.xxhash64(F.lit(s))).first()[0] & (2**64 - 1) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > len(hashes) / 2)
    assert by_id[4] & (2**64 - 1) == expected


def remaining(texts, length):
    """What is left of each text, by counting every string of `length` bytes."""
    counts = Counter(text[i : i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(byte for byte, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeated_passages_are_cut_to_the_byte(spark, crowded):
    choose = random.Random(4)

    def made_up(n):
        return "".join(choose.choice("abcdefgh é") for _ in range(n))

    passages = [made_up(n) for n in (90, 50, 200, 39, 40, 41)]
    texts = [None, "", "a" * 300, "ab" * 100, "a" * 39, passages[2], passages[2]]
    for _ in range(80):
        start = choose.randrange(20)
        texts.append(made_up(choose.randrange(80)) + choose.choice(passages)[start:] + made_up(9) + choose.choice(passages))
    docs = documents(spark, texts)
    want = dict(enumerate(remaining([(text or "").encode() for text in texts], 40)))
    found = substrings.remove_repeats(docs, length=40, per_task=50, crowded=crowded).collect()
    assert {row.doc_id: bytes(row.remaining) for row in found} == want
    for row in found:
        size = len((row.text or "").encode())
        assert size - sum(span.end - span.start for span in row.removed) == len(want[row.doc_id])
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_text_without_repeats_keeps_whole_characters_and_nulls(spark):
    shared = "0123456789é"
    docs = documents(spark, [None, shared + "é", shared + "ê", "short"])
    found = {row.doc_id: row.text for row in substrings.without_repeats(docs, length=12).collect()}
    assert found == {0: None, 1: "", 2: "", 3: "short"} or found == {0: None, 1: "é", 2: "", 3: "short"}


def test_rows_without_fingerprint_stay_alone(spark):
    rows = spark.createDataFrame([(1, None), (2, 5), (3, 4), (4, None)], "doc_id long, fingerprint long")
    found = {row.doc_id: (row.component_id, row.kept) for row in simhash.label_near_copies(rows).collect()}
    assert found == {1: (1, True), 2: (2, True), 3: (2, False), 4: (4, True)}
