"""Top-k search, web archives and quotation links against plain definitions on small made-up rows."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import quotations, topk, warc


@pytest.mark.parametrize("scale", [3, 60, 2**30])
def test_top_k_equals_scoring_everything(spark, scale):
    random = np.random.default_rng(scale)
    vectors = np.concatenate([random.integers(-scale, scale + 1, (300, 8)), np.ones((40, 8), np.int64), np.zeros((20, 8), np.int64)])
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(1000, None), (1020, [1, None]), (None, [1] * 8)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").repartition(3)
    found = topk.top_k(docs, F.col("vec_id") % 20 == 0, k=5, share=100).collect()
    want = set()
    for i in range(0, len(vectors), 20):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(len(vectors)), -scores)).tolist() if j != i][:5]
        want |= {(i, place + 1, j, int(scores[j])) for place, j in enumerate(best)}
    assert {tuple(row) for row in found} == want and len(found) == len(want)


def test_top_k_of_few_vectors_of_different_lengths(spark):
    docs = spark.createDataFrame([(0, [2, 1]), (0, [2, 1]), (3, [1]), (4, [])], "vec_id long, vector array<int>")
    found = topk.top_k(docs, F.col("vec_id") == 0, k=20).collect()
    assert Counter(tuple(row) for row in found) == Counter({(0, 1, 0, 5): 2, (0, 2, 3, 2): 2, (0, 3, 4, 0): 2})
    assert topk.top_k(docs.where("false"), F.lit(True)).count() == 0


def test_parts_of_a_top_k_result_can_be_read_alone(spark):
    docs = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    found = topk.top_k(docs, F.col("vec_id") == 2, k=3)
    assert found.count() == 3
    assert sorted(row.score for row in found.select("score").collect()) == [55, 57, 59]


def test_queries_meet_every_block_when_tasks_are_not_merged(spark):
    docs = spark.createDataFrame([(i, [i % 7, i]) for i in range(200)], "vec_id long, vector array<long>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = topk.top_k(docs, F.col("vec_id") == 100, k=3, share=20).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(row.rank, row.vec_id) for row in sorted(found, key=lambda row: row.rank)] == [(1, 199), (2, 198), (3, 197)]


PAGES = [
    (5, "http://www.example.com/a?b=1", "<p>é</p>"), (2, "http://example.com/", "<p>é</p>"), (9, None, None), (4, "not a url\r\n", ""),
    (7, "http://www.example.com/a?b=1", "other\r\n\r\nWARC/1.1\r\n"), (7, "http://www.example.com/a?b=1", "other\r\n\r\nWARC/1.1\r\n"), (8, "http://[bad", "x" * 100_000),
]


def test_revisits_name_the_record_they_refer_to():
    page = {"row": 7, "url": "http://a.org/", "payload": b"<p>x</p>", "first": None}
    response, payload = warc.parsed(warc.record(page, "1970-01-01T00:00:00Z", "/archives"))
    revisit, nothing = warc.parsed(warc.record(page | {"row": 9, "first": 7}, "1970-01-01T00:00:00Z", "/archives"))
    assert (payload, nothing) == (b"<p>x</p>", b"")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"] != revisit["WARC-Record-ID"]


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_from_their_archives(spark, least):
    pages = spark.createDataFrame([(*page, "mine") for page in PAGES], "page_id long, url string, html string, record_type string")
    found = warc.archive_pages(pages.repartition(3), min_revisit_bytes=least).collect()
    seen, want = set(), Counter()
    for page_id, url, text in sorted(PAGES, key=lambda page: page[0]):
        data = (text or "").encode()
        first = min(i for i, _, other in PAGES if (other or "") == (text or ""))
        again = data in seen and len(data) >= least
        seen.add(data)
        want[page_id, url, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", first if again else None] += 1
    assert Counter((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == want
    texts = {page_id: (text or "").encode() for page_id, _, text in PAGES}
    assert all(r.payload is None if r.record_type == "revisit" else bytes(r.payload) == texts[r.page_id] for r in found)
    assert warc.archive_pages(pages.where("false")).count() == 0


def test_url_keys_put_pages_of_a_site_together():
    assert warc.url_key("https://www.Example.com:8080/a/b?c=d") == "com,example,www:8080)/a/b?c=d"
    assert warc.url_key("http://example.com") == "com,example)/"


def test_index_finds_captures_across_blocks_and_parts(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 7)
    pages = spark.range(200).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://site"), F.col("id") % 3, F.lit(".example/")).alias("url"), F.col("id").cast("string").alias("html")
    )
    found = warc.archive_pages(pages).collect()
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in found) == [(i, str(i)) for i in range(200)]


MESSAGES = [  # made up for the test
    (1, "Hello all\nhow are you?\n\nSecond part"),
    (2, "On Monday, Ada wrote:\n> hello ALL\n>  how are you?\n\nFine."),
    (3, "> > Hello all how are you?\n> Fine.\nGood!"),
    (4, "new topic"),
    (5, None),
    (6, "> never written\nhm"),
    (7, "> New  topic\r\nyes"),
    (None, "> new topic\nlost"),
    (7, "> New  topic\r\nyes"),
]


def test_conversations_follow_quotations(spark):
    messages = spark.createDataFrame([(*m, "mine") for m in MESSAGES], "message_id long, text string, position string").repartition(3)
    rows = quotations.link_quotations(messages).collect()
    assert len(rows) == len(MESSAGES)
    found = {r.message_id: (r.conversation_id, r.position, r.reply_to, r.own_text) for r in rows}
    assert found == {
        1: (1, 1, None, "Hello all\nhow are you?\n\nSecond part"), 2: (1, 2, 1, "Fine."), 3: (1, 3, 2, "Good!"), 4: (4, 1, None, "new topic"),
        5: (5, 1, None, ""), 6: (6, 1, None, "hm"), 7: (4, 3, 4, "yes"), None: (None, None, None, "lost"),
    }
    assert quotations.link_quotations(messages.where("false")).count() == 0


def test_replies_to_repeated_texts_stay_in_their_conversation(spark):
    texts = {  # made up: two conversations with the same answers take turns, a third one repeats them later
        1: "Printer broken", 2: "Screen broken", 3: "> Printer broken\nRestart it", 4: "> Screen broken\nRestart it",
        5: "> > Printer broken\n> Restart it\nThanks", 6: "> > Screen broken\n> Restart it\nThanks",
        7: "Restart it\n\nBye, Ann", 8: "See you\n\nBye, Ann", 9: "> Restart it\n>\n> Bye, Ann\nWhy?", 10: "> See you\nYes",
    }
    rows = quotations.link_quotations(spark.createDataFrame(list(texts.items()), "message_id long, text string").repartition(3)).collect()
    assert {r.message_id: r.reply_to for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: None, 8: None, 9: 7, 10: 8}
    assert {r.message_id: r.conversation_id for r in rows} == {1: 1, 3: 1, 5: 1, 2: 2, 4: 2, 6: 2, 7: 7, 9: 7, 8: 8, 10: 8}


def test_many_copies_of_a_text_are_answered_one_by_one(spark):
    pairs = [(2 * i + j, text) for i in range(500) for j, text in enumerate(["Same question", "> Same question\nSame answer"])]  # made up
    rows = quotations.link_quotations(spark.createDataFrame(pairs, "message_id long, text string").repartition(5)).collect()
    assert all(r.conversation_id == r.message_id // 2 * 2 for r in rows)
