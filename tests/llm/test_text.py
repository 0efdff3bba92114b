"""Tokenizing, packing, language and page-text operators against libraries, round trips and held-out rows."""

import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import bpe, html, languages, packing

ODD = [None, "", " \n", "Hello  wörld <|endoftext|> it's 42", "ΑΣ ΟΔΟΣ İ", "a" * 3000, "漢字　\x1c½\x85x", "\U0001f600!?", "tie", "tie"]


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def mixed_texts(n, seed=1):
    """Made-up texts of letters, marks and pieces of the vocabulary."""
    choose, words = random.Random(seed), sorted(tokenizer(bpe.FILE).get_vocab())
    letters = "abcdefghijklmnopqrstuvwxyz" * 3 + "éßÉΣσİ'12½ \n\t.,!?<|>漢字ñ"
    for i in range(n):
        if i % 2:
            yield "".join(choose.choice(letters) for _ in range(choose.randrange(60)))
        else:
            yield "".join(choose.choice(words).replace("</w>", "") for _ in range(choose.randrange(1, 5)))


def test_word_ids_equal_the_tokenizers_and_decode_back(spark):
    texts = [*ODD, *mixed_texts(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    exact = tokenizer(bpe.FILE)
    rows = docs.select("id", bpe.encode(F.col("text")).alias("ids")).withColumn("text", bpe.decode(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = exact.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == exact.decode(want, skip_special_tokens=False)


def test_packing_keeps_every_token_in_gapless_sequences(spark):
    texts = [*ODD, *(text * 20 for text in mixed_texts(200))]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, length string").repartition(3)
    rows = packing.pack(docs, capacity=256).collect()
    exact, pieces, sequences = tokenizer("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(pieces[i], key=lambda row: row.piece)
        assert [row.piece for row in found] == list(range(-(-len(ids) // 256)))
        assert b"".join(bytes(row.ids) for row in found) == struct.pack(f"<{len(ids)}I", *ids)
        assert all(row.length == 256 for row in found[1:])
        assert [row.start for row in found] == np.cumsum([0, *[row.length for row in found[:-1]]]).tolist()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(docs.where("false")).count() == 0


@pytest.mark.parametrize("pieces", [40, 1000, 20000])
def test_plan_places_all_lengths_near_the_lower_bound(pieces):
    lengths = np.minimum(512, np.random.default_rng(pieces).lognormal(4.5, 1.2, pieces).astype(int) + 1)
    groups = packing.plan(Counter(lengths.tolist()), 512)
    placed = Counter()
    for times, inside in groups:
        assert times > 0 and sum(inside) <= 512
        for length in inside:
            placed[length] += times
    assert placed == Counter(lengths.tolist())
    assert sum(times for times, _ in groups) <= -(-lengths.sum() // 512) + 3


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held))
    rows = docs.where(held).select("lang", languages.predict(F.col("text"), model).alias("found")).collect()
    assert np.mean([row.lang == row.found.lang for row in rows]) > 0.98
    assert np.mean([row.found.rejected for row in rows]) < 0.01


def test_texts_without_letters_and_tables_without_labels(spark):
    docs = spark.createDataFrame([(None, "en"), ("12 !?", "en"), ("", None), ("the word", None)], "text string, lang string")
    assert languages.train(docs) is None
    found = docs.select(languages.predict(F.col("text"), None).alias("found")).select("found.*").collect()
    assert {(row.lang, row.score, row.rejected) for row in found} == {("und", 0.0, True)}
    model = languages.LanguageModel(["en"], np.zeros((languages.BUCKETS, 1)), np.zeros(1))
    numerals = spark.createDataFrame([("12 ½ 3",), ("²",), ("Ⅷ",), ("² é",)], "text string")
    assert [row.found.lang for row in numerals.select(languages.predict(F.col("text"), model).alias("found")).collect()] == ["und"] * 3 + ["en"]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<article><h1>A &amp; B</h1><p>First  words<br>here<p>Second &eacute; <b>bold</b> ones<script>var t="</p>";</script></article>
<div class="cookieNotice">We store things</div><footer>&copy; us</footer><!-- <p>gone</p> -->"""


def test_blocks_of_a_page_with_unclosed_tags():
    found = html.blocks(PAGE)
    assert [block.text for block in found] == ["Home", "A & B", "First words here", "Second é bold ones", "We store things", "© us"]
    assert [html.own_label(block) for block in found] == [False, True, True, True, False, False]
    assert found[0].links == 1
    assert html.blocks("") == [] and [b.text for b in html.blocks("a < b")] == ["a < b"]


@pytest.mark.parametrize("outside", ["{}", "<html class=has-header><body class='right-sidebar'>{}", "<form id=search><div class=header-fixed>{}</div></form>"])
def test_names_around_the_whole_page_do_not_count(spark, outside):
    story = "<h1>Made up</h1><p>A story with some words</p>"
    rest = "<aside><article>Read this too</article></aside><div class=comments><article>Nice story, and a comment longer than it is</article></div>"
    for page in (f"<nav>Home</nav><article>{story}</article>{rest}", f"<nav>Home</nav><main><div class=sidebar-left><article>{story}</article></div></main>{rest}"):
        found = html.blocks(outside.format(page))
        assert [block.text for block in found if html.own_label(block)] == ["Made up", "A story with some words"]
    plain = spark.createDataFrame([(outside.format(f"<nav>Home</nav><div>{story * 5}</div>"),)], "html string")
    assert plain.select(html.extract(F.col("html"), None)).first()[0] == "\n".join(["Made up", "A story with some words"] * 5)


def test_text_after_elements_without_end_tag_stays():
    def texts(page):
        return [block.text for block in html.blocks(page)]

    assert texts("<p>One<datalist><option>x<option value=y></datalist><p>Two<select><option>z</select> three</p>") == ["One", "Two three"]
    assert texts("<p>One <svg width='3'/>two <svg><g><path/><text>no</text></g></svg>three<math/> four</p><option>x<p>Five") == ["One two three four", "Five"]
    assert texts("<p>So <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math> holds<p><button>No<p>no</p></button>End") == ["So x=12 holds", "End"]
    assert texts("<div><button>No</div>Yes<script>var t = '<p>no'</script>") == ["Yes"]


def test_gradients_of_the_labeller():
    random, labeller = np.random.default_rng(0), html.Labeller(1)
    x = random.normal(0, 0.1, (5, 3, html.PATH + html.WORDS + 2)).astype(np.float32)
    sizes, labels = np.array([5, 3, 1]), (random.random((5, 3)) > 0.5).astype(np.float32)

    def loss():
        scores, inside = labeller.forward(x, sizes)[0].astype(float), np.arange(5)[:, None] < sizes
        return (np.logaddexp(0, scores) - labels * scores)[inside].mean()

    for parameter, gradient in zip(labeller.parameters, labeller.gradients(x, sizes, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 1e-2
        above = loss()
        parameter[at] = before - 1e-2
        below = loss()
        parameter[at] = before
        assert abs((above - below) / 2e-2 - gradient[at]) < 1e-4 + 0.01 * abs(gradient[at])


def test_main_text_of_marked_and_unmarked_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    labeller = html.train_on(pages)
    rows = pages.select("html", html.extract(F.col("html"), labeller).alias("text")).collect()
    right = [row.text == "\n".join(b.text for b in html.blocks(row.html or "") if html.own_label(b)) for row in rows]
    assert np.mean(right) > 0.98
    body = "".join(f"<p>Made up paragraph number {i} with several words in it.</p>" for i in range(6))
    unmarked = f'<div id="menu"><a>Home</a></div><div class="post-body">{body}</div><div class="comments"><p>Nice one</p></div>'
    odd = spark.createDataFrame([(1, unmarked), (2, None), (3, "")], "id int, html string")
    found = {row.id: row.text for row in odd.select("id", html.extract(F.col("html"), labeller).alias("text")).collect()}
    assert found == {1: "\n".join(f"Made up paragraph number {i} with several words in it." for i in range(6)), 2: "", 3: ""}
